"""Join the genre bridge, or its first rows, to all ratings under different join strategies.

These plans compare physical join strategies on one question: pair a small,
ordered sample of bridge rows with every rating of the same movie.  The small
side is ``ORDER BY movie_id, genre LIMIT n``, which Spark runs as a top-k
(``TakeOrderedAndProject``) with a proven size of at most ``n`` rows, so it can
always be broadcast safely.  Every strategy returns the same multiset of rows
in the same schema; only the execution differs.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.columns import is_half_step_rating
from reelstats.operators.joins import BROADCAST_ROW_LIMIT, join, materialize, physical_joins

SAMPLE_COLUMNS = ["movie_id", "genre", "user_id", "rating", "rated_at"]


def first_bridge_rows(movie_genres: DataFrame, n: int) -> DataFrame:
    """The first ``n`` bridge rows in ascending (movie_id, genre) binary order, repeats kept."""
    return movie_genres.select("movie_id", "genre").orderBy("movie_id", "genre").limit(n)


def bridge_sample_join(movie_genres: DataFrame, ratings: DataFrame, n: int = 100,
                       strategy: str = "broadcast") -> DataFrame:
    """Pair each of the first ``n`` bridge rows with every rating of its movie.

    ``broadcast`` copies the sample to every task and never shuffles ratings;
    ``repartition`` hash-partitions both sides on movie_id before matching;
    ``merge`` shuffles both sides and forbids broadcasting; ``auto`` lets Spark
    choose and records the join operators of the final plan, as a list of names in
    the metadata of ``movie_id`` under ``physical_joins``.  Null keys match nothing.
    """
    small = first_bridge_rows(movie_genres, n)
    big = ratings.select("movie_id", "user_id", "rating", "rated_at")
    joined = join(big, small, "movie_id", "inner", strategy=strategy).select(*SAMPLE_COLUMNS)
    if strategy == "auto":
        # Spark may still change the join while the inputs are read.  Asking for the RDD settles it, without joining yet.
        joined.rdd
        joined = joined.withMetadata("movie_id", {"physical_joins": physical_joins(joined)})
    return joined


def _broadcast_in_parts(ratings: DataFrame, movie_genres: DataFrame, rows_per_part: int) -> DataFrame:
    """Copy the bridge to every task: at once if it has no more than ``rows_per_part`` rows, else part by part."""
    bridge = materialize(movie_genres.withColumn("_row", F.monotonically_increasing_id()))
    parts = max(1, -(-bridge.count() // rows_per_part))
    part = F.pmod(F.xxhash64("_row"), F.lit(parts))
    return reduce(DataFrame.union, [
        join(ratings, bridge.where(part == i).drop("_row"), "movie_id", strategy="broadcast") for i in range(parts)])


def join_strategy_report(movie_genres: DataFrame, ratings: DataFrame, rows_per_part: int = BROADCAST_ROW_LIMIT // 2) -> DataFrame:
    """Join the whole bridge to all ratings under each strategy; which join ran, what it gave and how long it took.

    ``join_used`` is read from the plan after it has run, as Spark may change a
    planned join on the way.  ``rating_sum`` leaves out values that aren't valid ratings.
    ``seconds`` includes reading the tables, and start-up costs for the first strategy.
    A bridge too large to copy at once is broadcast in parts, with one pass over the
    ratings each.
    """
    bridge, rated = movie_genres.select("movie_id", "genre"), ratings.select("movie_id", "rating")
    joins = {
        "broadcast": lambda: _broadcast_in_parts(rated, bridge, rows_per_part),
        "repartition": lambda: join(rated, bridge, "movie_id", strategy="repartition"),
        "auto": lambda: join(rated, bridge, "movie_id", strategy="auto"),
        "no_broadcast": lambda: join(rated, bridge, "movie_id", strategy="merge"),
    }
    valid = F.when(is_half_step_rating("rating"), F.col("rating"))
    report = []
    for strategy, joined in joins.items():
        start = time.monotonic()
        totals = joined().agg(F.count(F.lit(1)), F.coalesce(F.sum(valid), F.lit(0.0)))
        row_count, rating_sum = totals.collect()[0]
        seconds = time.monotonic() - start
        used = "broadcast" if any(name.startswith("Broadcast") for name in physical_joins(totals)) else "repartition"
        report.append((strategy, used, row_count, rating_sum, seconds))
    return ratings.sparkSession.createDataFrame(
        report, "strategy string, join_used string, row_count bigint, rating_sum double, seconds double")


BRIDGE_SAMPLE_JOIN_SQL = """
WITH s AS (SELECT movie_id, genre FROM movie_genres ORDER BY movie_id, genre LIMIT {n})
SELECT s.movie_id, s.genre, r.user_id, r.rating, r.rated_at FROM s JOIN ratings r ON r.movie_id = s.movie_id
"""

JOIN_BROADCAST_SAMPLE_SQL = BRIDGE_SAMPLE_JOIN_SQL.format(n=100)
JOIN_REPARTITION_SAMPLE_SQL = BRIDGE_SAMPLE_JOIN_SQL.format(n=10)
JOIN_STRATEGY_AUTO_SQL = BRIDGE_SAMPLE_JOIN_SQL.format(n=100)
JOIN_STRATEGY_NO_BROADCAST_SQL = BRIDGE_SAMPLE_JOIN_SQL.format(n=100)
