"""What is stored about each user, and what was known when a rating was made.

Both order all events of a user or movie in time.  ``OrderedGroups`` spreads a heavy
user or a blockbuster over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.operators.joins import anti_join, materialize, semi_join
from reelstats.operators.ordered_groups import OrderedGroups
from reelstats.operators.sets import union_tagged
from reelstats.plans.quality import usable_ratings
from reelstats.sources.tables import RATING_COLUMNS

# Ratings of one user or movie that a single task puts in order.
ROWS_IN_ORDER = 1_000_000

TIMELINE_COLUMNS = ["user_id", "event_no", "source", "event_at", "country", "movie_id", "rating", "ingested_at"]


def user_timeline(users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every stored row of ``users`` and ``ratings`` as an event, numbered from 1 per user in order of time.

    Nothing is cleaned: repeated, incomplete and invalid rows are events too.
    Events without a time come first, and accounts before ratings of the same time.
    """
    events = union_tagged(
        users.select("user_id", F.col("signed_up_at").alias("event_at"), "country", F.lit(0).alias("_rank")),
        ratings.select("user_id", F.col("rated_at").alias("event_at"), "movie_id", "rating", "ingested_at", F.lit(1).alias("_rank")),
        "source", ("users", "ratings"),
    )
    ordered = OrderedGroups(events, ["user_id"], ["event_at", "_rank", "ingested_at", "movie_id", "rating"])
    return ordered.with_total_before("_earlier", F.lit(1)).frame.withColumn("event_no", F.col("_earlier") + 1).select(*TIMELINE_COLUMNS)


def _in_ranges(rows: DataFrame, key: str, name: str) -> DataFrame:
    """``rows`` with what was known by ``key``, for keys with more rows than one task should sort."""
    asked = rows.withColumn("_at", F.col("rated_at")).withColumn("_arrived", F.lit(0)).withColumn("_value", F.lit(0.0))
    came = rows.select(key, F.col("ingested_at").alias("_at"), F.lit(1).alias("_arrived"), F.col("rating").alias("_value"))
    events = OrderedGroups(asked.unionByName(came, allowMissingColumns=True), [key], ["_at", "_arrived"])
    counted = events.with_total_before(f"{name}_count", F.col("_arrived")).with_total_before("_sum", F.col("_value")).frame
    return counted.where("_arrived = 0")


def _in_tasks(rows: DataFrame, key: str, name: str) -> DataFrame:
    """``rows``, already divided by ``key``, with what was known by it.  Each row becomes a question and an arrival within its task."""
    event = lambda at, arrived: F.struct(F.col(at).alias("_at"), F.lit(arrived).alias("_arrived"))
    events = rows.select("*", F.inline(F.array(event("rated_at", 0), event("ingested_at", 1))))
    before = Window.partitionBy(key).orderBy("_at", "_arrived").rowsBetween(Window.unboundedPreceding, 0)
    return events.select(
        "*", F.sum("_arrived").over(before).alias(f"{name}_count"), F.sum(F.col("_arrived") * F.col("rating")).over(before).alias("_sum"),
    ).where("_arrived = 0")


def _with_known(rows: DataFrame, key: str, name: str, most_rows: int, distinct: bool = False) -> DataFrame:
    """Adds how many ``rows`` with the same ``key`` arrived before each row's ``rated_at``, and their mean rating.

    At equal times the question comes first: what arrives at that very moment isn't known
    yet.  Keys with over ``most_rows`` rows are spread over tasks.  With ``distinct``, equal rows
    count once.
    """
    once = (lambda df: df.dropDuplicates()) if distinct else (lambda df: df)
    heavy = materialize(rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most_rows).select(key))
    found = _in_tasks(once(anti_join(rows, F.broadcast(heavy), key).repartition(key)), key, name)
    columns = [*rows.columns, f"{name}_count", F.try_divide("_sum", f"{name}_count").alias(f"{name}_avg")]
    if heavy.isEmpty():
        return found.select(*columns)
    spread = _in_ranges(materialize(once(semi_join(rows, F.broadcast(heavy), key))), key, name)
    return found.select(*columns).unionByName(spread.select(*columns))


def rating_features_as_known(ratings: DataFrame, most_rows: int = ROWS_IN_ORDER) -> DataFrame:
    """Each usable rating with the number and mean of its movie's and its user's ratings known at that moment.

    A rating is known once it has arrived, so late arrivals don't leak into the
    features of earlier ratings.  With none known the count is 0 and the mean null.
    Equal rows count once.  A user or movie with over ``most_rows`` ratings is spread over tasks.
    """
    of_user = materialize(_with_known(usable_ratings(ratings).select(*RATING_COLUMNS), "user_id", "user", most_rows, distinct=True))
    return _with_known(of_user, "movie_id", "movie", most_rows).select(*RATING_COLUMNS, "movie_count", "movie_avg", "user_count", "user_avg")


USER_TIMELINE_SQL = """
WITH events AS (
  SELECT user_id, 'users' AS source, 0 AS rank, signed_up_at AS event_at, country,
         CAST(NULL AS BIGINT) AS movie_id, CAST(NULL AS DOUBLE) AS rating, CAST(NULL AS TIMESTAMP) AS ingested_at
  FROM users
  UNION ALL
  SELECT user_id, 'ratings', 1, rated_at, NULL, movie_id, rating, ingested_at FROM ratings
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY event_at NULLS FIRST, rank, ingested_at NULLS FIRST,
                                   movie_id NULLS FIRST, rating NULLS FIRST) AS event_no,
       source, event_at, country, movie_id, rating, ingested_at
FROM events
"""

RATING_FEATURES_AS_KNOWN_SQL = """
WITH clean AS (
  SELECT DISTINCT * FROM ratings
  WHERE rating BETWEEN 0.5 AND 5 AND rating * 2 = floor(rating * 2) AND rated_at <= ingested_at
),
of_movie AS (
  SELECT r.user_id, r.movie_id, r.rating, r.rated_at, r.ingested_at, count(k.rating) AS movie_count, avg(k.rating) AS movie_avg
  FROM clean r LEFT JOIN clean k ON k.movie_id = r.movie_id AND k.ingested_at < r.rated_at GROUP BY ALL
)
SELECT r.*, count(k.rating) AS user_count, avg(k.rating) AS user_avg
FROM of_movie r LEFT JOIN clean k ON k.user_id = r.user_id AND k.ingested_at < r.rated_at GROUP BY ALL
"""
