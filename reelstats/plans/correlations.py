"""How strongly two properties of movies go together within each genre."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.columns import profit_pct
from reelstats.operators.joins import materialize
from reelstats.operators.ordered_groups import OrderedGroups
from reelstats.plans.analytics import bridge_pairs, movie_means
from reelstats.plans.catalogue import movies_with_finances


def mean_ranks(rows: DataFrame, group: str, value: str, rank: str) -> DataFrame:
    """(group, value, rank): where each value stands in its group; equal values share the mean of their ranks.

    Values are counted first, so that only different values are put in order.
    """
    counted = rows.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    placed = OrderedGroups(counted, [group], [value]).with_total_before("_before", F.col("_n")).frame
    return placed.select(group, value, (F.col("_before") + (F.col("_n") + 1) / 2).alias(rank))


def rank_correlation(rows: DataFrame, group: str, x: str, y: str) -> DataFrame:
    """(group, n, rank_correlation): Spearman's coefficient of ``x`` and ``y`` over the rows of each group.

    It is null where a group has fewer than two rows or all are equal in one of the values.
    """
    rows = materialize(rows.select(group, x, y))
    ranked = rows.join(mean_ranks(rows, group, x, "_x"), [group, x]).join(mean_ranks(rows, group, y, "_y"), [group, y])
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("n"))
    middle = (F.col("n") + 1) / 2
    centred = ranked.join(sizes, group).select(group, "n", (F.col("_x") - middle).alias("_x"), (F.col("_y") - middle).alias("_y"))
    sums = centred.groupBy(group, "n").agg(
        F.sum(F.col("_x") * F.col("_y")).alias("xy"), F.sum(F.col("_x") * F.col("_x")).alias("xx"), F.sum(F.col("_y") * F.col("_y")).alias("yy"))
    ratio = F.col("xy") / (F.sqrt("xx") * F.sqrt("yy"))
    within = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio))
    return sums.select(group, "n", F.when((F.col("xx") > 0) & (F.col("yy") > 0), within).alias("rank_correlation"))


def profit_rating_correlation(movies: DataFrame, movie_genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre: its movies with known finances and ratings, and whether the more profitable are the better rated."""
    profits = movies_with_finances(movies).select("movie_id", profit_pct("budget", "revenue").alias("profit_pct"))
    rated = profits.join(movie_means(ratings), "movie_id")
    by_genre = bridge_pairs(movie_genres).join(rated, "movie_id")
    return rank_correlation(by_genre, "genre", "profit_pct", "movie_mean").withColumnRenamed("n", "movie_count")


PROFIT_RATING_CORRELATION_SQL = """
WITH rated AS (SELECT movie_id, avg(rating) AS avg_rating FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id),
finances AS (
  SELECT DISTINCT movie_id, budget, revenue FROM movies
  WHERE release_date IS NOT NULL AND budget <> 0 AND revenue <> 0),
pairs AS (
  SELECT genre, 100 * (CAST(revenue AS DOUBLE) - budget) / CAST(budget AS DOUBLE) AS p, avg_rating AS a
  FROM (SELECT DISTINCT movie_id, genre FROM movie_genres) JOIN finances USING (movie_id) JOIN rated USING (movie_id)),
ranks AS (
  SELECT genre,
    rank() OVER (PARTITION BY genre ORDER BY p) + (count(*) OVER (PARTITION BY genre, p) - 1) / 2 AS x,
    rank() OVER (PARTITION BY genre ORDER BY a) + (count(*) OVER (PARTITION BY genre, a) - 1) / 2 AS y
  FROM pairs)
SELECT genre, count(*) AS movie_count,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS rank_correlation
FROM ranks GROUP BY genre
"""
