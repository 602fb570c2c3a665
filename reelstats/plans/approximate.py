"""Approximate answers with bounded error, and sampling.

* Distinct counts use HyperLogLog sketches (Apache DataSketches).  For raters per genre, one sketch
  is built per movie (a partial aggregate, so the hot movie costs one sketch
  per task), the small per-movie sketches are joined to the bridge, and the
  sketches of a genre are unioned.  Ratings never meet the bridge row by row.
* Per-movie quantiles use Spark's Greenwald-Khanna ``percentile_approx``,
  which merges partial summaries across tasks.
* Heavy movies use Spark's frequent-items sketch: one pass over ratings, with
  a fixed number of counters per task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.plans.analytics import bridge_pairs, rated_rows

# log2 of the number of HLL registers for whole-table distinct counts (error ~0.8%).
TABLE_SKETCH_LG_K = 14
# log2 of the number of HLL registers for per-movie sketches (error ~1.6%).
SKETCH_LG_K = 12
# Rank accuracy of percentile_approx: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Movies that a sketch of heavy movies tracks at a time.
HEAVY_TRACKED = 10_000


def approx_distinct_users(ratings: DataFrame, lg_k: int = TABLE_SKETCH_LG_K) -> DataFrame:
    """Estimated distinct users and distinct movies over all rating rows (one row).

    Each task builds one HLL sketch per column; the sketches are merged in a
    single final step, so the cost is one pass and a few kilobytes per task.
    """
    return ratings.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("users"),
        F.hll_sketch_estimate(F.hll_sketch_agg("movie_id", lg_k)).cast("double").alias("movies"),
    )


def approx_distinct_raters_per_genre(ratings: DataFrame, movie_genres: DataFrame,
                                     lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated number of distinct users with a non-null rating in each genre."""
    per_movie = rated_rows(ratings).groupBy("movie_id").agg(F.hll_sketch_agg("user_id", lg_k).alias("sketch"))
    per_genre = per_movie.join(bridge_pairs(movie_genres), "movie_id").groupBy("genre").agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
    return per_genre.select("genre", F.hll_sketch_estimate("sketch").cast("double").alias("distinct_users"))


def approx_movie_rating_quantiles(ratings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of each movie's non-null ratings, with exact counts.

    Every returned value is one of the movie's actual ratings.
    """
    q = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    return (
        rated_rows(ratings)
        .groupBy("movie_id")
        .agg(q.alias("q"), F.count("rating").alias("rating_count"))
        .select("movie_id", F.col("q")[0].alias("median_rating"), F.col("q")[1].alias("p90_rating"),
                "rating_count")
    )


def approx_heavy_movies(ratings: DataFrame, min_share: float = 0.01, tracked: int = HEAVY_TRACKED) -> DataFrame:
    """Movies holding at least ``min_share`` of non-null rating rows, found in one pass.

    A sketch never counts a movie too low, so every movie at or above
    ``min_share`` is reported.  It counts too high by at most
    ``2.7 * N / tracked`` rows, which bounds both the estimate's error and how
    far below ``min_share`` a reported movie can be.
    """
    most = math.ceil(1 / min_share * 2)
    found = rated_rows(ratings).where("movie_id is not null").agg(
        F.count(F.lit(1)).alias("total"), F.expr(f"approx_top_k(movie_id, {min(most, tracked)}, {tracked})").alias("top")
    )
    share = F.col("heavy.count") / F.col("total")
    return (
        found.select("total", F.explode("top").alias("heavy"))
        .select(F.col("heavy.item").alias("movie_id"), share.alias("share_estimate"))
        .where(F.col("share_estimate") >= min_share)
    )


def sample_ratings(ratings: DataFrame, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """A Bernoulli sample: each rating row is kept independently with probability ``fraction``."""
    return ratings.sample(withReplacement=False, fraction=fraction, seed=seed)
