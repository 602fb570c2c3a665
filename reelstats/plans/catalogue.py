"""Catalogue maintenance and checks: deduplication, issue flags, finances, word counts, merges.

The catalogue is small next to the ratings, but every plan still keeps to
column pruning (only needed columns reach a shuffle) and partial aggregation.
Long summaries are reduced to word counts before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.columns import (
    PERIOD_ORIGIN,
    is_blank,
    known_amount,
    period_label,
    profit_pct,
    release_year,
    word_count,
)
from reelstats.operators.joins import anti_join
from reelstats.sources.catalogue_csv import latest_delivered_movies
from reelstats.sources.tables import MOVIE_COLUMNS


def dedupe_movies(movies: DataFrame) -> DataFrame:
    """The catalogue with rows equal in every column kept once (null equals null)."""
    return movies.select(*MOVIE_COLUMNS).dropDuplicates()


def catalogue_issues(movies: DataFrame) -> DataFrame:
    """Per movie_id, how many copies it has and flags for each data problem.

    Only movies with more than one copy or at least one flag appear.  A title
    is missing when null or white space only; a summary when it has no word.
    """
    flags = movies.select(
        "movie_id",
        is_blank("title").alias("no_title"),
        is_blank("summary").alias("no_summary"),
        F.col("release_date").isNull().alias("no_date"),
        (~known_amount("budget")).alias("no_budget"),
        (~known_amount("revenue")).alias("no_revenue"),
        F.coalesce(F.col("budget").between(1, 999), F.lit(False)).alias("tiny_budget"),
        F.col("popularity").isNull().alias("no_popularity"),
    )
    names = ["no_title", "no_summary", "no_date", "no_budget", "no_revenue", "tiny_budget", "no_popularity"]
    grouped = flags.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("copies"), *[F.bool_or(n).alias(n) for n in names]
    )
    any_flag = F.lit(False)
    for n in names:
        any_flag = any_flag | F.col(n)
    return grouped.where((F.col("copies") > 1) | any_flag).select("movie_id", "copies", *names)


def movies_with_finances(movies: DataFrame) -> DataFrame:
    """Distinct movies with a release date and known, non-zero budget and revenue."""
    cond = F.col("release_date").isNotNull() & known_amount("budget") & known_amount("revenue")
    return movies.select("movie_id", "title", "release_date", "budget", "revenue").where(cond).dropDuplicates()


def movie_profit_pct(movies: DataFrame) -> DataFrame:
    """Release year and profit percentage of each distinct movie; undefined values stay null."""
    return movies.select(
        "movie_id",
        release_year("release_date").alias("release_year"),
        profit_pct("budget", "revenue").alias("profit_pct"),
    ).dropDuplicates()


def summary_word_counts(movies: DataFrame, since: int = PERIOD_ORIGIN) -> DataFrame:
    """Word count of each distinct movie's summary and its five-year period (null before ``since``)."""
    year = release_year("release_date")
    return movies.select(
        "movie_id",
        word_count("summary").alias("words"),
        F.when(year >= since, period_label(year)).alias("period"),
    ).dropDuplicates()


def catalogue_rows(movies: DataFrame) -> DataFrame:
    """The deduplicated catalogue marked with source ``catalogue``: the start of a merged table."""
    return dedupe_movies(movies).withColumn("source", F.lit("catalogue"))


def delivered_rows(movie_csv: DataFrame) -> DataFrame:
    """The newest valid delivered line per movie_id, marked with source ``delivery``."""
    return latest_delivered_movies(movie_csv).withColumn("source", F.lit("delivery")).select(
        *MOVIE_COLUMNS, "source"
    )


def replace_movies(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge rule of the catalogue: an updated movie_id replaces the whole row, nulls included."""
    kept = anti_join(current, updates.select("movie_id"), "movie_id")
    return kept.select(*MOVIE_COLUMNS, "source").unionByName(updates.select(*MOVIE_COLUMNS, "source"))


def merge_catalogue(catalogue: DataFrame, movie_csv: DataFrame) -> DataFrame:
    """Merge delivered lines into the catalogue by movie_id.

    For each movie_id with valid delivered lines, the line with the greatest
    line_no replaces the whole catalogue row (nulls included) or adds it.  Other
    movies stay as they are.  Applying the same delivery again gives the same
    table, so a stopped run can simply be rerun.
    """
    return replace_movies(catalogue_rows(catalogue), delivered_rows(movie_csv))


DEDUPE_MOVIES_SQL = "SELECT DISTINCT * FROM movies"

MOVIES_WITH_FINANCES_SQL = """
SELECT DISTINCT movie_id, title, release_date, budget, revenue FROM movies
WHERE release_date IS NOT NULL AND budget IS NOT NULL AND budget <> 0
  AND revenue IS NOT NULL AND revenue <> 0
"""

MOVIE_PROFIT_PCT_SQL = """
SELECT DISTINCT movie_id, CAST(year(release_date) AS INTEGER) AS release_year,
       CASE WHEN budget = 0 THEN NULL
            ELSE 100 * (CAST(revenue AS DOUBLE) - CAST(budget AS DOUBLE)) / CAST(budget AS DOUBLE) END AS profit_pct
FROM movies
"""
