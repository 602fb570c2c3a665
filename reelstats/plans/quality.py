"""Rating data quality: quarantine, cleaning, current ratings, revisions, lateness, integrity.

A rating row is *usable* when its value is a half step from 0.5 to 5.0 and it
was made no later than it arrived.  The cleaning plans never drop rows
silently: what the clean table leaves out, the quarantine table holds, with a
reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.columns import is_half_step_rating, is_usable_rating, seconds_between, utc_month_start
from reelstats.operators.row_parts import in_parts
from reelstats.sources.tables import RATING_COLUMNS

LATE_AFTER_SECONDS = 86_400


def rating_problem() -> F.Column:
    """The first reason a rating row is unusable, or null for a usable row."""
    return (
        F.when(F.col("rating").isNull(), "null_rating")
        .when(~is_half_step_rating("rating"), "out_of_range")
        .when(F.col("rated_at") > F.col("ingested_at"), "future_rating")
    )


def quarantine_bad_ratings(ratings: DataFrame) -> DataFrame:
    """Every unusable rating row, repeats kept, with the first reason that applies."""
    return ratings.select(*RATING_COLUMNS, rating_problem().alias("reason")).where(F.col("reason").isNotNull())


def quarantine_counts(quarantined: DataFrame) -> DataFrame:
    """How many rows the quarantine holds per reason."""
    return quarantined.groupBy("reason").agg(F.count(F.lit(1)).alias("row_count")).orderBy("reason")


def usable_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.where(is_usable_rating())


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """Usable rating rows with exact repeats (equal in all five columns) kept once.

    Re-ratings of a movie by the same user are different rows and all stay.
    """
    return usable_ratings(ratings).select(*RATING_COLUMNS).dropDuplicates()


CURRENT_COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "version_count"]


def rating_versions(ratings: DataFrame) -> DataFrame:
    """Current rating of each pair, with what a later merge needs: when it arrived, and all versions.

    The latest rated_at wins, then the latest ingested_at, then the highest
    rating.  ``versions`` holds the distinct (rated_at, rating) of the pair.
    """
    version = F.struct(F.col("rated_at"), F.col("ingested_at"), F.col("rating"))
    return (
        usable_ratings(ratings).groupBy("user_id", "movie_id")
        .agg(F.max(version).alias("v"), F.collect_set(F.struct("rated_at", "rating")).alias("versions"))
        .select("user_id", "movie_id", "v.rating", "v.rated_at", "v.ingested_at", "versions")
    )


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Each user's current rating of each movie, from usable rows.

    The latest rated_at wins, then the latest ingested_at, then the highest
    rating.  version_count is the number of distinct (rated_at, rating) pairs.
    One aggregate keyed by (user_id, movie_id): the pair key spreads a hot movie
    or a heavy user over many tasks, and partial aggregation runs first.
    """
    version = F.struct(F.col("rated_at"), F.col("ingested_at"), F.col("rating"))
    return (
        usable_ratings(ratings)
        .groupBy("user_id", "movie_id")
        .agg(
            F.max(version).alias("v"),
            F.count_distinct(F.struct("rated_at", "rating")).alias("version_count"),
        )
        .select("user_id", "movie_id", F.col("v.rating").alias("rating"), F.col("v.rated_at").alias("rated_at"),
                "version_count")
    )


def latest_usable_ratings(ratings: DataFrame) -> DataFrame:
    """(user_id, movie_id, rating, rated_at): the current rating of every rated pair."""
    return current_ratings(ratings).select("user_id", "movie_id", "rating", "rated_at")


def merge_current_ratings(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge two tables of ``rating_versions``, by the same rule as within one.

    The result doesn't depend on how rating rows were divided between the two,
    and merging the same input twice leaves the table unchanged.
    """
    version = F.struct("rated_at", "ingested_at", "rating")
    return (
        existing.unionByName(updates).groupBy("user_id", "movie_id")
        .agg(F.max(version).alias("v"), F.array_distinct(F.flatten(F.collect_list("versions"))).alias("versions"))
        .select("user_id", "movie_id", "v.rating", "v.rated_at", "v.ingested_at", "versions")
    )


def rating_revisions(ratings: DataFrame) -> DataFrame:
    """Pairs of user and movie rated at two or more distinct times, with first and latest rating.

    Usable rows only, exact repeats once.  Where one rated_at carries several
    values the highest counts.  Ratings are shuffled once, by pair.
    """
    per_time = (
        in_parts(usable_ratings(ratings).select("user_id", "movie_id", "rated_at", "rating"), ratings.count(), "user_id", "movie_id")
        .groupBy("user_id", "movie_id", "rated_at")
        .agg(F.max("rating").alias("rating"))
    )
    return (
        per_time.groupBy("user_id", "movie_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min_by("rating", "rated_at").alias("first_rating"),
            F.max_by("rating", "rated_at").alias("last_rating"),
            F.min("rated_at").alias("first_rated_at"),
            F.max("rated_at").alias("last_rated_at"),
        )
        .where(F.col("versions") >= 2)
    )


def rating_lateness_report(ratings: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per month of arrival: rows, rows that arrived more than a day after they were made, largest lag."""
    lag = seconds_between("ingested_at", "rated_at")
    return (
        ratings.select(utc_month_start("ingested_at").alias("month"), lag.alias("lag"))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col("lag") > late_after_seconds).alias("late_count"),
            F.max("lag").alias("max_lag_seconds"),
        )
        .orderBy("month")
    )


def reference_integrity_report(ratings: DataFrame, movie_genres: DataFrame, movies: DataFrame) -> DataFrame:
    """Counts of rows that refer to movies missing elsewhere, one row per check.

    Each table is scanned once and reduced to one row per movie_id (partial
    aggregation first, so a hot movie costs one record per task).  The three
    per-movie tables are full-outer-joined on movie_id and every check is a
    conditional sum over that one table.  Null ids never match, so they count
    as missing.
    """
    rating_ids = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("rating_rows"))
    bridge_ids = movie_genres.groupBy("movie_id").agg(F.count(F.lit(1)).alias("genre_rows"))
    movie_ids = movies.groupBy("movie_id").agg(F.lit(True).alias("catalogued"))
    ids = rating_ids.join(bridge_ids, "movie_id", "full_outer").join(movie_ids, "movie_id", "full_outer")
    rated = F.col("rating_rows").isNotNull()
    listed = F.col("genre_rows").isNotNull()
    catalogued = F.col("catalogued").isNotNull()

    def rows_where(values: str, cond: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(cond, F.col(values))), F.lit(0)).cast("long")

    def ids_where(cond: F.Column) -> F.Column:
        return F.count(F.when(cond, F.lit(1))).cast("long")

    counts = ids.agg(
        rows_where("rating_rows", ~catalogued).alias("ratings_movie_not_catalogued"),
        rows_where("rating_rows", ~listed).alias("ratings_movie_without_genre"),
        rows_where("genre_rows", ~catalogued).alias("genre_rows_movie_not_catalogued"),
        ids_where(catalogued & ~listed).alias("movies_without_genre"),
        ids_where(catalogued & ~rated).alias("movies_without_ratings"),
    )
    names = counts.columns
    stacked = ", ".join(f"'{n}', {n}" for n in names)
    return counts.select(F.expr(f"stack({len(names)}, {stacked}) AS (check_name, row_count)"))


_USABLE_SQL = """rating IS NOT NULL AND rating BETWEEN 0.5 AND 5.0 AND floor(rating * 2) = rating * 2
                 AND rated_at <= ingested_at"""

QUARANTINE_BAD_RATINGS_SQL = """
SELECT * FROM (
  SELECT user_id, movie_id, rating, rated_at, ingested_at,
         CASE WHEN rating IS NULL THEN 'null_rating'
              WHEN NOT (rating BETWEEN 0.5 AND 5.0 AND floor(rating * 2) = rating * 2) THEN 'out_of_range'
              WHEN rated_at > ingested_at THEN 'future_rating' END AS reason
  FROM ratings) t
WHERE reason IS NOT NULL
"""

CLEAN_RATINGS_SQL = f"SELECT DISTINCT user_id, movie_id, rating, rated_at, ingested_at FROM ratings WHERE {_USABLE_SQL}"

CURRENT_RATINGS_SQL = f"""
WITH u AS (SELECT * FROM ratings WHERE {_USABLE_SQL})
SELECT user_id, movie_id,
       arg_max(rating, (rated_at, ingested_at, rating)) AS rating,
       max(rated_at) AS rated_at,
       count(DISTINCT (rated_at, rating)) AS version_count
FROM u GROUP BY user_id, movie_id
"""

RATING_REVISIONS_SQL = f"""
WITH v AS (SELECT user_id, movie_id, rated_at, max(rating) AS rating
           FROM ratings WHERE {_USABLE_SQL} GROUP BY 1, 2, 3)
SELECT user_id, movie_id, count(*) AS versions,
       arg_min(rating, rated_at) AS first_rating, arg_max(rating, rated_at) AS last_rating,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM v GROUP BY 1, 2 HAVING count(*) >= 2
"""

RATING_LATENESS_REPORT_SQL = """
WITH l AS (SELECT CAST(date_trunc('month', ingested_at) AS DATE) AS month,
                  CAST(floor((epoch_us(ingested_at) - epoch_us(rated_at)) / 1000000.0) AS BIGINT) AS lag
           FROM ratings)
SELECT month, count(*) AS row_count, count(*) FILTER (WHERE lag > 86400) AS late_count,
       max(lag) AS max_lag_seconds
FROM l GROUP BY month ORDER BY month
"""

REFERENCE_INTEGRITY_REPORT_SQL = """
SELECT 'ratings_movie_not_catalogued' AS check_name,
       (SELECT count(*) FROM ratings r WHERE NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = r.movie_id)) AS row_count
UNION ALL SELECT 'ratings_movie_without_genre',
       (SELECT count(*) FROM ratings r WHERE NOT EXISTS (SELECT 1 FROM movie_genres g WHERE g.movie_id = r.movie_id))
UNION ALL SELECT 'genre_rows_movie_not_catalogued',
       (SELECT count(*) FROM movie_genres g WHERE NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = g.movie_id))
UNION ALL SELECT 'movies_without_genre',
       (SELECT count(DISTINCT coalesce(CAST(movie_id AS VARCHAR), 'null')) FROM movies m
        WHERE NOT EXISTS (SELECT 1 FROM movie_genres g WHERE g.movie_id = m.movie_id))
UNION ALL SELECT 'movies_without_ratings',
       (SELECT count(DISTINCT coalesce(CAST(movie_id AS VARCHAR), 'null')) FROM movies m
        WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.movie_id = m.movie_id))
"""
