"""Entry points: each takes ``(spark, base)``, reads the tables under ``base`` and runs one plan.

``base`` is any Hadoop-compatible folder holding ``movies.parquet``,
``movie_genres.parquet``, ``ratings.parquet`` and ``movie_csv.parquet``.
Jobs that write tables put them in a fresh folder under the session's work
root (``spark.checkpoint.dir``) and return the table read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.functions.columns import utc_year
from reelstats.functions.sql import register_sql_functions
from reelstats.operators import keyed_tables
from reelstats.operators.joins import materialize
from reelstats.plans import similar_movies as similar_movies_plan
from reelstats.plans import (
    analytics,
    approximate,
    batch_runs,
    catalogue,
    correlations,
    duplicate_titles,
    exploration,
    factor_recommendations,
    join_samples,
    keywords,
    public_dataset,
    quality,
    rating_models,
    retention,
    serving,
    taste_clusters,
    user_history,
    version_history,
)
from reelstats.session import fresh_dir
from reelstats.sources import catalogue_csv
from reelstats.sources.sinks import write_parquet
from reelstats.sources.tables import RATING_COLUMNS, RATINGS_SCHEMA, Tables
from reelstats.sources.views import sql_over_views

log = logging.getLogger(__name__)

RATINGS_BY_YEAR_SCHEMA = T.StructType([*RATINGS_SCHEMA.fields, T.StructField("rating_year", T.IntegerType())])


def top_profit_by_year(spark: SparkSession, base: str) -> DataFrame:
    return analytics.top_profit_by_year(Tables(spark, base).movies)


def top_profit_by_year_ties(spark: SparkSession, base: str) -> DataFrame:
    return analytics.top_profit_by_year(Tables(spark, base).movies, keep_ties=True)


def high_rater_share(spark: SparkSession, base: str) -> DataFrame:
    return analytics.high_rater_share(Tables(spark, base).ratings)


def high_rater_share_text(spark: SparkSession, base: str) -> DataFrame:
    return analytics.high_rater_share_text(Tables(spark, base).ratings)


def generous_users(spark: SparkSession, base: str) -> DataFrame:
    return analytics.generous_users(Tables(spark, base).ratings)


def genre_rating_stats(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return analytics.genre_rating_stats(t.ratings, t.movie_genres)


def genre_rating_stats_raw(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return analytics.genre_rating_stats(t.ratings, t.movie_genres, dedupe=False)


def summary_length_by_period(spark: SparkSession, base: str) -> DataFrame:
    """Mean summary length per period; ``period_label`` and ``word_count`` stay callable from SQL."""
    register_sql_functions(spark)
    t = Tables(spark, base)
    return analytics.summary_length_by_period(t.movies, t.movie_genres)


def run_sql_question(spark: SparkSession, base: str, query: str = analytics.DRAMA_BY_PERIOD_QUESTION,
                     fmt: str = "parquet") -> DataFrame:
    """Run any SQL text over the views movies, movie_genres and ratings, read from Parquet or CSV copies.

    ``period_label(year)`` and ``word_count(text)`` can be called in it.
    """
    register_sql_functions(spark)
    return sql_over_views(spark, base, query, fmt, multi_line=True)


def summary_length_by_genre_period(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return analytics.summary_length_by_genre_period(t.movies, t.movie_genres)


def genre_top_reviewer(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return analytics.genre_top_reviewer(t.ratings, t.movie_genres, t.movies)


def genre_top_reviewer_ties(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return analytics.genre_top_reviewer(t.ratings, t.movie_genres, t.movies, keep_ties=True)


# --------------------------------------------------------------------------
# Answers from delivered catalogue CSV lines
# --------------------------------------------------------------------------


def top_profit_by_year_from_csv(spark: SparkSession, base: str) -> DataFrame:
    return analytics.top_profit_by_year_from_lines(Tables(spark, base).movie_csv)


def summary_length_by_period_from_csv(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return analytics.summary_length_by_period_from_lines(t.movie_csv, t.movie_genres)


def genre_top_reviewer_from_csv(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return analytics.genre_top_reviewer_from_lines(t.ratings, t.movie_genres, t.movie_csv)


# --------------------------------------------------------------------------
# Delivered CSV: scans, conversion, quarantine, merge
# --------------------------------------------------------------------------


def scan_movie_csv_raw(spark: SparkSession, base: str) -> DataFrame:
    return catalogue_csv.raw_fields(Tables(spark, base).movie_csv)


def scan_movie_csv_split(spark: SparkSession, base: str) -> DataFrame:
    return catalogue_csv.split_on_commas(Tables(spark, base).movie_csv)


def scan_movie_csv_inferred(spark: SparkSession, base: str) -> DataFrame:
    """Export the delivered lines as CSV files, then read them back with type inference."""
    folder = catalogue_csv.write_delivery_files(Tables(spark, base).movie_csv, fresh_dir(spark, "deliveries"))
    return catalogue_csv.read_csv_inferred(spark, folder)


def convert_movie_csv(spark: SparkSession, base: str, target: str | None = None,
                      overwrite: bool = False) -> DataFrame:
    """Parse the delivered lines, quarantine invalid ones, write typed rows as Parquet; return them."""
    lines = catalogue_csv.parse_lines(Tables(spark, base).movie_csv)
    target = target or fresh_dir(spark, "movie-csv-typed")
    stored = materialize(lines)
    write_parquet(stored.where(F.col("reason").isNull()).select(*catalogue_csv.TYPED_COLUMNS), target,
                  overwrite=overwrite)
    write_parquet(stored.where(F.col("reason").isNotNull()).select(*catalogue_csv.QUARANTINE_COLUMNS),
                  f"{target}_quarantine", overwrite=overwrite)
    return spark.read.parquet(target)


def movie_csv_quarantine(spark: SparkSession, base: str) -> DataFrame:
    return catalogue_csv.quarantined_lines(Tables(spark, base).movie_csv)


def upsert_movie_catalogue(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Merge the deliveries into the keyed catalogue table at ``target`` and return the new version.

    The table starts as the deduplicated catalogue.  Invalid lines go to
    ``{target}_quarantine`` under the same version.  Running the job again with
    the same deliveries writes an identical version.
    """
    t = Tables(spark, base)
    target = target or fresh_dir(spark, "catalogue")
    current = keyed_tables.latest_version(spark, target)
    version = 1 if current is None else current + 1
    keyed_tables.write_version(catalogue_csv.quarantined_lines(t.movie_csv), f"{target}_quarantine", version)
    return keyed_tables.merge_into(
        spark, target, catalogue.delivered_rows(t.movie_csv), catalogue.replace_movies,
        initial=catalogue.catalogue_rows(t.movies), version=version,
    )


# --------------------------------------------------------------------------
# Catalogue checks
# --------------------------------------------------------------------------


def dedupe_movies(spark: SparkSession, base: str) -> DataFrame:
    return catalogue.dedupe_movies(Tables(spark, base).movies)


def catalogue_issues(spark: SparkSession, base: str) -> DataFrame:
    return catalogue.catalogue_issues(Tables(spark, base).movies)


def movies_with_finances(spark: SparkSession, base: str) -> DataFrame:
    return catalogue.movies_with_finances(Tables(spark, base).movies)


def movie_profit_pct(spark: SparkSession, base: str) -> DataFrame:
    return catalogue.movie_profit_pct(Tables(spark, base).movies)


def summary_word_counts(spark: SparkSession, base: str) -> DataFrame:
    return catalogue.summary_word_counts(Tables(spark, base).movies)


# --------------------------------------------------------------------------
# Rating quality
# --------------------------------------------------------------------------


def quarantine_bad_ratings(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Write the unusable rating rows to a quarantine table, log counts per reason, return the table."""
    target = target or fresh_dir(spark, "ratings-quarantine")
    write_parquet(quality.quarantine_bad_ratings(Tables(spark, base).ratings), target)
    stored = spark.read.parquet(target)
    for row in quality.quarantine_counts(stored).collect():
        log.info("quarantined %s rating rows: %s", row["row_count"], row["reason"])
    return stored


def clean_ratings(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Write usable, de-duplicated rating rows to a table and return it."""
    target = target or fresh_dir(spark, "ratings-clean")
    write_parquet(quality.clean_ratings(Tables(spark, base).ratings), target)
    return spark.read.parquet(target)


def current_ratings(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Compute current ratings and merge them into a keyed table (a rerun leaves it unchanged)."""
    target = target or fresh_dir(spark, "current-ratings")
    merged = keyed_tables.merge_into(
        spark, target, quality.rating_versions(Tables(spark, base).ratings), quality.merge_current_ratings
    )
    return merged.withColumn("version_count", F.size("versions").cast("long")).select(*quality.CURRENT_COLUMNS)


def rating_revisions(spark: SparkSession, base: str) -> DataFrame:
    return quality.rating_revisions(Tables(spark, base).ratings)


def rating_lateness_report(spark: SparkSession, base: str) -> DataFrame:
    return quality.rating_lateness_report(Tables(spark, base).ratings)


def reference_integrity_report(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return quality.reference_integrity_report(t.ratings, t.movie_genres, t.movies)


def write_ratings_by_year(spark: SparkSession, base: str, target: str | None = None,
                          overwrite: bool = False) -> DataFrame:
    """Write ratings partitioned by UTC year of rating; return the table read back."""
    target = target or fresh_dir(spark, "ratings-by-year")
    ratings = Tables(spark, base).ratings
    write_parquet(ratings.withColumn("rating_year", utc_year("rated_at")), target, overwrite=overwrite,
                  partition_by=["rating_year"])
    return spark.read.schema(RATINGS_BY_YEAR_SCHEMA).parquet(target).select(*RATING_COLUMNS, "rating_year")


# --------------------------------------------------------------------------
# Exploration and reports
# --------------------------------------------------------------------------


def distinct_genre_pairs(spark: SparkSession, base: str) -> DataFrame:
    return exploration.distinct_genre_pairs(Tables(spark, base).movie_genres)


def movie_genre_lists(spark: SparkSession, base: str) -> DataFrame:
    return exploration.movie_genre_lists(Tables(spark, base).movie_genres)


def genre_pair_cooccurrence(spark: SparkSession, base: str) -> DataFrame:
    return exploration.genre_pair_cooccurrence(Tables(spark, base).movie_genres)


def movies_in_both(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return exploration.movies_in_both(t.movie_genres, t.ratings)


def ratings_of_catalogued_movies(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return exploration.ratings_of_catalogued_movies(t.ratings, t.movies)


def movie_rating_summary(spark: SparkSession, base: str) -> DataFrame:
    return exploration.movie_rating_summary(Tables(spark, base).ratings)


def user_rating_profile(spark: SparkSession, base: str) -> DataFrame:
    return exploration.user_rating_profile(Tables(spark, base).ratings)


def rating_histogram(spark: SparkSession, base: str) -> DataFrame:
    return exploration.rating_histogram(Tables(spark, base).ratings)


def genre_rating_histogram(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return exploration.genre_rating_histogram(t.ratings, t.movie_genres)


def most_rated_movies(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return exploration.most_rated_movies(t.ratings, t.movies)


def top_movies_per_genre(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return exploration.top_movies_per_genre(t.ratings, t.movie_genres, t.movies)


def genre_yearly_activity(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return exploration.genre_yearly_activity(t.ratings, t.movie_genres)


def user_genre_affinity(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return exploration.user_genre_affinity(t.ratings, t.movie_genres)


def top_profit_by_genre(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return exploration.top_profit_by_genre(t.movies, t.movie_genres)


def genre_finances(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return exploration.genre_finances(t.movies, t.movie_genres)


def release_year_rating_trend(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return exploration.release_year_rating_trend(t.ratings, t.movies)


def genre_movie_counts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return exploration.genre_movie_counts(t.movie_genres, t.movies, t.ratings)


# --------------------------------------------------------------------------
# Join strategies on a bridge sample
# --------------------------------------------------------------------------


def join_broadcast_sample(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return join_samples.bridge_sample_join(t.movie_genres, t.ratings, n=100, strategy="broadcast")


def join_repartition_sample(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return join_samples.bridge_sample_join(t.movie_genres, t.ratings, n=10, strategy="repartition")


def join_strategy_auto(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return join_samples.bridge_sample_join(t.movie_genres, t.ratings, n=100, strategy="auto")


def join_strategy_no_broadcast(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return join_samples.bridge_sample_join(t.movie_genres, t.ratings, n=100, strategy="merge")


def join_strategy_report(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return join_samples.join_strategy_report(t.movie_genres, t.ratings)


# --------------------------------------------------------------------------
# Approximate answers and sampling
# --------------------------------------------------------------------------


def approx_distinct_users(spark: SparkSession, base: str) -> DataFrame:
    return approximate.approx_distinct_users(Tables(spark, base).ratings)


def approx_distinct_raters_per_genre(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return approximate.approx_distinct_raters_per_genre(t.ratings, t.movie_genres)


def approx_movie_rating_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return approximate.approx_movie_rating_quantiles(Tables(spark, base).ratings)


def approx_heavy_movies(spark: SparkSession, base: str) -> DataFrame:
    return approximate.approx_heavy_movies(Tables(spark, base).ratings)


def sample_ratings(spark: SparkSession, base: str) -> DataFrame:
    return approximate.sample_ratings(Tables(spark, base).ratings)


# --------------------------------------------------------------------------
# Scheduled run of the five questions
# --------------------------------------------------------------------------


def run_all_analytics(spark: SparkSession, base: str, fmt: str = "parquet", out_root: str | None = None) -> DataFrame:
    return batch_runs.run_all_analytics(spark, base, out_root or fresh_dir(spark, f"analytics-{fmt}"), fmt)


# --------------------------------------------------------------------------
# Rating models
# --------------------------------------------------------------------------


def rating_baseline_biases(spark: SparkSession, base: str) -> DataFrame:
    """Regularised user and movie biases around the global mean of current ratings."""
    pairs = rating_models.current_pairs(Tables(spark, base).ratings)
    return rating_models.fit_biases(pairs).as_rows()


def _fit_and_save_rating_model(spark: SparkSession, base: str, model_dir: str | None):
    pairs = materialize(rating_models.current_pairs(Tables(spark, base).ratings))
    train, test = rating_models.split_by_time(pairs)
    model_dir = model_dir or fresh_dir(spark, "rating-model")
    rating_models.fit_rating_model(train, already_stored=True).save(model_dir)
    log.info("rating model saved to %s", model_dir)
    return rating_models.load_rating_model(spark, model_dir), train, test


def rating_predictions(spark: SparkSession, base: str, model_dir: str | None = None) -> DataFrame:
    """Fit the rating model on pairs rated before 2018, save it, and score the later pairs."""
    model, _, test = _fit_and_save_rating_model(spark, base, model_dir)
    return rating_models.score_test_pairs(model, test)


def rating_model_evaluation(spark: SparkSession, base: str, model_dir: str | None = None) -> DataFrame:
    """Test-pair count and RMSE of the rating model against each movie's training mean."""
    model, train, test = _fit_and_save_rating_model(spark, base, model_dir)
    return rating_models.evaluation_report(rating_models.score_test_pairs(model, test), train)


def user_recommendations(spark: SparkSession, base: str) -> DataFrame:
    """Ten unrated catalogued movies per user, ranked by a prediction from biases and similar movies."""
    t = Tables(spark, base)
    pairs = materialize(rating_models.current_pairs(t.ratings))
    biases = rating_models.fit_biases(pairs, already_stored=True)
    neighbours = materialize(similar_movies_plan.nearest_neighbours(similar_movies_plan.movie_vectors(pairs)))
    return rating_models.recommend_unrated(biases, pairs, t.movies, neighbours=neighbours)


def user_taste_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Users grouped by k-means over their genre rating profiles."""
    t = Tables(spark, base)
    return taste_clusters.user_taste_clusters(t.ratings, t.movie_genres)


def rating_model_by_genre(spark: SparkSession, base: str, model_dir: str | None = None) -> DataFrame:
    """Held-out error of the rating model and of the per-movie-mean baseline, per genre."""
    model, train, test = _fit_and_save_rating_model(spark, base, model_dir)
    scored = rating_models.score_test_pairs(model, test)
    return rating_models.evaluation_by_genre(scored, train, Tables(spark, base).movie_genres)


def similar_movies(spark: SparkSession, base: str) -> DataFrame:
    """Each rated movie's ten nearest movies by how their raters rated them."""
    return similar_movies_plan.similar_movies(Tables(spark, base).ratings)


def user_recommendations_factors(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Ten unrated movies per user by learned taste; the learned vectors are saved at ``target``.

    Movies that a user has any rating row for are left out, even where that row is unusable.
    """
    ratings = Tables(spark, base).ratings
    target = target or fresh_dir(spark, "taste-vectors")
    factor_recommendations.fit_factors(quality.latest_usable_ratings(ratings)).save(target)
    log.info("saved user and movie vectors to %s", target)
    return factor_recommendations.recommend(factor_recommendations.FactorModel.load(spark, target), ratings)


def movie_version_history(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return version_history.movie_version_history(t.movies, t.movie_csv)


def profit_rating_correlation(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return correlations.profit_rating_correlation(t.movies, t.movie_genres, t.ratings)


def genre_keywords(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return keywords.genre_keywords(t.movies, t.movie_genres)


def signup_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return retention.signup_cohort_retention(t.users, t.ratings)


def movie_serving_table(spark: SparkSession, base: str, target: str | None = None, overwrite: bool = False) -> DataFrame:
    """Write what a movie site shows about each movie to ``target`` and return it.

    Catalogue lines and ratings that can't be used go to tables beside it, each with the reason.
    """
    t = Tables(spark, base)
    target = target or fresh_dir(spark, "movie-serving")
    write_parquet(catalogue_csv.quarantined_lines(t.movie_csv), f"{target}_bad_lines", overwrite=overwrite)
    write_parquet(quality.quarantine_bad_ratings(t.ratings), f"{target}_bad_ratings", overwrite=overwrite)
    write_parquet(serving.movie_serving_table(t.movies, t.movie_csv, t.movie_genres, t.ratings), target, overwrite=overwrite)
    return spark.read.parquet(target)


def user_timeline(spark: SparkSession, base: str, target: str | None = None, overwrite: bool = False) -> DataFrame:
    """Write everything stored about each user to ``target``, in order of user and time, and return it.

    Rows are sorted by user across all files, so a filter on ``user_id`` skips the files and pages of other users.
    """
    t = Tables(spark, base)
    target = target or fresh_dir(spark, "user-timeline")
    place = ["user_id", "event_no"]
    timeline = user_history.user_timeline(t.users, t.ratings).repartitionByRange(*place).sortWithinPartitions(*place)
    write_parquet(timeline, target, overwrite=overwrite)
    return spark.read.parquet(target)


def rating_features_as_known(spark: SparkSession, base: str) -> DataFrame:
    return user_history.rating_features_as_known(Tables(spark, base).ratings)


def duplicate_movies(spark: SparkSession, base: str) -> DataFrame:
    return duplicate_titles.duplicate_movies(Tables(spark, base).movies)


def release_public_dataset(spark: SparkSession, base: str, target: str | None = None,
                           min_ratings: int = public_dataset.MIN_RATINGS) -> DataFrame:
    """Write ratings, movies and genres without account numbers as CSV below ``target``; return the ratings.

    Which account has which number is written beside the released folder, to ``{target}_accounts``.
    """
    t = Tables(spark, base)
    target = target or fresh_dir(spark, "public-dataset")
    dataset = public_dataset.public_dataset(t.ratings, t.movies, t.movie_genres, min_ratings)
    dataset.write(target, f"{target}_accounts")
    log.info("released ratings to %s", target)
    return dataset.ratings
