"""The table a movie site serves: what it shows about each movie, in one row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.columns import known_amount, profit_pct
from reelstats.plans.catalogue import merge_catalogue
from reelstats.plans.quality import latest_usable_ratings

SERVING_COLUMNS = ["movie_id", "title", "summary", "release_date", "popularity", "genres", "profit_pct", "rating_count", "avg_rating"]


def movie_serving_table(movies: DataFrame, movie_csv: DataFrame, movie_genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per movie of the catalogue with its deliveries merged in.

    ``genres`` is sorted and empty for a movie without one.  ``profit_pct`` is null
    where budget or revenue is unknown.  Ratings count once per user, with the
    user's current rating.  Genres and ratings are reduced to one row per movie
    before the joins, so a movie with very many ratings doesn't weigh on them.
    """
    genres = movie_genres.where("genre is not null").groupBy("movie_id").agg(F.sort_array(F.collect_set("genre")).alias("genres"))
    rated = latest_usable_ratings(ratings).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("rating_count"), F.avg("rating").alias("avg_rating"))
    financed = known_amount("budget") & known_amount("revenue")
    return (
        merge_catalogue(movies, movie_csv).join(genres, "movie_id", "left").join(rated, "movie_id", "left")
        .withColumn("genres", F.coalesce("genres", F.array().cast("array<string>")))
        .withColumn("profit_pct", F.when(financed, profit_pct()))
        .withColumn("rating_count", F.coalesce("rating_count", F.lit(0)))
        .select(*SERVING_COLUMNS)
    )
