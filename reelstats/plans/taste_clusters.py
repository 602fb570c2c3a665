"""Group users by taste: k-means over each user's genre rating profile.

A user's profile has one coordinate per genre: how much higher or lower than
their own overall mean they rate movies of that genre, shrunk towards 0 when
they rated few movies there (``n / (n + shrink)``), and 0 for a genre they
never rated.  Coordinates share the rating scale, so no scaling is needed.

The plan stays distributed and skew-safe: ratings are aggregated to
(user, genre) with partial aggregation first, each user then holds at most one
value per genre (a list bounded by the genre vocabulary), and Spark ML's
k-means runs over the resulting fixed-width vectors.  Only the genre names and
the k cluster centres ever reach the driver.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.joins import broadcast_if_small, materialize
from reelstats.plans.analytics import bridge_pairs
from reelstats.plans.quality import latest_usable_ratings

CLUSTERS = 8
PROFILE_SHRINK = 3.0
SEED = 17


def genre_profiles(ratings: DataFrame, movie_genres: DataFrame,
                   shrink: float = PROFILE_SHRINK) -> tuple[DataFrame, list[str]]:
    """(user_id, rating_count, profile array<double>) and the genre of each array position.

    Ratings are each user's current rating of each movie; a movie counts once in
    each of its distinct genres.
    """
    # Written once: the profile needs the current pairs three times, and each
    # recomputation would shuffle all rating rows again.
    pairs = materialize(latest_usable_ratings(ratings).select("user_id", "movie_id", "rating"))
    user_mean = materialize(pairs.groupBy("user_id").agg(F.avg("rating").alias("user_mean"),
                                                         F.count(F.lit(1)).alias("rating_count")))
    genres = bridge_pairs(movie_genres)
    vocabulary = genres.select("genre").distinct()
    names = sorted(r[0] for r in vocabulary.collect())
    width = len(names)
    index = movie_genres.sparkSession.createDataFrame(list(enumerate(names)), "genre_ix int, genre string")
    per_genre = (
        pairs.join(broadcast_if_small(genres), "movie_id")
        .groupBy("user_id", "genre")
        .agg(F.sum("rating").alias("total"), F.count(F.lit(1)).alias("n"))
        .join(F.broadcast(index), "genre")
        .join(user_mean, "user_id")
        .select(
            "user_id", "genre_ix",
            ((F.col("total") / F.col("n") - F.col("user_mean")) * F.col("n") / (F.col("n") + F.lit(shrink)))
            .alias("value"),
        )
    )
    by_user = per_genre.groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("genre_ix", "value")))
                                               .alias("m"))
    profile = F.transform(F.sequence(F.lit(0), F.lit(max(width - 1, 0))),
                          lambda i: F.coalesce(F.element_at("m", i), F.lit(0.0)))
    if not width:
        profile = F.array().cast("array<double>")
    profiles = user_mean.join(by_user, "user_id", "left").select("user_id", "rating_count", profile.alias("profile"))
    return profiles, names


def user_taste_clusters(ratings: DataFrame, movie_genres: DataFrame, k: int = CLUSTERS,
                        seed: int = SEED) -> DataFrame:
    """(user_id, cluster, rating_count, favourite_genre, least_favourite_genre, distance).

    ``favourite_genre`` and ``least_favourite_genre`` describe the user's
    cluster (the largest and smallest coordinate of its centre); ``distance``
    is the user's Euclidean distance to that centre.
    """
    profiles, names = genre_profiles(ratings, movie_genres)
    stored = materialize(profiles.withColumn("features", array_to_vector("profile")))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=30).fit(stored)
    centres = [[float(x) for x in c] for c in model.clusterCenters()]
    spark = ratings.sparkSession
    describe = spark.createDataFrame(
        [(i, names[max(range(len(c)), key=c.__getitem__)] if names else None,
          names[min(range(len(c)), key=c.__getitem__)] if names else None, c)
         for i, c in enumerate(centres)],
        "cluster int, favourite_genre string, least_favourite_genre string, centre array<double>",
    )
    assigned = model.transform(stored).select("user_id", "rating_count", "profile", "cluster")
    distance = F.sqrt(F.aggregate(F.zip_with("profile", "centre", lambda a, b: (a - b) * (a - b)),
                                  F.lit(0.0), lambda acc, x: acc + x))
    return assigned.join(F.broadcast(describe), "cluster").select(
        "user_id", "cluster", "rating_count", "favourite_genre", "least_favourite_genre",
        distance.alias("distance"),
    )
