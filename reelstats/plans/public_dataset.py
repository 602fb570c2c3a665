"""Ratings prepared for publication: active users and well-rated movies only, under numbers that identify no account."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.joins import anti_join, materialize, semi_join, stage_and_measure
from reelstats.operators.numbering import number_rows
from reelstats.plans.catalogue import dedupe_movies
from reelstats.plans.quality import latest_usable_ratings
from reelstats.sources.sinks import write_csv

MIN_RATINGS = 20
# Lists of dropped users or movies that are applied to the stored ratings each time they are read.
DROPS_BEFORE_WRITING = 8


def well_connected(ratings: DataFrame, min_ratings: int) -> DataFrame:
    """The largest part of ``ratings`` in which every user and every movie has at least ``min_ratings`` rows.

    Dropping a user can leave a movie with too few ratings and the other way
    round, so both are dropped in turn until nothing changes.  Ratings are written anew
    only where too many are dropped to tell every task about them, or after some rounds.
    """
    left = materialize(ratings.dropna(subset=["user_id", "movie_id"]))
    unchanged = waiting = 0
    while unchanged < 2:
        for key in ("user_id", "movie_id"):
            few = left.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") < min_ratings).select(key)
            dropped, small = stage_and_measure(few)
            unchanged = unchanged + 1 if dropped.isEmpty() else 0
            if unchanged:
                continue
            waiting += 1
            left = anti_join(left, F.broadcast(dropped) if small else dropped, key)
            if not small or waiting == DROPS_BEFORE_WRITING:
                left, waiting = materialize(left), 0
    return left


@dataclass(frozen=True)
class PublicDataset:
    """The tables to publish, and ``accounts(user_no, user_id)``, which must stay private."""

    ratings: DataFrame
    movies: DataFrame
    movie_genres: DataFrame
    accounts: DataFrame

    def write(self, released: str, private: str) -> None:
        """Write the three tables as headerless CSV below ``released``, and the accounts as Parquet to ``private``."""
        self.accounts.write.parquet(private)
        for name in ("ratings", "movies", "movie_genres"):
            write_csv(getattr(self, name), f"{released}/{name}.csv")


def public_dataset(ratings: DataFrame, movies: DataFrame, movie_genres: DataFrame, min_ratings: int = MIN_RATINGS) -> PublicDataset:
    """Current ratings of catalogued movies, reduced to users and movies with at least ``min_ratings`` of them.

    Users are numbered from 1 in an order drawn anew on every run.  Rows are sorted by
    these numbers, as their old order would tell accounts apart.
    """
    catalogued = semi_join(latest_usable_ratings(ratings), movies.select("movie_id"), "movie_id")
    core = well_connected(catalogued, min_ratings)
    # Stored before they are sorted, so that every step sees the same draw.
    drawn = materialize(core.select("user_id").distinct().withColumn("_draw", F.rand()))
    accounts = materialize(number_rows(drawn, "user_no", [F.col("_draw")]).select("user_no", "user_id"))
    rows = core.join(accounts, "user_id").select("user_no", "movie_id", "rating", "rated_at").orderBy("user_no", "movie_id")
    kept = materialize(core.select("movie_id").distinct())
    pairs = movie_genres.select("movie_id", "genre").distinct()
    return PublicDataset(materialize(rows), semi_join(dedupe_movies(movies), kept, "movie_id"), semi_join(pairs, kept, "movie_id"), accounts)
