"""Timelines and features as known, on the odd cases: ties, late arrivals, repeats, users in one table only.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F
from support import sf_dir

from reelstats import jobs
from reelstats.plans import user_history
from reelstats.plans.user_history import rating_features_as_known, user_timeline
from reelstats.sources.tables import RATINGS_SCHEMA, USERS_SCHEMA, Tables

NOON = dt.datetime(2015, 5, 1, 12)


def _at(minutes: int) -> dt.datetime:
    return NOON + dt.timedelta(minutes=minutes)


def test_only_ratings_that_had_arrived_count(spark):
    rows = [
        (1, 7, 4.0, _at(0), _at(1)),
        (1, 7, 4.0, _at(0), _at(1)),  # repeated
        (2, 7, 2.0, _at(1), _at(90)),  # made when the first arrived, and itself late
        (2, 8, 5.0, _at(60), _at(61)),
        (3, 7, 1.0, _at(100), _at(101)),
        (3, 7, None, _at(2), _at(3)),
    ]
    found = rating_features_as_known(spark.createDataFrame(rows, RATINGS_SCHEMA)).collect()
    assert {(r.user_id, r.movie_id): (r.movie_count, r.movie_avg, r.user_count, r.user_avg) for r in found} == {
        (1, 7): (0, None, 0, None), (2, 7): (0, None, 0, None), (2, 8): (0, None, 0, None), (3, 7): (2, 3.0, 0, None)}
    assert len(found) == 4


def test_timeline_keeps_every_row_in_order(spark):
    users = spark.createDataFrame([(1, _at(5), "FR"), (2, None, None), (4, _at(0), "DE")], USERS_SCHEMA)
    ratings = spark.createDataFrame(
        [(1, 7, 4.0, _at(5), _at(6)), (1, 7, 4.0, _at(5), _at(6)), (1, 7, None, _at(5), _at(6)), (1, 9, -1.0, _at(0), _at(1)),
         (2, 7, float("nan"), _at(0), _at(1)), (3, 7, 3.0, _at(0), _at(1))], RATINGS_SCHEMA)
    found = user_timeline(users, ratings).orderBy("user_id", "event_no").collect()
    assert [(r.user_id, r.event_no, r.source, r.movie_id) for r in found] == [
        (1, 1, "ratings", 9), (1, 2, "users", None), (1, 3, "ratings", 7), (1, 4, "ratings", 7), (1, 5, "ratings", 7),
        (2, 1, "users", None), (2, 2, "ratings", 7), (3, 1, "ratings", 7), (4, 1, "users", None)]
    assert [r.rating for r in found[2:5]] == [None, 4.0, 4.0]


def test_empty_tables(spark):
    users, ratings = spark.createDataFrame([], USERS_SCHEMA), spark.createDataFrame([], RATINGS_SCHEMA)
    assert user_timeline(users, ratings).count() == 0
    assert rating_features_as_known(ratings).count() == 0


def test_users_lie_together_in_the_written_timeline(spark, tmp_path):
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.coalescePartitions.enabled",)}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as many files as a large table would have
    try:
        written = jobs.user_timeline(spark, sf_dir("sf0.001"), target=str(tmp_path / "timeline"))
        files = written.groupBy(F.input_file_name().alias("file")).agg(F.min("user_id").alias("low"), F.max("user_id").alias("high")).orderBy("low", "high").collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(files) > 4
    assert all(a.high <= b.low for a, b in zip(files, files[1:]))


def test_busy_users_and_movies_are_spread_with_the_same_features(spark):
    ratings = Tables(spark, sf_dir("sf0.001")).ratings
    found = [Counter(tuple(r) for r in rating_features_as_known(ratings, most).collect()) for most in (10**6, 20)]
    assert found[0] == found[1]


def test_ratings_are_not_written_twice_to_look_back(spark, monkeypatch):
    """Only users and movies with too many ratings for one task need stored ranges."""
    monkeypatch.setattr(user_history, "OrderedGroups", None)
    assert rating_features_as_known(Tables(spark, sf_dir("sf0.001")).ratings).count() > 0
