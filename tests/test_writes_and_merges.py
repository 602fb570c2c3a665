"""Writing jobs: exact round trips, refusal to overwrite, partition pruning, idempotent merges."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from support import sf_dir
from pyspark.sql import functions as F

from reelstats import jobs
from reelstats.operators import keyed_tables
from reelstats.operators.joins import physical_joins, plan_text
from reelstats.plans import quality
from reelstats.sources.tables import RATING_COLUMNS, Tables
from reelstats.streaming.catalogue_streams import _merge_newest

ODD = sf_dir("odd")


def scratch() -> str:
    return tempfile.mkdtemp(prefix="reelstats-write-")


def multiset(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_ratings_by_year_round_trip_and_pruning(spark):
    target = scratch() + "/by_year"
    back = jobs.write_ratings_by_year(spark, ODD, target=target)
    ratings = Tables(spark, ODD).ratings
    expected = ratings.withColumn("rating_year", F.year(F.to_utc_timestamp("rated_at", "UTC")))
    assert multiset(back, RATING_COLUMNS + ["rating_year"]) == multiset(expected, RATING_COLUMNS + ["rating_year"])
    pruned = back.where(F.col("rating_year") == 2005)
    assert "PartitionFilters: [isnotnull(rating_year" in plan_text(pruned, "formatted")
    with pytest.raises(Exception):
        jobs.write_ratings_by_year(spark, ODD, target=target)


def test_clean_plus_quarantine_covers_every_row(spark):
    ratings = Tables(spark, ODD).ratings
    clean = jobs.clean_ratings(spark, ODD, target=scratch() + "/clean")
    bad = jobs.quarantine_bad_ratings(spark, ODD, target=scratch() + "/bad")
    usable = quality.usable_ratings(ratings)
    assert bad.count() + usable.count() == ratings.count()
    assert multiset(clean, RATING_COLUMNS) == Counter(set(multiset(usable, RATING_COLUMNS)))
    assert set(r["reason"] for r in bad.select("reason").distinct().collect()) <= {
        "null_rating", "out_of_range", "future_rating"}


def test_current_ratings_rerun_leaves_table_unchanged(spark):
    target = scratch() + "/current"
    first = multiset(jobs.current_ratings(spark, ODD, target=target), ["user_id", "movie_id", "rating", "rated_at",
                                                                          "version_count"])
    second = multiset(jobs.current_ratings(spark, ODD, target=target), ["user_id", "movie_id", "rating", "rated_at",
                                                                           "version_count"])
    assert first == second
    assert keyed_tables.latest_version(spark, target) == 1


def test_upsert_twice_changes_nothing(spark):
    target = scratch() + "/catalogue"
    cols = ["movie_id", "title", "summary", "release_date", "runtime", "budget", "revenue", "popularity", "source"]
    first = multiset(jobs.upsert_movie_catalogue(spark, ODD, target=target), cols)
    second = multiset(jobs.upsert_movie_catalogue(spark, ODD, target=target), cols)
    assert first == second
    ids = [r["movie_id"] for r in spark.read.parquet(target).where("version = 2").select("movie_id").collect()]
    assert len(ids) == len(set(ids))


def test_convert_refuses_to_overwrite(spark):
    target = scratch() + "/typed"
    first = jobs.convert_movie_csv(spark, ODD, target=target).count()
    assert first > 0
    with pytest.raises(Exception):
        jobs.convert_movie_csv(spark, ODD, target=target)
    assert jobs.convert_movie_csv(spark, ODD, target=target, overwrite=True).count() == first


def test_movies_without_a_delivered_line_are_not_shuffled(spark):
    rows = "title string, summary string, release_date date, runtime double, budget long, revenue long, popularity double, line_no long"
    row = lambda movie, title, line: (movie, title, None, None, None, 0, 0, None, line)
    current = spark.createDataFrame([row(1, "a", -1), row(2, "b", 7), row(3, "c", -1)], f"movie_id long, {rows}")
    updates = spark.createDataFrame([row(2, "late", 5), row(3, "new", 8), row(4, "d", 9)], f"movie_id long, {rows}")
    merged = _merge_newest(current, updates)
    assert {(r.movie_id, r.title) for r in merged.collect()} == {(1, "a"), (2, "b"), (3, "new"), (4, "d")}
    assert physical_joins(merged) == ["BroadcastHashJoin"] * 2
