"""Writes that break off and are repeated, and merges in several steps."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from reelstats.functions.columns import format_percent
from reelstats.operators import keyed_tables
from reelstats.plans import quality
from reelstats.sources.tables import RATINGS_SCHEMA


def _table(name: str) -> str:
    return f"{tempfile.mkdtemp(prefix='reelstats-replay-')}/{name}"


def _broken_off(df, table: str, partition: str) -> None:
    """Leave some rows behind as writes do that never finished: on their way to the table, and in the partition."""
    df.limit(1).write.parquet(f"{table}/.spark-staging-0/{partition}")
    df.limit(1).write.parquet(f"{table}/{partition}")


def test_replayed_version_starts_from_the_one_before(spark):
    table, union = _table("keyed"), lambda a, b: a.union(b).distinct()
    keyed_tables.merge_into(spark, table, spark.range(2), union, version=0)
    spark.range(5, 6).write.parquet(f"{table}/.spark-staging-1/version=1")
    assert keyed_tables.latest_version(spark, table) == 0
    _broken_off(spark.range(7, 9), table, "version=1")
    for _ in range(2):
        merged = keyed_tables.merge_into(spark, table, spark.range(5, 7), union, version=1)
        assert sorted(r.id for r in merged.collect()) == [0, 1, 5, 6]


def test_merging_nothing_gives_an_empty_table(spark):
    merged = keyed_tables.merge_into(spark, _table("keyed"), spark.range(0), lambda a, b: a.union(b))
    assert merged.columns == ["id"] and merged.collect() == []


def test_unreadable_storage_is_no_empty_table(spark):
    with pytest.raises(Exception):
        keyed_tables.latest_version(spark, "nosuchstore://bucket/table")


def _rating(rating, rated, ingested):
    day = lambda d: dt.datetime(2010, 1, d, tzinfo=dt.timezone.utc)
    return (1, 2, rating, day(rated), day(ingested))


def test_merge_of_current_ratings_goes_by_arrival(spark):
    late, early, older = _rating(2.0, 3, 9), _rating(5.0, 3, 4), _rating(4.0, 1, 2)
    parts = [quality.rating_versions(spark.createDataFrame([r], RATINGS_SCHEMA)) for r in (late, early, older)]
    for order in ((0, 1, 2), (1, 0, 2), (2, 1, 0)):
        merged = quality.merge_current_ratings(quality.merge_current_ratings(parts[order[0]], parts[order[1]]), parts[order[2]])
        row = merged.first()
        assert (row.rating, len(row.versions)) == (2.0, 3)


def test_percentage_of_nothing_is_null(spark):
    rows = spark.createDataFrame([(None,), (12.5,)], "x double").select(format_percent("x", 2).alias("p")).collect()
    assert {r.p for r in rows} == {None, "12.50%"}
