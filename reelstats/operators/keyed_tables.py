"""Merge updates into a keyed Parquet table by writing a new version.

Plain Parquet has no MERGE statement, so each version of a keyed table is a partition
of its own.  A merge reads the newest version, combines it with the updates in one
DataFrame plan (typically a union followed by a per-key aggregate, so both sides
shuffle once on the key), and writes the result as the next version.  Older
versions stay readable as history and may be removed by the table's owner.

Writing a version again replaces it.  So a streaming batch that is replayed after a
failure (same batch id, same version) starts from the version before and stores its
rows once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.sources.sinks import read_if_written, replace_partition

VERSION = "version"


def latest_version(spark: SparkSession, table_dir: str, below: int | None = None) -> int | None:
    """The newest version in ``table_dir`` (older than ``below``), or None if there is none."""
    table = read_if_written(spark, table_dir)
    if table is None:
        return None
    older = table if below is None else table.where(F.col(VERSION) < below)
    return older.agg(F.max(VERSION)).first()[0]


def read_version(spark: SparkSession, table_dir: str, version: int | None = None) -> DataFrame | None:
    """One version of the table, the newest by default; None if there is none."""
    version = latest_version(spark, table_dir) if version is None else version
    return None if version is None else spark.read.parquet(table_dir).where(F.col(VERSION) == version).drop(VERSION)


def write_version(df: DataFrame, table_dir: str, version: int) -> None:
    """Write ``df`` as ``version``, in place of what an earlier attempt left there."""
    replace_partition(df, table_dir, VERSION, version)


def merge_into(spark: SparkSession, table_dir: str, updates: DataFrame,
               combine: Callable[[DataFrame, DataFrame], DataFrame],
               initial: DataFrame | None = None, version: int | None = None) -> DataFrame:
    """Merge ``updates`` into the keyed table at ``table_dir`` and return the new current version.

    ``combine(current, updates)`` states the merge rule.  When the table does
    not exist yet it starts from ``initial`` (or empty, in which case the updates
    are the table).  ``version`` pins the version to write (a streaming batch
    passes its batch id); by default it is the next one.
    """
    current_version = latest_version(spark, table_dir, below=version)
    current = read_version(spark, table_dir, current_version) if current_version is not None else initial
    merged = updates if current is None else combine(current, updates)
    target = version if version is not None else (0 if current_version is None else current_version + 1)
    write_version(merged, table_dir, target)
    # With the schema given, a table without rows can be read too.
    schema = T.StructType([*merged.schema.fields, T.StructField(VERSION, T.LongType())])
    return spark.read.schema(schema).parquet(table_dir).where(F.col(VERSION) == target).drop(VERSION)
