"""Joins with an explicit physical strategy, and a checked broadcast.

Strategies are expressed as per-join hints, never by changing session
settings: planning is lazy, so a setting changed and restored around the
construction of a DataFrame would not even apply to it, and it would leak into
every other query of the session.

* ``auto``          Spark decides (it broadcasts a side whose estimated size is
                    under ``spark.sql.autoBroadcastJoinThreshold``; adaptive
                    execution may switch to a broadcast or split skewed
                    partitions at run time).
* ``broadcast``     the right side is copied to every task; the left side is
                    never shuffled.  Only for a right side of bounded size.
* ``merge``         both sides are shuffled on the key and sort-merge joined;
                    no side is broadcast.
* ``shuffle_hash``  both sides are shuffled on the key; the right side is
                    hashed per partition.
* ``repartition``   both sides are hash-partitioned on the key, then
                    merge-joined.  With ``partitions`` their number is fixed,
                    which also keeps adaptive execution from splitting a hot key;
                    without it, Spark chooses the number and splits hot keys.
"""

from __future__ import annotations

import contextlib
import io
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.session import fresh_dir

STRATEGIES = ("auto", "broadcast", "merge", "shuffle_hash", "repartition")

# Largest number of rows a runtime-measured side may have to be broadcast.
BROADCAST_ROW_LIMIT = 2_000_000
# Largest measured size (sum of value bytes) of a side that may be broadcast.
BROADCAST_BYTE_LIMIT = 128 * 1024 * 1024

_JOIN_NODE = re.compile(r"\b(BroadcastHashJoin|SortMergeJoin|ShuffledHashJoin|BroadcastNestedLoopJoin|CartesianProduct)\b")


def _keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def join(left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner",
         strategy: str = "auto", partitions: int | None = None) -> DataFrame:
    """Equi-join ``left`` and ``right`` on key columns with a chosen strategy.

    Null keys never match (SQL equality).  The output schema is the same for
    every strategy, so results can be compared as multisets.
    """
    keys = _keys(on)
    if strategy == "auto":
        return left.join(right, keys, how)
    if strategy == "broadcast":
        return left.join(F.broadcast(right), keys, how)
    if strategy == "merge":
        return left.hint("merge").join(right.hint("merge"), keys, how)
    if strategy == "shuffle_hash":
        return left.join(right.hint("shuffle_hash"), keys, how)
    if strategy == "repartition":
        if partitions is not None:
            left, right = left.repartition(partitions, *keys), right.repartition(partitions, *keys)
        return left.hint("merge").join(right.hint("merge"), keys, how)
    raise ValueError(f"unknown join strategy {strategy!r}; expected one of {STRATEGIES}")


def semi_join(df: DataFrame, keys_df: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``keys_df``; duplicates in ``keys_df`` never multiply rows."""
    return df.join(keys_df, _keys(on), "left_semi").select(*df.columns)


def anti_join(df: DataFrame, keys_df: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key does not occur in ``keys_df`` (a null key never occurs)."""
    return df.join(keys_df, _keys(on), "left_anti").select(*df.columns)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared work folder and read it back.

    Used for intermediate results that are measured (to decide on a
    broadcast) and then reused: the expensive plan that produced them runs
    exactly once (unlike an uncached ``checkpoint()``, which computes its input
    twice), the lineage is cut, and a lost executor cannot force a recompute.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "stage")
    df.write.parquet(path)
    return spark.read.parquet(path)


def _value_bytes(field: T.StructField) -> F.Column:
    """Bytes a value takes: the UTF-8 length for text, the elements of a list of numbers, the JSON text length for other nested values."""
    c = F.col(field.name)
    if isinstance(field.dataType, T.ArrayType) and isinstance(field.dataType.elementType, T.NumericType):
        width = 4 if isinstance(field.dataType.elementType, (T.IntegerType, T.FloatType)) else 8
        return F.greatest(F.size(c), F.lit(0)) * F.lit(width) + F.lit(24)
    if isinstance(field.dataType, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(c), F.lit(0)) + F.lit(8)
    if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
        return F.coalesce(F.octet_length(F.to_json(c)), F.lit(0)) + F.lit(8)
    return F.lit(8)


def stage_and_measure(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                      max_bytes: int = BROADCAST_BYTE_LIMIT) -> tuple[DataFrame, bool]:
    """Materialize ``df`` and report whether it is small enough to broadcast.

    The answer rests on the measured row count and value bytes of the written
    table (one aggregate over it), not on an estimate.
    """
    stored = materialize(df)
    row_bytes = sum((_value_bytes(f) for f in stored.schema.fields), F.lit(0))
    rows, size = stored.agg(F.count(F.lit(1)), F.sum(row_bytes.cast("long"))).first()
    return stored, rows <= max_rows and (size or 0) <= max_bytes


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                       max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Materialize ``df``, measure it, and mark it for broadcast only if it is small.

    Beyond either limit the caller's join falls back to a shuffle join.
    """
    stored, small = stage_and_measure(df, max_rows, max_bytes)
    return F.broadcast(stored) if small else stored


def physical_joins(df: DataFrame) -> list[str]:
    """Names of the physical join operators in ``df``'s plan, in plan order.

    After an action on ``df`` this reflects adaptive execution's final plan.
    """
    text = plan_text(df, "simple")
    if "== Final Plan ==" in text:
        text = text.split("== Final Plan ==", 1)[1].split("== Initial Plan ==", 1)[0]
    return _JOIN_NODE.findall(text)


def plan_text(df: DataFrame, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()
