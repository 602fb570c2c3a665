"""Number rows 1..n across a whole table without a single-task window.

A window with no partition (``row_number() over (order by ...)``) moves every
row into one task.  Here each task numbers its own rows instead: the rows are
written once with their partition id and ``monotonically_increasing_id`` (whose
low bits count rows within the partition), rows are counted per partition (a
table with one row per partition), and each row adds the count of all earlier
partitions.  With an ordering, the table is range-partitioned and sorted
first, so partition order is sort order and the numbers follow the ordering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.operators.joins import materialize

# monotonically_increasing_id puts the partition id above the lower 33 bits.
_ROW_BITS = 33


def number_rows(df: DataFrame, col: str, order: Sequence[Column] | None = None) -> DataFrame:
    """``df`` with ``col`` numbering its rows 1..n (in ``order`` when given)."""
    source = df.orderBy(*order) if order else df
    tagged = materialize(
        source.withColumn("_part", F.spark_partition_id()).withColumn("_mono", F.monotonically_increasing_id())
    )
    per_part = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), _ROW_BITS)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(col, F.col("_offset") + local + F.lit(1))
        .drop("_part", "_mono", "_offset")
    )
