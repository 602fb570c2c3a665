"""Look back and forth within ordered groups, however large a group is.

A window such as ``lag(...) over (partition by key order by ...)`` sorts each group in
one task, which a group with a third of all rows doesn't fit into.  Here rows are divided
by ranges of key and order together, so a large group spreads over many tasks.  Windows
then run within each range, and what a range needs from its neighbours comes from a
table with one row per group and range.
"""

from __future__ import annotations

import copy
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.operators.joins import materialize

_RANGE = "_range"


class OrderedGroups:
    """Rows of ``df`` in groups of equal ``keys`` (never null), ordered by the columns ``order`` within each.

    Each method gives the groups with one column more; ``frame`` is the table they hold.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self.keys, self.order = list(keys), list(order)
        ranged = df.repartitionByRange(*self.keys, *self.order).withColumn(_RANGE, F.spark_partition_id())
        self.rows = materialize(ranged)

    @property
    def frame(self) -> DataFrame:
        return self.rows.drop(_RANGE)

    def _within(self) -> Window:
        return Window.partitionBy(*self.keys, _RANGE).orderBy(*self.order)

    def _across(self, summary: Column) -> tuple[DataFrame, Window]:
        """One row per group and range, and the window that orders a group's ranges."""
        return self.rows.groupBy(*self.keys, _RANGE).agg(summary.alias("_own")), Window.partitionBy(*self.keys).orderBy(_RANGE)

    def _adding(self, col: str, value: Column, others: DataFrame, spare: str) -> OrderedGroups:
        more = copy.copy(self)
        more.rows = self.rows.join(others, [*self.keys, _RANGE]).withColumn(col, value).drop(spare)
        return more

    def with_total_before(self, col: str, value: Column) -> OrderedGroups:
        """Adds ``col``: the sum of ``value`` over the group's earlier rows, 0 for the first."""
        per_range, ranges = self._across(F.sum(value))
        earlier = per_range.select(*self.keys, _RANGE, F.sum("_own").over(ranges.rowsBetween(Window.unboundedPreceding, -1)).alias("_in_ranges_before"))
        own = F.sum(value).over(self._within().rowsBetween(Window.unboundedPreceding, -1))
        zero = F.lit(0)
        return self._adding(col, F.coalesce("_in_ranges_before", zero) + F.coalesce(own, zero), earlier, "_in_ranges_before")

    def with_neighbour(self, col: str, columns: Sequence[str], step: int) -> OrderedGroups:
        """Adds ``col``: a struct of ``columns`` from the row before (``step`` -1) or after (1), null if there is none."""
        row, place = F.struct(*columns), F.struct(*self.order)
        nearest = F.max_by(row, place) if step < 0 else F.min_by(row, place)
        per_range, ranges = self._across(nearest)
        beyond = per_range.select(*self.keys, _RANGE, F.lag("_own", -step).over(ranges).alias("_in_next_range"))
        return self._adding(col, F.coalesce(F.lag(row, -step).over(self._within()), F.col("_in_next_range")), beyond, "_in_next_range")
