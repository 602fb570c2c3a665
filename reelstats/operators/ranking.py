"""Best row per group, with or without ties, and top-k per group.

``top1_per_group`` is an aggregate (``max_by`` over a struct key), so Spark
combines partial results before the shuffle: a group holding a third of all
rows costs one small record per task, not a third of the data in one task.

``top_with_ties`` is an aggregate too: the best key of each group (partially
aggregated before the shuffle), joined back to keep every row that reaches it.

``top_k_per_group`` uses a ranking window with a limit, which Spark plans as
``WindowGroupLimit``: each task trims its rows to the candidates that can
still rank before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top1_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   columns: Sequence[str]) -> DataFrame:
    """One row per group: the row whose ``order`` struct is greatest.

    ``order`` lists sort keys where larger is better; negate a key to make the
    smaller value win.  Make the last key unique within a group (such as the
    negated id) so the winner is deterministic.
    """
    picked = F.max_by(F.struct(*[F.col(c) for c in columns]), F.struct(*order)).alias("_best")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in columns])


def top_with_ties(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Every row tied for first place in its group under ``order``.

    ``order`` lists sort keys where larger is better, as in ``top1_per_group``.
    No group is ever gathered into one task: the best key per group is an
    aggregate, and the join back keeps rows whose key equals it.
    """
    key = F.struct(*order)
    best = df.groupBy(*keys).agg(F.max(key).alias("_best"))
    return df.join(best, list(keys)).where(key == F.col("_best")).drop("_best")


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank_no") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered 1..k in ``rank_col``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
