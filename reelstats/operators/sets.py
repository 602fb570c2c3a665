"""Set operators on keyed tables: a tagged union and the keys two tables share.

``union_tagged`` keeps every row of both inputs (duplicates included) and
records where each came from, so later steps can tell the sides apart after
they share a shuffle.  ``intersect_keys`` is Spark's ``INTERSECT`` on the key
columns; each side is reduced to its distinct keys inside each task before the
shuffle, so a key held by a third of the rows costs one record per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_tagged(left: DataFrame, right: DataFrame, tag_col: str = "side",
                 tags: tuple[str, str] = ("left", "right")) -> DataFrame:
    """All rows of ``left`` and ``right`` by column name, with ``tag_col`` naming each row's side.

    Columns missing on one side are null on its rows.
    """
    return left.withColumn(tag_col, F.lit(tags[0])).unionByName(
        right.withColumn(tag_col, F.lit(tags[1])), allowMissingColumns=True
    )


def intersect_keys(left: DataFrame, right: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """The distinct key values present in both tables.

    Keys with a null part are left out, as in an equi-join (SQL ``INTERSECT``
    alone would match null with null).
    """
    cols = [keys] if isinstance(keys, str) else list(keys)
    present = F.lit(True)
    for c in cols:
        present = present & F.col(c).isNotNull()
    # Each side is made distinct before the join: tasks combine their own rows first, so a key
    # with very many rows is shuffled once per task.
    return left.select(*cols).where(present).distinct().join(right.select(*cols).where(present).distinct(), cols)
