"""Divide a table by keys into parts of limited size, however large the table is."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

# Rows that a task aggregates at once.
ROWS_IN_PART = 250_000


def in_parts(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, of about ``rows`` rows, with equal ``keys`` in one part.

    Aggregates by these keys (and more) then run within the parts.  Their memory doesn't
    grow with the table or with the size of its files.
    """
    return df.repartition(max(1, math.ceil(rows / ROWS_IN_PART)), *keys)
