"""Named views over the tables, so questions can be asked in Spark SQL.

``register_views`` loads the catalogue, the genre bridge and the ratings in a
chosen format and registers each as a temporary view under its table name:
``parquet`` reads the typed Parquet tables, ``csv`` reads headerless CSV copies
(``{base}/{name}.csv``) with every field as text, named and cast by position to
the same fixed schema.  Any other format name is an error rather than a silent
fallback.  The views are lazy; Spark SQL over them is planned like any
DataFrame query, with filters and column pruning reaching the scans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelstats.sources.tables import read_csv_table, read_table

FORMATS = ("parquet", "csv")
VIEW_TABLES = ("movies", "movie_genres", "ratings")


def load_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet",
               multi_line: bool = False) -> DataFrame:
    """One table under ``base`` in format ``fmt`` ('parquet' or 'csv'), with its fixed schema."""
    if fmt == "parquet":
        return read_table(spark, base, name)
    if fmt == "csv":
        return read_csv_table(spark, f"{base.rstrip('/')}/{name}.csv", name, multi_line)
    raise ValueError(f"unknown input format {fmt!r}; expected one of {FORMATS}")


def register_views(spark: SparkSession, base: str, fmt: str = "parquet",
                   tables: Sequence[str] = VIEW_TABLES, multi_line: bool = False) -> list[str]:
    """Register each table as a temporary view named after it; returns the view names."""
    for name in tables:
        load_table(spark, base, name, fmt, multi_line).createOrReplaceTempView(name)
    return list(tables)


def sql_over_views(spark: SparkSession, base: str, query: str, fmt: str = "parquet",
                   multi_line: bool = False) -> DataFrame:
    """Register the views from ``base`` in ``fmt`` and run ``query`` over them."""
    register_views(spark, base, fmt, multi_line=multi_line)
    return spark.sql(query)
