"""Parquet and CSV writers with explicit overwrite behavior, tables written by partition, and CSV-to-Parquet conversion."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.sources.tables import read_csv_table


def write_parquet(df: DataFrame, path: str, overwrite: bool = False,
                  partition_by: Sequence[str] | None = None) -> str:
    """Write ``df`` as Parquet; fails if ``path`` exists unless ``overwrite`` is asked.

    With ``partition_by`` the rows are first brought together by partition value,
    large values split over several tasks, so a value gets a few large files
    rather than one from every task.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite" if overwrite else "errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as headerless CSV that ``read_csv_table`` reads back: null as an empty field, times in UTC."""
    df.write.option("timeZone", "UTC").csv(
        path, escape='"', timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return path


def replace_partition(df: DataFrame, path: str, column: str, value: int) -> None:
    """Write ``df`` as the partition ``column = value`` of the table at ``path``; other partitions stay.

    The partition appears once all of its rows are written.  Writing it again
    replaces it, so a step that is repeated after a failure stores its rows once.
    """
    numbered = df.withColumn(column, F.lit(value).cast("long"))
    numbered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def convert_csv_tables(spark: SparkSession, src: str, dst: str, overwrite: bool = False,
                       multi_line: bool = False) -> dict[str, str]:
    """Convert headerless CSV copies of the catalogue tables under ``src`` to typed Parquet under ``dst``.

    Each ``{src}/{name}.csv`` is read with every field a string (no inference),
    then named and cast by position to the table's fixed schema; values that do
    not cast become null.  With ``multi_line``, quoted fields may span lines.
    """
    written = {}
    for name in ("movies", "movie_genres", "ratings"):
        typed = read_csv_table(spark, f"{src}/{name}.csv", name, multi_line)
        written[name] = write_parquet(typed, f"{dst}/{name}.parquet", overwrite=overwrite)
    return written


def written_columns_report(spark: SparkSession, written: dict[str, str]) -> DataFrame:
    """Rows, nulls and distinct values of every column of the written tables, by table and position.

    Columns are read one by one, so a task holds the different values of one column only.
    """
    reports = []
    for name, path in written.items():
        table = spark.read.parquet(path)
        for position, column in enumerate(table.columns):
            values = table.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
            reports.append(values.agg(
                F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
                F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
                F.count("value").alias("distinct_count"),
            ).select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), F.lit(position).alias("position"),
                     "row_count", "null_count", "distinct_count"))
    return reduce(DataFrame.unionByName, reports)
