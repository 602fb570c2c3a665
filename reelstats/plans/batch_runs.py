"""Run the five analytics questions on one input format and write each result to its own folder.

This is the job a scheduler starts: it answers every question, writes each
answer as Parquet under ``out_root/<question>``, and reports per question the
number of rows written and the elapsed wall time.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelstats.plans import analytics
from reelstats.sources.sinks import write_parquet
from reelstats.sources.tables import Tables

FORMATS = ("parquet", "csv")

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("query_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("seconds", T.DoubleType()),
    ]
)


def analytics_questions(tables: Tables, fmt: str) -> dict[str, Callable[[], DataFrame]]:
    """The five questions, with the catalogue read from Parquet or from the delivered CSV lines."""
    if fmt not in FORMATS:
        raise ValueError(f"unknown input format {fmt!r}; expected one of {FORMATS}")
    if fmt == "parquet":
        top_profit = lambda: analytics.top_profit_by_year(tables.movies)
        summary = lambda: analytics.summary_length_by_period(tables.movies, tables.movie_genres)
        reviewer = lambda: analytics.genre_top_reviewer(tables.ratings, tables.movie_genres, tables.movies)
    else:
        top_profit = lambda: analytics.top_profit_by_year_from_lines(tables.movie_csv)
        summary = lambda: analytics.summary_length_by_period_from_lines(tables.movie_csv, tables.movie_genres)
        reviewer = lambda: analytics.genre_top_reviewer_from_lines(tables.ratings, tables.movie_genres,
                                                                   tables.movie_csv)
    return {
        "top_profit_by_year": top_profit,
        "high_rater_share": lambda: analytics.high_rater_share(tables.ratings),
        "genre_rating_stats": lambda: analytics.genre_rating_stats(tables.ratings, tables.movie_genres),
        "summary_length_by_period": summary,
        "genre_top_reviewer": reviewer,
    }


def run_all_analytics(spark: SparkSession, base: str, out_root: str, fmt: str = "parquet") -> DataFrame:
    """Answer the five questions from ``base`` and write each to ``out_root/<name>``.

    Returns one row per question: query_name, row_count (rows written) and
    seconds (wall time of planning and writing that answer).
    """
    questions = analytics_questions(Tables(spark, base), fmt)
    report = []
    for name, build in questions.items():
        started = time.perf_counter()
        path = write_parquet(build(), f"{out_root}/{name}")
        elapsed = time.perf_counter() - started
        report.append((name, spark.read.parquet(path).count(), elapsed))
    return spark.createDataFrame(report, REPORT_SCHEMA)
