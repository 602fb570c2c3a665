"""SQL-callable versions of the period label and word count.

They are SQL functions (``CREATE TEMPORARY FUNCTION ... RETURN``), so Spark
inlines them into the plan: no Python worker is involved and code generation
is not interrupted.  The bodies use the same pattern as the Column versions.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from reelstats.functions.columns import PERIOD_ORIGIN, PERIOD_WIDTH, WORD_PATTERN


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``period_label(year INT)`` and ``word_count(text STRING)`` in the session."""
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION period_label(y INT)
        RETURNS STRING
        RETURN concat(
            CAST({PERIOD_ORIGIN} + {PERIOD_WIDTH} * CAST(floor((y - {PERIOD_ORIGIN}) / {PERIOD_WIDTH}) AS INT) AS STRING),
            '-',
            CAST({PERIOD_ORIGIN} + {PERIOD_WIDTH} * CAST(floor((y - {PERIOD_ORIGIN}) / {PERIOD_WIDTH}) AS INT)
                 + {PERIOD_WIDTH - 1} AS STRING))
        """
    )
    pattern = WORD_PATTERN.replace("\\", "\\\\")
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION word_count(s STRING)
        RETURNS INT
        RETURN CAST(coalesce(regexp_count(s, '{pattern}'), 0) AS INT)
        """
    )
