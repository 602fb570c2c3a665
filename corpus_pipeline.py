"""Turn raw documents into a training corpus, stage by stage.

Each stage takes ``(spark, docs, base)``: the documents that the stage before it
kept, and the folder with the other tables.  Its result is written as Parquet
before the next stage reads it, so a failed stage can be run again alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelstats.llm.decontamination import drop_contaminated
from reelstats.llm.jobs import read
from reelstats.llm.mixing import training_order
from reelstats.llm.near_duplicates import drop_near_duplicates
from reelstats.llm.quality import drop_low_quality
from reelstats.llm.repeated_passages import drop_repeated_passages
from reelstats.operators.joins import materialize


def keep_good_text(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality model doesn't reject."""
    return drop_low_quality(docs, read(spark, base, "labels"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without passages that an earlier one has."""
    return drop_repeated_passages(docs)


def drop_test_items(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that don't repeat test questions and answers."""
    return drop_contaminated(docs, read(spark, base, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents in training order, as often as the mix takes them."""
    return training_order(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_test_items),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``base``."""
    docs = read(spark, base, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, base))
    return STAGES[-1][1](spark, docs, base)
