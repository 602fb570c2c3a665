"""One entry point per report: ``(spark, base) -> DataFrame`` over the tables in a folder.

The folder holds ``documents``, ``labels``, ``benchmark``, ``pages``,
``embeddings`` and ``conversations`` as ``<name>.parquet``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import (
    chat_format,
    context_mixing,
    decontamination,
    embedding_whitening,
    language_id,
    lexical_search,
    licenses,
    mixing,
    near_duplicates,
    nearest_vectors,
    quality,
    repeated_passages,
    url_filter,
    word_chances,
)
from reelstats.operators.joins import materialize
from reelstats.sources.tables import table_path


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training, by the CRC-32 of its id as text; without an id it isn't."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read(spark, base, "documents").select("doc_id", "text", "lang").withColumn("held_out", held_out(4, 2))
    models = language_id.fit_languages(docs.where("not held_out"))
    return language_id.identify(docs.select("doc_id", "text", "held_out"), models).select(
        "doc_id", "held_out", F.col("language.nearest").alias("lang_pred"), "language.score"
    )


def source_mixture(spark: SparkSession, base: str) -> DataFrame:
    """How many words a training mix takes of every document, and when in training."""
    docs = read(spark, base, "documents").select("doc_id", "source", "text")
    return mixing.mixture(docs).select("doc_id", "size", "source_size", "target", "taken", "moments").orderBy(
        F.get("moments", F.lit(0)).asc_nulls_last(), "doc_id"
    )


def vector_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = read(spark, base, "embeddings")
    return nearest_vectors.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))


def near_duplicates_by_document(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one to keep."""
    return near_duplicates.near_duplicate_groups(read(spark, base, "documents").select("doc_id", "text"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labelled ones."""
    metadata = ("n_chars",)
    docs = read(spark, base, "documents").select("doc_id", "text", *metadata)
    model = quality.fit_quality(docs, read(spark, base, "labels").where(~held_out(5, 0)), metadata)
    return quality.with_quality(docs, model, metadata).select(
        "doc_id", held_out(5, 0).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= quality.REJECT_BELOW).cast("int").alias("predicted"),
    )


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether to allow or block every page by its address."""
    return url_filter.judge_addresses(read(spark, base, "pages").select("page_id", "url"))


def benchmark_overlap(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document repeats test items."""
    found = decontamination.test_passages(
        read(spark, base, "documents").select("doc_id", "text"), read(spark, base, "benchmark")
    ).select("doc_id", "test_passages.*")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def conversation_views(spark: SparkSession, base: str) -> DataFrame:
    """Every conversation rendered from the view of each speaker."""
    return chat_format.speaker_views(read(spark, base, "conversations"))


def document_licences(spark: SparkSession, base: str) -> DataFrame:
    """Licence notices of every document."""
    found = licenses.licence_notices(read(spark, base, "documents").select("doc_id", "text")).select("doc_id", "licences.*")
    return found.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score",
    )


def repeated_passages_by_document(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document repeats earlier passages, and a digest of the rest."""
    return repeated_passages.repeated_passage_report(read(spark, base, "documents").select("doc_id", "text"))


def whitened_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 32 leading whitened components of every vector, fitted on all of them.

    Vectors are rounded down to steps of 1/64 first, so that sums over all of them are
    exact.  ``deviation`` is a vector's squared distance from the mean, times the squared
    number of vectors; it is null where that doesn't fit into a long.
    """
    step = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    usable = embedding_whitening.usable_vectors(read(spark, base, "embeddings").select("vec_id", "embedding"))
    vectors = materialize(usable.select("vec_id", step.alias("embedding")))
    model = embedding_whitening.fit_whitening(vectors)
    if model is None:
        return vectors.select(
            "vec_id", *[F.lit(None).cast(kind).alias(name) for name, kind in (
                ("component", "int"), ("n", "long"), ("deviation", "long"), ("whitened", "double"), ("explained", "double"),
                ("identity_error", "double"))]
        ).limit(0)
    n = F.lit(model.n).cast("long")
    centred = F.zip_with("embedding", F.lit(model.sums), lambda x, total: F.try_subtract(F.try_multiply(n, x), total))
    deviation = F.aggregate(centred, F.lit(0).cast("long"), lambda total, c: F.try_add(total, F.try_multiply(c, c)))
    return (
        embedding_whitening.whiten(vectors, model).select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
        .select(
            "vec_id", (F.col("at") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
            F.get(F.lit(model.explained), F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error"),
        )
    )


def benchmark_search(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents that best match every test item."""
    return lexical_search.best_documents(read(spark, base, "documents"), read(spark, base, "benchmark"))


def document_likelihoods(spark: SparkSession, base: str) -> DataFrame:
    """How likely every document is by the language model and by its words alone, learned from six sevenths of them."""
    docs = read(spark, base, "documents").select("doc_id", "text").withColumn("held_out", held_out(7, 2))
    training = docs.where("not held_out").select("text")
    counts = word_chances.count_words(training)
    # Stored between the two models, so that no machine holds the tables of both at once.
    by_bits = materialize(context_mixing.with_text_bits(docs, context_mixing.fit_bits(training)))
    scored = word_chances.with_word_chances(by_bits, counts)
    return scored.select(
        "doc_id", "held_out", "word_chances.n_tokens", "word_chances.n_known", F.lit(counts.n_tokens).cast("long").alias("train_tokens"),
        F.col("word_chances.log10").alias("base_score"), (F.col("text_bits") * -math.log10(2)).alias("score"),
    )
