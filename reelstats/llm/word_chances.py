"""Score texts by how often each of their words occurs in training texts.

Every text is a row of words between white space, A-Z in lower case, and an end.  The
chance of a word seen c times is (c + 1) / (N + V + 1), for N words in all and V different
ones.  It is the plainest language model, against which others can be measured.

Words are compared by 64-bit hashes.  The counts are sent to every process if there are
few enough; otherwise each document's different words are joined with them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.context_mixing import BYTES_AT_ONCE, Remembered, counted_keys
from reelstats.llm.words import LOWERED, find_words, text_parts
from reelstats.operators.joins import materialize

# Different words whose counts every process may hold, at 16 bytes each.
MOST_SENT_WORDS = 8_000_000

RESULT = "struct<n_tokens: bigint, n_known: bigint, log10: double>"


@dataclass(frozen=True)
class WordCounts:
    """``words(key, n)`` counts every word of ``texts`` training texts; ends are not among them."""

    words: DataFrame
    different: int
    total: int
    texts: int

    @property
    def n_tokens(self) -> int:
        return self.total + self.texts

    @property
    def log_all(self) -> float:
        """log10 of N + V + 1, with ends."""
        return float(np.log10(self.n_tokens + self.different + (self.texts > 0) + 1))


def count_words(texts: DataFrame) -> WordCounts:
    """Word counts of all texts in the first column of ``texts``."""
    words = materialize(counted_keys(texts, lambda part: find_words(part, LOWERED).hashes))
    different, total = words.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    return WordCounts(words, different, total, texts.count())


def _result(tokens: np.ndarray, known: np.ndarray, logs: np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays([pa.array(tokens, pa.int64()), pa.array(known, pa.int64()), pa.array(logs, pa.float64())],
                                      ["n_tokens", "n_known", "log10"])


class WordTable:
    """Word counts as sent to every process, which remembers the words it looked up."""

    def __init__(self, keys: np.ndarray, n: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.n = keys[order], n[order]

    def _find(self, words: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(words))
        at = np.minimum(np.searchsorted(self.keys, words), len(self.keys) - 1)
        return np.where(self.keys[at] == words, self.n[at], 0.0)

    @cached_property
    def times(self) -> Remembered:
        return Remembered(self._find, bits=19)


def _by_lookup(docs: DataFrame, counts: WordCounts) -> DataFrame:
    table = counts.words.toArrow()
    shared = docs.sparkSession.sparkContext.broadcast(WordTable(table["key"].to_numpy().view(np.uint64), table["n"].to_numpy()))

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            results = []
            for part in text_parts(texts, BYTES_AT_ONCE):
                words = find_words(part, LOWERED)
                times = shared.value.times(words.hashes)
                known = np.concatenate([[0], np.cumsum(times > 0)])
                each = np.log10(times + 1)
                logs = [each[a:b].sum() for a, b in zip(words.first.tolist(), words.first[1:].tolist())]
                results.append(_result(words.counts, np.diff(known[words.first]), np.array(logs)))
            yield pa.concat_arrays(results) if results else _result(*np.zeros((3, 0)))

    score.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return docs.withColumn("word_chances", F.arrow_udf(score, RESULT)("text"))


def _by_join(docs: DataFrame, counts: WordCounts) -> DataFrame:
    def different_words(texts: pa.Array) -> pa.Array:
        offsets, keys, times = [0], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for part in text_parts(texts):
            words = find_words(part, LOWERED)
            for a, b in zip(words.first.tolist(), words.first[1:].tolist()):
                found, n = np.unique(words.hashes[a:b], return_counts=True)
                keys.append(found)
                times.append(n)
                offsets.append(offsets[-1] + len(found))
        values = pa.StructArray.from_arrays(
            [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(times), pa.int64())], ["key", "times"]
        )
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)

    row = F.struct(*[F.col(c) for c in docs.columns])
    keyed = docs.select(row.alias("row"), F.xxhash64("doc_id", "text").alias("doc"))
    found = F.arrow_udf(different_words, "array<struct<key: bigint, times: bigint>>")
    pairs = keyed.select("doc", F.explode(found("row.text")).alias("w")).groupBy("doc", "w.key").agg(F.max("w.times").alias("times"))
    scored = pairs.join(counts.words, "key", "left").groupBy("doc").agg(
        F.sum("times").alias("n_tokens"), F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("n_known"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("log10"),
    )
    result = F.struct(*[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_tokens", "n_known", "log10")]).cast(RESULT)
    return keyed.join(scored, "doc", "left").select("row.*", result.alias("word_chances"))


def with_word_chances(docs: DataFrame, counts: WordCounts) -> DataFrame:
    """``docs(doc_id, text, ...)`` with a struct column ``word_chances`` (replaced if present).

    Its fields: ``n_tokens``, the text's words and its end; ``n_known``, those that occur in
    training texts; and ``log10``, the logarithm of the text's chance.  Null and empty texts
    have only an end.  Without training texts every chance is 1.
    """
    docs = docs.drop("word_chances")
    scored = _by_lookup(docs, counts) if counts.different <= MOST_SENT_WORDS else _by_join(docs, counts)
    found = F.col("word_chances")
    n_tokens = found["n_tokens"] + 1
    end = float(np.log10(counts.texts + 1))
    return scored.withColumn("word_chances", F.struct(
        n_tokens.alias("n_tokens"), (found["n_known"] + int(counts.texts > 0)).alias("n_known"),
        (found["log10"] + F.lit(end) - n_tokens * F.lit(counts.log_all)).alias("log10"),
    ))
