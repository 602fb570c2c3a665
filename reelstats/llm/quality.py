"""Score text quality with a factorisation machine.

A document is a bag of hashed words, a few measures of its structure, and
optional numeric columns.  The model adds a weight for each feature and an
interaction for each pair of features.  An interaction is the product of two
short vectors, so pairs never seen together still get a sensible value.  All
pairwise terms are summed in linear time, since

    sum over pairs of <v_i, v_j> x_i x_j  =  1/2 * (|sum v_i x_i|^2 - sum |v_i x_i|^2).

The model is fitted on a bounded sample of labelled documents and scores every
document, whole, where its text lies.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.words import AS_WRITTEN, LOWERED, find_words, text_parts

# Most labelled documents the model is fitted on.
SAMPLE_DOCUMENTS = 8_000
# Documents scoring below this are rejected.
REJECT_BELOW = 0.3
_BUCKETS = 1 << 14
_FACTORS = 8
_STEPS = 700
_BATCH = 200
_RATE = 0.05
_SHRINK = 1e-5

_CLASSES = {
    "capitals": bytes(range(65, 91)),
    "digits": bytes(range(48, 58)),
    "marks": bytes(b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ",.'\"-"),
    "bars": b"|",
    "breaks": b"\n",
    "non_ascii": bytes(range(128, 256)),
}


def _structure(words, lowered_hashes: np.ndarray) -> np.ndarray:
    """Measures between about 0 and 1, one row per text."""
    n_bytes = np.maximum(np.diff(words.text_start), 1)
    counts = np.maximum(words.counts, 1)
    columns = []
    for members in _CLASSES.values():
        table = np.zeros(256, np.int64)
        table[list(members)] = 1
        columns.append(np.diff(np.append(0, np.cumsum(table[words.data]))[words.text_start]) / n_bytes)
    text = words.text_of_word()
    order = np.lexsort((lowered_hashes, text))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(text[order]) != 0) | (np.diff(lowered_hashes[order].view(np.int64)) != 0)
    distinct = np.bincount(text[order][new], minlength=len(counts))
    same = np.zeros(len(text))
    same[1:] = (lowered_hashes[1:] == lowered_hashes[:-1]) & (text[1:] == text[:-1])
    columns += [
        distinct / counts,
        np.bincount(text, same, minlength=len(counts)) / counts,
        np.log1p(words.counts) / 10,
        np.bincount(text, words.end - words.start, minlength=len(counts)) / counts / 20,
        (words.counts == 0).astype(float),
    ]
    return np.stack(columns, axis=1).astype(np.float32)


N_STRUCTURE = len(_CLASSES) + 5


@dataclass
class FactorisationMachine:
    """Weights and vectors of hashed words and of dense features."""

    n_dense: int
    buckets: int = _BUCKETS
    bias: float = 0.0
    weights: np.ndarray = field(init=False)
    vectors: np.ndarray = field(init=False)

    def __post_init__(self):
        size = self.buckets + self.n_dense
        self.weights = np.zeros(size, np.float32)
        self.vectors = np.random.default_rng(7).normal(0, 0.05, (size, _FACTORS)).astype(np.float32)

    def _sums(self, buckets: np.ndarray, counts: np.ndarray, dense: np.ndarray):
        """Linear part, vector sums and sums of squares; each word occurrence counts 1 / (words in its text)."""
        share = (1 / np.maximum(counts, 1)).astype(np.float32)
        text = np.repeat(np.arange(len(counts)), counts)
        w, v = self.weights, self.vectors
        linear = np.bincount(text, w[buckets], minlength=len(counts)) * share + dense @ w[self.buckets :]
        total, squares = dense @ v[self.buckets :], (dense**2) @ (v[self.buckets :] ** 2)
        for f in range(_FACTORS):
            x = v[:, f][buckets]
            total[:, f] += np.bincount(text, x, minlength=len(counts)) * share
            squares[:, f] += np.bincount(text, x * x, minlength=len(counts)) * share**2
        return text, share, linear, total, squares

    def scores(self, buckets: np.ndarray, counts: np.ndarray, dense: np.ndarray) -> np.ndarray:
        _, _, linear, total, squares = self._sums(buckets, counts, dense)
        return 1 / (1 + np.exp(-np.clip(self.bias + linear + 0.5 * (total**2 - squares).sum(axis=1), -30, 30)))

    def fit(self, documents: list[np.ndarray], dense: np.ndarray, labels: np.ndarray) -> FactorisationMachine:
        """Logistic loss, minimised by adaptive gradient steps over shuffled batches."""
        rng, size = np.random.default_rng(11), len(self.weights)
        past_w, past_v = np.full(size, 1e-6, np.float32), np.full(self.vectors.shape, 1e-6, np.float32)
        batches = -(-len(documents) // _BATCH)
        for _ in range(-(-_STEPS // batches)):
            order = rng.permutation(len(documents))
            for at in range(0, len(order), _BATCH):
                chosen = order[at : at + _BATCH]
                counts = np.array([len(documents[i]) for i in chosen])
                buckets, x = np.concatenate([documents[i] for i in chosen]), dense[chosen]
                text, share, linear, total, squares = self._sums(buckets, counts, x)
                raw = self.bias + linear + 0.5 * (total**2 - squares).sum(axis=1)
                error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[chosen]) / len(chosen)
                per_word = (error * share)[text]
                slope_w = np.append(np.bincount(buckets, per_word, minlength=self.buckets), error @ x)
                own = np.append(np.bincount(buckets, per_word * share[text], minlength=self.buckets), error @ (x * x))
                slope_v = np.stack([
                    np.append(np.bincount(buckets, per_word * total[:, f][text], minlength=self.buckets), (error * total[:, f]) @ x)
                    for f in range(_FACTORS)
                ], axis=1) - self.vectors * own[:, None]
                slope_w, slope_v = slope_w + _SHRINK * self.weights, slope_v + _SHRINK * self.vectors
                past_w += slope_w**2
                past_v += slope_v**2
                self.weights -= (_RATE * slope_w / np.sqrt(past_w)).astype(np.float32)
                self.vectors -= (_RATE * slope_v / np.sqrt(past_v)).astype(np.float32)
                self.bias -= _RATE * float(error.sum())
        return self


def _features(texts: pa.Array, buckets: int = _BUCKETS):
    """For runs of texts: hashed lower-case words, words per text, and structure measures."""
    for part in text_parts(texts):
        written, lowered = find_words(part, AS_WRITTEN, hashed=False), find_words(part, LOWERED)
        yield (lowered.hashes % np.uint64(buckets)).astype(np.int64), written.counts, _structure(written, lowered.hashes)


def _numbers(columns: tuple[pa.Array, ...], rows: int) -> np.ndarray:
    """Further numeric columns on a logarithmic scale; null and NaN count as 0."""
    if not columns:
        return np.zeros((rows, 0), np.float32)
    values = np.stack([c.cast(pa.float64()).fill_null(0).to_numpy(zero_copy_only=False) for c in columns], axis=1)
    return (np.sign(values) * np.log1p(np.abs(np.nan_to_num(values, posinf=0, neginf=0))) / 10).astype(np.float32)


def fit_quality(docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = (),
                most: int = SAMPLE_DOCUMENTS) -> FactorisationMachine:
    """Fit on documents named by ``labels(doc_id, quality)``; ``quality`` is 1 for good text, 0 for bad.

    At most ``most`` labelled documents are used, chosen by a hash of their id.
    Labels other than 0 and 1 are ignored, and a document labelled both ways
    counts by its first label.  Without any labels all scores are 0.5.
    """
    chosen = (
        labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    )

    def read(texts: pa.Array, *columns: pa.Array) -> pa.Array:
        words, dense = [], []
        for buckets, counts, structure in _features(texts):
            words += np.split(buckets.astype(np.int32), np.cumsum(counts)[:-1])
            dense.append(structure)
        dense = np.hstack([np.concatenate(dense), _numbers(columns, len(texts))]) if dense else np.zeros((0, 0))
        return pa.StructArray.from_arrays(
            [pa.array(words, pa.list_(pa.int32())), pa.array(list(dense), pa.list_(pa.float32()))], ["words", "dense"]
        )

    features = F.arrow_udf(read, "struct<words: array<int>, dense: array<float>>")
    table = (
        docs.select("doc_id", "text", *metadata).join(F.broadcast(chosen), "doc_id")
        .select("doc_id", features("text", *metadata).alias("f"), "quality").select("doc_id", "f.*", "quality").toArrow()
    )
    model = FactorisationMachine(N_STRUCTURE + len(metadata))
    if not table.num_rows:
        return model
    table = table.sort_by("doc_id")
    words = [w.values.to_numpy() for w in table["words"]]
    dense = np.array(table["dense"].to_pylist(), np.float32)
    return model.fit(words, dense, table["quality"].to_numpy().astype(np.float32))


def with_quality(docs: DataFrame, model: FactorisationMachine, metadata: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with the column ``quality_score`` (replaced if present), from 0 to 1, for every row.

    Null counts as an empty text, and an empty text is scored by its structure.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array, *columns: pa.Array) -> pa.Array:
        numbers, at, scores = _numbers(columns, len(texts)), 0, [np.zeros(0)]
        for buckets, counts, structure in _features(texts):
            dense = np.hstack([structure, numbers[at : at + len(counts)]])
            scores.append(shared.value.scores(buckets, counts, dense))
            at += len(counts)
        return pa.array(np.concatenate(scores).astype(np.float64))

    return docs.withColumn("quality_score", F.arrow_udf(score, "double").asNondeterministic()("text", *metadata))


def drop_low_quality(docs: DataFrame, labels: DataFrame, reject_below: float = REJECT_BELOW) -> DataFrame:
    """``docs`` without those that a model fitted on ``labels`` scores below ``reject_below``."""
    scored = with_quality(docs.select(F.struct("*").alias("row"), "text"), fit_quality(docs, labels))
    return scored.where(F.col("quality_score") >= reject_below).select("row.*")
