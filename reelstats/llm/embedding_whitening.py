"""Whiten embeddings: turn them so that their components are uncorrelated and of equal spread.

The directions of largest variance and the deviations along them are singular
vectors and values of the centred table of vectors.  They are found by
Golub-Kahan-Lanczos bidiagonalisation: the table X is only ever multiplied,
alternately as ``X v`` and as ``X' u``, by tasks that each hold a part of its rows.
What remains after some steps is a small bidiagonal matrix, whose singular value
decomposition the driver computes.

Vectors ``u`` are as long as the table.  Each is ``X w`` for some short ``w``, so only
``w`` and ``X' u`` are kept.  That suffices to make every new ``u`` and ``v``
orthogonal to all earlier ones, since ``u_i . X w = (X' u_i) . w``.

A step reads the centred rows once.  There are at most as many steps as dimensions,
and fewer once the wanted directions no longer change and the variance that
isn't accounted for is too small to hide another one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.joins import materialize

COMPONENTS = 32
# A direction whose deviation is below this share of the largest one counts as constant.
_CONSTANT = 1e-5
# Relative change of a direction at which it counts as found.
_FOUND = 1e-14


@dataclass(frozen=True)
class Whitening:
    """``components`` has one column per component; ``sums`` are those of each dimension over all ``n`` vectors."""

    n: int
    sums: list
    components: np.ndarray
    deviations: np.ndarray
    total_variance: float
    identity_error: float

    @property
    def explained(self) -> list[float]:
        """Share of the whole variance along each component."""
        return (self.deviations**2 / self.total_variance).tolist()

    @property
    def mean(self) -> np.ndarray:
        return np.array(self.sums, np.float64) / self.n


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` holds only finite numbers and is as long as most are."""
    good = vectors.where(
        "embedding is not null and size(embedding) > 0 and "
        "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    lengths = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size("embedding") == (lengths["n"] if lengths else 0))


def _sum_over(blocks: DataFrame, part: Callable[[np.ndarray], np.ndarray], dimensions: int) -> np.ndarray:
    """The sum of ``part(rows)`` over all blocks of centred rows."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for block in batch.column(0):
                total = total + part(np.frombuffer(block.as_buffer(), np.float64).reshape(-1, dimensions)).ravel()
        if not isinstance(total, int):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["i", "value"])

    summed = blocks.select("rows").mapInArrow(add, "i bigint, value double").groupBy("i").agg(F.sum("value").alias("value"))
    return summed.toArrow().sort_by("i")["value"].to_numpy()


def bidiagonalise(product: Callable[[np.ndarray], np.ndarray], dimensions: int, k: int,
                  total: float) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest singular directions (as columns) and values of X, given ``product(w) = X' (X w)``.

    ``total`` is the sum of all squared singular values.
    """
    random = np.random.default_rng(11)
    right, left, back = (np.zeros((0, dimensions)) for _ in range(3))  # v, w and X' u, one row per step
    band = np.zeros((dimensions, dimensions))
    v, link = None, 0.0
    for step in range(dimensions):
        if v is None:  # start, or nothing new can be reached from here: take any direction not seen yet
            v = random.normal(size=dimensions)
            for _ in range(2):
                v -= right.T @ (right @ v)
            v, link = v / np.linalg.norm(v), 0.0
        right = np.vstack([right, v])
        w = v - link * left[-1] if link else v
        image = product(w)
        for _ in range(2):
            overlap = left @ image
            w, image = w - left.T @ overlap, image - back.T @ overlap
        size = np.sqrt(max(w @ image, 0.0))
        band[step, step], band[max(step - 1, 0), step] = size, link if step else size
        if size <= _CONSTANT * np.abs(band).max():
            band[step, step] = 0.0
            left, back, v = np.vstack([left, np.zeros(dimensions)]), np.vstack([back, np.zeros(dimensions)]), None
            if total - (band**2).sum() <= (_CONSTANT * np.abs(band).max()) ** 2:
                break  # no variance is left elsewhere
            continue
        left, back = np.vstack([left, w / size]), np.vstack([back, image / size])
        rest = back[-1] - size * v
        for _ in range(2):
            rest -= right.T @ (right @ rest)
        link = np.linalg.norm(rest)
        v = rest / link if link > _CONSTANT * np.abs(band).max() else None
        if step + 1 >= k:
            turned, values, _ = np.linalg.svd(band[: step + 1, : step + 1])
            settled = link * np.abs(turned[-1, :k]).max() <= _FOUND * values[0]
            if settled and total - (values**2).sum() < values[k - 1] ** 2:
                break
    steps = len(right)
    _, values, turned = np.linalg.svd(band[:steps, :steps])
    kept = min(k, int((values > _CONSTANT * values[0]).sum()))
    return right.T @ turned[:kept].T, values[:kept]


def fit_whitening(vectors: DataFrame, k: int = COMPONENTS) -> Whitening | None:
    """Up to ``k`` components of ``vectors(embedding)``, all of one length; None if they don't vary.

    Every row counts, repeated ones too.  Directions without variance can't be
    whitened and give no component.
    """
    stored = materialize(vectors.select("embedding"))
    first = stored.first()
    if first is None:
        return None
    dimensions = len(first["embedding"])
    n, *sums = stored.agg(F.count(F.lit(1)), *[F.sum(F.get("embedding", F.lit(i))) for i in range(dimensions)]).first()
    mean = np.array(sums, np.float64) / n

    def centre(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column(0)) - mean
            yield pa.RecordBatch.from_arrays([pa.array([rows.tobytes()], pa.binary()), pa.array([(rows**2).sum()])], ["rows", "squares"])

    blocks = materialize(stored.mapInArrow(centre, "rows binary, squares double"))
    total = blocks.agg(F.sum("squares")).first()[0] / n
    if not total:
        return None
    components, deviations = bidiagonalise(
        lambda w: _sum_over(blocks, lambda rows: rows.T @ (rows @ w), dimensions) / n, dimensions, min(k, dimensions), total
    )
    turn = components / deviations
    covariance = _sum_over(blocks, lambda rows: (rows @ turn).T @ (rows @ turn), dimensions).reshape(turn.shape[1], -1) / n
    error = float(np.abs(covariance - np.eye(len(covariance))).max())
    return Whitening(n, sums, components, deviations, total, error)


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vectors`` with a column ``whitened`` (replaced if present): one double per component."""
    mean, turn = model.mean, model.components / model.deviations

    def project(column: pa.Array) -> pa.Array:
        rows = (matrix(column) - mean) @ turn if len(column) else np.zeros((0, turn.shape[1]))
        return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * turn.shape[1], pa.int32()), pa.array(rows.ravel()))

    return vectors.withColumn("whitened", F.arrow_udf(project, "array<double>")("embedding"))
