"""Approximate nearest neighbours by cosine, scanning only as many dimensions as needed.

Vectors are scaled to length one and rotated by a fixed random rotation, after
which any few dimensions are a fair sample of all.  They are grouped into lists
around centres, which are fitted on distinct vectors; a query looks into the lists
with the nearest centres, as many as a sample needs for the wanted recall, and
into further ones until they hold enough vectors.  Within a list, vectors are stored by blocks of dimensions.  After each block a test
compares the distance so far, scaled up, with the best ones found: candidates
that are almost surely too far are abandoned.  Survivors are measured exactly,
in double precision, on the original vectors.

Lists are split into chunks of bounded size, so many equal vectors in one list
spread over many tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.operators.joins import materialize

# Vectors on which the centres are fitted, and how many there are: one per so many vectors, within limits.
SAMPLE_VECTORS = 20_000
VECTORS_PER_LIST = 400
MOST_LISTS = 4_096
# Share of true neighbours whose lists a query must look into, and sample queries on which that is measured.
TARGET_RECALL = 0.96
SAMPLE_QUERIES = 300
CHUNK_VECTORS = 8_192
_BLOCK = 16
# Width of the hypothesis test; at 2.1 a true neighbour is lost less than once in a thousand tests.
_CAUTION = 2.1


def rotation(dimensions: int) -> np.ndarray:
    """A fixed random rotation."""
    q, r = np.linalg.qr(np.random.default_rng(5).normal(size=(dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)


def _rotated(vectors: np.ndarray) -> np.ndarray:
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit @ rotation(vectors.shape[1])).astype(np.float32)


def _distinct(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors without repetitions, in the order in which they first stand."""
    return vectors[np.sort(np.unique(vectors.round(5), axis=0, return_index=True)[1])]


def _centres(sample: np.ndarray, n: int, rounds: int = 10) -> np.ndarray:
    """k-means centres of unit vectors."""
    centres = sample[np.random.default_rng(3).choice(len(sample), n, replace=False)]
    for _ in range(rounds):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.maximum(length, 1e-12), centres)
    return centres


def lists_to_probe(sample: np.ndarray, centres: np.ndarray, k: int, target: float) -> int:
    """How many lists hold ``target`` of the k nearest neighbours, measured by brute force within the sample."""
    some = min(SAMPLE_QUERIES, len(sample))
    if len(sample) <= k or len(centres) == 1:
        return len(centres)
    close = sample[:some] @ sample.T
    close[np.arange(some), np.arange(some)] = -np.inf
    neighbours = np.argpartition(-close, k - 1, axis=1)[:, :k]
    lists = (sample @ centres.T).argmax(axis=1)[neighbours]
    rank = np.argsort(np.argsort(-(sample[:some] @ centres.T), axis=1), axis=1)
    return int(np.quantile(np.take_along_axis(rank, lists, axis=1), target)) + 1


def lists_for(close: np.ndarray, sizes: np.ndarray, probes: int, enough: int) -> list[np.ndarray]:
    """For each row of ``close``, its ``probes`` closest lists, and more until they hold ``enough`` vectors."""
    order = np.argsort(-close, axis=1, kind="stable")
    needed = (np.cumsum(sizes[order], axis=1) < enough).sum(axis=1) + 1
    return [row[:n] for row, n in zip(order, np.maximum(needed, probes))]


def exact_cosines(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Cosines in double precision; equal vectors get equal values wherever they stand."""
    vectors, query = vectors.astype(np.float64), query.astype(np.float64)
    return (vectors * query).sum(axis=1) / (np.sqrt((vectors * vectors).sum(axis=1)) * np.sqrt((query * query).sum()))


def scan_list(blocks: list[np.ndarray], query: np.ndarray, k: int, measure) -> np.ndarray:
    """Positions that may hold the k nearest; ``measure(positions)`` gives exact squared distances."""
    n, dimensions = blocks[0].shape[1], len(query)
    alive = np.arange(n)
    if n <= k:
        return alive
    partial, seen, limit = np.zeros(n, np.float32), 0, np.inf
    for block in blocks:
        part = block if len(alive) == n else block[:, alive]
        partial = partial + ((part - query[seen : seen + len(block), None]) ** 2).sum(axis=0)
        seen += len(block)
        if seen == dimensions or len(alive) <= k:
            break
        if limit == np.inf:  # the k most promising after the first block set the limit
            limit = measure(alive[np.argpartition(partial, k - 1)[:k]]).max() + 1e-6
        keep = partial * (dimensions / seen) <= limit * (1 + _CAUTION / np.sqrt(seen)) ** 2
        alive, partial = alive[keep], partial[keep]
    if seen == dimensions and len(alive) > k:
        alive = alive[partial <= np.partition(partial, k - 1)[k - 1] + 1e-5]
    return alive


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5,
                    target_recall: float = TARGET_RECALL) -> DataFrame:
    """Rows ``(query_id, rank, vec_id, score)``: up to ``k`` nearest of ``vectors(vec_id, embedding)`` per query.

    ``queries(vec_id, embedding)`` may come from the same table; a vector is
    never its own neighbour.  ``score`` is the cosine.  Equal scores go to the
    smaller vec_id.  Vectors that are null, zero, hold null or non-finite
    values, or have another length than most take no part, nor do rows without
    vec_id.  Rows that share a vec_id count once, by the smallest vector.
    """
    valid = F.expr(
        "vec_id is not null and embedding is not null and size(embedding) > 0 and "
        "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x != 0)"
    )
    clean = lambda frame: frame.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(valid).groupBy(
        "vec_id").agg(F.min("embedding").alias("embedding"))
    stored = materialize(clean(vectors))
    lengths = stored.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id bigint, rank int, vec_id bigint, score double"
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], schema)
    same = F.size("embedding") == lengths["n"]
    # Copies of one vector count once, or many centres would start, and stay, at the same place.
    kinds = stored.where(same).groupBy(F.xxhash64("embedding").alias("key")).agg(F.min("vec_id").alias("vec_id"))
    sample = stored.join(F.broadcast(kinds.orderBy("key").limit(SAMPLE_VECTORS)), "vec_id").toArrow().sort_by("key")
    sample = _distinct(_rotated(_matrix(sample["embedding"])))
    fitted = _centres(sample, int(min(MOST_LISTS, max(1, lengths["count"] // VECTORS_PER_LIST), len(sample))))
    centres = vectors.sparkSession.sparkContext.broadcast(fitted)

    def nearest_list(column: pa.Array) -> pa.Array:
        return pa.array((_rotated(_matrix(column)) @ centres.value.T).argmax(axis=1), pa.int32())

    placed = materialize(stored.where(same).withColumn("list", F.arrow_udf(nearest_list, "int")("embedding")))
    filled = placed.groupBy("list").agg(F.count(F.lit(1)).alias("size")).orderBy("list").toArrow()
    lists, sizes = filled["list"].to_numpy(), filled["size"].to_numpy()
    probes = lists_to_probe(sample, fitted[lists], k, target_recall)

    def lists_to_search(column: pa.Array) -> pa.Array:
        close = _rotated(_matrix(column)) @ centres.value[lists].T
        # One more than asked for, since the query itself may be among them.
        return pa.array([lists[chosen] for chosen in lists_for(close, sizes, probes, k + 1)], pa.list_(pa.int32()))

    chunks = placed.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / CHUNK_VECTORS).cast("int").alias("chunks"))
    placed = placed.join(F.broadcast(chunks), "list").withColumn("chunk", F.pmod(F.xxhash64("vec_id"), F.col("chunks")).cast("int"))
    asked = (
        clean(queries).where(same).withColumn("list", F.explode(F.arrow_udf(lists_to_search, "array<int>")("embedding")))
        .join(F.broadcast(chunks), "list").withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    )

    def search(candidates: pa.Table, wanted: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if candidates.num_rows and wanted.num_rows:
            ids, original = candidates["vec_id"].to_numpy(), _matrix(candidates["embedding"])
            by_dimension = np.ascontiguousarray(_rotated(original).T)
            blocks = [by_dimension[i : i + _BLOCK] for i in range(0, len(by_dimension), _BLOCK)]
            asked_for = _matrix(wanted["embedding"])
            for query_id, query, turned in zip(wanted["vec_id"].to_pylist(), asked_for, _rotated(asked_for)):
                # One more than asked for, since the query itself may be among them.
                kept = scan_list(blocks, turned, k + 1, lambda at: 2 - 2 * exact_cosines(original[at], query))
                kept = kept[ids[kept] != query_id]
                scores = exact_cosines(original[kept], query)
                for i in np.lexsort((ids[kept], -scores))[:k]:
                    found.append((query_id, int(ids[kept[i]]), float(scores[i])))
        columns = list(zip(*found)) or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    hits = (
        placed.select("list", "chunk", "vec_id", "embedding").groupBy("list", "chunk")
        .cogroup(asked.select("list", "chunk", "vec_id", "embedding").groupBy("list", "chunk"))
        .applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
