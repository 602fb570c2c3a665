"""Near-duplicate documents: tensored MinHash banding, then an exact check of each link.

Two documents are linked when the sets of their five-word shingles have a
Jaccard similarity of at least ``similarity``.  Comparing all pairs is out of
the question, so candidates are found by hashing: documents that share a
bucket in any of many hash tables are compared.

Classic banding computes fresh minhashes for every table.  Here a document
gets a few small collections of minhashes, and every pair of collections forms
the key of one table.  ``m`` collections of two minhashes give
``m * (m - 1) / 2`` tables of four minhashes each for the price of ``2 * m``.
A pair of similarity ``s`` meets unless fewer than two collections agree; with
14 collections that chance is 0.0002 at similarity 0.75 and falls fast above.

A group may hold thousands of edited copies of one text, and its pairs must not
all be compared.  Documents with equal shingle sets are merged first.  Then the
shingles that a candidate shares with no other candidate are counted.  They
can't be in any intersection, which bounds the size a partner may have; members
of a bucket that no other member can match are dropped, without loss.  Each
bucket next compares its members with its least edited one, which is linear in
the bucket and joins nearly all true groups.  Only members still in different
groups are then paired, again only where a bound on their common shingles allows
a link, so no link between groups is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.words import LOWERED, find_words, mix, run_hashes, run_starts, seeds, text_parts
from reelstats.operators.components import connected_components
from reelstats.operators.joins import broadcast_if_small, materialize

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
COLLECTIONS = 14
_HASHES_EACH = 2
_SKETCH_WORDS = 8  # of 64 bits
_EMPTY = np.zeros(0, np.uint64)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle, no words give none."""
    sets: list[np.ndarray] = []
    for part in text_parts(texts):
        words = find_words(part, LOWERED)
        runs = run_hashes(words.hashes, SHINGLE_WORDS)
        for first, last in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            if last - first >= SHINGLE_WORDS:
                sets.append(np.unique(runs[first : last - SHINGLE_WORDS + 1]))
            elif last > first:
                sets.append(run_hashes(words.hashes[first:last], last - first))
            else:
                sets.append(_EMPTY)
    return sets


def _signer(collections: int):
    """An Arrow UDF: the size of a text's shingle set, a digest of the set, and its minhash collections."""
    n = collections * _HASHES_EACH
    flips, factors = seeds(n, 11), seeds(n, 12)

    @F.arrow_udf("struct<n: bigint, digest: bigint, collections: array<bigint>>")
    def sign(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts)
        sizes = np.array([len(s) for s in sets], np.int64)
        digests = np.zeros(len(sets), np.uint64)
        low = np.zeros((len(sets), n), np.uint64)
        for i, s in enumerate(sets):
            if len(s):
                digests[i] = mix(s ^ flips[0]).sum()
                for j in range(n):
                    low[i, j] = ((s ^ flips[j]) * factors[j]).min()
        keys = mix(low[:, ::2] * factors[0] + low[:, 1::2])
        offsets = np.arange(0, keys.size + 1, collections, dtype=np.int32)
        arrays = pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel().view(np.int64)))
        return pa.StructArray.from_arrays(
            [pa.array(sizes), pa.array(digests.view(np.int64)), arrays], ["n", "digest", "collections"]
        )

    return sign


def _overlap(left: pa.Array, right: pa.Array) -> pa.Array:
    """Sizes of the intersection and union of two texts' full shingle sets."""
    pairs = list(zip(shingle_sets(left), shingle_sets(right)))
    common = np.array([len(np.intersect1d(a, b, assume_unique=True)) for a, b in pairs], np.int64)
    total = np.array([len(a) + len(b) for a, b in pairs], np.int64) - common
    return pa.StructArray.from_arrays([pa.array(common), pa.array(total)], ["common", "total"])


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those pairs ``(a, b)`` whose full shingle sets are similar enough."""
    overlap = F.arrow_udf(_overlap, "struct<common: bigint, total: bigint>")
    both = (
        pairs.join(texts.select(F.col("doc").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("doc").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", overlap("text_a", "text_b").alias("o"))
    )
    return materialize(both.where(F.col("o.common") * 100 >= F.col("o.total") * percent).select("a", "b"))


def _sketch_of_shared(sets: pa.Array, own: pa.Array) -> pa.Array:
    """Bits of the hash range that hold any of a document's shingles, those of its own left out."""
    rows = np.zeros((len(sets), _SKETCH_WORDS), np.uint64)
    for i, (every, mine) in enumerate(zip(sets, own)):
        shared = np.setdiff1d(every.values.to_numpy(), mine.values.to_numpy() if mine.is_valid else [], assume_unique=True)
        bits = mix(shared.astype(np.int64).view(np.uint64)) % np.uint64(64 * _SKETCH_WORDS)
        np.bitwise_or.at(rows[i], (bits >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bits & np.uint64(63)))
    return pa.array(list(rows.view(np.int64)), pa.list_(pa.int64()))


def _may_match(percent: int) -> Column:
    """Whether members a and b can be similar enough.

    Each bit that only one of them has stands for a shingle that the other lacks,
    which lowers how many they can have in common.
    """
    def common(x: str, y: str) -> Column:
        lacking = sum(
            (F.bit_count(F.get(f"{x}.sketch", F.lit(i)).bitwiseAND(F.bitwise_not(F.get(f"{y}.sketch", F.lit(i)))))
             for i in range(_SKETCH_WORDS)), F.lit(0),
        )
        return F.col(f"{x}.n") - F.col(f"{x}.own") - lacking

    return F.least(common("a", "b"), common("b", "a")) * (100 + percent) >= (F.col("a.n") + F.col("b.n")) * percent


def _matchable(shared: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Bucket members that may have a partner, as ``(bucket, doc, n, own, most, sketch)``.

    ``n`` is the size of a document's shingle set, ``own`` the number of its
    shingles in no other candidate, and ``most`` the largest set that can still
    be similar enough: at most ``n - own`` shingles are common, and the
    similarity is common / (n + partner's n - common).  ``sketch`` tells which
    parts of the hash range the other shingles fall in.
    """
    explode = F.arrow_udf(
        lambda t: pa.array([s.view(np.int64) for s in shingle_sets(t)], pa.list_(pa.int64())), "array<bigint>"
    )
    shingles = materialize(texts.select("doc", explode("text").alias("s")))
    own = (
        shingles.select("doc", F.explode("s").alias("shingle")).groupBy("shingle")
        .agg(F.count(F.lit(1)).alias("docs"), F.min("doc").alias("doc")).where("docs = 1")
        .groupBy("doc").agg(F.collect_list("shingle").alias("own"))
    )
    sketch = F.arrow_udf(_sketch_of_shared, "array<bigint>")
    sizes = shingles.join(own, "doc", "left").select(
        "doc", F.size("s").alias("n"), F.when(F.col("own").isNull(), 0).otherwise(F.size("own")).alias("own"),
        sketch("s", "own").alias("sketch"),
    )
    sizes = sizes.withColumn("most", F.floor((F.col("n") - F.col("own")) * (100 + percent) / percent) - F.col("n"))
    members = materialize(shared.join(broadcast_if_small(sizes), "doc"))
    smallest = members.groupBy("bucket").agg(F.min("n").alias("smallest"))
    return materialize(members.join(smallest, "bucket").where("smallest <= most").drop("smallest"))


def _links_to_least_edited(buckets: DataFrame) -> DataFrame:
    """Distinct pairs ``(a, b)`` of each bucket's member with the fewest shingles of its own and every other."""
    centres = buckets.groupBy("bucket").agg(F.min(F.struct("own", "doc", "n", "most")).alias("c"))
    pairs = buckets.join(centres, "bucket").where("doc != c.doc and n <= c.most and c.n <= most")
    return materialize(pairs.select(F.least("doc", "c.doc").alias("a"), F.greatest("doc", "c.doc").alias("b")).distinct())


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text").alias("row_key")


def near_duplicate_groups(docs: DataFrame, percent: int = SIMILARITY_PERCENT,
                          collections: int = COLLECTIONS) -> DataFrame:
    """One row ``(doc_id, n_shingles, component_id, kept)`` per document of ``docs(doc_id, text, ...)``.

    ``component_id`` is the smallest doc_id that links lead to, and ``kept``
    marks the document of that id.  A text without words has no shingles and
    no links.  Null text counts as empty.  A row without doc_id can't be
    linked: its component is null and it is kept.  Rows that share a doc_id
    are in one group, with the links of each of their texts.  An empty table gives an empty result; further
    columns of ``docs`` are not read.
    """
    signed = materialize(
        docs.select("doc_id", _row_key(), _signer(collections)("text").alias("s")).select("doc_id", "row_key", "s.*")
    )
    linkable = signed.where("n > 0 and doc_id is not null")
    # Stored, so that the join with all copies below can split a text with very many.
    # A set goes by a number of its own, as rows with different texts may share a doc_id.
    distinct = materialize(
        linkable.groupBy("n", "digest")
        .agg(F.min(F.struct("doc_id", "row_key")).alias("first"), F.any_value("collections").alias("collections"))
        .select("n", "digest", F.xxhash64("n", "digest").alias("doc"), "first.*", "collections")
    )
    combinations = F.array(*[
        F.xxhash64(F.lit(i * collections + j), F.get("collections", F.lit(i)), F.get("collections", F.lit(j)))
        for i in range(collections) for j in range(i + 1, collections)
    ])
    entries = distinct.select("doc", F.explode(combinations).alias("bucket"))
    several = entries.groupBy("bucket").agg(F.min("doc").alias("x"), F.max("doc").alias("y")).where("x < y")
    shared = materialize(entries.join(several.select("bucket"), "bucket", "left_semi"))

    members = broadcast_if_small(
        distinct.select("doc", "doc_id", "row_key").join(shared.select("doc").distinct(), "doc", "left_semi")
    )
    texts = docs.select(_row_key(), "text").join(members, "row_key").select("doc", "text")
    texts = materialize(texts.dropDuplicates(["doc"]))
    buckets = _matchable(shared, texts, percent)
    near = _links_to_least_edited(buckets)
    links = _confirmed(near, texts, percent)

    groups = connected_components(links, "a", "b")
    placed = buckets.join(groups.withColumnRenamed("node", "doc"), "doc", "left").select(
        "bucket", "doc", "n", "own", "sketch", F.coalesce("component", "doc").alias("component")
    )
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    placed = materialize(placed.join(mixed.select("bucket"), "bucket", "left_semi"))
    across = (
        placed.alias("a").join(
            placed.alias("b"), F.expr("a.bucket = b.bucket and a.doc < b.doc and a.component != b.component") & _may_match(percent)
        )
        .select(F.col("a.doc").alias("a"), F.col("b.doc").alias("b")).distinct()
        .join(near, ["a", "b"], "left_anti")
    )
    links = links.union(_confirmed(across, texts, percent))

    similar = (
        links.join(members.select(F.col("doc").alias("a"), F.col("doc_id").alias("id_a")), "a")
        .join(members.select(F.col("doc").alias("b"), F.col("doc_id").alias("id_b")), "b")
        .where("id_a != id_b").select("id_a", "id_b")
    )
    firsts = distinct.select("n", "digest", F.col("doc_id").alias("id_a"))
    equal = linkable.join(firsts, ["n", "digest"]).where("doc_id > id_a").select("id_a", F.col("doc_id").alias("id_b"))
    groups = connected_components(similar.union(equal), "id_a", "id_b")
    return (
        signed.select("doc_id", F.col("n").alias("n_shingles"))
        .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)))
    )


def drop_near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest doc_id.

    Rows repeated exactly (doc_id and text) stay once.  Rows without doc_id stay.
    """
    groups = materialize(near_duplicate_groups(docs, percent).select("doc_id", "kept"))
    gone = broadcast_if_small(groups.where("not kept").select("doc_id").distinct())
    left = docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
    repeated = groups.where("kept and doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    repeated = materialize(repeated)
    if repeated.isEmpty():
        return left
    repeated = broadcast_if_small(repeated)
    once = left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return left.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(once.select(*docs.columns))
