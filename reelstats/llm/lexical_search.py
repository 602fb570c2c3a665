"""Rank whole documents for many queries by the words they share, exactly.

A word counts more the fewer documents hold it, and more the oftener a document
repeats it relative to that document's length.  What a word adds to a document's
score, apart from the word's weight, is the document's *impact* for that word.

Scoring every document for every query would look up every query word in every
document's word list.  Instead the impacts of a document are folded into a sketch:
each word is hashed to a cell, and a cell keeps the largest impact that falls into
it.  Reading the cells of a query's words gives a score that the document can't
exceed.  Documents are then scored exactly from the highest bound downwards, until
the bound falls below the worst of the best scores found.  A sketch has cells in
proportion to the document's distinct words, so that bounds are equally sharp for
short and long documents.

Documents are read twice, once to count words and once to rank, and never shuffled.
Each task keeps the best few documents of each query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.llm.words import ALPHANUMERIC, find_words, text_parts

# Sketch cells for each distinct word of a document.
CELLS_PER_WORD = 16
# Text of the queries that are answered in one pass over the documents.
BLOCK_BYTES = 4 * 1024 * 1024
# Documents scored between two looks at the worst score that still counts; grows as the search goes on.
_FIRST_SCORED = 16


def _unsigned(array: pa.Array) -> np.ndarray:
    return array.to_numpy(zero_copy_only=False)


class Sketches:
    """Distinct words of each text with their impacts, and the folded maxima."""

    def __init__(self, texts: pa.Array, documents: int, total_words: int):
        words = find_words(texts, ALPHANUMERIC)
        lengths = words.counts
        limits = words.first.tolist()
        distinct = [np.unique(words.hashes[a:b], return_counts=True) for a, b in zip(limits, limits[1:])]
        sizes = np.array([len(h) for h, _ in distinct], np.int64)
        self.first = np.concatenate([[0], np.cumsum(sizes)])
        self.words = np.concatenate([h for h, _ in distinct])
        # Text number above the leading bits of each word: ascending, so that one search finds words of many texts.
        self.text_bits = np.uint64(len(sizes).bit_length())
        self.keys = self._key(np.repeat(np.arange(len(sizes)), sizes), self.words)
        repeats = np.concatenate([c for _, c in distinct]).astype(np.int64)
        length_part = 25 + (75 * lengths.astype(np.int64) * documents) // max(total_words, 1)
        self.impacts = (1_000_000_000 * repeats) // (1000 * repeats + 8 * np.repeat(length_part, sizes))

        cells = 1 << np.ceil(np.log2(np.maximum(sizes * CELLS_PER_WORD, 2))).astype(np.int64)
        self.base = np.cumsum(cells) - cells
        self.mask = (cells - 1).astype(np.uint64)
        self.cells = np.zeros(int(cells.sum()), np.int64)
        np.maximum.at(self.cells, self._cell(np.repeat(np.arange(len(sizes)), sizes), self.words), self.impacts)

    def _cell(self, text: np.ndarray, words: np.ndarray) -> np.ndarray:
        return self.base[text] + (words & self.mask[text]).astype(np.int64)

    def _key(self, text: np.ndarray, words: np.ndarray) -> np.ndarray:
        return (text.astype(np.uint64) << (np.uint64(64) - self.text_bits)) | (words >> self.text_bits)

    def bounds(self, words: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """For each text, a score that it can't exceed."""
        texts = np.arange(len(self.base))[:, None]
        return self.cells[self._cell(texts, words[None, :])] @ weights

    def scores(self, texts: np.ndarray, words: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The exact scores of some texts."""
        total = np.zeros((len(texts), len(words)), np.int64)
        at = np.searchsorted(self.keys, self._key(texts[:, None], words[None, :]))
        for step in (0, 1):  # two words of a text may agree in their leading bits
            near = np.minimum(at + step, len(self.words) - 1)
            same = (self.words[near] == words) & (near >= self.first[texts, None]) & (near < self.first[texts + 1, None])
            total[same] = self.impacts[near[same]]
        return total @ weights


class Best:
    """The ``k`` highest scores so far as pairs (-score, id), best first."""

    def __init__(self, k: int):
        self.k, self.rows = k, []

    @property
    def least(self) -> int:
        """Lower scores can't get in any more."""
        return -self.rows[-1][0] if len(self.rows) == self.k else 1

    def add(self, rows: list[tuple[int, int]]) -> None:
        self.rows = sorted(self.rows + [r for r in rows if r[0] < 0])[: self.k]


def rank_texts(sketches: Sketches, ids: np.ndarray, words: np.ndarray, weights: np.ndarray, best: Best) -> int:
    """Enter the texts that are among the best for a query; returns how many had to be scored."""
    bounds = sketches.bounds(words, weights)
    open_ = np.flatnonzero(bounds >= best.least)
    open_ = open_[np.argsort(-bounds[open_], kind="stable")]
    done, step = 0, _FIRST_SCORED
    while done < len(open_) and bounds[open_[done]] >= best.least:
        some = open_[done : done + step]
        some = np.sort(some[bounds[some] >= best.least])
        best.add(list(zip((-sketches.scores(some, words, weights)).tolist(), ids[some].tolist())))
        done += step
        step *= 2
    return done


def _query_words(texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
    """The distinct words of each query and how often it repeats them."""
    words = find_words(pa.array(texts, pa.string()), ALPHANUMERIC)
    limits = words.first.tolist()
    return [np.unique(words.hashes[a:b], return_counts=True) for a, b in zip(limits, limits[1:])]


def _word_counts(docs: DataFrame, vocabulary: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Number of documents with words, of all their words, and of documents that hold each word of ``vocabulary``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        holders = np.zeros(len(wanted) + 2, np.int64)  # the last two: documents, words
        for batch in batches:
            for part in text_parts(batch.column(0)):
                words = find_words(part, ALPHANUMERIC)
                at = np.minimum(np.searchsorted(wanted, words.hashes), len(wanted) - 1)
                known = wanted[at] == words.hashes
                pairs = np.unique(words.text_of_word()[known] * len(wanted) + at[known])
                holders[:-2] += np.bincount(pairs % len(wanted), minlength=len(wanted))
                holders[-2:] += np.count_nonzero(words.counts), len(words.start)
        some = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(holders[some])], ["word", "n"])

    counted = docs.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(len(vocabulary) + 2, np.int64)
    totals[_unsigned(counted["word"])] = _unsigned(counted["n"])
    return int(totals[-2]), int(totals[-1]), totals[:-2]


def _search_block(docs: DataFrame, texts: list[str | None], k: int) -> DataFrame | None:
    """Rows ``(query, doc_id, score)``: each task's best documents for each query, by its place in ``texts``."""
    queries = _query_words(texts)
    vocabulary = np.unique(np.concatenate([words for words, _ in queries]))
    if not len(vocabulary):
        return None
    documents, total_words, holders = _word_counts(docs, vocabulary)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    weights[holders == 0] = 0
    weighed = []
    for query, (words, repeats) in enumerate(queries):
        weight = weights[np.searchsorted(vocabulary, words)] * repeats
        if weight.any():
            weighed.append((query, words[weight > 0], weight[weight > 0]))
    shared = docs.sparkSession.sparkContext.broadcast(weighed)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {query: Best(k) for query, _, _ in shared.value}
        for batch in batches:
            ids, done = _unsigned(batch.column(0)), 0
            for part in text_parts(batch.column(1)):
                sketches = Sketches(part, documents, total_words)
                for query, words, weight in shared.value:
                    rank_texts(sketches, ids[done : done + len(part)], words, weight, best[query])
                done += len(part)
        rows = [(query, doc, -score) for query, found in best.items() for score, doc in found.rows]
        columns = list(zip(*rows)) or [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(rank, "query bigint, doc_id bigint, score bigint")


def _blocks(queries: DataFrame) -> Iterator[list]:
    block, size = [], 0
    for row in queries.toLocalIterator():
        block.append(row)
        size += len(row["text"] or "") + 100
        if size > BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Rows ``(item_id, rank, doc_id, score)``: the ``k`` best of ``docs(doc_id, text)`` per query ``(item_id, text)``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z in lower
    case.  Equal scores go to the smaller doc_id; scores of 0 don't count.  A query
    without words, or whose words no document holds, gives no row.  Null and empty
    texts hold no words.  Rows without doc_id take no part, and rows that share one
    are ranked each.  Equal queries are answered once; different texts under one
    item_id are ranked each.  Further columns are not read.  Long query tables are
    answered in blocks, with two passes over the documents each.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where("doc_id is not null")
    queries = queries.select("item_id", "text").distinct()
    item_type = queries.schema["item_id"].dataType.simpleString()
    result = spark.createDataFrame([], f"item_id {item_type}, rank int, doc_id bigint, score bigint")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    for block in _blocks(queries):
        found = _search_block(docs, [row["text"] for row in block], k)
        if found is None:
            continue
        names = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(block)], f"query bigint, item_id {item_type}")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        result = result.union(ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return result
