"""Find passages of test questions and answers in documents.

A window is 13 consecutive words of a test item, or the whole item if it is
shorter.  All windows are compiled into one Aho-Corasick automaton whose letters
are the items' words, so a document is scanned once whatever the number of
items, and a match can't begin or end inside a word.  Words that no item holds
can't be part of a match and share one letter.

The automaton is sent to every task.  Items that hold more than ``AUTOMATON_BYTES`` of text
are divided over several automata, so that none outgrows a process.  Documents are then
scanned for one after the other, and what each finds is put together by text; only documents
with a passage of an item take part in that.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.words import ALPHANUMERIC
from reelstats.operators.joins import broadcast_if_small, materialize

WINDOW = 13
# Share of a document's words, in percent, from which found passages make it contaminated.
CONTAMINATED_PERCENT = 5
# Item text in one automaton, which takes about 160 times as much memory.  So little text has fewer different words
# than there are letters.
AUTOMATON_BYTES = 1024 * 1024

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORD = re.compile(WORD_PATTERN)
_TO_WORDS = bytes(ALPHANUMERIC).replace(b"\0", b" ")
_OTHER = "\0"

# A found passage: its words from ``start`` up to ``end``, and where these stand in the text.
RUNS = "array<struct<start: int, end: int, from: int, to: int>>"
FOUND = f"struct<n_words: bigint, items: array<string>, runs: {RUNS}>"


def normalised_words(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, A-Z in lower case."""
    return (text or "").encode().translate(_TO_WORDS).split()


class PassageFinder:
    """Test items compiled for scanning; ``items`` are pairs of an id and a text."""

    def __init__(self, items: list[tuple[str, str | None]], window: int = WINDOW):
        split = [(name, normalised_words(text)) for name, text in items]
        vocabulary = sorted({word for _, words in split for word in words})
        self.letters = {word: chr(i + 1 if i + 1 < 0xD800 else i + 0x801) for i, word in enumerate(vocabulary)}
        holders: dict[str, set[str]] = defaultdict(set)
        for name, words in split:
            letters = "".join([self.letters[w] for w in words])
            for at in range(max(1, len(letters) - window + 1) if letters else 0):
                holders[letters[at : at + window]].add(name)
        self.automaton = ahocorasick.Automaton()
        for passage, names in holders.items():
            self.automaton.add_word(passage, (len(passage), sorted(names)))
        if holders:
            self.automaton.make_automaton()
        self.empty = not holders

    def scan(self, text: str | None) -> tuple[int, list[str], list[tuple[int, int, int, int]]]:
        """Number of words, the items found, and the found passages as ranges of words and of characters."""
        words = normalised_words(text)
        if self.empty or not words:
            return len(words), [], []
        get = self.letters.get
        letters = "".join([get(w, _OTHER) for w in words])
        found, runs = set(), []
        for last, (length, names) in self.automaton.iter(letters):
            found.update(names)
            begin = last - length + 1
            while runs and begin <= runs[-1][1]:
                begin = min(begin, runs.pop()[0])
            runs.append((begin, last + 1))
        if not runs:
            return len(words), [], []
        limits = [m.span() for m in _WORD.finditer(text)]
        return len(words), sorted(found), [(a, b, limits[a][0], limits[b - 1][1]) for a, b in runs]


class _TestItems:
    """Test items as sent to the tasks; each Python process compiles them once."""

    def __init__(self, items: list[tuple[str, str | None]], window: int):
        self.items, self.window = items, window

    @cached_property
    def finder(self) -> PassageFinder:
        return PassageFinder(self.items, self.window)


def _automata(items: DataFrame) -> Iterator[list[tuple[str, str | None]]]:
    """Items in portions for one automaton each; a longer item comes alone."""
    portion, size = [], 0
    rows = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("name"), "text").distinct()
    for name, text in rows.toLocalIterator():
        if portion and size + len(text or "") > AUTOMATON_BYTES:
            yield portion
            portion, size = [], 0
        portion.append((name, text))
        size += len((text or "").encode())
    yield portion


def _scanner(docs: DataFrame, items: list[tuple[str, str | None]], window: int) -> Column:
    """What one automaton finds in ``text``."""
    shared = docs.sparkSession.sparkContext.broadcast(_TestItems(items, window))
    run_type = pa.struct([(name, pa.int32()) for name in ("start", "end", "from", "to")])

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = shared.value.finder
        for texts in batches:
            results = [finder.scan(t) for t in texts.to_pylist()]
            runs = [[dict(zip(("start", "end", "from", "to"), run)) for run in r[2]] for r in results]
            yield pa.StructArray.from_arrays(
                [pa.array([r[0] for r in results], pa.int64()), pa.array([r[1] for r in results], pa.list_(pa.string())),
                 pa.array(runs, pa.list_(run_type))],
                ["n_words", "items", "runs"],
            )

    scan.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(scan, FOUND).asNondeterministic()("text")


def _united(runs: Column) -> Column:
    """Runs in order, with those that overlap or touch made one."""

    def add(done: Column, run: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], run["end"]).alias("end"),
                          last["from"].alias("from"), F.greatest(last["to"], run["to"]).alias("to"))
        apart = last.isNull() | (last["end"] < run["start"])
        return F.when(apart, F.concat(done, F.array(run))).otherwise(
            F.concat(F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0))), F.array(longer)))

    return F.aggregate(F.array_sort(runs), F.array().cast(RUNS), add)


def _found_by_all(rows: DataFrame, portions: Iterable[list[tuple[str, str | None]]], window: int) -> DataFrame:
    """``rows(row, text)`` with the column ``found``, put together from what each portion's automaton finds."""
    # Equal texts hold the same passages.
    texts = rows.select(F.xxhash64("text").alias("key"), "text")
    hits = None
    for items in portions:
        found = texts.select("key", _scanner(rows, items, window).alias("found")).where(F.size("found.items") > 0)
        of_portion = materialize(found.groupBy("key").agg(F.first("found").alias("found")))
        hits = of_portion if hits is None else hits.unionByName(of_portion)
    together = lambda field: F.flatten(F.collect_list(f"found.{field}"))
    united = broadcast_if_small(hits.groupBy("key").agg(
        F.array_sort(F.array_distinct(together("items"))).alias("items"), _united(together("runs")).alias("runs")))
    n_words = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")
    found = F.struct(
        n_words.alias("n_words"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("runs", F.array().cast(RUNS)).alias("runs"),
    )
    return rows.withColumn("key", F.xxhash64("text")).join(united, "key", "left").select("row", found.alias("found"))


def test_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW,
                  percent: int = CONTAMINATED_PERCENT) -> DataFrame:
    """``docs`` with a struct column ``test_passages`` (replaced if present).

    Its fields: ``n_words``; ``n_hit``, the words inside any found window;
    ``items``, the sorted ids of items found; ``spans``, where found passages
    start and end in the text as written, in characters; and ``contaminated``,
    whether found words are at least ``percent`` of all.  Null and empty texts
    have no words and aren't contaminated.  Items without words are never
    found; an item_id that is null counts as the text ``null``.
    """
    rows = docs.select(F.struct(*[F.col(c) for c in docs.columns if c != "test_passages"]).alias("row"), "text")
    portions = _automata(items)
    first, second = next(portions), next(portions, None)
    if second is None:
        scanned = rows.withColumn("found", _scanner(docs, first, window))
    else:
        scanned = _found_by_all(rows, chain([first, second], portions), window)
    n_words, runs = F.col("found.n_words"), F.col("found.runs")
    n_hit = F.aggregate(runs, F.lit(0).cast("bigint"), lambda total, run: total + run["end"] - run["start"])
    spans = F.transform(runs, lambda run: F.struct(run["from"].alias("start"), run["to"].alias("end")))
    contaminated = (n_hit > 0) & (100 * n_hit >= percent * n_words)
    result = F.struct(n_words.alias("n_words"), n_hit.alias("n_hit"), F.col("found.items").alias("items"), spans.alias("spans"),
                      contaminated.alias("contaminated"))
    return scanned.select("row", result.alias("result")).select("row.*", F.col("result").alias("test_passages"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that repeat test items in a twentieth of their words or more."""
    scanned = test_passages(docs.select(F.struct("*").alias("row"), "text"), items)
    return scanned.where("not test_passages.contaminated").select("row.*")
