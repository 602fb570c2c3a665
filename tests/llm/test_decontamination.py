"""Test items in documents against brute force.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest

from reelstats.llm import decontamination, jobs


def _words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def _expected(docs: list[tuple], items: list[tuple]) -> dict[int, tuple]:
    windows: dict[tuple, set[str]] = {}
    for item, text in items:
        words = _words(text)
        for at in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[at : at + 13]), set()).add(str(item))
    sizes = {len(w) for w in windows}
    out = {}
    for doc, text in docs:
        words, hit, names = _words(text), set(), set()
        for at in range(len(words)):
            for size in sizes:
                found = windows.get(tuple(words[at : at + size]), set()) if at + size <= len(words) else set()
                names |= found
                hit |= set(range(at, at + size)) if found else set()
        digest = sha256(",".join(sorted(names)).encode()).hexdigest()
        out[doc] = (len(words), len(hit), len(names), digest, bool(hit) and 20 * len(hit) >= len(words))
    return out


@pytest.fixture(scope="module")
def tables() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(12)
    vocabulary = [f"w{i}é" if i % 6 == 0 else f"W{i}" for i in range(500)]
    say = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(i, say(rng.randint(14, 60))) for i in range(60)] + [(60, "w1, w2!"), (61, None), (62, "..."), (63, "w7")]
    docs: list[tuple] = [(0, None), (1, ""), (2, "..."), (3, "w1 W2"), (4, "W7 w7-w7")]
    for i in range(5, 120):
        parts = [say(rng.randint(0, 200))]
        for _ in range(rng.randint(0, 3)):  # pieces of items, side by side or apart
            words = rng.choice(items[:60])[1].split()
            at = rng.randrange(len(words))
            parts += [", ".join(words[at : at + rng.randint(5, 40)]).upper(), say(rng.choice([0, 0, 30]))]
        docs.append((i, " ".join(parts)))
    return docs + [(i, docs[30][1]) for i in range(120, 160)], items


@pytest.mark.parametrize("automaton_bytes", [decontamination.AUTOMATON_BYTES, 3000])
def test_report_equals_brute_force_for_any_number_of_automata(spark, tables, tmp_path, monkeypatch, automaton_bytes):
    monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", automaton_bytes)
    docs, items = tables
    spark.createDataFrame(docs, "doc_id long, text string").repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in jobs.benchmark_overlap(spark, str(tmp_path)).collect()}
    assert found == _expected(docs, items)


def test_spans_are_the_same_for_any_number_of_automata(spark, tables, monkeypatch):
    docs = spark.createDataFrame([(*row, "clash", 1) for row in tables[0]], "doc_id long, text string, key string, found int")
    items = spark.createDataFrame(tables[1], "item_id long, text string")
    scan = lambda: sorted(map(tuple, decontamination.test_passages(docs, items).collect()))
    whole = scan()
    monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", 1500)
    assert scan() == whole and any(len(row[-1].spans) > 1 for row in whole)


def test_more_different_words_than_letters(spark):
    """An automaton has 1.1 million letters; these items have more words."""
    items = spark.range(60).selectExpr("id as item_id", "array_join(transform(sequence(id * 20000, id * 20000 + 19999), x -> hex(x)), ' ') as text")
    text = " ".join(f"{i:X}" for i in range(1_190_000, 1_190_050))
    docs = spark.createDataFrame([(1, f"start {text} end"), (2, "nothing")], "doc_id long, text string").coalesce(1)
    found = {r.doc_id: r.test_passages for r in decontamination.test_passages(docs, items).collect()}
    assert (found[1].n_hit, found[1]["items"], found[1].contaminated) == (50, ["59"], True)
    assert found[2].n_hit == 0


def test_empty_tables(spark, tables):
    docs, items = spark.createDataFrame(tables[0], "doc_id long, text string"), spark.createDataFrame(tables[1], "item_id long, text string")
    assert decontamination.test_passages(docs.limit(0), items).count() == 0
    assert decontamination.drop_contaminated(docs, items.limit(0)).count() == len(tables[0])
