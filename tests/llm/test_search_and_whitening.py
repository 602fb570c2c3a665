"""Ranked search and whitening against brute force and on odd rows.  All rows are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from reelstats.llm import embedding_whitening, jobs, lexical_search


def _words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def _ranking(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    split = [(i, Counter(_words(text))) for i, text in docs]
    holding = sum(1 for _, c in split if c)
    total = sum(sum(c.values()) for _, c in split)
    holders = Counter(word for _, c in split for word in c)
    found = []
    for item, text in items:
        scores = []
        for doc, counts in split:
            length = 25 + (75 * sum(counts.values()) * holding) // max(total, 1)
            score = sum(
                repeats * math.floor(1000 * math.log((2 * holding + 2) / (2 * holders[w] + 1)))
                * ((10**9 * counts[w]) // (1000 * counts[w] + 8 * length))
                for w, repeats in Counter(_words(text)).items() if w in counts
            )
            scores += [(-score, doc)] if score > 0 else []
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    rng = random.Random(8)
    vocabulary = [f"w{i}é" if i % 5 == 0 else f"W{i}" for i in range(300)]
    common = rng.choices(vocabulary[:8], k=40)
    texts = [None, "", "...", "one", "x" * 5000, "Ünï 漢字 🙂", " ".join(rng.choices(vocabulary, k=20_000))]
    texts += [", ".join(rng.choices(vocabulary, k=rng.randint(1, 60)) + common) for _ in range(200)]
    return list(enumerate(texts + texts[-1:] * 60))


@pytest.mark.parametrize("k", [1, 10, 1000])
def test_search_equals_brute_force(spark, texts, k):
    items = [("a", "w1 W1 w250é"), ("b", "w3, w4; nowhere"), ("c", None), ("d", "nowhere"), ("e", "漢字 one"), (None, "W2"),
             ("long", texts[50][1])]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in texts], "doc_id long, text string, query string, rank int").repartition(7)
    found = lexical_search.best_documents(docs, spark.createDataFrame(items, "item_id string, text string"), k)
    expected = _ranking(texts, [(i or "", t) for i, t in items], k)
    assert sorted((r.item_id or "", r["rank"], r.doc_id, r.score) for r in found.collect()) == expected


def test_search_in_blocks_and_on_empty_tables(spark, texts, monkeypatch):
    items = [(i, f"w{i} W{i + 1} w5é") for i in range(9)] + [(3, "w3 W4 w5é")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    queries = spark.createDataFrame(items, "item_id int, text string")
    whole = sorted(map(tuple, lexical_search.best_documents(docs, queries).collect()))
    assert whole == _ranking(texts, items[:9], 10)
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 250)
    assert sorted(map(tuple, lexical_search.best_documents(docs, queries).collect())) == whole
    assert lexical_search.best_documents(docs.limit(0), queries).count() == 0
    assert lexical_search.best_documents(docs, queries.limit(0)).count() == 0


def test_bounds_are_never_below_scores(texts):
    import pyarrow as pa

    sketches = lexical_search.Sketches(pa.array([t for _, t in texts]), 250, 30_000)
    (words, repeats), = lexical_search._query_words([texts[60][1]])
    scores = sketches.scores(np.arange(len(texts)), words, repeats)
    assert (sketches.bounds(words, repeats) >= scores).all() and scores.max() > 0


def _table(kind: str) -> np.ndarray:
    rng = np.random.default_rng(2)
    tables = {
        "full": rng.normal(size=(300, 12)) * np.arange(1, 13),
        "three directions": rng.normal(size=(300, 3)) @ rng.normal(size=(3, 12)),
        "equal deviations": np.vstack([np.eye(12), -np.eye(12)]),
        "mostly copies": np.vstack([np.ones((200, 12)), rng.normal(size=(40, 12))]),
    }
    return tables[kind]


@pytest.mark.parametrize("kind", ["full", "three directions", "equal deviations", "mostly copies"])
def test_components_equal_a_full_decomposition(kind):
    rows = _table(kind) - _table(kind).mean(axis=0)
    expected = np.linalg.svd(rows)[1][:8]
    expected = expected[expected > 1e-5 * expected[0]]
    components, deviations = embedding_whitening.bidiagonalise(lambda w: rows.T @ (rows @ w), 12, 8, (rows**2).sum())
    assert np.allclose(deviations, expected, rtol=1e-9)
    assert np.allclose(components.T @ rows.T @ rows @ components, np.diag(expected**2), atol=1e-8 * expected[0] ** 2)


def _report(spark, folder, rows: list[tuple]) -> list:
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int").write.mode("overwrite").parquet(f"{folder}/embeddings.parquet")
    return jobs.whitened_vectors(spark, str(folder)).collect()


def test_whitened_vectors_report(spark, tmp_path):
    values = _table("full")[:80].astype(np.float32)
    odd = [(900, None, 0), (901, [float("nan")] * 12, 0), (902, [float("inf")] + [0.0] * 11, 0), (903, [None] * 12, 0), (904, [], 0)]
    found = _report(spark, tmp_path, [(i, v.tolist(), 7) for i, v in enumerate(values)] + odd)
    whole = np.floor(64 * values.astype(float)).astype(int) + 1_000_000
    centred = 80 * whole - whole.sum(axis=0)
    assert len(found) == 80 * 12 and {r.n for r in found} == {80} and {r.component for r in found} == set(range(1, 13))
    assert {(r.vec_id, r.deviation) for r in found} == set(enumerate((centred**2).sum(axis=1).tolist()))
    variances = np.linalg.eigvalsh(np.cov(centred.T / 80, bias=True))[::-1]
    shares = dict((r.component, r.explained) for r in found)
    assert np.allclose([shares[c] for c in range(1, 13)], variances / variances.sum(), rtol=1e-9)
    whitened = np.zeros((80, 12))
    for r in found:
        whitened[r.vec_id, r.component - 1] = r.whitened
    error = np.abs(np.cov(whitened.T, bias=True) - np.eye(12)).max()
    assert error < 1e-9 and {r.identity_error for r in found}.pop() < 1e-9


def test_vectors_without_variance_give_no_rows(spark, tmp_path):
    assert _report(spark, tmp_path / "equal", [(i, [0.5, 2.0], 0) for i in range(9)]) == []
    assert _report(spark, tmp_path / "none", [(1, None, 0)]) == []
