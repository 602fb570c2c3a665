"""Text likelihoods against brute force and the laws of probability.  All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from reelstats.llm import context_mixing, jobs, word_chances


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("aeiou ñKLm漢", k=rng.randint(2, 7))) for _ in range(150)]
    odd = [None, "", " \n\t ", "Word", "🙂" * 2000, "\x00\x7f", " ".join(rng.choices(vocabulary, k=30_000))]
    return list(enumerate(odd + [" ".join(rng.choices(vocabulary, k=rng.randint(1, 90))) for _ in range(150)] + ["same Words here"] * 40))


def _tokens(text: str | None) -> list[str | None]:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split() + [None]


@pytest.mark.parametrize("sent_words", [word_chances.MOST_SENT_WORDS, 10])
def test_report_equals_brute_force(spark, texts, tmp_path, monkeypatch, sent_words):
    monkeypatch.setattr(word_chances, "MOST_SENT_WORDS", sent_words)
    rows = [(i, t, "clash") for i, t in texts] + [(7, texts[7][1], "clash")]
    spark.createDataFrame(rows, "doc_id long, text string, key string").repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    kept_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in texts}
    counts = Counter(w for i, t, _ in rows if not kept_out[i] for w in _tokens(t))
    total, different = sum(counts.values()), len(counts)
    found = jobs.document_likelihoods(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in found) == sorted(i for i, _, _ in rows)
    for r in found:
        words = _tokens(texts[r.doc_id][1])
        base = sum(math.log10((counts[w] + 1) / (total + different + 1)) for w in words)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            kept_out[r.doc_id], len(words), sum(w in counts for w in words), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0


def test_runs_hold_each_byte_and_those_before_it():
    runs, begins = context_mixing.byte_runs(pa.array(["Abcdefgh", None, "x"]))
    expected = []
    for text in (b"abcdefgh", b"", b"x"):
        row = bytes(5) + text + b"\xff"
        expected += [int.from_bytes(row[at : at + 6]) for at in range(len(row) - 5)]
    assert runs.tolist() == expected and begins.tolist() == [0, 9, 10, 12]


def test_chances_of_all_next_bytes_add_up_to_one_and_learning_pays(spark, texts):
    frame = spark.createDataFrame([(t,) for _, t in texts[7:140]], "text string")
    model = context_mixing.fit_bits(frame)
    for before in (b"\0\0\0\0\0", b"words", "漢a".encode() + b" ", b"never"):
        runs = np.array([int.from_bytes(before[-5:] + bytes([last])) for last in range(256)], np.uint64)
        assert math.isclose((2.0 ** -model.mixer.bits(runs)).sum(), 1, rel_tol=1e-9)
    new = [t for _, t in texts[140:157]]
    scored = context_mixing.with_text_bits(spark.createDataFrame([(t, 0.5) for t in new], "text string, text_bits double"), model)
    spent = sum(r.text_bits for r in scored.collect())
    data = "\xff".join(new).encode().lower()
    by_frequency = -sum(n * math.log2(n / len(data)) for n in Counter(data).values())
    assert spent < 0.75 * by_frequency


def test_without_training_texts_every_bit_is_a_guess(spark, texts):
    docs = spark.createDataFrame(texts[:5], "doc_id long, text string")
    model = context_mixing.fit_bits(docs.select("text").limit(0))
    bits = {r.doc_id: r.text_bits for r in context_mixing.with_text_bits(docs, model).collect()}
    assert math.isclose(bits[0], 8) and math.isclose(bits[1], 8) and math.isclose(bits[3], 40)
    scored = word_chances.with_word_chances(docs, word_chances.count_words(docs.select("text").limit(0)))
    assert {tuple(r.word_chances)[1:] for r in scored.collect()} == {(0, 0.0)}
    assert context_mixing.with_text_bits(docs.limit(0), model).count() == 0


def test_remembered_results_equal_computed_ones():
    keys = np.random.default_rng(1).integers(0, 5000, 20_000).astype(np.uint64)
    remembered = context_mixing.Remembered(lambda k: k * 2.0, bits=6)
    for part in np.split(keys, 10):
        assert (remembered(part) == part * 2.0).all()
