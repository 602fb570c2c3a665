"""Text operators against brute force and on odd rows.  All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelstats.llm import (
    decontamination,
    language_id,
    licenses,
    mixing,
    near_duplicates,
    nearest_vectors,
    quality,
    repeated_passages,
    url_filter,
)
from reelstats.llm.words import ALPHANUMERIC, AS_WRITTEN, find_words, run_hashes, run_starts

# The last column has a name that operators use for columns of their own.
DOCS = "doc_id long, text string, source string, lang string, row string"
VOCABULARY = [f"w{i}é" if i % 7 == 0 else f"W{i}" for i in range(400)]


def _text(rng: random.Random, n: int) -> str:
    return " ".join(rng.choices(VOCABULARY, k=n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Copies, edited copies, shared passages, and odd texts."""
    rng = random.Random(4)
    out: list[str | None] = [None, "", " \n\t ", "one", "one two three", "one two three", "x" * 5000, "Ünï çödé 漢字 🙂"]
    for _ in range(12):
        base = _text(rng, rng.randint(30, 150))
        out += [base, base, base.upper()]
        for edits in (1, 2, 4, 9):
            words = base.split()
            for _ in range(edits):
                words[rng.randrange(len(words))] = f"new{rng.random()}"
            out.append("\t".join(words))
    passage = _text(rng, 45)
    out += [f"{_text(rng, 30)} {passage} {_text(rng, 9)} {passage}" for _ in range(6)]
    out.append(_text(rng, 20_000))
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 9 == 0 else f"s{i % 4}", "en", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(5)


def test_words_equal_split(texts):
    words = find_words(pa.array(texts), AS_WRITTEN)
    data = words.data.tobytes()
    found = [data[a:b] for a, b in zip(words.start.tolist(), words.end.tolist())]
    assert found == [w for t in texts for w in (t or "").encode().split()]
    assert words.counts.tolist() == [len((t or "").encode().split()) for t in texts]
    assert len(set(words.hashes.tolist())) == len(set(found))
    runs = run_hashes(words.hashes, 3)[run_starts(words.first, 3)]
    expected = [tuple(w[i : i + 3]) for t in texts for w in [(t or "").split()] for i in range(len(w) - 2)]
    assert len(runs) == len(expected) and len(set(runs.tolist())) == len(set(expected))


def _shingles(text: str | None) -> set:
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def test_near_duplicates_equal_brute_force(docs, texts):
    sets = [_shingles(t) for t in texts]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in rows) == [(i, len(s), group[i]) for i, s in enumerate(sets)]
    kept = near_duplicates.drop_near_duplicates(docs.union(docs.where("doc_id in (1, 8)")))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, g in enumerate(group) if g == i]


def test_repeated_passages_equal_brute_force(docs, texts):
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                gone[at : at + 20] = [True] * 20
            seen.add(window)
        kept = b" ".join(w for w, g in zip(words, gone) if not g)
        expected[i] = (len(words), sum(gone), sha256(kept).hexdigest(), kept)
    rows = repeated_passages.repeated_passage_report(docs).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == {i: e[:3] for i, e in expected.items()}
    rows = repeated_passages.drop_repeated_passages(docs).collect()
    assert {r.row for r in rows} == {"clash"}
    cut = {r.doc_id: r.text for r in rows}
    assert set(cut) == {i for i, e in expected.items() if not e[1] or e[1] < e[0]}
    assert all(b" ".join((t or "").encode().split()) == expected[i][3] for i, t in cut.items())


def test_test_items_are_found_where_they_stand(spark, docs):
    item = "What IS the third, longest river of the made-up land beyond Seven hills?"
    items = spark.createDataFrame([(1, item), (2, None), (3, "Short one"), (4, "...")], "item_id long, text string")
    rows = [(1, f"Intro. {item.upper()} End", "s", "en", ""), (2, "a short; ONE b", "s", "en", ""), (3, None, "s", "en", ""),
            (4, "shorts ones", "s", "en", "")]
    found = {r.doc_id: r.test_passages for r in decontamination.test_passages(spark.createDataFrame(rows, DOCS), items).collect()}
    assert found[1].items == ["1"] and [rows[0][1][s.start : s.end] for s in found[1].spans] == [item.upper()[:-1]]
    assert (found[2].n_words, found[2].n_hit, found[2].items, found[2].contaminated) == (4, 2, ["3"], True)
    assert [found[i].n_hit for i in (3, 4)] == [0, 0]
    clashing = docs.withColumn("test_passages", F.lit("clash"))
    clean = decontamination.drop_contaminated(clashing, items.where("item_id = 1"))
    assert clean.columns == clashing.columns and clean.where("test_passages = 'clash'").count() == docs.count()
    assert decontamination.normalised_words("A-b é1") == [b"a", b"b", "é1".encode()] and ALPHANUMERIC[65] == 97


def test_mixture_meets_targets(spark, docs, texts):
    rows = mixing.mixture(docs).collect()
    assert sum(r["size"] for r in rows) == sum(len((t or "").encode().split()) for t in texts)
    assert all(r.taken in (0, r["size"], 2 * r["size"]) and len(r.moments) == r.copies for r in rows)
    many = spark.range(4000).selectExpr("id doc_id", "repeat('w ', cast(id % 50 as int)) text", "if(id % 3 = 0, 'b', 'a') source")
    by_source = {r.source: (r.source_size, r.target) for r in mixing.mixture(many).collect()}
    total = sum(size for size, _ in by_source.values())
    taken = {r[0]: r[1] for r in mixing.mixture(many).groupBy("source").sum("taken").collect()}
    assert sum(t for _, t in by_source.values()) == pytest.approx(1.5 * total)
    assert by_source["a"][1] == pytest.approx(min(2 * by_source["a"][0], 1.5 * total * 5 / 7))
    assert all(taken[s] == pytest.approx(t, rel=0.01) for s, (_, t) in by_source.items())
    order = [r.training_moment for r in mixing.training_order(many).select("training_moment").collect()]
    assert order == sorted(order) and 0 <= order[0] and order[-1] <= 1
    twice = mixing.training_order(many.union(many)).groupBy("doc_id", "training_moment").count()
    assert twice.where("count != 2").count() == 0
    clashing = docs.selectExpr("*", "'d' digest", "'m' moments", "'t' training_moment")
    mixed = mixing.training_order(clashing)
    assert mixed.columns == clashing.columns and mixed.where("row != 'clash' or digest != 'd' or moments != 'm'").count() == 0


def _sentences(rng: random.Random, letters: str) -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(40))


def test_languages_are_told_apart(spark):
    rng = random.Random(2)
    alphabets = {"aa": "abcdeé", "bb": "defghö", "cc": "каbdл"}
    rows = [(i, _sentences(rng, alphabets[l]), "s", l, "") for i, l in enumerate(sorted(alphabets) * 40)]
    frame = spark.createDataFrame(rows, DOCS)
    models = language_id.fit_languages(frame.where("doc_id < 90"))
    told = language_id.identify(frame.where("doc_id >= 90"), models).select("lang", "language.*").collect()
    assert all(r.lang == r.nearest and 0.5 < r.score <= 1 for r in told)
    some = models.scores[4][:, 0][np.exp(models.scores[4][:, 0]) > 0.1]
    assert len(some) and (some <= 0).all()
    odd = spark.createDataFrame([(1, None, "s", None, ""), (2, "12 !", "s", None, ""), (3, "漢字" * 50, "s", None, "")], DOCS)
    assert [r.language.name for r in language_id.identify(odd, models).orderBy("doc_id").collect()] == ["und"] * 3
    assert language_id.fit_languages(odd) is None and language_id.identify(odd, None).count() == 3


def test_limits_rest_on_all_training_texts(spark):
    rng = random.Random(2)  # words made up for the test
    word = lambda letters: "".join(rng.choice(letters) for _ in range(rng.randint(2, 8)))
    rows = [(i, " ".join(word("abcdeo" if i % 2 else "oprstu") for _ in range(rng.randint(1, 12))), "one" if i % 2 else "two") for i in range(4000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = language_id.fit_languages(frame)
    bits: dict[str, list[float]] = {"one": [], "two": []}
    for r in language_id.identify(frame, models).collect():
        if r.language.nearest == r.lang:
            bits[r.lang].append(r.language.bits)
    for language, limit in zip(models.languages, models.limits):
        own = sorted(bits[language])
        assert limit == own[math.ceil(language_id.ACCEPTED * len(own)) - 1]


def test_all_sequences_count_and_split_models_agree(spark):
    rng = random.Random(5)
    ideographs = "".join(map(chr, range(0x4E00, 0x5600)))
    rows = [(i, "".join(rng.choices(ideographs, k=1500)), "s", "zh", "") for i in range(80)]
    rows += [(100 + i, _sentences(rng, "abcdeé"), "s", "aa", "") for i in range(40)] + [(200, None, "s", None, ""), (201, "1 !", "s", None, "")]
    frame = spark.createDataFrame(rows, DOCS)
    whole = language_id.fit_languages(frame)
    assert len(whole.codes[4]) > 110_000
    split = language_id.fit_languages(frame, part_cells=60_000)
    assert split.parts > 2 and split.limits == pytest.approx(whole.limits, rel=1e-5)
    split.limits = whole.limits = None
    one, other = ({r.doc_id: r for r in language_id.identify(frame, m).collect()} for m in (whole, split))
    assert one.keys() == other.keys()
    for i, row in one.items():
        assert row[:5] == other[i][:5] and row.language[:2] == other[i].language[:2]
        assert row.language[2:] == pytest.approx(other[i].language[2:], rel=1e-4)


def test_quality_model_learns_and_its_identity_holds(spark):
    rng = random.Random(3)
    good = [(i, _text(rng, 60).lower(), "s", "en", "") for i in range(0, 300, 2)]
    bad = [(i, " ".join(["SPAM!!"] * 40 + [_text(rng, 20)]), "s", "en", "") for i in range(1, 300, 2)]
    frame = spark.createDataFrame(good + bad + [(900, None, "s", "en", "")], DOCS)
    labels = spark.range(200).selectExpr("id doc_id", "cast(id % 2 = 0 as int) quality")
    model = quality.fit_quality(frame, labels)
    scored = quality.with_quality(frame, model).collect()
    assert all((r.quality_score >= 0.3) == (r.doc_id % 2 == 0) for r in scored if 200 <= r.doc_id < 900)
    assert all(0 <= r.quality_score <= 1 for r in scored)
    words, dense = np.array([3, 5, 5]), np.full((1, model.n_dense), 0.2, np.float32)
    x = np.concatenate([np.full(3, 1 / 3), dense[0]])
    at = np.concatenate([words, np.arange(model.buckets, model.buckets + model.n_dense)])
    pairs = sum(model.vectors[at[i]] @ model.vectors[at[j]] * x[i] * x[j] for i in range(len(x)) for j in range(i))
    expected = 1 / (1 + np.exp(-(model.bias + model.weights[at] @ x + pairs)))
    assert model.scores(words, np.array([3]), dense)[0] == pytest.approx(expected, rel=1e-4)


def test_addresses_follow_the_longest_rule(spark):
    urls = {"https://a.Example.org/es/1": "block", "http://example.org/en/2": "allow", "http://example.org/en/12?x": "block",
            "http://x.com/fr/": "allow", "http://x.com/de/#a": "block", "http://notexample.org": None, None: None, "x": None}
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    rows = {r.page_id: r for r in url_filter.judge_addresses(pages).collect()}
    for i, (url, verdict) in enumerate(urls.items()):
        assert (rows[i].rule is None) == (verdict is None) and rows[i].verdict == (verdict or rows[i].verdict)
    assert rows[0].host == "a.example.org" and rows[4].path == "/de/" and (rows[6].host, rows[6].path) == ("", "")
    assert url_filter.judge_addresses(pages.where("page_id > 4")).where("verdict = 'allow'").count() == 3
    runs = spark.range(1).select(url_filter._runs(F.lit("a🙂"), F.lit("")).alias("r")).first().r
    assert runs == ["h^a🙂", "ha🙂$", "h^a🙂$"]
    long = pages.select("page_id", F.concat("url", F.repeat(F.lit("/x"), 200_000)).alias("url")).union(pages)
    assert url_filter.judge_addresses(long).where("verdict is null").count() == 0


def test_licences(spark):
    scan = licenses.LicenceScanner(licenses.default_rules()).scan
    full = scan("Licensed under the Apache License, Version 2.0. Also CC-BY-SA 4.0, mit license")
    assert full["base_labels"] == ["apache", "cc-by", "mit"] and (full["n_base"], full["first_word"]) == (3, 3)
    assert {"apache-2.0", "cc-by-sa"} <= set(full["labels"]) and "apache-1.1" not in full["labels"]
    # The whole notice is one detection; the names inside it are suppressed.
    assert [d["first_word"] for d in full["detections"]].count(0) == 1 and 3 not in [d["first_word"] for d in full["detections"]]
    assert scan("summit licenses")["labels"] == [] and scan(None)["n_words"] == 0
    assert all(any(k in rule.pattern.pattern or k == "spdx" for k in rule.keywords) for rule in licenses.default_rules())


@pytest.mark.parametrize(("notice", "label"), [
    ("SPDX-License-Identifier: MIT", "mit"), ("SPDX-License-Identifier: GPL-2.0-only", "gpl-2.0"),
    ("Released under the MIT license", "mit"), ("License: MIT", "mit"), ("licensed under Expat", "mit"),
    ("BSD license", "bsd"), ("a BSD-style licence", "bsd"), ("distributed under the 3-clause BSD", "bsd-3-clause"),
    ("licensed under Apache 2.0", "apache-2.0"), ("License: Apache-2.0", "apache-2.0"), ("covered by the GNU GPL", "gpl"),
    ("licensed under LGPL", "lgpl"), ("available under the AGPL", "agpl"),
    *[(written, label) for label, forms in licenses.ABBREVIATIONS.items() for written in forms],
    *[(f"SPDX-License-Identifier: {name}", name.lower()) for name in licenses.IDENTIFIERS],
])
def test_short_notices_name_their_licence(notice, label):
    found = licenses.LicenceScanner(licenses.default_rules()).scan(f"Copyright 2020 A. Author. {notice}.")
    assert {d["label"] for d in found["detections"]} == {label} and found["score"] >= 0.7


def test_short_names_need_a_statement():
    scan = licenses.LicenceScanner(licenses.default_rules()).scan
    assert scan("She studied at MIT and ran Apache 2.4 on BSD; limits of the committee")["labels"] == []


def test_nearest_vectors_against_brute_force(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(3000, 32)) + 3 * rng.normal(size=(12, 32))[rng.integers(0, 12, 3000)]
    x[100:120] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000, None), (5001, [0.0] * 32), (5002, [float("nan")] * 32), (5003, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors.nearest_vectors(frame, frame.where("vec_id % 50 = 0")).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3000, 50):
        cosine = unit @ unit[q]
        cosine[q] = -2
        best = np.lexsort((np.arange(3000), -cosine.round(12)))[:5].tolist()
        mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [r for r, _, _ in mine] == [1, 2, 3, 4, 5] and all(s == pytest.approx(cosine[v]) for _, v, s in mine)
        hits += len(set(best) & {v for _, v, _ in mine})
        if q == 100:
            assert [v for _, v, _ in mine] == [101, 102, 103, 104, 105]
    assert hits / 300 >= 0.9


def test_neighbours_of_a_vector_that_fills_a_third_of_the_table(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "VECTORS_PER_LIST", 50)
    rng = np.random.default_rng(4)
    x = rng.normal(size=(3000, 32))
    x += 6 * rng.normal(size=(3, 32))[rng.integers(0, 3, 3000)]
    x[:1000] = x[0]
    x[1000:1040] = x[0] + 0.3 * rng.normal(size=(40, 32))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = nearest_vectors.nearest_vectors(frame, frame.where("vec_id between 990 and 1039")).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    right = 0
    for q in range(990, 1040):
        cosine = (unit @ unit[q]).round(9)
        cosine[q] = -2
        mine = [r.score for r in found if r.query_id == q]
        assert len(mine) == 5
        right += sum(score >= np.sort(cosine)[-5] - 1e-8 for score in mine)
    assert right / 250 >= 0.95


def test_lists_are_added_until_they_hold_enough_vectors():
    close = np.array([[0.9, 0.5, 0.1], [0.1, 0.5, 0.9]])
    chosen = nearest_vectors.lists_for(close, np.array([2, 3, 9]), 1, 6)
    assert [c.tolist() for c in chosen] == [[0, 1, 2], [2]]
    assert [len(c) for c in nearest_vectors.lists_for(close, np.array([1, 1, 1]), 1, 6)] == [3, 3]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert near_duplicates.drop_near_duplicates(none).count() == 0
    assert repeated_passages.repeated_passage_report(none).count() == 0
    assert mixing.training_order(none).count() == 0
    assert licenses.licence_notices(none).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.drop_low_quality(none, labels).count() == 0 and quality.drop_low_quality(docs, labels).count() == docs.count()
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert nearest_vectors.nearest_vectors(vectors, vectors).count() == 0
