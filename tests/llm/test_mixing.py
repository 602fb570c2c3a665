"""Targets and the training order of a mix against a plain version.  All documents are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from reelstats.llm import mixing


def _shared_out(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Targets by handing out what full sources leave over, again and again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    targets, left, room = dict.fromkeys(order, 0.0), 1.5 * sum(sizes.values()), set(order)
    while left > 1e-9 and room:
        share = left / sum(weights[s] for s in room)
        for s in room:
            targets[s] += share * weights[s]
        left = sum(max(0.0, targets[s] - 2 * sizes[s]) for s in room)
        targets = {s: min(t, 2.0 * sizes[s]) for s, t in targets.items()}
        room = {s for s in room if targets[s] < 2 * sizes[s]}
    return targets


@pytest.mark.parametrize("n", [1, 2, 5, 300])
def test_targets_equal_repeated_sharing(spark, n):
    rng = random.Random(n)
    sizes = {None: 7} | {f"{rng.choice('aZé漢')}{i}": int(10 ** rng.uniform(0, 5)) for i in range(n - 1)}
    sizes |= {"no words": 0} if n > 2 else {}
    frame = spark.createDataFrame([(s, size // 2) for s, size in sizes.items()] + [(s, size - size // 2) for s, size in sizes.items()], "source string, size long")
    found = {r.source: r for r in mixing.source_targets(frame).collect()}
    assert {s: r.source_size for s, r in found.items()} == sizes
    assert {s: r.target for s, r in found.items()} == pytest.approx(_shared_out(sizes))


def test_a_moment_is_the_share_of_words_taken_before(spark):
    source = "element_at(array('a', 'a', 'b', 'c'), cast(id % 4 as int) + 1) source"
    docs = spark.range(9000).selectExpr("id doc_id", "repeat('w ', 20 + cast(id % 30 as int)) text", source)
    copies = mixing.mixture(docs).select("source", "size", F.explode("moments").alias("moment")).collect()
    total = sum(c["size"] for c in copies)
    for moment in (0.1, 0.25, 0.5, 0.8):
        assert sum(c["size"] for c in copies if c.moment < moment) / total == pytest.approx(moment, abs=0.01)
    # Of 1.5 times all words a takes 5/8, b 2/8 and c 1/8, at rates that move from 1 to 0.5, 1 and 2.
    # Half of them are delivered at the time t with 1.75 t - 0.25 t**2 = 0.75; a has then delivered (t - t**2 / 4) / 0.75.
    half = (1.75 - (1.75**2 - 0.75) ** 0.5) / 0.5
    of_a = [c for c in copies if c.source == "a"]
    assert sum(c.moment < 0.5 for c in of_a) / len(of_a) == pytest.approx((half - half**2 / 4) / 0.75, abs=0.01)


def test_no_documents(spark):
    assert mixing.mixture(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []
    only_empty = spark.createDataFrame([(1, None, "a"), (2, "", None)], "doc_id long, text string, source string")
    assert [(r.taken, r.moments) for r in mixing.mixture(only_empty).collect()] == [(0, [])] * 2
