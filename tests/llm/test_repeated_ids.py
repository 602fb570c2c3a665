"""Near-duplicate groups when rows with different texts share a doc_id.  All texts are made up for the tests."""

from __future__ import annotations

import random

from reelstats.llm import near_duplicates


def _shingles(text: str) -> set[tuple[str, ...]]:
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_a_repeated_id_keeps_the_links_of_all_its_texts(spark):
    rng = random.Random(6)
    rows = []
    for doc_id in range(0, 120, 4):
        base = [f"w{rng.randrange(500)}" for _ in range(60)]
        for step in range(4):  # each text differs from the base in its last few words
            rows.append((doc_id + step, " ".join(base[: 60 - step] + [f"end{doc_id}"] * step)))
    others = [text for _, text in rows]
    rows += [(rng.randrange(120), rng.choice(others)) for _ in range(12)]  # ids that join two groups
    rows += rows[:5]
    rng.shuffle(rows)

    group = {doc_id: doc_id for doc_id, _ in rows}

    def find(doc_id: int) -> int:
        while group[doc_id] != doc_id:
            doc_id = group[doc_id]
        return doc_id

    sets = [(doc_id, _shingles(text)) for doc_id, text in rows]
    for i, (a, left) in enumerate(sets):
        for b, right in sets[:i]:
            if 100 * len(left & right) >= 75 * len(left | right):
                low, high = sorted((find(a), find(b)))
                group[high] = low

    for parts in (3, 7):
        frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
        found = near_duplicates.near_duplicate_groups(frame).collect()
        assert len(found) == len(rows)
        assert {(r.doc_id, r.component_id) for r in found} == {(d, find(d)) for d, _ in rows}
        assert all(r.kept == (r.doc_id == r.component_id) for r in found)
