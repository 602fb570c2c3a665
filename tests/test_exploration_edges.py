"""Genre pair counts on made-up bridge rows with repeats, case variants and single-genre movies."""

from __future__ import annotations

from itertools import combinations

from reelstats.plans import exploration
from reelstats.sources.tables import MOVIE_GENRES_SCHEMA

ROWS = [
    (1, "Drama"), (1, "Drama"), (1, "Comedy"),
    (2, "Drama"), (2, "Comedy"),
    (3, "Drama"),
    (4, "drama"), (4, "Drama "), (4, "Drama"),
    (5, "Comedy"), (5, "Horror"), (5, "Drama"),
    (6, None),
]


def _brute_force(rows):
    genres = {}
    for movie, genre in rows:
        if genre is not None:
            genres.setdefault(movie, set()).add(genre)
    counts = {}
    for gs in genres.values():
        for a, b in combinations(sorted(gs), 2):
            counts[(a, b)] = counts.get((a, b), 0) + 1
    return counts


def test_genre_pairs_match_brute_force(spark):
    got = {(r.genre_a, r.genre_b): r.movie_count
           for r in exploration.genre_pair_cooccurrence(spark.createDataFrame(ROWS, MOVIE_GENRES_SCHEMA)).collect()}
    assert got == _brute_force(ROWS)
    assert got[("Comedy", "Drama")] == 3
