"""The published ratings against plain Python, and what the released files hold."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from support import sf_dir

from reelstats import jobs
from reelstats.operators.joins import materialize
from reelstats.plans import public_dataset
from reelstats.plans.public_dataset import well_connected
from reelstats.plans.quality import latest_usable_ratings
from reelstats.sources.tables import Tables, read_csv_table


def _core(pairs: set[tuple], least: int) -> set[tuple]:
    while True:
        users, movies = Counter(u for u, *_ in pairs), Counter(m for _, m, *_ in pairs)
        kept = {p for p in pairs if users[p[0]] >= least and movies[p[1]] >= least}
        if kept == pairs:
            return kept
        pairs = kept


def test_dropping_goes_on_until_all_have_enough(spark):
    """Made-up ratings: a full block of three users and movies, and a chain that falls apart link by link."""
    block = [(u, m) for u in (1, 2, 3) for m in (1, 2, 3)]
    chain = [(u, m) for u in range(10, 20) for m in (u, u + 1, u + 2)]
    found = well_connected(spark.createDataFrame(block + chain, "user_id long, movie_id long"), 3)
    assert {tuple(r) for r in found.collect()} == set(block) == _core(set(block + chain), 3)
    assert well_connected(found, 4).count() == 0


@pytest.mark.parametrize(("folder", "least"), [("sf0.01", 20), ("odd", 2)])
def test_release(spark, tmp_path, folder, least):
    base, target = sf_dir(folder), str(tmp_path / "released")
    tables = Tables(spark, base)
    found = [tuple(r) for r in jobs.release_public_dataset(spark, base, target, least).collect()]
    catalogue = {r.movie_id for r in tables.movies.select("movie_id").collect()}
    expected = _core({tuple(r) for r in latest_usable_ratings(tables.ratings).collect() if r.movie_id in catalogue}, least)
    account = {r.user_no: r.user_id for r in spark.read.parquet(f"{target}_accounts").collect()}
    assert len(found) == len(expected) > 0
    assert {(account[n], *rest) for n, *rest in found} == expected
    assert sorted(account) == list(range(1, len(account) + 1))
    if len(account) > 20:
        assert [account[n] for n in sorted(account)] != sorted(account.values())

    # The released files hold the same rows, and nothing of other movies.
    lines = spark.read.csv(f"{target}/ratings.csv", schema="user_no long, movie_id long, rating double, rated_at timestamp")
    assert {tuple(r) for r in lines.collect()} == set(found)
    movies = {m for _, m, *_ in found}
    released = read_csv_table(spark, f"{target}/movies.csv", "movies", multi_line=True).collect()
    blank = lambda r: tuple(None if v == "" else v for v in r)
    assert sorted(map(blank, released), key=str) == sorted({blank(r) for r in tables.movies.collect() if r.movie_id in movies}, key=str)
    genres = defaultdict(int)
    for r in read_csv_table(spark, f"{target}/movie_genres.csv", "movie_genres").collect():
        genres[tuple(r)] += 1
    assert genres == {tuple(r): 1 for r in tables.movie_genres.collect() if r.movie_id in movies}


def test_ratings_are_stored_once_while_few_are_dropped(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(public_dataset, "materialize", lambda df: stored.append(df) or materialize(df))
    rows = [(u, m) for u in (1, 2, 3) for m in (1, 2, 3)] + [(4, 4), (4, 1)]
    assert well_connected(spark.createDataFrame(rows, "user_id long, movie_id long"), 3).count() == 9
    assert len(stored) == 1
