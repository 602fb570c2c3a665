"""The serving table and duplicate titles against plain Python, and the report on join strategies.

All rows are made up for the tests, unless they are read from the sample tables.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from itertools import combinations

import pytest
from fixtures import genres_df, movie_csv_df, movies_df, ratings_df
from support import sf_dir

from reelstats import jobs
from reelstats.plans.duplicate_titles import duplicate_movies
from reelstats.plans.join_samples import join_strategy_report
from reelstats.plans.serving import movie_serving_table
from reelstats.sources.tables import MOVIE_COLUMNS, MOVIE_GENRES_SCHEMA, MOVIES_SCHEMA, RATINGS_SCHEMA, Tables


def _key(title: str | None) -> str:
    return "".join(c for c in title or "" if c.isalpha() or c.isdecimal()).lower()


def _one_letter_apart(a: str, b: str) -> bool:
    if min(len(a), len(b)) < 8 or abs(len(a) - len(b)) > 1:
        return False
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    if len(a) == len(b):
        return a[same + 1:] == b[same + 1:] and a[same].isalpha() and b[same].isalpha()
    return a[same:] == b[same + 1:] and b[same].isalpha()


def _groups(rows) -> set[tuple]:
    movies = {r[0]: (r[2].year, _key(r[1])) for r in rows if r[2] and _key(r[1])}
    root = {m: m for m in movies}
    by_year = defaultdict(list)
    for m, (year, key) in movies.items():
        by_year[year].append((m, key))
    for same_year in by_year.values():
        for (m, a), (n, b) in combinations(same_year, 2):
            if a == b or _one_letter_apart(a, b):
                low, high = sorted((root[m], root[n]))
                root = {x: low if r == high else r for x, r in root.items()}
    sizes = defaultdict(int)
    for r in root.values():
        sizes[r] += 1
    return {(m, r, sizes[r]) for m, r in root.items() if sizes[r] > 1}


TITLES = [
    "The Long Road", "the long-road!", "The Long Roads", "The Lang Roads", "The Lng Rads", "Long Road 2", "Long Road 3", "Long Road",
    "Up", "Up!", "Us", "Été à Paris", "Ete à Paris", "Ete a Paris", "감마 이야기 그리고 끝", "감마 이야기 그리고 끗", "...", "", None, "x" * 3000, "x" * 3001,
    "12345678", "12345679", "1234567", "a12345678", "aab12345", "ab123456", "Ocean Eleven 1", "Ocean Eleven", "Ocean Eleven a",
]


def test_duplicates_equal_a_comparison_of_all_pairs(spark):
    day = dt.date(2001, 3, 4)
    rows = [(100 - i, t, day) for i, t in enumerate(TITLES)]
    rows += [(200, "Up", dt.date(2002, 1, 1)), (201, "Up", None), (100, TITLES[0], day)]
    movies = spark.createDataFrame([(i, t, None, d, None, 0, 0, None) for i, t, d in rows], MOVIES_SCHEMA)
    found = [tuple(r) for r in duplicate_movies(movies).collect()]
    assert len(found) == len(set(found))
    assert set(found) == _groups(rows)
    assert duplicate_movies(movies.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_duplicates_of_the_sample_catalogue(spark, folder):
    rows = Tables(spark, sf_dir(folder)).movies.select("movie_id", "title", "release_date").distinct().collect()
    assert {tuple(r) for r in jobs.duplicate_movies(spark, sf_dir(folder)).collect()} == _groups(rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_serving_table_equals_plain_python(spark, folder, tmp_path):
    base, target = sf_dir(folder), str(tmp_path / "serving")
    found = {r.movie_id: r for r in jobs.movie_serving_table(spark, base, target).collect()}
    catalogue = {r.movie_id: r for r in jobs.upsert_movie_catalogue(spark, base).collect()}
    genres, rated = defaultdict(set), defaultdict(list)
    for r in Tables(spark, base).movie_genres.collect():
        genres[r.movie_id].add(r.genre)
    for r in jobs.current_ratings(spark, base).collect():
        rated[r.movie_id].append(r.rating)
    assert found.keys() == catalogue.keys()
    for movie, row in found.items():
        source, own = catalogue[movie], rated[movie]
        assert [row[c] for c in ("title", "summary", "release_date", "popularity")] == [source[c] for c in ("title", "summary", "release_date", "popularity")]
        assert row.genres == sorted(genres[movie], key=lambda g: g.encode())
        assert row.rating_count == len(own)
        assert row.avg_rating == (pytest.approx(sum(own) / len(own)) if own else None)
        known = source.budget and source.revenue
        assert row.profit_pct == (pytest.approx(100 * (source.revenue - source.budget) / source.budget) if known else None)
    assert spark.read.parquet(f"{target}_bad_lines").count() == jobs.movie_csv_quarantine(spark, base).count()
    assert spark.read.parquet(f"{target}_bad_ratings").count() == jobs.quarantine_bad_ratings(spark, base).count()


def test_serving_table_ignores_repeated_rows(spark):
    tables = [movies_df(spark), movie_csv_df(spark), genres_df(spark), ratings_df(spark)]
    once = sorted(movie_serving_table(*tables).collect())
    lines = tables[1]
    assert sorted(movie_serving_table(tables[0].union(tables[0]), lines, *[t.union(t) for t in tables[2:]]).collect()) == once
    assert len(once) == tables[0].select(MOVIE_COLUMNS[0]).distinct().count()


def test_all_join_strategies_agree(spark):
    genres = spark.createDataFrame([(1, "Drama"), (1, "Drama"), (2, "Comedy"), (9, "Western")], MOVIE_GENRES_SCHEMA)
    ratings = ratings_df(spark, [(10, 1, 5.0), (11, 1, None), (12, 2, 0.7), (13, 2, 1.5), (14, 3, 4.0)])
    for rows_per_part in (1, 100):
        report = {r.strategy: r for r in join_strategy_report(genres, ratings, rows_per_part).collect()}
        assert {(r.row_count, r.rating_sum) for r in report.values()} == {(6, 11.5)}
        assert [report[s].join_used for s in ("broadcast", "repartition", "no_broadcast")] == ["broadcast", "repartition", "repartition"]
        assert report["auto"].join_used in ("broadcast", "repartition")
        assert all(math.isfinite(r.seconds) and r.seconds > 0 for r in report.values())
    empty = join_strategy_report(genres, spark.createDataFrame([], RATINGS_SCHEMA)).collect()
    assert {(r.row_count, r.rating_sum) for r in empty} == {(0, 0.0)}
