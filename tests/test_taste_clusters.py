"""Taste clusters: exact profile values and separation of two clearly different taste groups.

All rating rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from reelstats.plans import taste_clusters as tc
from reelstats.sources.tables import MOVIE_GENRES_SCHEMA, RATINGS_SCHEMA

T0 = dt.datetime(2015, 1, 1, tzinfo=dt.timezone.utc)

GENRES = [(1, "Horror"), (2, "Horror"), (3, "Comedy"), (4, "Comedy"), (4, "Comedy"), (5, "Drama"),
          (6, "Western")]


def _ratings(spark):
    rows = []
    minute = 0
    for user in range(1, 7):
        loves_horror = user <= 3
        for movie, genre in [(1, "Horror"), (2, "Horror"), (3, "Comedy"), (4, "Comedy"), (5, "Drama")]:
            if genre == "Drama":
                value = 3.0
            elif (genre == "Horror") == loves_horror:
                value = 5.0
            else:
                value = 1.0
            minute += 1
            rows.append((user, movie, value, T0 + dt.timedelta(minutes=minute), T0 + dt.timedelta(minutes=minute)))
    # A re-rating (the later one counts), an unusable row and a movie without genre.
    rows.append((1, 5, 1.0, T0 - dt.timedelta(days=1), T0))
    rows.append((2, 3, None, T0, T0))
    rows.append((7, 99, 4.0, T0, T0))
    return spark.createDataFrame(rows, RATINGS_SCHEMA)


def test_profiles_are_shrunken_deviations(spark):
    profiles, names = tc.genre_profiles(_ratings(spark), spark.createDataFrame(GENRES, MOVIE_GENRES_SCHEMA))
    assert names == ["Comedy", "Drama", "Horror", "Western"]
    got = {r.user_id: (r.rating_count, r.profile) for r in profiles.collect()}
    # User 1: ratings 5, 5, 1, 1, 3 -> mean 3; horror +2 over 2 ratings, comedy -2, drama 0.
    count, profile = got[1]
    assert count == 5
    shrink = 2 / (2 + tc.PROFILE_SHRINK)
    assert profile == pytest.approx([-2 * shrink, 0.0, 2 * shrink, 0.0])
    # User 7 rated only a movie with no genre: all coordinates 0.
    assert got[7] == (1, [0.0, 0.0, 0.0, 0.0])


def test_two_taste_groups_are_separated(spark):
    result = tc.user_taste_clusters(_ratings(spark), spark.createDataFrame(GENRES, MOVIE_GENRES_SCHEMA), k=3)
    by_user = {r.user_id: r for r in result.collect()}
    assert sorted(by_user) == [1, 2, 3, 4, 5, 6, 7]
    horror_fans = {by_user[u].cluster for u in (1, 2, 3)}
    comedy_fans = {by_user[u].cluster for u in (4, 5, 6)}
    assert len(horror_fans) == 1 and len(comedy_fans) == 1 and horror_fans != comedy_fans
    assert by_user[1].favourite_genre == "Horror"
    assert by_user[4].favourite_genre == "Comedy"
