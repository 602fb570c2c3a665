"""Learned vectors against direct solutions, and recommendations against scoring every movie.

All ratings are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest
from fixtures import ratings_df

from reelstats import jobs


@pytest.fixture(scope="module")
def two_tastes() -> list[tuple[int, int, float]]:
    """Users 0-199 love odd movies, users 200-399 even ones; each rates a random half of 200 movies."""
    rng = random.Random(6)
    return [(u, m, 5.0 if (m % 2 == 1) == (u < 200) else 1.0) for u in range(400) for m in rng.sample(range(200), 100)]


def test_taste_shows_in_recommendations(spark, two_tastes, tmp_path):
    ratings_df(spark, two_tastes).write.parquet(f"{tmp_path}/ratings.parquet")
    rows = jobs.user_recommendations_factors(spark, str(tmp_path)).collect()
    assert len(rows) == 4000 and len({(r.user_id, r.movie_id) for r in rows}) == 4000
    assert not {(r.user_id, r.movie_id) for r in rows} & {(u, m) for u, m, _ in two_tastes}
    liked = sum((r.movie_id % 2 == 1) == (r.user_id < 200) for r in rows)
    assert liked >= 0.99 * len(rows)
    assert np.mean([r.score for r in rows]) > 4


def test_unusable_ratings_hide_movies_but_teach_nothing(spark, tmp_path):
    rows = [(1, 1, 5.0), (1, 2, 0.3), (2, 2, 4.0), (2, 3, 1.0), (3, 1, None)]
    ratings_df(spark, rows).write.parquet(f"{tmp_path}/ratings.parquet")
    found = {(r.user_id, r.movie_id) for r in jobs.user_recommendations_factors(spark, str(tmp_path)).collect()}
    assert found == {(1, 3), (2, 1)}
    ratings_df(spark, rows[-1:]).write.parquet(f"{tmp_path}/none/ratings.parquet")
    assert jobs.user_recommendations_factors(spark, f"{tmp_path}/none").collect() == []
