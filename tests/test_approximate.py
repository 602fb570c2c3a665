"""Approximate queries stay within their stated error of the exact answers (brute force)."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from support import sf_dir

from reelstats.plans import approximate
from reelstats.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(spark, request):
    return Tables(spark, sf_dir(request.param))


def test_distinct_users_and_movies(tables):
    r = tables.ratings
    got = approximate.approx_distinct_users(r).first()
    users = r.where("user_id is not null").select("user_id").distinct().count()
    movies = r.where("movie_id is not null").select("movie_id").distinct().count()
    assert abs(got["users"] - users) <= 0.05 * users
    assert abs(got["movies"] - movies) <= 0.05 * movies


def test_distinct_raters_per_genre(tables):
    exact_df = (
        tables.ratings.where("rating is not null").join(tables.movie_genres, "movie_id")
        .groupBy("genre").agg(F.count_distinct("user_id").alias("n"))
    )
    exact = {r["genre"]: r["n"] for r in exact_df.collect()}
    got = {r["genre"]: r["distinct_users"]
           for r in approximate.approx_distinct_raters_per_genre(tables.ratings, tables.movie_genres).collect()}
    assert set(got) == set(exact)
    for g, n in exact.items():
        assert abs(got[g] - n) <= 0.10 * n, g


def test_quantiles_within_rank_bound(tables):
    per_movie = {}
    for r in tables.ratings.where("rating is not null").select("movie_id", "rating").collect():
        per_movie.setdefault(r["movie_id"], []).append(r["rating"])
    got = approximate.approx_movie_rating_quantiles(tables.ratings).collect()
    assert len(got) == len(per_movie)
    for row in got:
        values = sorted(per_movie[row["movie_id"]])
        n = len(values)
        assert row["rating_count"] == n
        for q, v in ((0.5, row["median_rating"]), (0.9, row["p90_rating"])):
            ranks = [k for k in range(1, n + 1) if values[k - 1] == v]
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks), (row, q)


def test_heavy_movies(tables):
    rated = tables.ratings.where("rating is not null")
    total = rated.count()
    shares = {r["movie_id"]: r["count"] / total for r in rated.groupBy("movie_id").count().collect()}
    got = {r["movie_id"]: r["share_estimate"] for r in approximate.approx_heavy_movies(tables.ratings).collect()}
    for m, s in shares.items():
        if s >= 0.01:
            assert m in got
    for m, est in got.items():
        assert shares[m] >= 0.009
        assert abs(est - shares[m]) <= 0.001


def test_heavy_movies_with_a_small_sketch_keep_the_bound(tables):
    rated = tables.ratings.where("rating is not null")
    total = rated.count()
    shares = {r["movie_id"]: r["count"] / total for r in rated.groupBy("movie_id").count().collect()}
    found = approximate.approx_heavy_movies(tables.ratings.repartition(4), min_share=0.02, tracked=300)
    got = {r["movie_id"]: r["share_estimate"] for r in found.collect()}
    assert got.keys() >= {m for m, s in shares.items() if s >= 0.02}
    for m, estimate in got.items():
        assert -1e-12 <= estimate - shares[m] <= 2.7 / 300


def test_no_ratings_have_no_heavy_movies(tables):
    assert approximate.approx_heavy_movies(tables.ratings.where("false")).collect() == []


def test_sample_is_a_sub_multiset_of_about_one_percent(spark):
    ratings = Tables(spark, sf_dir("sf0.1")).ratings
    n = ratings.count()
    sample = approximate.sample_ratings(ratings)
    k = sample.count()
    assert abs(k - 0.01 * n) <= 0.1 * 0.01 * n
    assert sample.exceptAll(ratings).count() == 0
    top = ratings.groupBy("movie_id").count().orderBy("count", ascending=False).first()
    share_in = top["count"] / n
    share_sample = sample.where(f"movie_id = {top['movie_id']}").count() / k
    if share_in >= 0.05:
        assert math.isclose(share_in, share_sample, abs_tol=0.02)
