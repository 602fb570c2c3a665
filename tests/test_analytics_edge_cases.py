"""The five analytics questions on small hand-made tables with ties, orphans and dirty rows."""

from __future__ import annotations

import fixtures as fx
import pytest

from reelstats.plans import analytics


@pytest.fixture(scope="module")
def tables(spark):
    return fx.movies_df(spark), fx.genres_df(spark), fx.ratings_df(spark)


def test_top_profit_by_year(tables):
    movies, _, _ = tables
    got = [tuple(r) for r in analytics.top_profit_by_year(movies).collect()]
    assert got == [(2000, 1, "Alpha", 200.0), (2005, 4, "Delta", -50.0), (2020, 7, "Eta", 69999999900.0)]


def test_top_profit_by_year_keeps_ties(tables):
    movies, _, _ = tables
    got = [tuple(r) for r in analytics.top_profit_by_year(movies, keep_ties=True).collect()]
    assert got == [
        (2000, 1, "Alpha", 200.0), (2000, 2, 'Beta, the "Sequel"', 200.0),
        (2005, 4, "Delta", -50.0), (2020, 7, "Eta", 69999999900.0),
    ]


def test_top_profit_ignores_years_before_origin(spark, tables):
    movies, _, _ = tables
    extra = movies.limit(0).unionByName(
        spark.createDataFrame([(50, "Old", None, None, None, 1, 10**9, None)],
                              "movie_id bigint, title string, summary string, release_date date, runtime double, "
                              "budget bigint, revenue bigint, popularity double")
    )
    before = analytics.top_profit_by_year(movies).collect()
    after = analytics.top_profit_by_year(movies.unionByName(extra)).collect()
    assert before == after


def test_high_rater_share_excludes_mean_of_exactly_three(tables):
    _, _, ratings = tables
    assert analytics.high_rater_share(ratings).first()["percentage"] == 25.0
    assert analytics.high_rater_share_text(ratings).first()["share_text"] == "25.000000%"


def test_high_rater_share_is_null_without_ratings(spark, tables):
    _, _, ratings = tables
    assert analytics.high_rater_share(ratings.limit(0)).first()["percentage"] is None


def test_genre_rating_stats(tables):
    _, genres, ratings = tables
    got = [tuple(r) for r in analytics.genre_rating_stats(ratings, genres).collect()]
    assert got == [("Drama", 2.5, 4), ("TV Movie", 2.0, 2), ("Thriller", 4.5, 1), ("Western", 3.5, 1)]


def test_genre_rating_stats_raw_weighs_repeated_pairs(tables):
    _, genres, ratings = tables
    got = {r["genre"]: (r["avg_rating"], r["movie_count"])
           for r in analytics.genre_rating_stats(ratings, genres, dedupe=False).collect()}
    assert got["Drama"] == (3.0, 4)


def test_summary_length_by_period(tables):
    movies, genres, _ = tables
    got = [tuple(r) for r in analytics.summary_length_by_period(movies, genres).collect()]
    assert got == [("2000-2004", 2.0), ("2005-2009", 4.0), ("2020-2024", 2.0)]


def test_summary_length_sql_functions_agree(spark, tables):
    from reelstats.functions.sql import register_sql_functions

    movies, genres, _ = tables
    register_sql_functions(spark)
    sql_rows = [tuple(r) for r in analytics.summary_length_by_period_sql(movies, genres).collect()]
    assert sql_rows == [tuple(r) for r in analytics.summary_length_by_period(movies, genres).collect()]


def test_genre_top_reviewer(tables):
    movies, genres, ratings = tables
    got = [tuple(r) for r in analytics.genre_top_reviewer(ratings, genres, movies).collect()]
    assert got == [
        ("Drama", 10, 5, 1, "Alpha", 5.0, 3, "감마", 1.0),
        ("TV Movie", 20, 2, 2, 'Beta, the "Sequel"', 4.0, 4, "Delta", 2.0),
        ("Thriller", 30, 1, 8, "Theta", 4.5, 8, "Theta", 4.5),
    ]


def test_genre_top_reviewer_ties(tables):
    movies, genres, ratings = tables
    got = [tuple(r)[:5] + tuple(r)[6:7] for r in analytics.genre_top_reviewer(
        ratings, genres, movies, keep_ties=True).collect()]
    assert sorted(got) == sorted([
        ("Drama", 10, 5, 1, "Alpha", 3),
        ("TV Movie", 10, 2, 2, 'Beta, the "Sequel"', 2),
        ("TV Movie", 10, 2, 2, 'Beta, the "Sequel"', 4),
        ("TV Movie", 10, 2, 4, "Delta", 2),
        ("TV Movie", 10, 2, 4, "Delta", 4),
        ("TV Movie", 20, 2, 2, 'Beta, the "Sequel"', 4),
        ("Thriller", 30, 1, 8, "Theta", 8),
    ])


def test_results_do_not_depend_on_partitioning(spark, tables):
    movies, genres, ratings = tables
    a = analytics.genre_top_reviewer(ratings, genres, movies).collect()
    b = analytics.genre_top_reviewer(ratings.repartition(7), genres.repartition(3), movies.repartition(5)).collect()
    assert a == b
