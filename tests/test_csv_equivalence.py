"""The questions answered from delivered CSV lines equal the answers from the typed catalogue
when both hold the same movies; delivered lines survive a write to CSV files and a read back.

All catalogue lines are made up for the tests.
"""

from __future__ import annotations

import fixtures as fx

from reelstats.plans import analytics
from reelstats.session import fresh_dir
from reelstats.sources import catalogue_csv


def _rows(df):
    rows = [tuple(r) for r in df.collect()]
    assert rows, "the comparison needs a non-empty answer"
    return rows


def test_top_profit_from_lines_equals_typed(spark):
    lines = fx.movie_csv_df(spark)
    assert _rows(analytics.top_profit_by_year_from_lines(lines)) == _rows(
        analytics.top_profit_by_year(fx.movies_df(spark)))


def test_summary_length_from_lines_equals_typed(spark):
    lines = fx.movie_csv_df(spark)
    genres = fx.genres_df(spark)
    assert _rows(analytics.summary_length_by_period_from_lines(lines, genres)) == _rows(
        analytics.summary_length_by_period(fx.movies_df(spark), genres))


def test_top_reviewer_from_lines_equals_typed(spark):
    lines = fx.movie_csv_df(spark)
    genres = fx.genres_df(spark)
    ratings = fx.ratings_df(spark)
    assert _rows(analytics.genre_top_reviewer_from_lines(ratings, genres, lines)) == _rows(
        analytics.genre_top_reviewer(ratings, genres, fx.movies_df(spark)))


def test_delivered_lines_round_trip_through_csv_files(spark):
    lines = fx.movie_csv_df(spark)
    folder = catalogue_csv.write_delivery_files(lines, fresh_dir(spark, "deliveries"))
    read_back = catalogue_csv.read_csv_as_text(spark, folder)
    expected = sorted(tuple(r)[1:] for r in catalogue_csv.raw_fields(lines).collect())
    got = sorted(tuple(r[f"c{i}"] for i in range(catalogue_csv.CSV_FIELD_COUNT)) for r in read_back.collect())
    assert got == expected
