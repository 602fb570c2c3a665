"""Tagged union, key intersection and CSV-to-Parquet conversion.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from reelstats.operators.joins import plan_text
from reelstats.operators.sets import intersect_keys, union_tagged
from reelstats.session import fresh_dir
from reelstats.sources.sinks import convert_csv_tables, written_columns_report
from reelstats.sources.tables import MOVIE_GENRES_SCHEMA, MOVIES_SCHEMA, RATINGS_SCHEMA


def test_union_tagged_keeps_duplicates_and_sides(spark):
    left = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "k long, x string")
    right = spark.createDataFrame([(1, 9.5), (3, None)], "k long, y double")
    rows = Counter(tuple(r) for r in union_tagged(left, right).select("k", "x", "y", "side").collect())
    assert rows == Counter({(1, "a", None, "left"): 2, (2, "b", None, "left"): 1,
                            (1, None, 9.5, "right"): 1, (3, None, None, "right"): 1})


def test_intersect_keys_is_distinct_and_ignores_nulls(spark):
    left = spark.createDataFrame([(1,), (1,), (2,), (None,), (5,)], "movie_id long")
    right = spark.createDataFrame([(1,), (5,), (5,), (None,), (7,)], "movie_id long")
    assert sorted(r.movie_id for r in intersect_keys(left, right, "movie_id").collect()) == [1, 5]
    pairs_l = spark.createDataFrame([(1, "a"), (1, None), (2, "b")], "k long, g string")
    pairs_r = spark.createDataFrame([(1, "a"), (1, None), (2, "c")], "k long, g string")
    assert [tuple(r) for r in intersect_keys(pairs_l, pairs_r, ["k", "g"]).collect()] == [(1, "a")]


def test_csv_tables_convert_to_typed_parquet(spark):
    movies = [
        (1, 'Quote "inside", comma', "line one\nline two", dt.date(2001, 2, 3), 90.0, 10, 3_000_000_000, 1.5),
        (2, "Plain", None, None, None, 0, 0, None),
    ]
    genres = [(1, "Drama"), (1, "Drama"), (2, "Comedy ")]
    ratings = [(7, 1, 4.5, dt.datetime(2010, 1, 1, tzinfo=dt.timezone.utc),
                dt.datetime(2010, 1, 2, tzinfo=dt.timezone.utc))]
    src = fresh_dir(spark, "csv-src")
    for name, rows, schema in (("movies", movies, MOVIES_SCHEMA), ("movie_genres", genres, MOVIE_GENRES_SCHEMA),
                               ("ratings", ratings, RATINGS_SCHEMA)):
        spark.createDataFrame(rows, schema).write.csv(f"{src}/{name}.csv", escape='"', quote='"',
                                                      ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    dst = fresh_dir(spark, "csv-dst")
    written = convert_csv_tables(spark, src, dst, multi_line=True)
    assert sorted(written) == ["movie_genres", "movies", "ratings"]
    got_movies = sorted(tuple(r) for r in spark.read.parquet(written["movies"]).collect())
    assert got_movies == sorted(movies)
    assert Counter(tuple(r) for r in spark.read.parquet(written["movie_genres"]).collect()) == Counter(genres)
    got_ratings = [tuple(r) for r in spark.read.parquet(written["ratings"]).collect()]
    assert len(got_ratings) == 1 and got_ratings[0][:3] == (7, 1, 4.5)
    with pytest.raises(Exception):
        convert_csv_tables(spark, src, dst, multi_line=True)


def test_number_rows_follows_order_across_partitions(spark):
    from pyspark.sql import functions as F

    from reelstats.operators.numbering import number_rows

    df = spark.range(0, 5000, 1, 7).select((F.col("id") * 7919 % 5000).alias("v"), F.lit("x").alias("tag"))
    numbered = number_rows(df, "position", [F.col("v").desc()]).collect()
    assert sorted(r.position for r in numbered) == list(range(1, 5001))
    assert all(r.position == 5000 - r.v for r in numbered)
    unordered = number_rows(df.repartition(5), "n").collect()
    assert sorted(r.n for r in unordered) == list(range(1, 5001))


def test_sql_over_views_gives_equal_answers_from_csv_and_parquet(spark):
    from reelstats.functions.sql import register_sql_functions
    from reelstats.sources.views import sql_over_views

    movies = [
        (1, "A", "one two", dt.date(2001, 1, 1), 90.0, 10, 30, 1.0),
        (2, "B, b", 'say ""x""', dt.date(2006, 5, 5), 90.0, 10, 5, 2.0),
        (3, "C", None, dt.date(2007, 1, 1), None, 0, 0, None),
        (4, "D", "a b c d", dt.date(1999, 1, 1), 90.0, 1, 2, 3.0),
    ]
    genres = [(1, "Drama"), (2, "Drama"), (3, "Drama"), (3, "Drama"), (4, "Drama")]
    ratings = [(7, 1, 4.5, dt.datetime(2010, 1, 1, tzinfo=dt.timezone.utc),
                dt.datetime(2010, 1, 2, tzinfo=dt.timezone.utc))]
    src = fresh_dir(spark, "views-src")
    for name, rows, schema in (("movies", movies, MOVIES_SCHEMA), ("movie_genres", genres, MOVIE_GENRES_SCHEMA),
                               ("ratings", ratings, RATINGS_SCHEMA)):
        spark.createDataFrame(rows, schema).write.csv(f"{src}/{name}.csv", escape='"', quote='"')
    parquet_dir = fresh_dir(spark, "views-parquet")
    for name, path in convert_csv_tables(spark, src, parquet_dir).items():
        assert path.endswith(f"{name}.parquet")
    register_sql_functions(spark)
    query = """
        SELECT period_label(year(m.release_date)) AS period, avg(word_count(m.summary)) AS avg_words,
               count(*) AS n
        FROM movies m JOIN movie_genres g ON g.movie_id = m.movie_id AND g.genre = 'Drama'
        WHERE m.release_date >= DATE'2000-01-01'
        GROUP BY 1 ORDER BY 1
    """
    from_csv = [tuple(r) for r in sql_over_views(spark, src, query, "csv").collect()]
    from_parquet = [tuple(r) for r in sql_over_views(spark, parquet_dir, query, "parquet").collect()]
    # Movie 3 is listed twice and has no summary: 2005-2009 averages (2 + 0 + 0) / 3 words.
    assert from_csv == from_parquet
    assert [(p, round(a, 9), n) for p, a, n in from_csv] == [("2000-2004", 2.0, 1), ("2005-2009", round(2 / 3, 9), 3)]
    with pytest.raises(ValueError):
        sql_over_views(spark, src, query, "json")


def test_written_columns_are_counted_one_by_one(spark, tmp_path):
    """Counting the different values of all columns at once would hold every row once per column."""
    path = f"{tmp_path}/t"
    spark.createDataFrame([(1, "a"), (1, None), (2, "a")], "n int, s string").write.parquet(path)
    report = written_columns_report(spark, {"t": path})
    assert {tuple(r) for r in report.collect()} == {("t", "n", 0, 3, 0, 2), ("t", "s", 1, 3, 1, 1)}
    assert "Expand" not in plan_text(report, "simple")
