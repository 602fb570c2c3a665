"""Small hand-made tables with the awkward cases the analytics must handle.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from reelstats.sources.tables import MOVIE_CSV_SCHEMA, MOVIE_GENRES_SCHEMA, RATINGS_SCHEMA

CATALOGUE_LINES = [
    "1,Alpha,one two three,2000-01-01T00:00:00.000+02:00,90,100,300,5.0",
    '2,"Beta, the ""Sequel""","  spaced   out ",2000-06-01,90,200,600,9.0',
    "3,감마,,2004-12-31,90,100,0,10.0",
    "4,Delta,a b c d,2005-01-01,90,100,50,9.0",
    "5,Epsilon,old,1999-12-31,90,1,1000,1.0",
    "6,Zeta,no date,,90,1,1000,2.0",
    "7,Eta,x y,2020-03-01,90,4,2800000000,3.0",
    "8,Theta,z,2020-04-01,90,0,500,4.0",
]

GENRE_ROWS = [
    (1, "Drama"), (1, "Drama"), (2, "Drama"), (3, "Drama"), (4, "Drama"), (5, "Drama"), (6, "Drama"),
    (7, "Drama"), (2, "TV Movie"), (4, "TV Movie"), (8, "Thriller"), (99, "Western"),
]

RATING_ROWS = [
    (10, 1, 5.0), (10, 2, 1.0), (10, 3, 1.0), (10, 4, 1.0), (20, 2, 4.0), (20, 4, 2.0),
    (30, 8, 4.5), (30, 99, 3.5), (40, 77, 0.5),
]

T0 = dt.datetime(2010, 1, 1, 12, 0, 0)


def movie_csv_df(spark: SparkSession, lines=CATALOGUE_LINES, file_name="catalogue_2019_01.csv"):
    rows = [(i + 1, file_name, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, MOVIE_CSV_SCHEMA)


def movies_df(spark: SparkSession):
    from reelstats.sources.catalogue_csv import valid_movie_rows

    return valid_movie_rows(movie_csv_df(spark)).drop("file_name", "line_no")


def genres_df(spark: SparkSession):
    return spark.createDataFrame(GENRE_ROWS, MOVIE_GENRES_SCHEMA)


def ratings_df(spark: SparkSession, rows=RATING_ROWS):
    full = [(u, m, r, T0 + dt.timedelta(minutes=i), T0 + dt.timedelta(minutes=i, seconds=5))
            for i, (u, m, r) in enumerate(rows)]
    return spark.createDataFrame(full, RATINGS_SCHEMA)
