"""Parsing of delivered catalogue CSV lines, checked against Python's csv module on made-up lines."""

from __future__ import annotations

import csv
import datetime as dt
import io

import fixtures as fx
import pytest

from reelstats.plans import catalogue
from reelstats.sources import catalogue_csv

# Made-up delivery lines, including junk of every kind the parser must set aside.
ODD_LINES = [
    '9,"Multi\nline, title","say ""hi""",2001-05-05,100.5,1000000.0,2000000,0.001',
    '10,"  padded  ",,,,,,',
    '11,"",summary,2002-02-02,,,,',
    "12,plain,with\"quote,2003-03-03,1,2,3,4",
    "",
    "id,title,overview,release_date,runtime,budget,revenue,popularity",
    "n/a,Untitled,,,,,,",
    "13,too,few",
    "14,too,many,2000-01-01,1,2,3,4,5",
    "15,bad date,x,2001-02-30,1,2,3,4",
    "16,bad budget,x,2001-02-03,1,1.5,3,4",
    "17,bad pop,x,2001-02-03,1,2,3,abc",
    "18,trailing comma,x,2001-02-03,1,2,3,",
]


def python_fields(line: str):
    rows = list(csv.reader(io.StringIO(line)))
    if not rows:
        return [None]
    return [f if f != "" else None for f in rows[0]]


@pytest.fixture(scope="module")
def parsed(spark):
    df = fx.movie_csv_df(spark, fx.CATALOGUE_LINES + ODD_LINES)
    return {r["line_no"]: r for r in catalogue_csv.parse_lines(df).collect()}


def test_fields_match_python_csv(spark):
    lines = fx.CATALOGUE_LINES + [line for line in ODD_LINES if line]
    df = fx.movie_csv_df(spark, lines).select("line_no", catalogue_csv.csv_fields("line").alias("f"))
    got = {r["line_no"]: list(r["f"]) for r in df.collect()}
    for i, line in enumerate(lines, start=1):
        assert got[i] == python_fields(line), line


def test_quote_inside_unquoted_field_is_literal(spark):
    df = fx.movie_csv_df(spark, ['12,plain,with"quote,2003-03-03,1,2,3,4'])
    fields = df.select(catalogue_csv.csv_fields("line").alias("f")).first()["f"]
    assert fields[2] == 'with"quote' and len(fields) == 8


def test_reasons(parsed):
    n = len(fx.CATALOGUE_LINES)
    reasons = {i - n: parsed[i]["reason"] for i in parsed if i > n}
    assert reasons == {
        1: None, 2: None, 3: None, 4: None, 5: "empty_line", 6: "bad_id", 7: "bad_id", 8: "field_count",
        9: "field_count", 10: "bad_date", 11: "bad_number", 12: "bad_number", 13: None,
    }


def test_typed_values(parsed):
    n = len(fx.CATALOGUE_LINES)
    first = parsed[1]
    assert first["release_date"] == dt.date(2000, 1, 1)
    multi = parsed[n + 1]
    assert multi["title"] == "Multi\nline, title" and multi["summary"] == 'say "hi"'
    assert multi["budget"] == 1_000_000 and multi["runtime"] == 100.5 and multi["popularity"] == 0.001
    assert parsed[n + 2]["title"] == "  padded  " and parsed[n + 2]["summary"] is None
    assert parsed[n + 3]["title"] is None
    assert parsed[n + 13]["popularity"] is None
    assert parsed[7]["revenue"] == 2_800_000_000


def test_every_line_is_either_valid_or_quarantined(spark):
    df = fx.movie_csv_df(spark, fx.CATALOGUE_LINES + ODD_LINES)
    valid = catalogue_csv.valid_movie_rows(df).count()
    bad = catalogue_csv.quarantined_lines(df).count()
    assert valid + bad == df.count()


def test_raw_fields_and_split(spark):
    df = fx.movie_csv_df(spark, ['2,"Beta, the ""Sequel""",x', "", "a,,b"])
    raw = {r["line_no"]: tuple(r)[1:] for r in catalogue_csv.raw_fields(df).collect()}
    assert raw[1] == ("2", 'Beta, the "Sequel"', "x", None, None, None, None, None)
    assert 2 not in raw
    assert raw[3][:4] == ("a", None, "b", None)
    split = {r["line_no"]: tuple(r)[1:] for r in catalogue_csv.split_on_commas(df).collect()}
    assert split[1] == (4, "2", '"Beta')
    assert split[2] == (1, "", None)
    assert split[3] == (3, "a", "")


def test_latest_line_wins_in_merge(spark):
    lines = ["1,Old title,,2000-01-01,,,,", "1,New title,,,,,,", "42,Brand new,,,,,,"]
    deliveries = fx.movie_csv_df(spark, lines)
    merged = {r["movie_id"]: r for r in catalogue.merge_catalogue(fx.movies_df(spark), deliveries).collect()}
    assert merged[1]["title"] == "New title" and merged[1]["release_date"] is None
    assert merged[1]["source"] == "delivery" and merged[42]["source"] == "delivery"
    assert merged[2]["source"] == "catalogue"
    assert len(merged) == 9


def test_very_long_quoted_field_parses(spark):
    # Made up for the test: a summary of 60,000 words with commas, quotes and newlines.
    words = " ".join(f'w{i}, ""q""\n' if i % 1000 == 0 else f"w{i}" for i in range(60_000))
    line = f'9,"Long",\"{words}\",2001-01-01,90,10,20,1.0'
    df = fx.movie_csv_df(spark, lines=[line])
    row = catalogue_csv.valid_movie_rows(df).select("movie_id", "title", "summary").first()
    assert row.movie_id == 9 and row.title == "Long"
    assert row.summary == words.replace('""', '"')
