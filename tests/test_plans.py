"""Plan shape of the batch questions: no Cartesian products or Python evaluation, and how
often each plan scans the rating table (a regression here multiplies the work at scale)."""

from __future__ import annotations

import re

import pytest
from support import sf_dir

from reelstats import jobs
from reelstats.operators.joins import plan_text

# Job name -> number of rating-table scans its plan may contain.
RATING_SCANS = {
    "top_profit_by_year": 0,
    "top_profit_by_year_ties": 0,
    "high_rater_share": 1,
    "high_rater_share_text": 1,
    "generous_users": 1,
    "genre_rating_stats": 1,
    "genre_rating_stats_raw": 1,
    "summary_length_by_period": 0,
    "summary_length_by_genre_period": 0,
    "genre_top_reviewer": 1,
    "movie_rating_summary": 1,
    "user_rating_profile": 1,
    "rating_histogram": 1,
    "genre_rating_histogram": 1,
    "most_rated_movies": 1,
    "top_movies_per_genre": 1,
    "genre_yearly_activity": 1,
    "user_genre_affinity": 1,
    "release_year_rating_trend": 1,
    "genre_movie_counts": 1,
    "reference_integrity_report": 1,
    "rating_revisions": 1,
    "rating_lateness_report": 1,
    "movies_in_both": 1,
    "ratings_of_catalogued_movies": 1,
    "approx_distinct_users": 1,
    "approx_distinct_raters_per_genre": 1,
    "approx_movie_rating_quantiles": 1,
    "join_broadcast_sample": 1,
    "join_strategy_no_broadcast": 1,
}

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


@pytest.mark.parametrize("name", sorted(RATING_SCANS))
def test_plan_shape(spark, name):
    df = getattr(jobs, name)(spark, sf_dir("sf0.01"))
    text = plan_text(df, "simple")
    for node in FORBIDDEN:
        assert node not in text, f"{name} plans {node}"
    scans = re.findall(r"FileScan parquet [^\n]*ratings\.parquet", text)
    assert len(scans) == RATING_SCANS[name], f"{name} scans ratings {len(scans)} times"


def test_rating_scan_reads_only_needed_columns(spark):
    text = plan_text(jobs.high_rater_share(spark, sf_dir("sf0.01")), "simple")
    schema = re.search(r"FileScan parquet [^\n]*ratings\.parquet[^\n]*ReadSchema: (struct<[^>]*>)", text).group(1)
    assert schema == "struct<user_id:bigint,rating:double>"


def test_release_date_filter_reaches_the_scan(spark):
    text = plan_text(jobs.top_profit_by_year(spark, sf_dir("sf0.01")), "formatted")
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(release_date,2000-01-01\)", text)


def test_revisions_shuffle_ratings_once(spark):
    assert len(re.findall(r"\+- Exchange", plan_text(jobs.rating_revisions(spark, sf_dir("sf0.1")), "simple"))) == 1
