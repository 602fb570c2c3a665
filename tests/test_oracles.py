"""Every query with a SQL statement of its result matches DuckDB on the same tables."""

from __future__ import annotations

import pytest
from support import assert_same_rows, duck, rows_of_duck, rows_of_spark, sf_dir

from reelstats import jobs
from reelstats.plans import (
    analytics,
    catalogue,
    correlations,
    exploration,
    join_samples,
    keywords,
    quality,
    retention,
    user_history,
)

CASES = {
    "top_profit_by_year": analytics.TOP_PROFIT_BY_YEAR_SQL,
    "top_profit_by_year_ties": analytics.TOP_PROFIT_BY_YEAR_TIES_SQL,
    "high_rater_share": analytics.HIGH_RATER_SHARE_SQL,
    "generous_users": analytics.GENEROUS_USERS_SQL,
    "genre_rating_stats": analytics.GENRE_RATING_STATS_SQL,
    "genre_rating_stats_raw": analytics.GENRE_RATING_STATS_RAW_SQL,
    "summary_length_by_period": analytics.SUMMARY_LENGTH_BY_PERIOD_SQL,
    "summary_length_by_genre_period": analytics.SUMMARY_LENGTH_BY_GENRE_PERIOD_SQL,
    "genre_top_reviewer": analytics.GENRE_TOP_REVIEWER_SQL,
    "genre_top_reviewer_ties": analytics.GENRE_TOP_REVIEWER_TIES_SQL,
    "dedupe_movies": catalogue.DEDUPE_MOVIES_SQL,
    "movies_with_finances": catalogue.MOVIES_WITH_FINANCES_SQL,
    "movie_profit_pct": catalogue.MOVIE_PROFIT_PCT_SQL,
    "quarantine_bad_ratings": quality.QUARANTINE_BAD_RATINGS_SQL,
    "clean_ratings": quality.CLEAN_RATINGS_SQL,
    "current_ratings": quality.CURRENT_RATINGS_SQL,
    "rating_revisions": quality.RATING_REVISIONS_SQL,
    "rating_lateness_report": quality.RATING_LATENESS_REPORT_SQL,
    "reference_integrity_report": quality.REFERENCE_INTEGRITY_REPORT_SQL,
    "distinct_genre_pairs": exploration.DISTINCT_GENRE_PAIRS_SQL,
    "movie_genre_lists": exploration.MOVIE_GENRE_LISTS_SQL,
    "genre_pair_cooccurrence": exploration.GENRE_PAIR_COOCCURRENCE_SQL,
    "movies_in_both": exploration.MOVIES_IN_BOTH_SQL,
    "ratings_of_catalogued_movies": exploration.RATINGS_OF_CATALOGUED_MOVIES_SQL,
    "movie_rating_summary": exploration.MOVIE_RATING_SUMMARY_SQL,
    "user_rating_profile": exploration.USER_RATING_PROFILE_SQL,
    "rating_histogram": exploration.RATING_HISTOGRAM_SQL,
    "genre_rating_histogram": exploration.GENRE_RATING_HISTOGRAM_SQL,
    "most_rated_movies": exploration.MOST_RATED_MOVIES_SQL,
    "top_movies_per_genre": exploration.TOP_MOVIES_PER_GENRE_SQL,
    "genre_yearly_activity": exploration.GENRE_YEARLY_ACTIVITY_SQL,
    "user_genre_affinity": exploration.USER_GENRE_AFFINITY_SQL,
    "top_profit_by_genre": exploration.TOP_PROFIT_BY_GENRE_SQL,
    "genre_finances": exploration.GENRE_FINANCES_SQL,
    "release_year_rating_trend": exploration.RELEASE_YEAR_RATING_TREND_SQL,
    "genre_movie_counts": exploration.GENRE_MOVIE_COUNTS_SQL,
    "join_broadcast_sample": join_samples.JOIN_BROADCAST_SAMPLE_SQL,
    "join_repartition_sample": join_samples.JOIN_REPARTITION_SAMPLE_SQL,
    "profit_rating_correlation": correlations.PROFIT_RATING_CORRELATION_SQL,
    "genre_keywords": keywords.GENRE_KEYWORDS_SQL,
    "signup_cohort_retention": retention.SIGNUP_COHORT_RETENTION_SQL,
    "user_timeline": user_history.USER_TIMELINE_SQL,
    "rating_features_as_known": user_history.RATING_FEATURES_AS_KNOWN_SQL,
}

ORDERED = {"top_profit_by_year", "top_profit_by_year_ties", "genre_rating_stats", "summary_length_by_period",
           "genre_top_reviewer", "genre_top_reviewer_ties", "most_rated_movies", "top_movies_per_genre",
           "rating_histogram", "genre_movie_counts", "movies_in_both", "release_year_rating_trend"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, name, folder):
    base = sf_dir(folder)
    got = rows_of_spark(getattr(jobs, name)(spark, base))
    expected = rows_of_duck(duck(base), CASES[name])
    assert_same_rows(got, expected, ordered=name in ORDERED)
