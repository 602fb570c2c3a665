"""How long users stay: activity of sign-up cohorts month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.columns import utc_month_start


def signup_cohort_retention(users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per country, sign-up month and months since: how many of the cohort's users rated a movie.

    Months are calendar months in UTC.  Every cohort has a row for its sign-up
    month, later ones only where someone was active.  Null is a country of its own.
    Ratings count if they hold a value and weren't made before signing up.
    """
    cohort = ["country", "cohort_month"]
    signed_up = users.where("signed_up_at is not null").select(
        "user_id", "country", "signed_up_at", utc_month_start("signed_up_at").alias("cohort_month"))
    # One row per user and month, whatever the number of ratings; its latest rating tells whether any came after signing up.
    months = ratings.where("rating is not null").groupBy("user_id", utc_month_start("rated_at").alias("month")).agg(
        F.max("rated_at").alias("latest"))
    month_no = F.round(F.months_between("month", "cohort_month")).cast("int")
    active = signed_up.join(months, "user_id").where("latest >= signed_up_at").select(
        *cohort, month_no.alias("month_no"), F.lit(0).alias("joined"), F.lit(1).alias("active"))
    joined = signed_up.select(*cohort, F.lit(0).alias("month_no"), F.lit(1).alias("joined"), F.lit(0).alias("active"))
    counted = joined.unionByName(active).groupBy(*cohort, "month_no").agg(
        F.sum("joined").alias("joined"), F.sum("active").alias("active_users"))
    sizes = counted.where("month_no = 0").select(F.col("country").alias("_country"), F.col("cohort_month").alias("_month"), F.col("joined").alias("cohort_size"))
    same = F.col("country").eqNullSafe(F.col("_country")) & (F.col("cohort_month") == F.col("_month"))
    return counted.join(sizes, same).select(
        *cohort, "month_no", "cohort_size", "active_users", (100 * F.col("active_users") / F.col("cohort_size")).alias("retention_pct"))


SIGNUP_COHORT_RETENTION_SQL = """
WITH cohorts AS (
  SELECT user_id, country, signed_up_at, CAST(date_trunc('month', signed_up_at) AS DATE) AS cohort_month
  FROM users WHERE signed_up_at IS NOT NULL),
active AS (
  SELECT country, cohort_month, CAST(date_diff('month', signed_up_at, rated_at) AS INTEGER) AS month_no, count(DISTINCT user_id) AS active_users
  FROM cohorts JOIN ratings USING (user_id) WHERE rating IS NOT NULL AND rated_at >= signed_up_at GROUP BY ALL),
sizes AS (SELECT country, cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY ALL),
months AS (SELECT country, cohort_month, 0 AS month_no FROM sizes UNION SELECT country, cohort_month, month_no FROM active)
SELECT m.country, m.cohort_month, m.month_no, cohort_size, coalesce(active_users, 0) AS active_users,
       100.0 * coalesce(active_users, 0) / cohort_size AS retention_pct
FROM months AS m
JOIN sizes AS s ON m.country IS NOT DISTINCT FROM s.country AND m.cohort_month = s.cohort_month
LEFT JOIN active AS a ON m.country IS NOT DISTINCT FROM a.country AND m.cohort_month = a.cohort_month AND m.month_no = a.month_no
"""
