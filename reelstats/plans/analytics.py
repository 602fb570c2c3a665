"""The five analytics questions over the movie catalogue, bridge and ratings.

Each function takes DataFrames and returns a lazy DataFrame.  None of them
collects, prints or changes session settings.

Scale notes that shape every plan here:

* ``ratings`` is by far the largest table and is skewed: one movie can hold a
  large share of all rows and one user a noticeable share.  Ratings are always
  aggregated (per movie, per user, or per user and movie) *before* they meet
  another table, so the hot keys are combined map-side and the joins that follow
  see one row per key.
* Top-per-group uses ``max_by`` aggregates or limited ranking windows, so no
  group is ever gathered into a single task.
* The genre column has few, skewed values (Drama dominates); grouping by genre
  happens only after per-movie aggregation, with partial aggregation in front.

Each ``*_SQL`` constant states the same question for DuckDB over views named
after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.columns import (
    PERIOD_ORIGIN,
    WORD_PATTERN,
    known_amount,
    nulls_lowest,
    period_label,
    profit_pct,
    release_year,
    word_count,
)
from reelstats.operators.joins import broadcast_if_small, materialize
from reelstats.operators.ranking import top1_per_group, top_with_ties

# --------------------------------------------------------------------------
# Shared building blocks
# --------------------------------------------------------------------------


def rated_rows(ratings: DataFrame) -> DataFrame:
    """Rating rows that carry a rating value (null ratings are ignored everywhere)."""
    return ratings.where(F.col("rating").isNotNull())


def movie_means(ratings: DataFrame) -> DataFrame:
    """(movie_id, movie_mean, rating_count) over non-null ratings, repeats counted."""
    return rated_rows(ratings).groupBy("movie_id").agg(
        F.avg("rating").alias("movie_mean"), F.count("rating").alias("rating_count")
    )


def bridge_pairs(movie_genres: DataFrame, with_multiplicity: bool = False) -> DataFrame:
    """Distinct (movie_id, genre) pairs, optionally with how often each pair was delivered."""
    if with_multiplicity:
        return movie_genres.groupBy("movie_id", "genre").agg(F.count(F.lit(1)).alias("mult"))
    return movie_genres.select("movie_id", "genre").dropDuplicates()


def financed_movies(movies: DataFrame, since: int | None = None, need_date: bool = True,
                    distinct: bool = True) -> DataFrame:
    """Movies with known, non-zero budget and revenue (and a release date if asked).

    The release-date filter is written as a comparison with a date literal so it
    reaches the Parquet scan as a pushed filter.  With ``distinct`` exact
    repeats are removed; callers whose answer repeats cannot change skip that
    shuffle.
    """
    cond = known_amount("budget") & known_amount("revenue")
    if need_date:
        cond = cond & F.col("release_date").isNotNull()
    if since is not None:
        cond = cond & (F.col("release_date") >= F.lit(f"{since:04d}-01-01").cast("date"))
    rows = movies.select("movie_id", "title", "release_date", "budget", "revenue").where(cond)
    return rows.dropDuplicates() if distinct else rows


# --------------------------------------------------------------------------
# Top profit per release year
# --------------------------------------------------------------------------


def top_profit_by_year(movies: DataFrame, since: int = PERIOD_ORIGIN, keep_ties: bool = False) -> DataFrame:
    """For each release year from ``since``, the movie with the highest profit percentage.

    Skips movies without a release date and with a zero or missing budget or
    revenue; losses stay, so a year with only losses still has a winner.  Ties
    go to the lowest movie_id, or with ``keep_ties`` every tied movie is kept.

    Exact repeats of a movie row cannot change which movie wins, so they are
    not removed up front (that would shuffle the whole catalogue); with ties
    kept, only the few winning rows are de-duplicated.  Tied winners are found
    by joining each year's best value back, an aggregate rather than a sort of
    every movie of a year.
    """
    scored = financed_movies(movies, since=since, distinct=False).select(
        release_year("release_date").alias("year"), "movie_id", "title",
        profit_pct("budget", "revenue").alias("profit_pct"),
    )
    cols = ["year", "movie_id", "title", "profit_pct"]
    if keep_ties:
        best = scored.groupBy("year").agg(F.max("profit_pct").alias("best"))
        tied = scored.join(best, "year").where(F.col("profit_pct") == F.col("best"))
        return tied.select(*cols).dropDuplicates().orderBy("year", "movie_id")
    best = top1_per_group(scored, ["year"], [F.col("profit_pct"), -F.col("movie_id")],
                          ["movie_id", "title", "profit_pct"])
    return best.select(*cols).orderBy("year")


_PROFIT_ROWS_SQL = """
    WITH m AS (
        SELECT DISTINCT movie_id, title, release_date, budget, revenue FROM movies
        WHERE release_date IS NOT NULL AND budget <> 0 AND revenue <> 0
          AND year(release_date) >= 2000)
    SELECT CAST(year(release_date) AS INTEGER) AS year, movie_id, title,
           100 * (CAST(revenue AS DOUBLE) - CAST(budget AS DOUBLE)) / CAST(budget AS DOUBLE) AS profit_pct
    FROM m
"""

TOP_PROFIT_BY_YEAR_SQL = f"""
SELECT year, movie_id, title, profit_pct FROM (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY profit_pct DESC, movie_id) AS rn
    FROM ({_PROFIT_ROWS_SQL}) p) t
WHERE rn = 1 ORDER BY year
"""

TOP_PROFIT_BY_YEAR_TIES_SQL = f"""
SELECT year, movie_id, title, profit_pct FROM (
    SELECT *, max(profit_pct) OVER (PARTITION BY year) AS best FROM ({_PROFIT_ROWS_SQL}) p) t
WHERE profit_pct = best ORDER BY year, movie_id
"""


# --------------------------------------------------------------------------
# Share of generous users
# --------------------------------------------------------------------------


def user_means(ratings: DataFrame) -> DataFrame:
    """(user_id, avg_rating, rating_count) over non-null ratings; repeats and re-ratings count."""
    return rated_rows(ratings).groupBy("user_id").agg(
        F.avg("rating").alias("avg_rating"), F.count("rating").alias("rating_count")
    )


def high_rater_share(ratings: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Percentage of users whose mean rating is strictly above ``threshold``.

    One scan of ratings, one shuffle on user_id (with map-side partial
    aggregation), then a single global aggregate.  Null when no user has a mean.
    """
    means = user_means(ratings)
    return means.agg(
        F.try_divide(F.lit(100.0) * F.count_if(F.col("avg_rating") > threshold), F.count(F.lit(1)))
        .cast("double").alias("percentage")
    )


def high_rater_share_text(ratings: DataFrame, threshold: float = 3.0, decimals: int = 6) -> DataFrame:
    """The generous-user percentage as text, such as ``61.250000%``."""
    from reelstats.functions.columns import format_percent

    return high_rater_share(ratings, threshold).select(format_percent("percentage", decimals).alias("share_text"))


def generous_users(ratings: DataFrame, threshold: float = 3.0) -> DataFrame:
    """The users counted as generous: mean non-null rating strictly above ``threshold``."""
    return user_means(ratings).where(F.col("avg_rating") > threshold).select(
        "user_id", "avg_rating", "rating_count"
    )


HIGH_RATER_SHARE_SQL = """
SELECT CASE WHEN count(*) = 0 THEN NULL
            ELSE 100.0 * count(*) FILTER (WHERE m > 3.0) / count(*) END::DOUBLE AS percentage
FROM (SELECT user_id, avg(rating) AS m FROM ratings WHERE rating IS NOT NULL GROUP BY user_id) u
"""

GENEROUS_USERS_SQL = """
SELECT user_id, avg(rating) AS avg_rating, count(rating) AS rating_count
FROM ratings WHERE rating IS NOT NULL GROUP BY user_id HAVING avg(rating) > 3.0
"""


# --------------------------------------------------------------------------
# Genre rating statistics (mean of movie means)
# --------------------------------------------------------------------------


def genre_rating_stats(ratings: DataFrame, movie_genres: DataFrame, dedupe: bool = True) -> DataFrame:
    """Per genre, the unweighted mean of per-movie mean ratings and the number of rated movies.

    With ``dedupe`` (the default) a repeated (movie, genre) pair counts once.
    Without it, a pair delivered twice weighs twice in the mean (but the movie
    count is unchanged).  Ratings are reduced to one row per movie before the
    join, so the bridge meets at most one row per movie.
    """
    means = movie_means(ratings).select("movie_id", "movie_mean")
    bridge = bridge_pairs(movie_genres, with_multiplicity=True)
    weight = F.col("mult") if not dedupe else F.lit(1)
    joined = bridge.join(means, "movie_id").withColumn("w", weight.cast("long"))
    return (
        joined.groupBy("genre")
        .agg(
            (F.sum(F.col("movie_mean") * F.col("w")) / F.sum("w")).alias("avg_rating"),
            F.count(F.lit(1)).alias("movie_count"),
        )
        .orderBy("genre")
    )


GENRE_RATING_STATS_SQL = """
WITH mm AS (SELECT movie_id, avg(rating) AS m FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id),
     b AS (SELECT DISTINCT movie_id, genre FROM movie_genres)
SELECT genre, avg(m) AS avg_rating, count(*) AS movie_count
FROM b JOIN mm USING (movie_id) GROUP BY genre ORDER BY genre
"""

GENRE_RATING_STATS_RAW_SQL = """
WITH mm AS (SELECT movie_id, avg(rating) AS m FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id)
SELECT genre, avg(m) AS avg_rating, count(DISTINCT movie_id) AS movie_count
FROM movie_genres JOIN mm USING (movie_id) GROUP BY genre ORDER BY genre
"""


# --------------------------------------------------------------------------
# Summary length per five-year period
# --------------------------------------------------------------------------


def movie_word_counts(movies: DataFrame, since: int | None = PERIOD_ORIGIN) -> DataFrame:
    """(movie_id, year, words) for distinct movies with a release date from ``since`` on.

    Words are counted before deduplication and joins, so long summaries are
    never shuffled.
    """
    rows = movies.where(F.col("release_date").isNotNull())
    if since is not None:
        rows = rows.where(F.col("release_date") >= F.lit(f"{since:04d}-01-01").cast("date"))
    return rows.select(
        "movie_id", release_year("release_date").alias("year"), word_count("summary").alias("words")
    ).dropDuplicates()


def summary_length_by_genre_period(movies: DataFrame, movie_genres: DataFrame,
                                   genre: str | None = None, since: int = PERIOD_ORIGIN) -> DataFrame:
    """Mean summary length in words per genre and five-year period from ``since``.

    Every bridge row counts (a repeated pair weighs twice); genres are compared
    exactly.  A missing or blank summary counts as 0 words.
    """
    bridge = movie_genres.select("movie_id", "genre")
    if genre is not None:
        bridge = bridge.where(F.col("genre") == genre)
    words = movie_word_counts(movies, since)
    joined = bridge.join(words, "movie_id").withColumn("period", period_label("year"))
    return joined.groupBy("genre", "period").agg(
        F.count(F.lit(1)).alias("row_count"), F.avg("words").alias("avg_words")
    )


def summary_length_by_period(movies: DataFrame, movie_genres: DataFrame, genre: str = "Drama",
                             since: int = PERIOD_ORIGIN) -> DataFrame:
    """Mean summary length in words of one genre's movies per five-year period, sorted by period."""
    return (
        summary_length_by_genre_period(movies, movie_genres, genre=genre, since=since)
        .select("period", "avg_words")
        .orderBy("period")
    )


def summary_length_by_period_sql(movies: DataFrame, movie_genres: DataFrame, genre: str = "Drama",
                                 since: int = PERIOD_ORIGIN) -> DataFrame:
    """The same question in Spark SQL, using the SQL functions ``period_label`` and ``word_count``.

    Call ``reelstats.functions.sql.register_sql_functions`` on the session first.
    """
    spark = movies.sparkSession
    return spark.sql(
        """
        SELECT period_label(m.year) AS period, avg(m.words) AS avg_words
        FROM (SELECT DISTINCT movie_id, year(release_date) AS year, word_count(summary) AS words
              FROM {movies}
              WHERE release_date >= make_date({since}, 1, 1)) m
        JOIN {genres} g ON g.movie_id = m.movie_id AND g.genre = {genre}
        GROUP BY period_label(m.year)
        ORDER BY period
        """,
        movies=movies, genres=movie_genres, genre=genre, since=since,
    )


# How Drama compares with other movies in each release period, as SQL over the views.
DRAMA_BY_PERIOD_QUESTION = """
SELECT period_label(m.year) AS period, count(*) AS movie_count, count(g.movie_id) AS drama_count,
       avg(CASE WHEN g.movie_id IS NOT NULL THEN m.words END) AS drama_words,
       avg(CASE WHEN g.movie_id IS NULL THEN m.words END) AS other_words
FROM (SELECT movie_id, year(release_date) AS year, word_count(summary) AS words
      FROM (SELECT DISTINCT * FROM movies)) m
LEFT JOIN (SELECT DISTINCT movie_id, genre FROM movie_genres) g ON g.movie_id = m.movie_id AND g.genre = 'Drama'
WHERE m.year >= 2000
GROUP BY 1
ORDER BY period
"""

_WORDS_SQL = f"len(regexp_extract_all(coalesce(summary, ''), '{WORD_PATTERN}'))"

_PERIOD_SQL = (
    "CAST(2000 + 5 * CAST(floor((y - 2000) / 5) AS INTEGER) AS VARCHAR) || '-' || "
    "CAST(2004 + 5 * CAST(floor((y - 2000) / 5) AS INTEGER) AS VARCHAR)"
)

SUMMARY_LENGTH_BY_PERIOD_SQL = f"""
WITH m AS (SELECT DISTINCT movie_id, year(release_date) AS y, {_WORDS_SQL} AS words
           FROM movies WHERE release_date IS NOT NULL AND year(release_date) >= 2000)
SELECT {_PERIOD_SQL} AS period, avg(words) AS avg_words
FROM movie_genres g JOIN m USING (movie_id)
WHERE g.genre = 'Drama'
GROUP BY 1 ORDER BY 1
"""

SUMMARY_LENGTH_BY_GENRE_PERIOD_SQL = f"""
WITH m AS (SELECT DISTINCT movie_id, year(release_date) AS y, {_WORDS_SQL} AS words
           FROM movies WHERE release_date IS NOT NULL AND year(release_date) >= 2000)
SELECT g.genre, {_PERIOD_SQL} AS period, count(*) AS row_count, avg(words) AS avg_words
FROM movie_genres g JOIN m USING (movie_id)
GROUP BY 1, 2
"""


# --------------------------------------------------------------------------
# Top reviewer per genre with best and worst movie
# --------------------------------------------------------------------------

_REVIEWER_COLUMNS = [
    "genre", "user_id", "review_count", "best_movie_id", "best_title", "best_rating",
    "worst_movie_id", "worst_title", "worst_rating",
]


def genre_review_counts(ratings: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """(genre, user_id, review_count): rows of ratings joined to every bridge row.

    The bridge is reduced to (movie, genre) multiplicities, so each rating row
    meets each of its movie's genres once and adds the multiplicity.  The
    ratings scan is joined as it is read (no shuffle of raw rating rows when
    the bridge is broadcast) and partially aggregated per (genre, user) in the
    same task, so a hot movie or heavy user costs one record per task.
    """
    bridge = bridge_pairs(movie_genres, with_multiplicity=True)
    return (
        rated_rows(ratings).select("user_id", "movie_id")
        .join(bridge, "movie_id")
        .groupBy("genre", "user_id")
        .agg(F.sum("mult").alias("review_count"))
    )


def _winner_rows(ratings: DataFrame, movie_genres: DataFrame, catalogue: DataFrame,
                 winners: DataFrame) -> DataFrame:
    """The winners' rated rows within their genre whose movie is catalogued.

    ``winners`` is materialised and broadcast when small (one row per genre
    without ties), so the ratings scan is filtered in place, never shuffled whole.
    """
    small = broadcast_if_small(winners)
    users = small.select("user_id").distinct()
    rows = rated_rows(ratings).select("user_id", "movie_id", "rating").join(users, "user_id", "left_semi")
    return (
        rows.join(bridge_pairs(movie_genres), "movie_id")
        .join(small, ["genre", "user_id"])
        .join(catalogue, "movie_id")
    )


def _catalogue_titles(movies: DataFrame) -> DataFrame:
    return movies.select("movie_id", "title", "popularity").dropDuplicates()


def genre_top_reviewer(ratings: DataFrame, movie_genres: DataFrame, movies: DataFrame,
                       keep_ties: bool = False) -> DataFrame:
    """Per genre, the user with most ratings there and their best- and worst-rated movie.

    review_count counts ratings joined to every bridge row (a repeated pair
    counts twice).  The winner is the highest count, ties to the highest
    user_id (``keep_ties`` keeps every tied user).  Among the winner's rows in
    the genre whose movie is catalogued, best is highest rating then highest
    popularity (null lowest) then lowest movie_id; worst is lowest rating then
    highest popularity then lowest movie_id.  A winner without any catalogued
    movie yields no row; no runner-up replaces them.
    """
    counts = genre_review_counts(ratings, movie_genres)
    catalogue = _catalogue_titles(movies)
    if keep_ties:
        return _genre_top_reviewer_ties(ratings, movie_genres, catalogue, counts)
    winners = top1_per_group(counts, ["genre"], [F.col("review_count"), F.col("user_id")],
                             ["user_id", "review_count"])
    rows = _winner_rows(ratings, movie_genres, catalogue, winners)
    movie = F.struct("movie_id", "title", "rating")
    picked = rows.groupBy("genre", "user_id", "review_count").agg(
        F.max_by(movie, F.struct(F.col("rating"), nulls_lowest("popularity"), -F.col("movie_id"))).alias("b"),
        F.max_by(movie, F.struct(-F.col("rating"), nulls_lowest("popularity"), -F.col("movie_id"))).alias("w"),
    )
    return picked.select(
        "genre", "user_id", "review_count",
        F.col("b.movie_id").alias("best_movie_id"), F.col("b.title").alias("best_title"),
        F.col("b.rating").alias("best_rating"),
        F.col("w.movie_id").alias("worst_movie_id"), F.col("w.title").alias("worst_title"),
        F.col("w.rating").alias("worst_rating"),
    ).orderBy("genre")


def _genre_top_reviewer_ties(ratings: DataFrame, movie_genres: DataFrame, catalogue: DataFrame,
                             counts: DataFrame) -> DataFrame:
    winners = top_with_ties(counts, ["genre"], [F.col("review_count")])
    # Written once: the best and worst branches both read the winners' rows,
    # and recomputing them would scan and filter the ratings again per branch.
    rows = materialize(_winner_rows(ratings, movie_genres, catalogue, winners).select(
        "genre", "user_id", "review_count", "movie_id", "title", "rating",
        nulls_lowest("popularity").alias("pop"),
    ))
    keys = ["genre", "user_id", "review_count"]
    marks = broadcast_if_small(rows.groupBy(*keys).agg(
        F.max(F.struct(F.col("rating"), F.col("pop"))).alias("best_key"),
        F.max(F.struct(-F.col("rating"), F.col("pop"))).alias("worst_key"),
    ))
    with_marks = rows.join(marks, keys)
    best = with_marks.where(F.struct(F.col("rating"), F.col("pop")) == F.col("best_key")).select(
        *keys, F.col("movie_id").alias("best_movie_id"), F.col("title").alias("best_title"),
        F.col("rating").alias("best_rating"),
    ).dropDuplicates()
    worst = with_marks.where(F.struct(-F.col("rating"), F.col("pop")) == F.col("worst_key")).select(
        *keys, F.col("movie_id").alias("worst_movie_id"), F.col("title").alias("worst_title"),
        F.col("rating").alias("worst_rating"),
    ).dropDuplicates()
    return best.join(worst, keys).select(*_REVIEWER_COLUMNS).orderBy("genre", "user_id")


_REVIEW_COUNTS_SQL = """
    rc AS (SELECT g.genre, r.user_id, count(*) AS review_count
           FROM ratings r JOIN movie_genres g USING (movie_id)
           WHERE r.rating IS NOT NULL GROUP BY 1, 2),
    cat AS (SELECT DISTINCT movie_id, title, popularity FROM movies),
"""

GENRE_TOP_REVIEWER_SQL = f"""
WITH {_REVIEW_COUNTS_SQL}
    win AS (SELECT genre, user_id, review_count FROM (
              SELECT *, row_number() OVER (PARTITION BY genre ORDER BY review_count DESC, user_id DESC) AS rn
              FROM rc) t WHERE rn = 1),
    rows AS (SELECT DISTINCT w.genre, w.user_id, w.review_count, r.movie_id, c.title, r.rating, c.popularity
             FROM win w
             JOIN ratings r ON r.user_id = w.user_id AND r.rating IS NOT NULL
             JOIN movie_genres g ON g.movie_id = r.movie_id AND g.genre = w.genre
             JOIN cat c ON c.movie_id = r.movie_id),
    best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY genre
               ORDER BY rating DESC, popularity DESC NULLS LAST, movie_id) AS rn FROM rows) t WHERE rn = 1),
    worst AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY genre
               ORDER BY rating ASC, popularity DESC NULLS LAST, movie_id) AS rn FROM rows) t WHERE rn = 1)
SELECT b.genre, b.user_id, b.review_count,
       b.movie_id AS best_movie_id, b.title AS best_title, b.rating AS best_rating,
       w.movie_id AS worst_movie_id, w.title AS worst_title, w.rating AS worst_rating
FROM best b JOIN worst w USING (genre)
ORDER BY b.genre
"""

GENRE_TOP_REVIEWER_TIES_SQL = f"""
WITH {_REVIEW_COUNTS_SQL}
    win AS (SELECT genre, user_id, review_count FROM (
              SELECT *, max(review_count) OVER (PARTITION BY genre) AS top FROM rc) t
            WHERE review_count = top),
    rows AS (SELECT DISTINCT w.genre, w.user_id, w.review_count, r.movie_id, c.title, r.rating,
                    coalesce(c.popularity, -1e308) AS pop
             FROM win w
             JOIN ratings r ON r.user_id = w.user_id AND r.rating IS NOT NULL
             JOIN movie_genres g ON g.movie_id = r.movie_id AND g.genre = w.genre
             JOIN cat c ON c.movie_id = r.movie_id),
    best AS (SELECT * FROM (SELECT *, rank() OVER (PARTITION BY genre, user_id
               ORDER BY rating DESC, pop DESC) AS rk FROM rows) t WHERE rk = 1),
    worst AS (SELECT * FROM (SELECT *, rank() OVER (PARTITION BY genre, user_id
               ORDER BY rating ASC, pop DESC) AS rk FROM rows) t WHERE rk = 1)
SELECT b.genre, b.user_id, b.review_count,
       b.movie_id AS best_movie_id, b.title AS best_title, b.rating AS best_rating,
       w.movie_id AS worst_movie_id, w.title AS worst_title, w.rating AS worst_rating
FROM best b JOIN worst w USING (genre, user_id)
ORDER BY b.genre, b.user_id
"""


# --------------------------------------------------------------------------
# The same questions answered from delivered catalogue CSV lines
# --------------------------------------------------------------------------


def top_profit_by_year_from_lines(movie_csv: DataFrame, since: int = PERIOD_ORIGIN) -> DataFrame:
    """Top profit percentage per release year, reading the catalogue from delivered CSV lines.

    Every valid line is a movie row; identical lines count once (the earliest
    line_no stands for them).  Ties go to the lowest movie_id, then the lowest
    line_no.
    """
    from reelstats.sources.catalogue_csv import valid_movie_rows

    rows = valid_movie_rows(movie_csv).where(
        F.col("release_date").isNotNull() & known_amount("budget") & known_amount("revenue")
        & (F.col("release_date") >= F.lit(f"{since:04d}-01-01").cast("date"))
    )
    distinct_rows = rows.groupBy("movie_id", "title", "release_date", "budget", "revenue").agg(
        F.min("line_no").alias("line_no")
    )
    scored = distinct_rows.select(
        release_year("release_date").alias("year"), "movie_id", "title", "line_no",
        profit_pct("budget", "revenue").alias("profit_pct"),
    )
    best = top1_per_group(scored, ["year"], [F.col("profit_pct"), -F.col("movie_id"), -F.col("line_no")],
                          ["movie_id", "title", "profit_pct"])
    return best.select("year", "movie_id", "title", "profit_pct").orderBy("year")


def summary_length_by_period_from_lines(movie_csv: DataFrame, movie_genres: DataFrame, genre: str = "Drama",
                                        since: int = PERIOD_ORIGIN) -> DataFrame:
    """Mean summary length per five-year period of one genre, catalogue from delivered CSV lines.

    Identical lines count once; different lines for one movie_id are separate
    rows.  Lines are identified by a SHA-256 digest so their text is not shuffled.
    """
    from reelstats.sources.catalogue_csv import parse_lines

    lines = parse_lines(movie_csv).where(
        F.col("reason").isNull() & (F.col("release_date") >= F.lit(f"{since:04d}-01-01").cast("date"))
    )
    words = lines.select(
        F.sha2("line", 256).alias("line_digest"), "movie_id",
        release_year("release_date").alias("year"), word_count("summary").alias("words"),
    ).dropDuplicates(["line_digest"])
    bridge = movie_genres.select("movie_id", "genre").where(F.col("genre") == genre)
    joined = bridge.join(words, "movie_id").withColumn("period", period_label("year"))
    return joined.groupBy("period").agg(F.avg("words").alias("avg_words")).orderBy("period")


def genre_top_reviewer_from_lines(ratings: DataFrame, movie_genres: DataFrame, movie_csv: DataFrame,
                                  keep_ties: bool = False) -> DataFrame:
    """Top reviewer per genre, with titles and popularity from the latest delivered line per movie."""
    from reelstats.sources.catalogue_csv import latest_delivered_movies

    return genre_top_reviewer(ratings, movie_genres, latest_delivered_movies(movie_csv), keep_ties=keep_ties)
