"""Exploration and reporting over ratings, genres and the catalogue.

Plan shape shared by the genre reports: ratings are first aggregated to one
row per movie (or per movie and user, or per movie and value), which collapses
the hot blockbuster and the heavy user map-side; only those small aggregates
meet the deduplicated bridge.  Where a per-user distinct count is needed, the
pre-aggregated (movie, user) pairs are joined; adaptive execution splits the
hot movie's partition of that join if it is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.columns import known_amount, profit_pct, release_year, utc_year
from reelstats.operators.joins import broadcast_if_small, semi_join
from reelstats.operators.ranking import top1_per_group, top_k_per_group
from reelstats.operators.sets import intersect_keys
from reelstats.plans.analytics import bridge_pairs, movie_means, rated_rows


def distinct_genre_pairs(movie_genres: DataFrame) -> DataFrame:
    """The bridge with repeated (movie_id, genre) pairs removed; genres compared exactly."""
    return bridge_pairs(movie_genres)


def movie_genre_lists(movie_genres: DataFrame) -> DataFrame:
    """Each bridged movie's distinct genres as one list in binary order, with its length.

    A movie has at most as many genres as there are genre names, so each list
    is small; ``collect_set`` merges partial sets before the shuffle.
    """
    return (
        movie_genres.where(F.col("genre").isNotNull())
        .groupBy("movie_id")
        .agg(F.array_sort(F.collect_set("genre")).alias("genres"))
        .select("movie_id", "genres", F.size("genres").alias("genre_count"))
    )


def genre_pair_cooccurrence(movie_genres: DataFrame) -> DataFrame:
    """How many movies list both genres of each unordered genre pair (genre_a < genre_b).

    Movies are first reduced to their sorted set of distinct genres (bounded by
    the genre vocabulary), and movies with the same set are counted together.
    Pairs are then generated once per distinct genre combination, weighted by
    its number of movies, so the pair expansion grows with the number of
    combinations, not with the number of movies.
    """
    per_movie = (
        movie_genres.where(F.col("movie_id").isNotNull() & F.col("genre").isNotNull())
        .groupBy("movie_id")
        .agg(F.array_sort(F.collect_set("genre")).alias("genres"))
    )
    combos = per_movie.groupBy("genres").agg(F.count(F.lit(1)).alias("movies"))
    size = F.size("genres")
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(1), size),
        lambda i: F.transform(
            F.slice("genres", i + 1, size),
            lambda g: F.struct(F.element_at("genres", i).alias("genre_a"), g.alias("genre_b")),
        ),
    ))
    return (
        combos.select("movies", F.explode(pairs).alias("p"))
        .groupBy(F.col("p.genre_a").alias("genre_a"), F.col("p.genre_b").alias("genre_b"))
        .agg(F.sum("movies").cast("long").alias("movie_count"))
    )


def movies_in_both(movie_genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """Movie ids present in both the bridge and the ratings, ascending."""
    return intersect_keys(movie_genres, ratings, "movie_id").orderBy("movie_id")


def ratings_of_catalogued_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rating rows whose movie is catalogued, each kept once per its own occurrence (a semi-join)."""
    return semi_join(ratings, movies.select("movie_id"), "movie_id")


def movie_rating_summary(ratings: DataFrame) -> DataFrame:
    """Per movie: rating rows, distinct users, mean, lowest and highest rating (null ratings ignored)."""
    return rated_rows(ratings).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("rating_count"),
        F.count_distinct("user_id").alias("user_count"),
        F.avg("rating").alias("avg_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )


def user_rating_profile(ratings: DataFrame) -> DataFrame:
    """Per user: rating rows, distinct movies, mean rating, first and last rating time."""
    return rated_rows(ratings).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rating_count"),
        F.count_distinct("movie_id").alias("movie_count"),
        F.avg("rating").alias("avg_rating"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """How many rows carry each non-null rating value, out-of-range values included."""
    return rated_rows(ratings).groupBy("rating").agg(F.count(F.lit(1)).alias("row_count")).orderBy("rating")


def genre_rating_histogram(ratings: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """Per genre and rating value: rows and their share of the genre's rows.

    Ratings are first counted per (movie, value); the per-genre share is a
    window over the small (genre, value) result.
    """
    per_value = rated_rows(ratings).groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n"))
    counts = (
        per_value.join(bridge_pairs(movie_genres), "movie_id")
        .groupBy("genre", "rating")
        .agg(F.sum("n").alias("row_count"))
    )
    total = F.sum("row_count").over(Window.partitionBy("genre"))
    return counts.select("genre", "rating", "row_count", (F.col("row_count") / total).alias("share")).orderBy(
        "genre", "rating"
    )


def most_rated_movies(ratings: DataFrame, movies: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit`` movies with the most rating rows (ties to the lower id), with title where catalogued."""
    top = (
        movie_means(ratings)
        .orderBy(F.col("rating_count").desc(), F.col("movie_id").asc())
        .limit(limit)
    )
    titles = movies.select("movie_id", "title").dropDuplicates(["movie_id"])
    ranked = top.join(titles, "movie_id", "left").withColumn(
        "rank_no",
        F.row_number().over(Window.orderBy(F.col("rating_count").desc(), F.col("movie_id").asc())).cast("int"),
    )
    return ranked.select(
        "rank_no", "movie_id", "title", "rating_count", F.col("movie_mean").alias("avg_rating")
    ).orderBy("rank_no")


def top_movies_per_genre(ratings: DataFrame, movie_genres: DataFrame, movies: DataFrame,
                         min_count: int = 50, k: int = 10) -> DataFrame:
    """The ``k`` best-rated movies of each genre among movies with at least ``min_count`` ratings.

    Ranked by mean rating, then rating rows, then lower movie_id.
    """
    stats = movie_means(ratings).where(F.col("rating_count") >= min_count)
    ranked = top_k_per_group(
        stats.join(bridge_pairs(movie_genres), "movie_id"),
        ["genre"],
        [F.col("movie_mean").desc(), F.col("rating_count").desc(), F.col("movie_id").asc()],
        k,
    )
    titles = movies.select("movie_id", "title").dropDuplicates(["movie_id"])
    return ranked.join(titles, "movie_id", "left").select(
        "genre", F.col("rank_no").cast("int").alias("rank_no"), "movie_id", "title",
        F.col("movie_mean").alias("avg_rating"), "rating_count",
    ).orderBy("genre", "rank_no")


def genre_yearly_activity(ratings: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """Per genre and calendar year of rating: rating rows, distinct raters and mean rating.

    Rating rows meet their movie's distinct genres as they are scanned and are
    partially aggregated per (genre, year, user) in the same task; that level
    is also what the distinct-rater count needs, so raw rating rows are never
    shuffled.
    """
    rows = rated_rows(ratings).select("user_id", "movie_id", "rating", utc_year("rated_at").alias("year"))
    joined = rows.join(bridge_pairs(movie_genres), "movie_id")
    per_genre_user = joined.groupBy("genre", "year", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    return per_genre_user.groupBy("genre", "year").agg(
        F.sum("n").alias("rating_count"),
        F.count(F.lit(1)).alias("user_count"),
        (F.sum("s") / F.sum("n")).alias("avg_rating"),
    ).select("genre", F.col("year").cast("int").alias("year"), "rating_count", "user_count", "avg_rating")


def user_genre_affinity(ratings: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """Per user and genre: rating rows, mean rating, and share of the user's genre-bearing rows.

    One scan of the ratings: each rating row is joined to its movie's genre
    list (bounded by the genre vocabulary) and expanded into one row per genre
    plus one marker row for the user's total, so a single aggregation yields
    both the per-genre figures and the denominators, joined by a window.  The
    genre lists are stored first: small ones are broadcast, and beside large ones
    Spark can split the rows of a hot movie.
    """
    genre_lists = broadcast_if_small(
        bridge_pairs(movie_genres).groupBy("movie_id").agg(F.collect_list("genre").alias("genres"))
    )
    marker = F.array(F.struct(F.lit(True).alias("is_total"), F.lit(None).cast("string").alias("genre")))
    per_genre_tags = F.transform("genres", lambda g: F.struct(F.lit(False).alias("is_total"), g.alias("genre")))
    tagged = (
        rated_rows(ratings).select("user_id", "movie_id", "rating")
        .join(genre_lists, "movie_id")
        .select("user_id", "rating", F.explode(F.concat(marker, per_genre_tags)).alias("t"))
    )
    sums = tagged.groupBy("user_id", F.col("t.is_total").alias("is_total"), F.col("t.genre").alias("genre")).agg(
        F.count(F.lit(1)).alias("rating_count"), F.sum("rating").alias("s"))
    # At most (genres + 1) aggregated rows per user, so the window stays small for any user.
    total = F.max(F.when(F.col("is_total"), F.col("rating_count"))).over(Window.partitionBy("user_id"))
    return sums.withColumn("total", total).where(~F.col("is_total")).select(
        "user_id", "genre", "rating_count",
        (F.col("s") / F.col("rating_count")).alias("avg_rating"),
        (F.col("rating_count") / F.col("total")).alias("share"),
    )


def top_profit_by_genre(movies: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """Per genre, the catalogued movie with the highest profit percentage (ties to the lowest id).

    Exact repeats of a movie row cannot change which movie wins, so the
    catalogue is not de-duplicated first (that would be a shuffle of every
    movie); the best-per-genre aggregate combines partial results per task.
    """
    financed = (
        movies.select("movie_id", "title", "budget", "revenue")
        .where(known_amount("budget") & known_amount("revenue"))
        .select("movie_id", "title", profit_pct("budget", "revenue").alias("profit_pct"))
    )
    joined = financed.join(bridge_pairs(movie_genres), "movie_id")
    best = top1_per_group(joined, ["genre"], [F.col("profit_pct"), -F.col("movie_id")],
                          ["movie_id", "title", "profit_pct"])
    return best.orderBy("genre")


def genre_finances(movies: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """Per genre and release year: movies with known finances, total budget, revenue and ROI."""
    financed = (
        movies.select("movie_id", "release_date", "budget", "revenue")
        .where(F.col("release_date").isNotNull() & known_amount("budget") & known_amount("revenue"))
        .dropDuplicates()
    )
    joined = financed.join(bridge_pairs(movie_genres), "movie_id")
    totals = joined.groupBy("genre", release_year("release_date").alias("year")).agg(
        F.count(F.lit(1)).alias("movie_count"),
        F.sum("budget").alias("total_budget"),
        F.sum("revenue").alias("total_revenue"),
    )
    return totals.select(
        "genre", F.col("year").cast("int").alias("year"), "movie_count", "total_budget", "total_revenue",
        profit_pct("total_budget", "total_revenue").alias("roi_pct"),
    )


def release_year_rating_trend(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per release year: rated catalogued movies, mean of their mean ratings, and their rating rows."""
    years = (
        movies.where(F.col("release_date").isNotNull())
        .select("movie_id", release_year("release_date").alias("year"))
        .dropDuplicates()
    )
    joined = movie_means(ratings).join(years, "movie_id")
    return (
        joined.groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("movie_count"),
            F.avg("movie_mean").alias("avg_movie_rating"),
            F.sum("rating_count").alias("rating_count"),
        )
        .select(F.col("year").cast("int").alias("year"), "movie_count", "avg_movie_rating", "rating_count")
        .orderBy("year")
    )


def genre_movie_counts(movie_genres: DataFrame, movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre: distinct movies listed, how many are catalogued, how many have a non-null rating."""
    listed = bridge_pairs(movie_genres)
    catalogued = movies.select("movie_id").distinct().withColumn("catalogued", F.lit(1))
    rated = rated_rows(ratings).select("movie_id").distinct().withColumn("rated", F.lit(1))
    flagged = listed.join(catalogued, "movie_id", "left").join(rated, "movie_id", "left")
    return (
        flagged.groupBy("genre")
        .agg(
            F.count(F.lit(1)).alias("listed"),
            F.count("catalogued").alias("catalogued"),
            F.count("rated").alias("rated"),
        )
        .orderBy("genre")
    )


DISTINCT_GENRE_PAIRS_SQL = "SELECT DISTINCT movie_id, genre FROM movie_genres"

MOVIE_GENRE_LISTS_SQL = """
SELECT movie_id, list_sort(list(DISTINCT genre)) AS genres, CAST(count(DISTINCT genre) AS INTEGER) AS genre_count
FROM movie_genres GROUP BY movie_id
"""

GENRE_PAIR_COOCCURRENCE_SQL = """
WITH p AS (SELECT DISTINCT movie_id, genre FROM movie_genres)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS movie_count
FROM p a JOIN p b ON a.movie_id = b.movie_id AND a.genre < b.genre
GROUP BY 1, 2
"""

MOVIES_IN_BOTH_SQL = """
SELECT DISTINCT movie_id FROM movie_genres WHERE movie_id IN (SELECT movie_id FROM ratings) ORDER BY movie_id
"""

RATINGS_OF_CATALOGUED_MOVIES_SQL = """
SELECT * FROM ratings r WHERE EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = r.movie_id)
"""

MOVIE_RATING_SUMMARY_SQL = """
SELECT movie_id, count(*) AS rating_count, count(DISTINCT user_id) AS user_count, avg(rating) AS avg_rating,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id
"""

USER_RATING_PROFILE_SQL = """
SELECT user_id, count(*) AS rating_count, count(DISTINCT movie_id) AS movie_count, avg(rating) AS avg_rating,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM ratings WHERE rating IS NOT NULL GROUP BY user_id
"""

RATING_HISTOGRAM_SQL = """
SELECT rating, count(*) AS row_count FROM ratings WHERE rating IS NOT NULL GROUP BY rating ORDER BY rating
"""

GENRE_RATING_HISTOGRAM_SQL = """
WITH c AS (SELECT g.genre, r.rating, count(*) AS row_count
           FROM ratings r JOIN (SELECT DISTINCT movie_id, genre FROM movie_genres) g USING (movie_id)
           WHERE r.rating IS NOT NULL GROUP BY 1, 2)
SELECT genre, rating, row_count, row_count / sum(row_count) OVER (PARTITION BY genre) AS share
FROM c ORDER BY genre, rating
"""

MOST_RATED_MOVIES_SQL = """
WITH s AS (SELECT movie_id, count(*) AS rating_count, avg(rating) AS avg_rating
           FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id),
     t AS (SELECT movie_id, any_value(title) AS title FROM movies GROUP BY movie_id),
     r AS (SELECT CAST(row_number() OVER (ORDER BY rating_count DESC, movie_id) AS INTEGER) AS rank_no, * FROM s)
SELECT rank_no, r.movie_id, t.title, rating_count, avg_rating
FROM r LEFT JOIN t USING (movie_id) WHERE rank_no <= 100 ORDER BY rank_no
"""

TOP_MOVIES_PER_GENRE_SQL = """
WITH s AS (SELECT movie_id, count(*) AS rating_count, avg(rating) AS avg_rating
           FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id HAVING count(*) >= 50),
     g AS (SELECT DISTINCT movie_id, genre FROM movie_genres),
     t AS (SELECT movie_id, any_value(title) AS title FROM movies GROUP BY movie_id),
     r AS (SELECT g.genre, CAST(row_number() OVER (PARTITION BY g.genre
                  ORDER BY avg_rating DESC, rating_count DESC, s.movie_id) AS INTEGER) AS rank_no,
                  s.movie_id, avg_rating, rating_count
           FROM s JOIN g USING (movie_id))
SELECT genre, rank_no, r.movie_id, t.title, avg_rating, rating_count
FROM r LEFT JOIN t USING (movie_id) WHERE rank_no <= 10 ORDER BY genre, rank_no
"""

GENRE_YEARLY_ACTIVITY_SQL = """
SELECT g.genre, CAST(year(r.rated_at) AS INTEGER) AS year, count(*) AS rating_count,
       count(DISTINCT r.user_id) AS user_count, avg(r.rating) AS avg_rating
FROM ratings r JOIN (SELECT DISTINCT movie_id, genre FROM movie_genres) g USING (movie_id)
WHERE r.rating IS NOT NULL GROUP BY 1, 2
"""

USER_GENRE_AFFINITY_SQL = """
WITH g AS (SELECT DISTINCT movie_id, genre FROM movie_genres),
     c AS (SELECT r.user_id, g.genre, count(*) AS rating_count, avg(r.rating) AS avg_rating
           FROM ratings r JOIN g USING (movie_id) WHERE r.rating IS NOT NULL GROUP BY 1, 2),
     t AS (SELECT user_id, count(*) AS total FROM ratings r
           WHERE rating IS NOT NULL AND movie_id IN (SELECT movie_id FROM g) GROUP BY 1)
SELECT c.user_id, genre, rating_count, avg_rating, rating_count / total AS share FROM c JOIN t USING (user_id)
"""

TOP_PROFIT_BY_GENRE_SQL = """
WITH m AS (SELECT DISTINCT movie_id, title, budget, revenue FROM movies WHERE budget <> 0 AND revenue <> 0),
     p AS (SELECT g.genre, m.movie_id, m.title,
                  100 * (CAST(revenue AS DOUBLE) - CAST(budget AS DOUBLE)) / CAST(budget AS DOUBLE) AS profit_pct
           FROM m JOIN (SELECT DISTINCT movie_id, genre FROM movie_genres) g USING (movie_id))
SELECT genre, movie_id, title, profit_pct FROM (
  SELECT *, row_number() OVER (PARTITION BY genre ORDER BY profit_pct DESC, movie_id) AS rn FROM p) t
WHERE rn = 1 ORDER BY genre
"""

GENRE_FINANCES_SQL = """
WITH m AS (SELECT DISTINCT movie_id, release_date, budget, revenue FROM movies
           WHERE release_date IS NOT NULL AND budget <> 0 AND revenue <> 0)
SELECT g.genre, CAST(year(release_date) AS INTEGER) AS year, count(*) AS movie_count,
       CAST(sum(budget) AS BIGINT) AS total_budget, CAST(sum(revenue) AS BIGINT) AS total_revenue,
       100 * (CAST(sum(revenue) AS DOUBLE) - CAST(sum(budget) AS DOUBLE)) / CAST(sum(budget) AS DOUBLE) AS roi_pct
FROM m JOIN (SELECT DISTINCT movie_id, genre FROM movie_genres) g USING (movie_id)
GROUP BY 1, 2
"""

RELEASE_YEAR_RATING_TREND_SQL = """
WITH s AS (SELECT movie_id, count(*) AS n, avg(rating) AS m FROM ratings WHERE rating IS NOT NULL GROUP BY 1),
     y AS (SELECT DISTINCT movie_id, CAST(year(release_date) AS INTEGER) AS year FROM movies
           WHERE release_date IS NOT NULL)
SELECT year, count(*) AS movie_count, avg(m) AS avg_movie_rating, CAST(sum(n) AS BIGINT) AS rating_count
FROM s JOIN y USING (movie_id) GROUP BY year ORDER BY year
"""

GENRE_MOVIE_COUNTS_SQL = """
WITH p AS (SELECT DISTINCT movie_id, genre FROM movie_genres)
SELECT genre, count(*) AS listed,
       count(*) FILTER (WHERE movie_id IN (SELECT movie_id FROM movies)) AS catalogued,
       count(*) FILTER (WHERE movie_id IN (SELECT movie_id FROM ratings WHERE rating IS NOT NULL)) AS rated
FROM p GROUP BY genre ORDER BY genre
"""
