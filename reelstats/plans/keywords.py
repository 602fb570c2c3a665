"""Words that set the plot summaries of a genre apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.operators.joins import broadcast_if_small, materialize
from reelstats.operators.ranking import top_k_per_group
from reelstats.plans.analytics import bridge_pairs

KEYWORDS = 10
# Longest runs of letters and digits of any script.
WORD = r"[\p{L}\p{Nd}]+"


def different_words(text: str) -> Column:
    """The different words of a text, in lower case."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower))


def association(both: Column, first: Column, second: Column, total: Column) -> Column:
    """Log-likelihood ratio of two properties, given how many of ``total`` have both, the first and the second."""

    def cell(observed: Column, row: Column, column: Column) -> Column:
        observed = observed.cast("double")
        return F.when(observed > 0, observed * F.ln(observed * total / (row.cast("double") * column))).otherwise(0.0)

    return 2 * (
        cell(both, first, second) + cell(first - both, first, total - second)
        + cell(second - both, total - first, second) + cell(total - first - second + both, total - first, total - second)
    )


def genre_keywords(movies: DataFrame, movie_genres: DataFrame, k: int = KEYWORDS) -> DataFrame:
    """Per genre, the ``k`` words that most set its movies' summaries apart from those of all other movies.

    A word counts once per movie, and only where a larger share of the genre's
    movies has it than of the others.  Movies whose summary has no word are left out.
    """
    texts = movies.select("movie_id", "summary").dropDuplicates(["movie_id"])
    worded = materialize(texts.select("movie_id", different_words("summary").alias("words")).where(F.size("words") > 0))
    total = worded.count()
    genres = bridge_pairs(movie_genres).join(worded.select("movie_id"), "movie_id")
    sizes = genres.groupBy("genre").agg(F.count(F.lit(1)).alias("in_genre"))
    lists = broadcast_if_small(genres.groupBy("movie_id").agg(F.collect_list("genre").alias("genres")))

    with_word = worded.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("with_word"))
    found = (
        worded.join(lists, "movie_id").select("genres", F.explode("words").alias("word"))
        .select("word", F.explode("genres").alias("genre")).groupBy("genre", "word").agg(F.count(F.lit(1)).alias("movie_count"))
    )
    both, inside, holding, everything = F.col("movie_count"), F.col("in_genre"), F.col("with_word"), F.lit(total)
    scored = (
        found.join(with_word, "word").join(sizes, "genre")
        .where(both * (everything - inside) > (holding - both) * inside)
        .withColumn("score", association(both, inside, holding, everything))
    )
    best = top_k_per_group(scored, ["genre"], [F.desc("score"), F.asc("word")], k)
    return best.select("genre", "rank_no", "word", "movie_count", "score")


GENRE_KEYWORDS_SQL = r"""
WITH texts AS (
  SELECT movie_id, unnest(list_distinct(list_transform(regexp_extract_all(summary, '[\p{L}\p{Nd}]+'), lambda w: lower(w)))) AS word
  FROM (SELECT DISTINCT movie_id, summary FROM movies)),
bridge AS (SELECT DISTINCT movie_id, genre FROM movie_genres WHERE movie_id IN (SELECT movie_id FROM texts)),
total AS (SELECT CAST(count(DISTINCT movie_id) AS DOUBLE) AS n FROM texts),
cells AS (
  SELECT genre, word, count(*) AS a, any_value(g.c) - count(*) AS b, any_value(w.c) - count(*) AS c,
         any_value(n) - any_value(g.c) - any_value(w.c) + count(*) AS d, any_value(n) AS n
  FROM texts JOIN bridge USING (movie_id)
  JOIN (SELECT genre, count(*) AS c FROM bridge GROUP BY genre) AS g USING (genre)
  JOIN (SELECT word, count(*) AS c FROM texts GROUP BY word) AS w USING (word), total
  GROUP BY genre, word),
scored AS (
  SELECT genre, word, a, 2 * (
      a * ln(a * n / ((a + b) * (a + c))) + CASE WHEN b > 0 THEN b * ln(b * n / ((a + b) * (b + d))) ELSE 0 END
    + CASE WHEN c > 0 THEN c * ln(c * n / ((c + d) * (a + c))) ELSE 0 END
    + CASE WHEN d > 0 THEN d * ln(d * n / ((c + d) * (b + d))) ELSE 0 END) AS score
  FROM cells WHERE a * (c + d) > c * (a + b))
SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY round(score, 9) DESC, word) AS INTEGER) AS rank_no, word, a AS movie_count, score
FROM scored QUALIFY rank_no <= 10
"""
