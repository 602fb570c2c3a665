"""Films that the catalogue lists under several ids, found by their titles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.functions.columns import release_year
from reelstats.operators.components import connected_components

# Shorter titles must be equal: one letter makes a different film of them.
SHORTEST_WITH_TYPO = 8


def title_key(title: str | Column) -> Column:
    """The letters and decimal digits of a title in lower case; spaces and punctuation don't matter, accents do."""
    return F.translate(F.lower(F.regexp_replace(title, r"[^\p{L}\p{Nd}]+", "")), "ς", "σ")


def _places() -> Column:
    """Every place of ``key`` where a letter may be missing, and every letter of it left out.

    A place is known by what stands before and after it.  Two keys have a place in
    common exactly if they differ in no more than one letter, added, dropped or replaced.
    """
    def around(place: Column, skipped: int) -> Column:
        before, after = F.substring("key", F.lit(1), place), F.substring("key", place + 1 + skipped, F.length("key"))
        return F.struct(F.xxhash64(before).alias("before"), F.xxhash64(after).alias("after"))

    gaps = F.sequence(F.lit(0), F.length("key"))
    letters = F.filter(F.sequence(F.lit(0), F.length("key") - 1), lambda at: F.substring("key", at + 1, F.lit(1)).rlike(r"\p{L}"))
    return F.concat(F.transform(gaps, lambda at: around(at, 0)), F.transform(letters, lambda at: around(at, 1)))


def duplicate_movies(movies: DataFrame) -> DataFrame:
    """(movie_id, group_id, group_size) of movies that share a release year and, but for a letter, a title.

    Digits never differ, so sequels stay apart.  Movies linked by a chain of
    such matches form one group, named by its smallest movie_id.  Movies without a
    release date or without a letter or digit in the title are in no group.

    All titles around one place match each other.  They are linked to the smallest
    of them rather than in pairs, so links grow with the titles.
    """
    dated = movies.select("movie_id", release_year("release_date").alias("year"), title_key("title").alias("key"))
    titles = dated.where("year is not null and key != ''").groupBy("year", "key").agg(
        F.min("movie_id").alias("first_id"))
    equal = dated.join(titles, ["year", "key"]).select("movie_id", "first_id")
    alike = (
        titles.where(F.length("key") >= SHORTEST_WITH_TYPO).select("year", "first_id", F.explode(_places()).alias("place"))
        # As many titles as there are letters, at most: equal titles are one row by now.
        .groupBy("year", "place").agg(F.collect_set("first_id").alias("ids")).where("size(ids) > 1")
        .select(F.explode("ids").alias("movie_id"), F.array_min("ids").alias("first_id"))
    )
    groups = connected_components(equal.union(alike), "movie_id", "first_id")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(F.col("node").alias("movie_id"), F.col("component").alias("group_id"), "group_size")
