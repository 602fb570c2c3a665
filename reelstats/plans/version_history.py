"""Every version of each catalogue record: where it came from, what it changed, what replaced it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.ordered_groups import OrderedGroups
from reelstats.operators.sets import union_tagged
from reelstats.plans.catalogue import dedupe_movies
from reelstats.sources.catalogue_csv import valid_movie_rows
from reelstats.sources.tables import MOVIE_COLUMNS

_FIELDS = [c for c in MOVIE_COLUMNS if c != "movie_id"]


def movie_version_history(movies: DataFrame, movie_csv: DataFrame) -> DataFrame:
    """One row per version of a movie: its catalogue row, then its valid delivered lines by line_no.

    A line that repeats the version before it in every field makes no version.
    ``changed`` names the fields that differ from the version before, null and
    empty text being different values; ``replaced_by`` is the line that made the
    next version, null for the latest.
    """
    # A catalogue row has no line and comes first.
    rows = union_tagged(dedupe_movies(movies), valid_movie_rows(movie_csv).drop("file_name"), "source", ("catalogue", "delivery"))
    lines = OrderedGroups(rows, ["movie_id"], ["source", "line_no"]).with_neighbour("before", _FIELDS, -1).frame
    differs = [F.when(~F.col(f).eqNullSafe(F.col(f"before.{f}")), F.lit(f)) for f in _FIELDS]
    first = F.col("before").isNull()
    changed = F.when(first, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    versions = lines.withColumn("changed", changed).where(first | (F.size("changed") > 0)).drop("before")

    ordered = OrderedGroups(versions, ["movie_id"], ["source", "line_no"])
    numbered = ordered.with_neighbour("next", ["line_no"], 1).with_total_before("earlier", F.lit(1)).frame
    return numbered.select(
        "movie_id", (F.col("earlier") + 1).cast("int").alias("version_no"), "source", "line_no", *_FIELDS, "changed",
        F.col("next.line_no").alias("replaced_by"),
    )
