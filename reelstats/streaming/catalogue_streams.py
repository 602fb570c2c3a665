"""Watch a folder for catalogue deliveries and merge each new file into the catalogue.

Each delivery file holds delivered CSV record lines (line_no, file_name,
line).  Every micro-batch parses its lines with the same rules as the batch
conversion, appends invalid lines to the quarantine log, and merges the valid
ones into a keyed catalogue table: for a movie_id, the row from the greatest
line_no seen so far wins, nulls included; rows of the starting catalogue rank
below every delivered line.  The file source remembers which files it has
processed, so a restart never reprocesses a file; a replayed batch writes the
same table version at most once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelstats.operators import keyed_tables
from reelstats.operators.joins import anti_join, broadcast_if_small, semi_join
from reelstats.operators.ranking import top1_per_group
from reelstats.sources import catalogue_csv
from reelstats.sources.tables import MOVIE_COLUMNS
from reelstats.streaming.runtime import append_batch, run_available

# Rank of starting catalogue rows: below the line_no of any delivered line.
CATALOGUE_RANK = -1


def _newest_per_movie(rows: DataFrame) -> DataFrame:
    cols = [c for c in MOVIE_COLUMNS if c != "movie_id"] + ["line_no"]
    return top1_per_group(rows, ["movie_id"], [F.col("line_no")], cols).select(*MOVIE_COLUMNS, "line_no")


def _merge_newest(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Both have one row per movie.  Movies without an update are copied as they are, without a shuffle if updates are few."""
    cols = [*MOVIE_COLUMNS, "line_no"]
    current, updates = current.select(*cols), broadcast_if_small(updates.select(*cols))
    updated = semi_join(current, updates, "movie_id").unionByName(updates)
    return anti_join(current, updates, "movie_id").unionByName(_newest_per_movie(updated))


def start_catalogue_deliveries(stream: DataFrame, catalogue: DataFrame, table_dir: str, quarantine_dir: str,
                               checkpoint_dir: str) -> StreamingQuery:
    """Merge each arriving delivery into the keyed catalogue table at ``table_dir``.

    ``catalogue`` (exact repeats removed) is the table's starting content.
    """
    start = _newest_per_movie(catalogue.select(*MOVIE_COLUMNS).withColumn("line_no", F.lit(CATALOGUE_RANK).cast("long")))

    def merge(batch: DataFrame, batch_id: int) -> None:
        lines = catalogue_csv.parse_lines(batch)
        append_batch(lines.where(F.col("reason").isNotNull()).select(*catalogue_csv.QUARANTINE_COLUMNS),
                     quarantine_dir, batch_id)
        valid = lines.where(F.col("reason").isNull()).select(*MOVIE_COLUMNS, "line_no")
        keyed_tables.merge_into(batch.sparkSession, table_dir, _newest_per_movie(valid), _merge_newest,
                                initial=start, version=batch_id + 1)

    return run_available(stream.writeStream.foreachBatch(merge), checkpoint_dir)


def read_catalogue(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current catalogue: one row per movie_id, the eight movie columns."""
    return keyed_tables.read_version(spark, table_dir).select(*MOVIE_COLUMNS)
