"""Mix sources to target weights along a curriculum that changes during training.

Every source has a weight at the start and at the end of training and moves
linearly between them.  Integrating the schedule gives the words that a source
must have delivered by any moment; inverting this cumulative demand turns a
place in the source's own sequence of documents into a moment of training,
counted as the share of all words that the sources have delivered by then.
Sorting all documents by moment yields the training order.

A source that must deliver less than it has leaves some documents out; one that
must deliver more repeats some.  Documents are taken whole, in an order fixed by
a hash of their id, so reruns agree.

Everything is DataFrame expressions.  Running totals within a source are taken
in two steps, over hash ranges and then inside each range, so a source with a
third of all documents is spread over many tasks.  Sources may be many, such as
one per web host: they too are ordered by ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.operators.joins import broadcast_if_small, materialize
from reelstats.operators.numbering import number_rows
from reelstats.operators.ordered_groups import OrderedGroups

WEIGHTS = (5.0, 2.0, 1.0)
# Words to take, as a share of all words.
TOTAL_SHARE = 1.5
# No document is taken more often than this.
MOST_REPEATS = 2
# Final weight of a source relative to its first: sources swap prominence during training.
END_FACTORS = (0.5, 1.0, 2.0)
# Hash ranges per source, whose totals are summed up first.
_RANGES = 4096


def word_size(text: Column) -> Column:
    """Number of words between white space; null counts as none."""
    spaces = F.translate(text, "\t\n\x0b\f\r", "     ")
    # A word starts at each non-space that follows a space or the beginning.
    return F.coalesce(F.regexp_count(spaces, F.lit("[^ ]+")).cast("long"), F.lit(0))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   most_repeats: int = MOST_REPEATS) -> DataFrame:
    """One row ``(source, rank, source_size, target)`` per source of ``sizes(source, size)``.

    Sources take the weights in turn, in code point order with null last.  They
    share ``total_share`` of all words by weight, but none gets more than
    ``most_repeats`` times its own size; what that leaves over goes to the
    others by weight, until none is above.  Equivalently, targets are
    ``min(limit, weight * level)`` for one common level.  With sources sorted
    by the level at which they are full, take the first ``k`` as full and the
    rest as open: this gives a level for each ``k``, and the right one is the
    largest.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int"))
    ranked = (
        number_rows(per_source, "rank", [F.col("source").asc_nulls_last()])
        .withColumn("rank", F.col("rank") - 1).withColumn("weight", weight)
        .withColumn("full_at", F.col("source_size") * most_repeats / F.col("weight")).withColumn("all", F.lit(0))
    )
    by_level = (
        OrderedGroups(ranked, ["all"], ["full_at", "rank"])
        .with_total_before("full_size", F.col("source_size")).with_total_before("full_weight", F.col("weight")).frame
    )
    total = by_level.agg(F.sum("source_size").alias("size"), F.sum("weight").alias("weight")).first()
    # The level if all sources before this one are full and no other.
    level = (F.lit(total.size) * F.lit(total_share) - F.col("full_size") * most_repeats) / (F.lit(total.weight) - F.col("full_weight"))
    highest = by_level.agg(F.max(level)).first()[0]
    target = F.least(F.col("source_size") * float(most_repeats), F.col("weight") * F.lit(highest))
    return by_level.select("source", "rank", "source_size", target.alias("target"))


def _time(share: Column, first: Column, last: Column) -> Column:
    """When a source has delivered ``share`` of its words, if its weight moves from ``first`` to ``last``.

    The demand up to time t is ``first * t + (last - first) * t**2 / 2``, over
    its value at t = 1; this is the root of that quadratic in [0, 1].
    """
    demand = share * (first + last) / 2
    return 2 * demand / (first + F.sqrt(F.greatest(first * first + 2 * (last - first) * demand, F.lit(0.0))))


def _digest() -> Column:
    return F.xxhash64("doc_id", "source", "text")


def mixture(docs: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE,
            most_repeats: int = MOST_REPEATS, end_factors: Sequence[float] = END_FACTORS) -> DataFrame:
    """What a mix takes of each row of ``docs(doc_id, source, text, ...)``.

    Returns ``(doc_id, digest, source, size, source_size, target, copies, taken,
    moments)``.  ``moments`` holds the moment of training of each copy, as the
    share of all words taken before it, from 0 to 1; it is empty for documents
    left out.  ``digest`` tells apart rows that share a doc_id.  Null or empty
    texts have size 0 and are left out.  A null source is a source of its own.  An empty table gives an empty result.
    """
    sized = materialize(docs.select("doc_id", "source", _digest().alias("digest"), word_size(F.col("text")).alias("size")))
    targets = materialize(source_targets(sized, weights, total_share, most_repeats))
    placed = sized.withColumn("place", F.xxhash64("doc_id", "digest")).withColumn(
        "range", F.pmod(F.shiftright("place", 48), F.lit(1 << 16)).cast("int").bitwiseXOR(F.lit(1 << 15)) * _RANGES / (1 << 16)
    ).withColumn("range", F.floor("range").cast("int"))

    totals = placed.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        F.col("source").alias("_source"), F.col("range").alias("_range"),
        F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("offset"),
    )
    inside = Window.partitionBy("source", "range").orderBy("place", "doc_id", "digest").rowsBetween(Window.unboundedPreceding, 0)
    running = (
        placed.withColumn("upto", F.sum("size").over(inside))
        .join(totals, F.col("source").eqNullSafe(F.col("_source")) & (F.col("range") == F.col("_range")))
        .withColumn("start", F.col("offset") + F.col("upto") - F.col("size"))
        .drop("_source", "_range", "offset", "upto", "place", "range")
    )
    factor = F.element_at(F.array(*[F.lit(float(f)) for f in end_factors]), (F.col("rank") % len(end_factors) + 1).cast("int"))
    targets = targets.select(F.col("source").alias("_source"), "source_size", "target", factor.alias("factor"))
    # All sources together have delivered steady * t + rising * t**2 words by time t.
    steady, rising = targets.agg(
        F.sum(F.col("target") * 2 / (1 + F.col("factor"))), F.sum(F.col("target") * (F.col("factor") - 1) / (1 + F.col("factor")))
    ).first()
    rounds = F.floor(F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    # The last, partial pass takes the documents whose middle lies before the words that are still due.
    due = F.col("target") - F.col("rounds") * F.col("source_size")
    taken = (
        running.join(broadcast_if_small(targets), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
        .withColumn("rounds", rounds)
        .withColumn("copies", F.when(F.col("size") > 0, F.col("rounds") + F.when(F.col("start") + F.col("size") / 2 < due, 1).otherwise(0)).otherwise(0).cast("int"))
        .withColumn("taken", F.col("copies") * F.col("size"))
    )

    def moment(copy: Column) -> Column:
        share = F.least((copy * F.col("source_size") + F.col("start")) / F.col("target"), F.lit(1.0))
        time = _time(share, F.lit(1.0), F.col("factor"))
        return F.least(time * (F.lit(steady) + F.lit(rising) * time) / (F.lit(steady) + F.lit(rising)), F.lit(1.0))

    copies = F.when(F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1)).otherwise(F.array().cast("array<int>"))
    moments = F.transform(copies, moment)
    return taken.withColumn("moments", moments).select(
        "doc_id", "digest", "source", "size", "source_size", "target", "copies", "taken", "moments"
    )


def training_order(docs: DataFrame, **options) -> DataFrame:
    """The documents of ``docs`` as often as the mix takes them, sorted by their moment of training.

    Adds the column ``training_moment`` (replaced if present).  Rows are sorted
    by ranges of moments over all tasks.  Rows that repeat a doc_id, source and
    text share the moments of one of them.
    """
    plan = mixture(docs, **options).groupBy("digest").agg(F.max("moments").alias("moments"))
    return (
        docs.drop("training_moment").select(F.struct("*").alias("row"), _digest().alias("digest"))
        .join(plan, "digest").select("row", F.explode("moments").alias("training_moment"))
        .select("row.*", "training_moment").orderBy("training_moment", "doc_id")
    )
