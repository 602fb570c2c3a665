"""Connected components of a graph whose edges are a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.joins import materialize


def _towards_smallest(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node next to it."""
    both = edges.union(edges.select(F.col("low"), F.col("high"))).toDF("node", "other")
    # Stored before the join, so that Spark can split a node with very many neighbours; below too.
    smallest = materialize(both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root")))
    return (
        both.where("other > node").join(smallest, "node")
        .select(F.col("other").alias("high"), F.col("root").alias("low")).distinct()
    )


def _flatten(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = materialize(edges.groupBy("high").agg(F.min("low").alias("root")))
    moved = edges.join(smallest, "high").where("low > root").select(F.col("low").alias("high"), F.col("root").alias("low"))
    return moved.union(smallest.select(F.col("high"), F.col("root").alias("low"))).distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Rows ``(node, component)`` for every node on an edge; a component is named by its smallest node.

    Alternates two local rewrites that keep components intact ("large star" and
    "small star") until every node points at its component's smallest node.
    The number of passes grows with the logarithm of the graph's size.  Each
    pass only aggregates and joins on node ids, so a node with very many
    neighbours is combined before the shuffle, and edges never leave the
    executors.  Edges with a null end and loops are ignored; no edges give an
    empty table.
    """
    a, b = F.col(left), F.col(right)
    edges = materialize(edges.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                edges.select("low", "low").distinct()
            )
        seen = state
        edges = materialize(_flatten(materialize(_towards_smallest(edges))))
