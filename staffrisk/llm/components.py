"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffrisk.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a long, b long) with the smallest node it reaches.

    Returns (node, component), one row per node that has an edge to another node.
    Each round merges every node into its first neighbour, in order of ids or, every
    other round, of a random priority. The graph shrinks by a constant factor
    whatever its shape: long chains take logarithmically many rounds and stars
    around their smallest node take one. Neighbours are only ever
    aggregated, never gathered, so a node may have any number of them. Loops,
    repeated edges and nulls are ignored.
    """
    spark = edges.sparkSession
    live = materialize(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                       .distinct(), "edges")
    merged = None
    turn = 0
    while live.take(1):
        priority = lambda node: F.struct(
            (F.xxhash64(node, F.lit(turn)) if turn % 2 else F.col(node)).alias("p"), F.col(node).alias("node"))
        both = live.select("a", "b").union(live.select(F.col("b").alias("a"), F.col("a").alias("b")))
        into = materialize(both.groupBy("a").agg(F.min(priority("b")).alias("other"))
                           .select(F.col("a").alias("node"),
                                   F.least(priority("a"), F.struct(F.col("other.p").alias("p"), F.col("other.node").alias("node")))["node"].alias("into")),
                           "merges")
        live = materialize(
            live.join(into.select(F.col("node").alias("a"), F.col("into").alias("a2")), "a")
            .join(into.select(F.col("node").alias("b"), F.col("into").alias("b2")), "b")
            .where("a2 <> b2").select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b")).distinct(),
            "edges")
        if merged is None:
            merged = into
        else:
            step = into.select(F.col("node").alias("into"), F.col("into").alias("next"))
            merged = materialize(merged.join(step, "into", "left")
                                 .select("node", F.coalesce("next", "into").alias("into")), "labels")
        turn += 1
    if merged is None:
        return spark.createDataFrame([], "node long, component long")
    smallest = merged.groupBy("into").agg(F.min("node").alias("component"))
    return merged.join(smallest, "into").select("node", "component")
