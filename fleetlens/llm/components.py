"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens import session


def _star(pairs: DataFrame) -> DataFrame:
    """pairs (node, other) with the smallest of node and its others as `least`."""
    least = pairs.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
    return pairs.join(least, "node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return _star(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them. Edges point to smaller nodes."""
    moved = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(F.col("other"))
    return _star(edges).select(moved.alias("node"), F.col("least").alias("other")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (the smallest node reachable) for every node with an edge.

    edges: two columns of the same ordered type, in any direction; loops and
    nulls are ignored, repeated edges do no harm. Alternates large-star and
    small-star steps until every component is a star around its smallest node.
    Each step is written to the checkpoint folder, so a lost executor costs one step.
    """
    a, b = (F.col(c) for c in edges.columns)
    edges = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
    edges, before = session.cut_lineage(edges.where("node > other").distinct()), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        edges = session.cut_lineage(_small_star(_large_star(edges)))
    return edges.select("node", F.col("other").alias("component")).unionByName(
        edges.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    )
