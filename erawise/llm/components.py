"""Connected components of an undirected graph, as a loop of joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erawise.session import materialize


def _lift(edges: DataFrame) -> DataFrame:
    """Every neighbour above a node points at the least node that the node knows, itself included."""
    both = edges.union(edges.select("dst", "src")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return both.join(least, "node").where("other > node").select(
        F.col("other").alias("src"), F.col("least").alias("dst")).distinct()


def _gather(edges: DataFrame) -> DataFrame:
    """Every node and its neighbours below it point at the least of them."""
    least = edges.groupBy("src").agg(F.min("dst").alias("least"))
    below = edges.join(least, "src").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    return below.union(least).where("src <> dst").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (columns ``src, dst`` of any orderable type).

    ``root`` is the smallest node reachable. Edges with a null end and loops are ignored, repeated
    and mirrored edges count once, and no edges give no rows. Every round relinks nodes to the
    least node that they know, until each component is a star around its root; a chain of n nodes
    takes about log n rounds. Edges stay distributed: only a count and a checksum reach the driver.
    """
    edges = edges.toDF("src", "dst").where("src <> dst").select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()
    edges, seen = materialize(edges, "edges"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == seen:
            return edges.select(F.col("src").alias("node"), F.col("dst").alias("root")).union(
                edges.select("dst", "dst").distinct())
        edges, seen = materialize(_gather(_lift(edges)), "edges"), state
