"""Connected components of an undirected graph that no single task has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Links neighbours of each node to the smallest id seen there.

    ``larger``: only neighbours above the node move, seen from both ends.
    Otherwise the node and its smaller neighbours move. Links may repeat.
    """
    if larger:
        near = edges.union(edges.select("b", "a").toDF("a", "b"))
    else:
        near = edges
    low = near.groupBy("a").agg(F.min("b").alias("low"))
    low = low.select("a", F.least("a", "low").alias("low"))
    moved = near.join(low, "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            low.select("a", F.col("low").alias("b")))
    return moved.where("a > b")


def _settled(links: DataFrame) -> bool:
    """Whether every node has one link down at most, and none from a node that others point at."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")).union(
        links.select("b", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    return nodes.where("down > 0 AND down + up > 1").agg(F.count(F.lit(1))).first()[0] == 0


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest id reachable) for every linked node.

    ``edges`` holds two long columns, in any direction and with repeats. Large
    and small stars alternate until each node points at its component's
    smallest id; the number of rounds grows with the logarithm of the size of
    a component. Each round is written to shared storage.
    """
    a, b = edges.columns
    links = stored(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                   .where("a > b").distinct(), "components")
    while not _settled(links):
        links = stored(_star(_star(links, larger=True), larger=False).distinct(), "components")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
