"""Groups of connected nodes in a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Re-link the larger (or the smaller) neighbours of every node to the smallest node around it."""
    both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    side = both if larger else links
    smallest = side.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("_min"))
    moved = (side.where(F.col("low") > F.col("node")) if larger else side).join(smallest, "node").select(
        F.col("low").alias("node"), F.col("_min").alias("low"))
    own = smallest.select("node", F.col("_min").alias("low"))
    return moved.unionByName(own).where(F.col("node") != F.col("low")).distinct()


def _is_star(links: DataFrame) -> bool:
    """Whether every node has one link at most and no node that is linked to has a link of its own."""
    repeated = links.groupBy("node").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    chained = links.select("node").join(links.select(F.col("low").alias("node")), "node", "left_semi")
    return repeated.select("node").unionByName(chained).isEmpty()


def connected(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root``, the smallest node of its group, for every node of ``edges``.

    ``edges`` has columns ``a`` and ``b`` of one orderable type, in any direction, repeats allowed; a node
    without partners is an edge to itself. Links are contracted towards smaller nodes until every group is a
    star around its smallest node, which takes a number of steps that grows with the logarithm of the longest
    chain. The neighbours of a node stay rows of their own, so no task holds a whole group. Each step
    starts from a checkpoint and survives lost executors.
    """
    nodes = edges.select(F.col("a").alias("node")).unionByName(edges.select(F.col("b").alias("node"))).distinct()
    links = (edges.where(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct().checkpoint())
    while not _is_star(links):
        links = _to_smallest(_to_smallest(links, larger=True).checkpoint(), larger=False).checkpoint()
    return nodes.join(links, "node", "left").select("node", F.coalesce("low", "node").alias("root"))
