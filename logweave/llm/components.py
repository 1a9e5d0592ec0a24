"""Connected components of a large graph by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.keys import stored


def _settled(links: DataFrame) -> bool:
    """Whether every node is either linked to one smaller node or only linked to by larger ones."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        links.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty()


def _step(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    larger = (both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))
    own = lowest.where("low < a").select("a", F.col("low").alias("b"))
    large = stored(larger.unionByName(own).distinct(), "components")
    lowest = large.groupBy("a").agg(F.min("b").alias("low"))
    smaller = large.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return stored(smaller.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), "components")


def contracted(edges: DataFrame, steps: int | None = None) -> DataFrame:
    """Links ``a`` > ``b`` with the same components as ``edges``, after ``steps`` steps or when nothing changes any more.

    ``edges`` has two columns ``a`` and ``b`` of one orderable type. Every
    step links each node to the smallest neighbour of a node it touches; the
    neighbours of a node are joined to that minimum, never gathered in one row,
    so a component holding a third of all nodes is still spread over tasks.
    Each step starts from stored edges.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "components")
    done = 0
    while done != steps and (steps is not None or not _settled(links)):
        links = _step(links)
        done += 1
    return links


def components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest node reachable) for every node with an edge."""
    links = contracted(edges)
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
