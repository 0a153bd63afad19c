"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelab.llm.storage import written


def components(links: DataFrame) -> DataFrame:
    """node and component, the smallest node it is connected to, from links
    (a, b) between different nodes. Nodes without links don't occur.

    Every round points the neighbours of each node at the smallest of them,
    first the larger neighbours, then the smaller ones, until each component is
    a star around its smallest node. That takes few rounds even for long
    chains, and no node's neighbours ever meet in one task.
    """
    edges, before = written(links.select("a", "b").where("a <> b").distinct(), "links"), None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = written(larger.distinct(), "links")
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        edges = written(smaller.union(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20)"))).first()
        if now == before:
            nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return nodes.union(edges.select("b", "b").distinct())
        before = now
