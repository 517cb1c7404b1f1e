"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")).select("e.*")


def _to_smallest(neighbours: DataFrame, larger_only: bool) -> DataFrame:
    """Tie neighbours of each node ``a`` to the smallest of them and itself.

    With ``larger_only`` that happens to neighbours above the node; else
    ``neighbours`` has only smaller ones, and the node itself is tied too.
    """
    low = neighbours.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    tied = neighbours.join(low, "a")
    if larger_only:
        links = tied.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        links = tied.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(low.select("a", F.col("low").alias("b")))
    return links.where("a <> b").distinct()


def smallest_connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (columns ``a``, ``b``): the smallest node it is connected with.

    Nodes are tied to ever smaller neighbours until every component is a star
    around its smallest node.  The number of rounds grows with the logarithm of
    the longest path, links never multiply, and each round starts from a
    checkpoint.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        marks = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if marks == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = marks
        links = _to_smallest(_both_ways(links), larger_only=True)
        links = _to_smallest(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), larger_only=False).checkpoint()
