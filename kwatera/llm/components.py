"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwatera.llm.scratch import Stage

#: A task joins up the edges that it reads in lots of about so many.
LOT = 1_000_000


def _lots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held, size = [], 0
    for b in batches:
        held.append(b)
        size += len(b)
        if size >= LOT:
            yield pd.concat(held)
            held, size = [], 0
    if size:
        yield pd.concat(held)


def _stars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each node of a lot of edges (``a``, ``b``, hashes ``h``, ``i``) tied to the one of lowest hash that the lot joins it with."""
    for edges in _lots(batches):
        codes, nodes = pd.factorize(pd.concat([edges["a"], edges["b"]], ignore_index=True))
        hashes = np.zeros(len(nodes), np.int64)
        hashes[codes] = np.concatenate([edges["h"], edges["i"]])
        order = np.argsort(hashes, kind="stable")
        rank = np.empty(len(nodes), np.int64)
        rank[order] = np.arange(len(nodes))
        a, b = rank[codes[: len(edges)]], rank[codes[len(edges) :]]
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            x, y = root[a], root[b]
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while (root[root] != root).any():
                root = root[root]
        named = np.asarray(nodes)[order]
        leaf = np.flatnonzero(root != np.arange(len(root)))
        yield pd.DataFrame({"a": named[leaf], "b": named[root[leaf]]})


def connected(edges: DataFrame, stage: Stage, name: str) -> DataFrame:
    """``node`` and ``root`` for every node of ``edges`` (columns ``a``, ``b``); nodes of one component share a root.

    In each round every task first joins up the edges that it reads.  Then each
    node merges into the neighbour that a hash of the round puts first, itself
    included, and the edges between what is left are kept.  The number of nodes
    falls by a constant factor at least, so a long chain takes few rounds too,
    and edges that one task reads take a single one.  A node with many edges is
    one group with a partial minimum.
    """
    left = edges.where("a <> b").select("a", "b").distinct()
    roots, turn = None, 0
    while True:
        left = stage.write(left, f"{name}-edges-{turn}")
        if left.isEmpty():
            break
        hashed = left.withColumns({"h": F.xxhash64("a", F.lit(turn)), "i": F.xxhash64("b", F.lit(turn))})
        both = hashed.mapInPandas(_stars, left.schema).select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")).select("e.*")
        order = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(turn)).alias("h"), F.col(c).alias("node"))
        into = both.groupBy("a").agg(F.min(order("b")).alias("first")).select(
            F.col("a").alias("node"), F.least("first", order("a"))["node"].alias("into")
        )
        into = stage.write(into, f"{name}-into-{turn}")
        left = (
            left.join(into.select(F.col("node").alias("a"), F.col("into").alias("x")), "a")
            .join(into.select(F.col("node").alias("b"), F.col("into").alias("y")), "b")
            .where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct()
        )
        if roots is None:
            roots = into.withColumnRenamed("into", "root")
        else:
            later = into.select(F.col("node").alias("root"), "into")
            roots = roots.join(later, "root", "left").select("node", F.coalesce("into", "root").alias("root"))
        turn += 1
    if roots is None:
        return edges.select(F.col("a").alias("node"), F.col("a").alias("root")).limit(0)
    return roots if turn == 1 else stage.write(roots, f"{name}-roots")
