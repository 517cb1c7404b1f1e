"""A Merkle tree over grouped rows, with a proof for every row, built by exchange between blocks of rows.

Every group has a tree over its rows, and one more tree joins the roots of the
groups.  Rows are dealt into aligned blocks that a task hashes alone.  Then the
blocks exchange roots in rounds: each of a few aligned partners sends its root
to the others, and all of them hash their common parent.  After the last round
every block knows the hashes next to its whole path, so nothing has to be
handed back down.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kwatera.llm.scratch import Stage
from kwatera.operators.ranking import rank_within

#: Stands for the proven node between its siblings in one level of a proof.
OWN = "*"


def record_hash(columns: list[str]) -> Column:
    """SHA-256 in hex of a row's columns: each as its length in UTF-8 bytes, a colon and the value, or ``-`` if null."""
    value = lambda c: F.col(c).cast("string")
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(value(c)), F.lit(":"), value(c)), F.lit("-")) for c in columns]), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.replace(level, F.lit(OWN), node), 256))


def siblings(proof: Column) -> Column:
    """All sibling hashes of a proof in one text, from the leaf up and from left to right."""
    return F.replace(F.array_join(proof, ""), F.lit(OWN), F.lit(""))


def hash_up(nodes: list[str], fanout: int, height: int | None) -> tuple[str, list[list[str]]]:
    """Root of some nodes after ``height`` levels (None: when one is left), and the proof of each node below it."""
    levels = []
    while height != len(levels) if height is not None else len(nodes) > 1:
        runs = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
        levels.append([["".join([*run[:k], OWN, *run[k + 1 :]]) for k in range(len(run))] for run in runs])
        nodes = [sha256("".join(run).encode()).hexdigest() for run in runs]
    size = len(levels[0]) * fanout if levels else 1
    proofs = []
    for i in range(size):
        path, at = [], i
        for level in levels:
            run, k = divmod(at, fanout)
            if k >= len(level[run]):
                break
            path.append(level[run][k])
            at = run
        else:
            proofs.append(path)
    return nodes[0], proofs


def hash_block(leaves: pa.Table, fanout: int, height: int) -> tuple[pa.Table, str, list[list[str]]]:
    """The rows of one block in order, its root and the proofs below it."""
    leaves = leaves.sort_by("place")
    nodes = leaves.column("node").to_pylist()
    alone = leaves.column("block")[0].as_py() == 0 and len(nodes) < fanout**height  # the group's only block
    return leaves, *hash_up(nodes, fanout, None if alone else height)


class Tree:
    """Trees over the rows of each group: ``rows`` has ``group`` (text, not null), ``at``, ``node`` and ``row``.

    A block holds ``fanout ** height`` rows, so neither a task nor a message
    grows with a group.
    """

    def __init__(self, stage: Stage, rows: DataFrame, name: str, fanout: int, height: int):
        self.fanout, self.height = fanout, height
        size = fanout**height
        nth = F.col("nth") - 1
        ranked = rank_within(rows, ["group"], ["at", "node"], "nth")
        self.leaves = stage.write(ranked.select("group", F.floor(nth / size).alias("block"), (nth % size).alias("place"), "node", "row"), f"{name}-leaves")
        self.blocks = stage.write(self._exchanged(stage, name), f"{name}-blocks")

    def _exchanged(self, stage: Stage, name: str) -> DataFrame:
        """Per block its group's root as ``node``, and the proof from the block's root to there."""

        fanout, height = self.fanout, self.height

        def root(leaves: pa.Table) -> pa.Table:
            _, node, _ = hash_block(leaves, fanout, height)
            return leaves.select(["group", "block"]).slice(0, 1).append_column("node", pa.array([node]))

        lower = self.leaves.select("group", "block", "place", "node").groupBy("group", "block")
        roots = stage.write(lower.applyInArrow(root, "group string, block long, node string"), f"{name}-roots")
        held = roots.groupBy("group").agg(F.count("*").alias("blocks"))
        most = held.agg(F.max("blocks")).first()[0] or 0
        state = roots.join(held, "group").withColumn("proof", F.array().cast("array<string>"))
        step = 1
        while step < most:
            state = self._round(state, step)
            step *= self.fanout
        return state.drop("blocks")

    def _round(self, state: DataFrame, step: int) -> DataFrame:
        """Each block holds the root of an aligned run of ``step`` blocks; ``fanout`` such runs exchange theirs.

        A block sends to the block in its place in every other run.  Where
        the group's last run is shorter, its blocks serve several partners.
        """
        run = F.floor(F.col("block") / step)
        place, digit = F.col("block") % step, run % self.fanout
        length = lambda r: F.least(F.lit(step), F.col("blocks") - r * step)

        def served(other: Column) -> Column:
            """The blocks of another run that get this block's root."""
            first = other * step
            return F.when(place < length(other), F.sequence(first + place, first + length(other) - 1, length(run)))

        sent = state.select(
            "group",
            F.explode(F.flatten(F.array_compact(F.array(*[served(run - digit + k) for k in range(self.fanout)])))).alias("to"),
            "blocks",
            F.struct(digit.alias("digit"), "node").alias("part"),
            F.when(F.col("block") == F.col("to"), F.col("proof")).alias("proof"),
        )
        got = sent.groupBy("group", F.col("to").alias("block"), "blocks").agg(
            F.sort_array(F.collect_list("part")).alias("parts"),  # one of each run, at most ``fanout``
            F.first("proof", ignorenulls=True).alias("proof"),
        )
        own = F.floor(F.col("block") / step) % self.fanout
        level = F.array_join(F.transform("parts", lambda p: F.when(p["digit"] == own, F.lit(OWN)).otherwise(p["node"])), "")
        done = F.col("blocks") <= step  # one node is left
        return got.select(
            "group",
            "block",
            F.when(done, F.col("parts")[0]["node"]).otherwise(F.sha2(F.array_join(F.col("parts.node"), ""), 256)).alias("node"),
            "blocks",
            F.when(done, F.col("proof")).otherwise(F.concat("proof", F.array(level))).alias("proof"),
        )

    def proofs(self, upper: DataFrame) -> DataFrame:
        """``row``, ``top`` and ``proof`` of every leaf, with ``upper``: ``group``, ``block``, ``top`` and the proof above the block."""

        fanout, height = self.fanout, self.height

        def prove(leaves: pa.Table, above: pa.Table) -> pa.Table:
            leaves, _, below = hash_block(leaves, fanout, height)
            top, rest = above.column("top").take([0] * len(leaves)), above.column("proof")[0].as_py()
            proof = pa.array([path + rest for path in below], pa.list_(pa.string()))
            return pa.table([leaves.column("row"), top, proof], names=["row", "top", "proof"])

        proven = T.StructType([self.leaves.schema["row"], upper.schema["top"], T.StructField("proof", T.ArrayType(T.StringType()))])
        return self.leaves.groupBy("group", "block").cogroup(upper.groupBy("group", "block")).applyInArrow(prove, proven)


def merkle_manifest(rows: DataFrame, group: str, order: str, leaf: str, fanout: int = 3, height: int = 8) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``proof``: their Merkle tree, whose leaves are the column ``leaf``.

    The rows of a group ascend by ``order``; while several nodes remain, every
    ``fanout`` neighbours (the last run: fewer) become the SHA-256 of their
    hashes.  The groups' subroots, null first and then by UTF-8 bytes, become
    the root in the same way.  ``proof`` has one text for each level from the
    leaf to the root: the hashes of the run, with ``*`` for the own node.

    Rows with a null or equal ``order`` follow each other, null first, by their
    leaf; equal rows are leaves of their own.  A null leaf counts as an empty
    one.  Columns of ``rows`` that are named like a result are replaced.  An
    empty table gives an empty result.
    """
    stage = Stage(rows.sparkSession)
    rows = rows.drop("subroot", "root", "proof")
    given = rows.select(
        F.when(F.col(group).isNull(), F.lit("")).otherwise(F.concat(F.lit("="), F.col(group).cast("string"))).alias("group"),
        F.col(order).alias("at"),
        F.coalesce(F.col(leaf), F.lit("")).alias("node"),
        F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"),
    )
    inner = Tree(stage, given, "rows", fanout, height)
    subroots = inner.blocks.where("block = 0").select(
        F.lit("").alias("group"), F.col("group").alias("at"), "node", F.struct("group", "node").alias("row")
    )
    outer = Tree(stage, subroots, "groups", fanout, height)
    above = outer.blocks.select("group", "block", F.col("node").alias("top"), "proof")
    tops = F.struct(F.col("row.node").alias("subroot"), F.col("top").alias("root"))
    groups = outer.proofs(above).select("row.group", tops.alias("top"), F.col("proof").alias("rest"))
    upper = inner.blocks.join(groups, "group").select("group", "block", "top", F.concat("proof", "rest").alias("proof"))
    return inner.proofs(upper).select("row.*", "top.*", "proof")
