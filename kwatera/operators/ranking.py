"""Row numbers over a total order, computed without pulling a group into one task.

``row_number() OVER (PARTITION BY g ORDER BY o)`` sends every row of a group
to one task; with a hot group (one saved search matching a third of all
listings) that task does all the work.  ``rank_within`` instead sorts by
(g, o) with a range exchange, which splits a large group over several
partitions, numbers rows inside each partition, and adds the number of rows
the same group holds in earlier partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1


def _sort_exprs(cols: list[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def rank_within(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column | str],
    rank_col: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col``: the 1-based position of each row inside its group in ``order_cols`` order.

    ``order_cols`` must make the order total (end with a unique column), so
    every re-execution after a lost executor sorts rows the same way.
    Group columns must not be NULL.
    """
    keys = [F.col(g) for g in group_cols] + _sort_exprs(order_cols)
    parted = df.repartitionByRange(num_partitions, *keys) if num_partitions else df.repartitionByRange(*keys)
    r = (
        parted.sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), 33))
        .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)))
        .drop("_mid")
        .checkpoint()  # read twice below; a second evaluation could cut the ranges elsewhere
    )
    seg = r.groupBy("_part", *group_cols).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    seg = seg.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    if not group_cols:
        # One row per partition: a size bounded by the partition count, safe to broadcast.
        seg = F.broadcast(seg)
    out = r.join(seg, ["_part", *group_cols])
    return out.withColumn(rank_col, (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("long")).drop(
        "_part", "_pos", "_first", "_n", "_before"
    )


def top_per_group(df: DataFrame, group_cols: list[str], order_cols: list[Column | str], k: int, rank_col: str) -> DataFrame:
    """The first ``k`` rows of each group with their 1-based position.

    With a constant ``k`` Spark plans a partial group limit before the
    shuffle, so each task forwards at most ``k`` rows per group.
    """
    w = Window.partitionBy(*group_cols).orderBy(*_sort_exprs(order_cols))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def salted_join(probe: DataFrame, build: DataFrame, keys: list[str], spread_by: str, pairs_per_task: int) -> DataFrame:
    """Inner join on ``keys`` that spreads every key with more than ``pairs_per_task`` pairs over several tasks.

    The key's ``probe`` rows are dealt out by a hash of ``spread_by``, its
    ``build`` rows are repeated for each share.  The number of shares comes
    from the counts of both sides; a key gets at most one for each probe row.
    """
    rows = probe.select(*keys, F.lit(1).alias("_n"), F.lit(0).alias("_m")).unionAll(build.select(*keys, F.lit(0), F.lit(1)))
    sizes = rows.groupBy(*keys).agg(F.sum("_n").alias("_n"), F.sum("_m").alias("_m"))
    shares = F.least(F.col("_n"), F.ceil(F.col("_n") * F.col("_m") / F.lit(pairs_per_task))).cast("int")
    # Each hot key makes more than pairs_per_task pairs, so there are few of them at any size of the tables.
    hot = F.broadcast(sizes.select(*keys, shares.alias("_shares")).where("_shares > 1"))
    share = F.coalesce(F.pmod(F.xxhash64(spread_by), F.col("_shares")), F.lit(0)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_shares"), F.lit(1)) - 1))
    dealt = probe.join(hot, keys, "left").withColumn("_share", share).drop("_shares")
    repeated = build.join(hot, keys, "left").withColumn("_share", every).drop("_shares")
    # Both sides may hold many more rows than the tables they were exploded from, whose size a broadcast would go by.
    return dealt.join(repeated.hint("merge"), [*keys, "_share"]).drop("_share")
