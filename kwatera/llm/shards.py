"""Shards of near-equal size, cut along sampled splitters; DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kwatera.llm.ranges import even_parts
from kwatera.llm.scratch import Stage


def size_balanced_shards(
    rows: DataFrame, key: str, size: str, shards: int, ranges_per_shard: int = 16, group_share: float = 0.01
) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (its place there, gapless from 0).

    Size-weighted splitters cut the order of ``key`` (long) into ranges; a range
    that holds over twice its share, as one with a hot key does, is subdivided.
    Running sizes over the ranges then place every row, so that shards differ by
    about one row.  Rows of one key share a shard unless the key holds over
    ``group_share`` of a shard; larger keys are split.

    Repeated rows and null keys are rows like any other; sizes must not be null
    or negative.  Give only the columns to be kept: ``rows`` is written once and
    shuffled.  An empty table gives an empty table.
    """
    stage = Stage(rows.sparkSession)
    given = rows.columns
    r = stage.write(
        rows.select(
            F.struct(*[rows[c] for c in given]).alias("row"), rows[key].alias("key"), rows[size].cast("long").alias("size")
        ).withColumn("at", F.monotonically_increasing_id()),
        "rows",
    )
    total = r.agg(F.sum("size")).first()[0] or 0
    r = even_parts(r, "key", "size", "at", total, shards * ranges_per_shard)

    pieces = r.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    before = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)  # a few rows for each range
    pieces = pieces.select(
        "range",
        "part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before"),
    )
    inside = Window.partitionBy("range", "part").orderBy("key", "at")
    alike = Window.partitionBy("range", "part", "key")
    placed = (
        r.withColumn("nth", F.row_number().over(inside))
        .withColumn("start", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
        .withColumn("group_start", F.min("start").over(alike))
        .withColumn("group_size", F.sum("size").over(alike))
        .join(F.broadcast(pieces), ["range", "part"])
    )
    whole = F.col("group_size") <= group_share * total / shards
    start = F.col("bytes_before") + F.when(whole, F.col("group_start")).otherwise(F.col("start"))
    placed = stage.write(
        placed.select(
            "row", _shard(start, total, shards).alias("shard"), (F.col("n_before") + F.col("nth") - 1).alias("place")
        ),
        "placed",
    )
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        "row.*", F.col("shard"), (F.col("place") - F.col("first")).alias("slot")
    )


def _shard(start: Column, total: int, shards: int) -> Column:
    return F.least(F.floor(start * F.lit(shards) / F.lit(max(total, 1))), F.lit(shards - 1)).cast("int")
