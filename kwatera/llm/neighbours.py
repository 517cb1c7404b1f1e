"""The next row in the order of an id, without sorting the table in one task; DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kwatera.llm.ranges import range_of, splitters


def with_next(
    rows: DataFrame, id_col: str, tie_col: str, cols: list[str], derive: dict[str, Column] | None = None, rows_per_range: int = 4000
) -> DataFrame:
    """``rows`` with ``next_<col>`` for each of ``cols``: its value in the row with the next smaller id.

    After the smallest id comes the largest.  The order is cut into ranges at
    sampled splitters; the first row of each range is repeated at the end of
    the range before it.  Rows with equal ids follow each other by a hash of
    ``tie_col``; null ids count as the smallest.  ``derive`` names further
    columns, computed once for each row, that ``cols`` may contain.
    """
    n = rows.count()
    bounds = splitters(rows, id_col, F.lit(1), n, min(n // rows_per_range + 1, 4096))
    place = F.struct(F.col(id_col).alias("id"), F.xxhash64(tie_col).alias("tie"))
    ranged = rows.withColumn("_range", range_of(F.col(id_col), bounds)).withColumn("_copy", F.lit(0))
    downwards = Window.orderBy(F.desc("_range"))  # one row for each range
    tops = ranged.groupBy("_range").agg(F.max(place).alias("_top"))
    tops = tops.select("_top", F.coalesce(F.lag("_range").over(downwards), F.min("_range").over(Window.partitionBy())).alias("_to"))
    heads = (
        rows.withColumn("_place", place)
        .join(F.broadcast(tops), F.col("_place").eqNullSafe(F.col("_top")))
        .select(*rows.columns, F.col("_to").alias("_range"), F.lit(1).alias("_copy"))
    )
    within = Window.partitionBy("_range").orderBy("_copy", F.col(id_col).desc_nulls_last(), F.xxhash64(tie_col).desc())
    return (
        ranged.unionByName(heads)
        .withColumns(derive or {})
        .withColumns({f"next_{c}": F.lead(c).over(within) for c in cols})
        .where("_copy = 0")
        .drop("_range", "_copy")
    )
