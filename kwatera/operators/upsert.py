"""Keyed upsert of normalised records into the listings table, with stable ids.

Existing key: every data column is replaced by the update (NULLs included),
id and created_at stay.  New key: a fresh id above every earlier id, in the
order of the given ordering columns, and created_at = the load time.  Keys
absent from the updates keep their stored row.  Running the same upsert on
its own output changes nothing.

New ids come from ``rank_within`` (a range-partitioned global row number),
never from a single-partition window.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kwatera.functions.listing import store_area
from kwatera.operators.ranking import rank_within
from kwatera.schemas import DATA_COLUMNS, KEY_COLUMNS, LISTING_COLUMNS, NORMALIZED_COLUMNS


def snapshot_json(records: DataFrame) -> Column:
    """JSON text of the normalised record with NULL fields written as JSON null."""
    return F.to_json(F.struct(*[F.col(c) for c in NORMALIZED_COLUMNS]), {"ignoreNullFields": "false"})


def stored_values(updates: DataFrame) -> DataFrame:
    """Updates as the table stores them: area rounded half away from zero to DECIMAL(7,2)."""
    return updates.withColumn("area_m2", store_area(F.col("area_m2")))


def upsert(
    target: DataFrame,
    updates: DataFrame,
    load_time: datetime | Column,
    new_id_order: list[Column | str],
    with_raw_json: bool = True,
) -> DataFrame:
    """The new listings table after upserting ``updates`` (one row per key) into ``target``.

    ``updates`` holds the key, the 17 data columns (area unrounded) and the
    columns named in ``new_id_order``; ``target`` holds the stored table.
    is_duplicate is kept for existing keys and FALSE for new ones.
    """
    t_load = F.lit(load_time) if not isinstance(load_time, Column) else load_time
    order_names = [c if isinstance(c, str) else None for c in new_id_order]
    extra = [c for c in order_names if c and c not in KEY_COLUMNS + DATA_COLUMNS]
    u = updates.select(*KEY_COLUMNS, *DATA_COLUMNS, *extra)
    if with_raw_json:
        u = u.withColumn("raw_json", snapshot_json(u))
    u = stored_values(u).withColumn("_in_u", F.lit(True))
    t_cols = ["id", *KEY_COLUMNS, *DATA_COLUMNS, "is_duplicate", "created_at"] + (["raw_json"] if with_raw_json else [])
    t = target.select(*[c if c in target.columns else F.lit(None).cast("string").alias(c) for c in t_cols]).withColumn(
        "_in_t", F.lit(True)
    )
    j = t.alias("t").join(u.alias("u"), KEY_COLUMNS, "full_outer")
    in_t = F.coalesce(F.col("_in_t"), F.lit(False))
    in_u = F.coalesce(F.col("_in_u"), F.lit(False))

    def pick(c: str) -> Column:
        return F.when(in_u, F.col(f"u.{c}")).otherwise(F.col(f"t.{c}")).alias(c)

    data = [pick(c) for c in DATA_COLUMNS] + ([pick("raw_json")] if with_raw_json else [])
    kept = j.where(in_t).select(
        F.col("t.id").alias("id"), *KEY_COLUMNS, *data, F.col("t.is_duplicate").alias("is_duplicate"),
        F.col("t.created_at").alias("created_at"),
    )
    fresh = j.where(~in_t).select(
        *KEY_COLUMNS, *[F.col(f"u.{c}").alias(c) for c in DATA_COLUMNS],
        *([F.col("u.raw_json").alias("raw_json")] if with_raw_json else []),
        *[F.col(f"u.{c}").alias(c) for c in extra],
    )
    max_id = F.coalesce(target.agg(F.max("id")).scalar(), F.lit(0))
    fresh = rank_within(fresh, [], new_id_order, "_rank")
    fresh = fresh.select(
        (max_id + F.col("_rank")).cast("bigint").alias("id"), *KEY_COLUMNS, *DATA_COLUMNS,
        *(["raw_json"] if with_raw_json else []),
        F.lit(False).alias("is_duplicate"), t_load.cast("timestamp").alias("created_at"),
    )
    cols = LISTING_COLUMNS[:-1] + (["raw_json"] if with_raw_json else []) + ["created_at"]
    return kept.select(*cols).unionByName(fresh.select(*cols))


def upsert_changes(target: DataFrame, updates: DataFrame) -> DataFrame:
    """What an upsert does to each key: new, changed, unchanged, or absent from the updates."""
    u = stored_values(updates.select(*KEY_COLUMNS, *DATA_COLUMNS)).withColumn("_in_u", F.lit(True))
    t = target.select(*KEY_COLUMNS, *DATA_COLUMNS).withColumn("_in_t", F.lit(True))
    j = t.alias("t").join(u.alias("u"), KEY_COLUMNS, "full_outer")
    same = None
    for c in DATA_COLUMNS:
        e = F.col(f"t.{c}").eqNullSafe(F.col(f"u.{c}"))
        same = e if same is None else same & e
    status = (
        F.when(F.col("_in_t").isNull(), F.lit("new"))
        .when(F.col("_in_u").isNull(), F.lit("absent"))
        .when(same, F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    return j.select(*KEY_COLUMNS, status.alias("status"))
