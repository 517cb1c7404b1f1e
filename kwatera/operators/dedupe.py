"""Fuzzy-duplicate flags: per hash the smallest id is the keeper, every other row is flagged.

No row is ever removed.  The keeper per hash comes from a grouped minimum
(partial aggregation map-side, so a hash shared by a third of the table is
cheap) joined back to the rows; rows without a hash skip the join, so NULL
hashes never pile up in one join partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwatera.functions.listing import dedupe_key
from kwatera.operators.components import smallest_connected
from kwatera.operators.normalize import normalize_offers


def keepers(listings: DataFrame, key: str = "dedupe_hash") -> DataFrame:
    """Per non-NULL hash held by more than one row: the keeper (smallest id) and the member count."""
    return (
        listings.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min("id").alias("keeper"), F.count(F.lit(1)).alias("members"))
        .where(F.col("members") > 1)
    )


def flag_duplicates(listings: DataFrame, key: str = "dedupe_hash", flag: str = "is_duplicate") -> DataFrame:
    """Recompute ``flag`` for every row: TRUE iff another row has the same non-NULL hash and a smaller id.

    Idempotent; row count unchanged; exactly one unflagged row per non-NULL hash.
    """
    k = keepers(listings, key).select(key, "keeper")
    hashed = listings.where(F.col(key).isNotNull()).join(k, key, "left")
    hashed = hashed.withColumn(flag, F.coalesce(F.col("id") != F.col("keeper"), F.lit(False))).drop("keeper")
    unhashed = listings.where(F.col(key).isNull()).withColumn(flag, F.lit(False))
    cols = listings.columns if flag in listings.columns else [*listings.columns, flag]
    return hashed.select(*cols).unionByName(unhashed.select(*cols))


def duplicate_groups(listings: DataFrame) -> DataFrame:
    """Hashes held by more than one row, with the keeper id and the number of members."""
    return keepers(listings)


def dedupe_report(listings: DataFrame) -> DataFrame:
    """Each flagged row next to its keeper: prices and areas of both, city of the duplicate."""
    k = keepers(listings).select("dedupe_hash", "keeper")
    rows = listings.where(F.col("dedupe_hash").isNotNull()).select("id", "dedupe_hash", "city", "price", "area_m2")
    dups = rows.join(k, "dedupe_hash").where(F.col("id") != F.col("keeper"))
    keeper_rows = listings.select(
        F.col("id").alias("keeper"), F.col("price").alias("keeper_price"), F.col("area_m2").alias("keeper_area_m2")
    )
    return dups.join(keeper_rows, "keeper").select(
        "id", "keeper", "city", "price", "keeper_price", "area_m2", "keeper_area_m2"
    )


def stale_dedupe_hashes(listings: DataFrame) -> DataFrame:
    """Rows whose stored hash differs from the hash of their stored values (NULL on one side counts)."""
    recomputed = dedupe_key(F.col("offer_type"), F.col("city"), F.col("district"), F.col("price"), F.col("area_m2"))
    return listings.select("id", F.col("dedupe_hash").alias("stored"), recomputed.alias("recomputed")).where(
        ~F.col("stored").eqNullSafe(F.col("recomputed"))
    )


def stale_duplicate_flags(listings: DataFrame) -> DataFrame:
    """Rows whose stored duplicate flag differs from a fresh recomputation over the stored hashes."""
    fresh = flag_duplicates(listings.select("id", "dedupe_hash", F.col("is_duplicate").alias("stored")), flag="recomputed")
    return fresh.where(~F.col("stored").eqNullSafe(F.col("recomputed"))).select("id", "stored", "recomputed")


def repost_groups(offer_files: DataFrame) -> DataFrame:
    """Offers that are the same flat posted again: offer_id, group_id (the smallest offer) and members.

    Two offers belong together when any landing of one has the fuzzy hash of
    any landing of the other, so a flat is followed through its price changes.
    Every offer is linked to the smallest one of each of its hashes, not to all
    of them.  Landings with missing price, area or city don't link.
    """
    landed = normalize_offers(offer_files).where(~F.col("is_incomplete") & F.col("dedupe_hash").isNotNull())
    held = landed.select("offer_id", "dedupe_hash").distinct().checkpoint()
    first = held.groupBy("dedupe_hash").agg(F.min("offer_id").alias("first"))
    links = held.join(first, "dedupe_hash").select(F.col("offer_id").alias("a"), F.col("first").alias("b"))
    found = smallest_connected(links)
    members = found.groupBy("root").agg(F.count(F.lit(1)).alias("members"))
    return found.join(members, "root").select(F.col("node").alias("offer_id"), F.col("root").alias("group_id"), "members")
