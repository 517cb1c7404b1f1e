"""History of offers landed more than once: their prices and all versions of their records."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kwatera.functions.parse import money_at
from kwatera.operators.normalize import normalize_offers
from kwatera.schemas import NORMALIZED_COLUMNS
from kwatera.sources.offers import valid_documents


def landed_prices(offer_files: DataFrame) -> DataFrame:
    """(offer_id, path, landed_at, price) per valid landed document."""
    return valid_documents(offer_files).select(
        "offer_id", "path", "landed_at", money_at(F.col("_v"), "$.totalPrice.value").alias("price")
    )


def consecutive_changes(prices: DataFrame) -> DataFrame:
    """Each landing whose price differs (NULL-safe) from the offer's previous landing.

    An offer is landed at most once a harvest, so its landings fit one task.
    """
    by_landing = Window.partitionBy("offer_id").orderBy("landed_at", "path")
    j = prices.withColumn("old_price", F.lag("price").over(by_landing)).withColumn("_k", F.row_number().over(by_landing))
    return j.where((F.col("_k") > 1) & ~F.col("price").eqNullSafe(F.col("old_price"))).select(
        "offer_id", "path", "landed_at", "old_price", F.col("price").alias("new_price")
    )


def price_changes(offer_files: DataFrame) -> DataFrame:
    return consecutive_changes(landed_prices(offer_files))


def price_drops(changes: DataFrame) -> DataFrame:
    """Changes to a lower, known price from a known price."""
    return changes.where(F.col("old_price").isNotNull() & F.col("new_price").isNotNull() & (F.col("new_price") < F.col("old_price")))


def offer_versions(offer_files: DataFrame) -> DataFrame:
    """Per offer each run of landings with one and the same record, and the time in which it held.

    ``valid_to`` is the start of the next version, NULL for the last.  A record
    that comes back after a change is a new version.  Only normalised records
    are shuffled, once, and every step runs over the same sorted rows.
    """
    by_landing = Window.partitionBy("offer_id").orderBy("landed_at", "path")
    record = F.struct(*[c for c in NORMALIZED_COLUMNS if c != "source_id"])
    landed = normalize_offers(offer_files).withColumns(
        {
            "_nth": F.row_number().over(by_landing),
            "_new": (F.row_number().over(by_landing) == 1) | ~record.eqNullSafe(F.lag(record).over(by_landing)),
            "_landings": F.count(F.lit(1)).over(Window.partitionBy("offer_id")),
        }
    )
    after = F.coalesce(F.lead("_nth").over(by_landing), F.col("_landings") + 1)
    return landed.where("_new").select(
        "source_id",
        F.row_number().over(by_landing).alias("version"),
        F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(by_landing).alias("valid_to"),
        (after - F.col("_nth")).cast("bigint").alias("files"),
        *[c for c in NORMALIZED_COLUMNS if c != "source_id"],
    )


def as_of(versions: DataFrame, moment: Column | datetime) -> DataFrame:
    """The offers as they were known at ``moment``: the version of each that held then."""
    t = F.lit(moment) if isinstance(moment, datetime) else moment
    return versions.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))
