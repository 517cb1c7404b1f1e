"""Fixed schemas of the engine's tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SOURCE = "portal"
SOURCE_URL_PREFIX = "https://portal.example/pl/oferta/"


def _s(name, t, nullable=True):
    return StructField(name, t, nullable)


# The normalised record of one offer, before it is stored (area unrounded).
NORMALIZED_LISTING = StructType([
    _s("source", StringType()),
    _s("source_id", StringType()),
    _s("offer_type", StringType()),
    _s("source_url", StringType()),
    _s("title", StringType()),
    _s("description", StringType()),
    _s("summary_ai", StringType()),
    _s("price", LongType()),
    _s("monthly_fee", LongType()),
    _s("price_per_m2", LongType()),
    _s("area_m2", DoubleType()),
    _s("rooms", IntegerType()),
    _s("floor", IntegerType()),
    _s("city", StringType()),
    _s("district", StringType()),
    _s("street", StringType()),
    _s("image_url", StringType()),
    _s("is_incomplete", BooleanType()),
    _s("dedupe_hash", StringType()),
])

NORMALIZED_COLUMNS = [f.name for f in NORMALIZED_LISTING.fields]

# Data columns an upsert replaces (everything but the key and table-managed columns).
KEY_COLUMNS = ["source", "source_id"]
DATA_COLUMNS = [c for c in NORMALIZED_COLUMNS if c not in KEY_COLUMNS]

# The stored listings table.
LISTINGS = StructType([
    _s("id", LongType()),
    _s("source", StringType()),
    _s("source_id", StringType()),
    _s("offer_type", StringType()),
    _s("source_url", StringType()),
    _s("title", StringType()),
    _s("description", StringType()),
    _s("summary_ai", StringType()),
    _s("price", LongType()),
    _s("monthly_fee", LongType()),
    _s("price_per_m2", LongType()),
    _s("area_m2", DecimalType(7, 2)),
    _s("rooms", IntegerType()),
    _s("floor", IntegerType()),
    _s("city", StringType()),
    _s("district", StringType()),
    _s("street", StringType()),
    _s("image_url", StringType()),
    _s("is_incomplete", BooleanType()),
    _s("dedupe_hash", StringType()),
    _s("is_duplicate", BooleanType()),
    _s("created_at", TimestampType()),
])

LISTING_COLUMNS = [f.name for f in LISTINGS.fields]
LISTINGS_WITH_RAW = LISTING_COLUMNS[:-1] + ["raw_json", "created_at"]

# Card view: what a result list may show.  Never the raw snapshot, the hash or the flag.
CARD_COLUMNS = [
    "id", "source", "source_id", "offer_type", "source_url", "title", "summary_ai",
    "price", "monthly_fee", "price_per_m2", "area_m2", "rooms", "floor", "city",
    "district", "street", "image_url", "is_incomplete", "created_at",
]
DETAIL_COLUMNS = CARD_COLUMNS + ["description"]

# One stored search (filter record).
FILTER_FIELDS = ["offer_type", "q", "city", "min_price", "max_price", "min_area", "max_area", "rooms"]
