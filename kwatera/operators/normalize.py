"""Raw offer document -> clean listing record, as one projection over parsed documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwatera.functions import jsonfields as J
from kwatera.functions.listing import dedupe_key, derive_unit_price, first_where, flag_incomplete, resolve_offer_type
from kwatera.functions.parse import floor_at, money_at, rooms_at
from kwatera.functions.text import trim_ws, with_plain_text
from kwatera.schemas import SOURCE, SOURCE_URL_PREFIX
from kwatera.sources.offers import latest_per_key, valid_documents

_LOCATIONS = "array<struct<locationLevel:string,name:string>>"


# Fields whose JSON kind decides how they are parsed.
_KINDED = {
    "k_price": "$.totalPrice.value", "k_fee": "$.rentPrice.value", "k_unit": "$.pricePerSquareMeter.value",
    "k_area": "$.areaInSquareMeters", "k_rooms": "$.roomsNumber", "k_floor": "$.floorNumber",
    "k_tx": "$.transaction", "k_tag": "$.offerType", "k_desc": "$.description", "k_city": "$.location.address.city.name",
    "k_street": "$.location.address.street.name", "k_slug": "$.slug",
}


def offer_fields(
    docs: DataFrame, keep: list[str], description_col: str | None = None, tag_col: str | None = None
) -> DataFrame:
    """The consumed fields of parsed offer documents, each parsed by its own rule.

    Runs as a few narrow projections: first the JSON kind of every field,
    then the typed values, then the text clean-up, so that no intermediate is
    evaluated more than once per row.
    """
    v = F.col("_v")
    given = [c for c in (description_col, tag_col) if c]
    kinds = docs.select(*keep, *given, "_v", *[J.kind(v, p).alias(k) for k, p in _KINDED.items()])
    k = F.col
    locations = F.try_variant_get(v, "$.location.reverseGeocoding.locations", _LOCATIONS)
    street = J.string_at(v, "$.location.address.street.name", k("k_street"))
    slug = F.when(k("k_slug").isNull(), F.lit("undefined")).when(k("k_slug") == "VOID", F.lit("null")).otherwise(
        J.text_at(v, "$.slug")
    )
    typed = kinds.select(
        *keep,
        J.long_at(v, "$.id").cast("string").alias("source_id"),
        resolve_offer_type(
            J.string_at(v, "$.transaction", k("k_tx")),
            F.col(tag_col) if tag_col else J.string_at(v, "$.offerType", k("k_tag")),
        ).alias("offer_type"),
        F.concat(F.lit(SOURCE_URL_PREFIX), slug).alias("source_url"),
        F.coalesce(trim_ws(J.text_at(v, "$.title")), F.lit("")).alias("title"),
        (F.col(description_col) if description_col else J.string_at(v, "$.description", k("k_desc"))).alias("_desc_html"),
        money_at(v, "$.totalPrice.value", k("k_price")).alias("price"),
        money_at(v, "$.rentPrice.value", k("k_fee")).alias("monthly_fee"),
        money_at(v, "$.pricePerSquareMeter.value", k("k_unit")).alias("given_unit_price"),
        F.when(J.is_number(k("k_area")), J.double_at(v, "$.areaInSquareMeters")).alias("area_m2"),
        rooms_at(v, "$.roomsNumber", k("k_rooms")).alias("rooms"),
        floor_at(v, "$.floorNumber", k("k_floor")).alias("floor"),
        J.string_at(v, "$.location.address.city.name", k("k_city")).alias("city"),
        first_where(locations, "locationLevel", "district", "name").alias("district"),
        F.when(street != "", street).alias("street"),
        F.coalesce(J.text_at(v, "$.images[0].medium"), J.text_at(v, "$.images[0].large")).alias("image_url"),
    )
    return with_plain_text(typed, "_desc_html", "description").drop("_desc_html")


def finish_record(df: DataFrame) -> DataFrame:
    """Add the derived fields (unit price, completeness, fuzzy hash) to parsed offer fields."""
    return (
        df.withColumn("price_per_m2", derive_unit_price(F.col("given_unit_price"), F.col("price"), F.col("area_m2")))
        .withColumn("is_incomplete", flag_incomplete(F.col("price"), F.col("area_m2"), F.col("city")))
        .withColumn(
            "dedupe_hash",
            dedupe_key(F.col("offer_type"), F.col("city"), F.col("district"), F.col("price"), F.col("area_m2")),
        )
    )


NORMALIZED_OUT = [
    "source", "source_id", "offer_type", "source_url", "title", "description", "summary_ai",
    "price", "monthly_fee", "price_per_m2", "area_m2", "rooms", "floor", "city", "district",
    "street", "image_url", "is_incomplete", "dedupe_hash",
]


def normalize_documents(
    docs: DataFrame, keep: list[str] | None = None, description_col: str | None = None, tag_col: str | None = None
) -> DataFrame:
    """Normalise parsed documents (a frame with the VARIANT ``_v``); ``keep`` columns ride along.

    ``description_col`` / ``tag_col`` name columns that supply the HTML
    description and the harvest tag when they are not inside the document
    (a harvested result item plus its detail page).
    """
    keep = keep or []
    parsed = offer_fields(docs, keep, description_col, tag_col).withColumn("source", F.lit(SOURCE)).withColumn(
        "summary_ai", F.lit(None).cast("string")
    )
    return finish_record(parsed).select(*keep, *NORMALIZED_OUT)


def normalize_offers(files: DataFrame) -> DataFrame:
    """One clean listing record per valid landed document, keyed by path (landed_at, offer_id kept)."""
    return normalize_documents(valid_documents(files), keep=["path", "landed_at", "offer_id"])


def latest_normalized(files: DataFrame) -> DataFrame:
    """Per offer id, the normalised record of its latest valid file (greatest landed_at, then path).

    Documents are normalised map-side first, so the shuffle that picks the
    latest version moves compact records rather than whole documents.
    """
    return latest_per_key(normalize_offers(files), ["offer_id"], [F.col("landed_at").desc(), F.col("path").desc()])


def unparsed_values(files: DataFrame) -> DataFrame:
    """Texts that offers hold in a number field and that no rule can read: what to teach the parsers next.

    One row per field and text, with the number of files and the latest landing.
    All fields are read in one pass over the documents.
    """
    v = F.col("_v")
    read = {
        "rooms": ("$.roomsNumber", rooms_at(v, "$.roomsNumber")),
        "floor": ("$.floorNumber", floor_at(v, "$.floorNumber")),
        "price": ("$.totalPrice.value", money_at(v, "$.totalPrice.value")),
        "monthly_fee": ("$.rentPrice.value", money_at(v, "$.rentPrice.value")),
        "area_m2": ("$.areaInSquareMeters", F.lit(None)),  # only numbers count as an area
    }
    lost = [
        F.struct(F.lit(name).alias("field"), F.when(value.isNull(), J.string_at(v, path)).alias("raw_value"))
        for name, (path, value) in read.items()
    ]
    rows = valid_documents(files).select("landed_at", F.inline(F.array(*lost))).where(F.col("raw_value").isNotNull())
    return rows.groupBy("field", "raw_value").agg(F.count(F.lit(1)).alias("files"), F.max("landed_at").alias("last_landed_at"))
