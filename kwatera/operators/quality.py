"""Data-quality reports over the listings table: counts, completeness, coverage, constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwatera.functions.text import fold
from kwatera.schemas import SOURCE


def load_summary(listings: DataFrame) -> DataFrame:
    """One row: total, per source, per offer type, incomplete and duplicate counts (zeros when empty)."""
    return listings.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("source") == SOURCE).alias("portal"),
        F.count_if(F.col("offer_type") == "sale").alias("sale"),
        F.count_if(F.col("offer_type") == "rent").alias("rent"),
        F.count_if(F.col("is_incomplete")).alias("incomplete"),
        F.count_if(F.col("is_duplicate")).alias("duplicates"),
    )


PROFILED_COLUMNS = [
    "price", "monthly_fee", "price_per_m2", "area_m2", "rooms", "floor",
    "city", "district", "street", "image_url", "description", "summary_ai",
]


def populate_rates(listings: DataFrame, columns: list[str] = PROFILED_COLUMNS) -> DataFrame:
    """Share of non-NULL values per column (0 for an empty table), from one aggregation pass."""
    n = F.count(F.lit(1))
    aggs = [
        F.coalesce(F.count(F.col(c)) / F.nullif(n, F.lit(0)), F.lit(0.0)).cast("double").alias(c) for c in columns
    ]
    wide = listings.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return wide.selectExpr(f"stack({len(columns)}, {stack}) as (column_name, rate)")


def city_coverage(listings: DataFrame) -> DataFrame:
    """Rows per stored city (NULL is one group) with the sale/rent split and the distinct city count."""
    per_city = listings.groupBy("city").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("offer_type") == "sale").alias("sale"),
        F.count_if(F.col("offer_type") == "rent").alias("rent"),
    )
    # The grouped table has one row per city, so the distinct count is a count of its
    # non-NULL keys, evaluated once as a scalar subquery.
    cities = per_city.agg(F.count("city")).scalar()
    return per_city.select("city", "rows", "sale", "rent", cities.alias("cities"))


def _visible_with_city(listings: DataFrame) -> DataFrame:
    return listings.where((~F.col("is_duplicate")) & F.col("city").isNotNull())


def city_price_stats(listings: DataFrame) -> DataFrame:
    """Per folded city and offer type: rows, priced rows and unit-price average, minimum and maximum."""
    rows = _visible_with_city(listings)
    return rows.groupBy(fold(F.col("city")).alias("city_key"), "offer_type").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count("price_per_m2").alias("priced"),
        F.avg("price_per_m2").cast("double").alias("avg_ppm"),
        F.min("price_per_m2").alias("min_ppm"),
        F.max("price_per_m2").alias("max_ppm"),
    )


def approx_city_coverage(listings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct folded cities per offer type and overall, from HyperLogLog++ sketches.

    Each partition builds a fixed-size sketch and sketches merge, so the cost
    does not grow with the number of distinct values.
    """
    rows = _visible_with_city(listings).select("offer_type", fold(F.col("city")).alias("ck"))
    per_type = rows.groupBy("offer_type").agg(F.approx_count_distinct("ck", rsd).cast("double").alias("cities"))
    overall = rows.agg(F.approx_count_distinct("ck", rsd).cast("double").alias("cities")).select(
        F.lit("all").alias("offer_type"), "cities"
    )
    return per_type.unionByName(overall)


def approx_unit_price_quantiles(listings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per folded city and offer type: n, and approximate median and 90th percentile of the unit price.

    ``percentile_approx`` keeps a bounded quantile summary per group (relative
    rank error 1/accuracy), so a hot city does not need its values sorted.
    """
    rows = _visible_with_city(listings).where(F.col("price_per_m2").isNotNull())
    q = F.percentile_approx("price_per_m2", [0.5, 0.9], accuracy)
    agg = rows.groupBy(fold(F.col("city")).alias("city_key"), "offer_type").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return agg.select(
        "city_key", "offer_type", "n", F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p90")
    )


NOT_NULL_COLUMNS = ["source", "source_id", "offer_type", "source_url", "title", "is_incomplete", "is_duplicate", "created_at"]
# Declared maximum text lengths of the listings table, in characters.
MAX_LENGTHS = {
    "source_id": 64, "source_url": 768, "title": 512, "summary_ai": 600, "city": 128,
    "district": 128, "street": 256, "image_url": 768, "dedupe_hash": 32,
}
# Declared numeric ranges: unsigned 32-bit money columns, unsigned and signed small integers.
RANGES = {
    "price": (0, 4294967295), "monthly_fee": (0, 4294967295), "price_per_m2": (0, 4294967295),
    "rooms": (0, 255), "floor": (-128, 127),
}


def audit_constraints(listings: DataFrame) -> DataFrame:
    """Violations per declared constraint of the listings table, one row per rule (0 when none)."""
    checks = []
    for c in NOT_NULL_COLUMNS:
        checks.append((f"not_null:{c}", F.col(c).isNull()))
    checks.append(("enum:offer_type", ~F.col("offer_type").isin("sale", "rent")))
    checks.append(("enum:source", F.col("source") != SOURCE))
    for c, n in MAX_LENGTHS.items():
        checks.append((f"max_len:{c}", F.char_length(F.col(c)) > n))
    for c, (lo, hi) in RANGES.items():
        checks.append((f"range:{c}", (F.col(c) < lo) | (F.col(c) > hi)))
    wide = listings.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"r{i}") for i, (_, cond) in enumerate(checks)])
    stack = ", ".join(f"'{name}', r{i}" for i, (name, _) in enumerate(checks))
    per_rule = wide.selectExpr(f"stack({len(checks)}, {stack}) as (rule, violations)")
    extra = (
        listings.groupBy("source", "source_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("violations"))
        .select(F.lit("unique:source_id").alias("rule"), "violations")
    )
    return per_rule.select("rule", F.col("violations").cast("bigint")).unionByName(extra)
