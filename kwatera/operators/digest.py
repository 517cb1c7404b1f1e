"""Per saved search reports: hits, success, pages, newest matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwatera.functions.display import page_count, result_label
from kwatera.operators.pages import Hits

SUCCESS_HITS = 2
DIGEST_SIZE = 20
PAGE_SIZE = 20


def search_hits(saved_searches: DataFrame, listings: DataFrame) -> DataFrame:
    """Per saved search (including those with no match): number of matching listings."""
    counts = Hits(saved_searches, listings, "search_id").totals().select("search_id", F.col("total").alias("hits"))
    return saved_searches.select("search_id").join(counts, "search_id", "left").select(
        "search_id", F.coalesce(F.col("hits"), F.lit(0)).cast("bigint").alias("hits")
    )


def search_success(saved_searches: DataFrame, listings: DataFrame) -> DataFrame:
    """Per saved search: hits and whether it meets the two-hit bar."""
    return search_hits(saved_searches, listings).withColumn("success", F.col("hits") >= SUCCESS_HITS)


def page_count_label(saved_searches: DataFrame, listings: DataFrame) -> DataFrame:
    """Per saved search: total matches, number of 20-row pages and the Polish result label."""
    h = search_hits(saved_searches, listings)
    return h.select(
        "search_id", F.col("hits").alias("total"), page_count(F.col("hits"), PAGE_SIZE).alias("pages"),
        result_label(F.col("hits")).alias("label"),
    )


def saved_search_digest(saved_searches: DataFrame, listings: DataFrame) -> DataFrame:
    """Per saved search its newest twenty matches (position 1..20) and its total hits."""
    hits = Hits(saved_searches, listings, "search_id")
    first = saved_searches.select("search_id", F.lit(0).alias("start"), F.lit(DIGEST_SIZE).alias("size"))
    return hits.rows(first).join(hits.totals(), "search_id").select("search_id", "position", "id", "total")
