"""One search over the listings table: visibility, text, city and range filters, paging, facets.

Text and city comparisons ignore case and diacritics (``fold``); '%' and '_'
in the search text act as wildcards.  Bounds are inclusive, 0 counts as a
set bound, and a NULL value never passes a bound set on its column.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kwatera.functions.text import fold, like_literal_backslash
from kwatera.operators.ranking import rank_within
from kwatera.schemas import CARD_COLUMNS, DETAIL_COLUMNS


@dataclass(frozen=True)
class SearchFilters:
    """The filter record every search modality produces (form, request, free text)."""

    offer_type: str = "sale"
    q: str | None = None
    city: str | None = None
    min_price: int | None = None
    max_price: int | None = None
    min_area: float | None = None
    max_area: float | None = None
    rooms: int | None = None
    page: int = 1
    page_size: int = 20

    def without_city(self) -> "SearchFilters":
        return replace(self, city=None)


def visible(offer_type: Column | str) -> Column:
    """Rows a list or facet may show: not flagged duplicate, of the requested offer type."""
    t = F.lit(offer_type) if isinstance(offer_type, str) else offer_type
    return (~F.col("is_duplicate")) & (F.col("offer_type") == t)


def text_pattern_match(text: Column, folded_q: Column) -> Column:
    """Folded ``text`` contains folded ``q``; '%' and '_' in q are wildcards."""
    has_wildcard = folded_q.contains("%") | folded_q.contains("_")
    pattern = F.concat(F.lit("%"), like_literal_backslash(folded_q), F.lit("%"))
    return F.when(has_wildcard, F.like(fold(text), pattern)).otherwise(fold(text).contains(folded_q))


def text_match(q: Column | str, title: str = "title", description: str = "description") -> Column:
    """Title or description contains q, ignoring case and accents; a NULL description never blocks a title hit."""
    fq = fold(F.lit(q) if isinstance(q, str) else q)
    return F.coalesce(text_pattern_match(F.col(title), fq), F.lit(False)) | F.coalesce(
        text_pattern_match(F.col(description), fq), F.lit(False)
    )


def city_match(city: Column | str, col: str = "city") -> Column:
    """Stored city equals the given one after folding; blanks stay significant; NULL never matches."""
    c = F.lit(city) if isinstance(city, str) else city
    return F.coalesce(fold(F.col(col)) == fold(c), F.lit(False))


def range_bounds(f: SearchFilters) -> Column:
    """Conjunction of the inclusive bounds that are set (0 counts as set)."""
    conds = [F.lit(True)]
    if f.min_price is not None:
        conds.append(F.col("price") >= F.lit(f.min_price))
    if f.max_price is not None:
        conds.append(F.col("price") <= F.lit(f.max_price))
    if f.min_area is not None:
        conds.append(F.col("area_m2").cast("double") >= F.lit(float(f.min_area)))
    if f.max_area is not None:
        conds.append(F.col("area_m2").cast("double") <= F.lit(float(f.max_area)))
    if f.rooms is not None:
        conds.append(F.col("rooms") >= F.lit(f.rooms))
    return F.coalesce(reduce(and_, conds), F.lit(False))


def filter_condition(f: SearchFilters) -> Column:
    """The whole filter of one search as one predicate (typed bounds first, text last)."""
    cond = visible(f.offer_type) & range_bounds(f)
    if f.city is not None:
        cond = cond & city_match(f.city)
    if f.q:
        cond = cond & text_match(f.q)
    return cond


def filter_listings(listings: DataFrame, f: SearchFilters) -> DataFrame:
    return listings.where(filter_condition(f))


def recent_first() -> list[Column]:
    """Result order: newest created_at first, then highest id."""
    return [F.col("created_at").desc(), F.col("id").desc()]


def search_page(listings: DataFrame, f: SearchFilters) -> DataFrame:
    """One page of cards, newest first, with its 1-based position and the total over the whole filter.

    The page is a top-k (``TakeOrderedAndProject``) of page * page_size rows;
    deep pages are better served by ``page_after`` with a cursor.
    """
    hits = filter_listings(listings, f)
    total = hits.agg(F.count(F.lit(1))).scalar()  # scalar subquery over the whole filter
    start = (f.page - 1) * f.page_size
    page = hits.select(*CARD_COLUMNS).orderBy(*recent_first()).offset(start).limit(f.page_size)
    w = Window.orderBy(*recent_first())  # at most page_size rows
    page = page.withColumn("position", F.row_number().over(w).cast("int"))
    return page.select(*CARD_COLUMNS, "position", total.cast("long").alias("total"))


def page_after(
    listings: DataFrame, f: SearchFilters, cursor: tuple[datetime, int] | None, size: int
) -> DataFrame:
    """The next ``size`` rows of a filter strictly after a (created_at, id) cursor, newest first.

    Keyset paging: every page is a top-k over rows past the cursor, so page
    n costs the same as page 1.
    """
    hits = filter_listings(listings, f)
    if cursor is not None:
        c, i = cursor
        hits = hits.where((F.col("created_at") < F.lit(c)) | ((F.col("created_at") == F.lit(c)) & (F.col("id") < F.lit(i))))
    page = hits.select("id", "created_at").orderBy(*recent_first()).limit(size)
    w = Window.orderBy(*recent_first())  # at most ``size`` rows
    return page.withColumn("position", F.row_number().over(w).cast("int"))


def find_by_id(listings: DataFrame, listing_id: int) -> DataFrame:
    """Detail view of one row (duplicates included): card columns plus description."""
    return listings.where(F.col("id") == F.lit(listing_id)).select(*DETAIL_COLUMNS)


def card_projection(listings: DataFrame) -> DataFrame:
    """Card columns only; raw snapshot, hash, duplicate flag and description never leave."""
    return listings.select(*CARD_COLUMNS)


def facet_city_counts(listings: DataFrame, f: SearchFilters) -> DataFrame:
    """Per folded city, how many rows the search would find with that city set."""
    hits = filter_listings(listings, f.without_city()).where(F.col("city").isNotNull())
    return hits.groupBy(fold(F.col("city")).alias("city_key")).agg(F.count(F.lit(1)).alias("hits"))


def polish_order(col: str = "city") -> list[Column]:
    """Polish alphabetical order (ą after a, ł after l, ...), lower case first, then code points."""
    return [F.collate(F.col(col), "pl"), F.col(col)]


def sort_cities_polish(listings: DataFrame) -> DataFrame:
    """Distinct stored city values with their rank in Polish order."""
    cities = listings.where(F.col("city").isNotNull()).select("city").distinct()
    return rank_within(cities, [], polish_order("city"), "rank").select("city", F.col("rank").cast("int"))


def distinct_cities(listings: DataFrame) -> DataFrame:
    """City facet: one row per folded city of non-duplicate rows, one spelling, Polish rank."""
    rows = listings.where((~F.col("is_duplicate")) & F.col("city").isNotNull())
    groups = rows.groupBy(fold(F.col("city")).alias("city_key")).agg(F.min("city").alias("city"))
    ranked = rank_within(groups, [], [*polish_order("city"), F.col("city_key")], "rank")
    return ranked.select("city_key", "city", F.col("rank").cast("int"))
