"""Stored portal pages: pull the embedded JSON state out of the HTML, explode result items.

Pages without usable state are not errors: they are tagged with a reason and
kept, HTML included, as quarantine evidence while the run goes on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kwatera.functions import jsonfields as J

STATE_SCRIPT = r'(?s)<script id="__NEXT_DATA__"[^>]*>(.*?)</script>'
ITEMS_PATH = "$.props.pageProps.data.searchAds.items"


def with_page_state(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` plus ok, reason, body_chars and the parsed state ``_state``.

    Script body and parsed state come out of a generator, so that no later
    filter makes the regular expression and the JSON parse run again.
    """
    h = F.col(html)
    body = F.get(F.regexp_extract_all(h, F.lit(STATE_SCRIPT), 1), F.lit(0))
    state = J.bound(body, lambda b: F.struct(b.alias("_body"), J.parse_whole(b).alias("_parsed")))
    d = pages.select("*", F.inline(F.array(state))).withColumn("ok", F.col("_parsed").isNotNull())
    reason = (
        F.when(h.isNull(), F.lit("no_html"))
        .when(~h.contains('<script id="__NEXT_DATA__"'), F.lit("no_script"))
        .when(~F.col("ok"), F.lit("bad_json"))
    )
    return d.select(
        *pages.columns, "ok", reason.alias("reason"), F.char_length("_body").cast("int").alias("body_chars"),
        F.when(F.col("ok"), F.col("_parsed")).alias("_state"),
    )


def extract_page_state(search_pages: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """One row per stored page of either kind: page_kind, page_id, ok, reason, body_chars."""
    s = with_page_state(search_pages).select(F.lit("search").alias("page_kind"), "page_id", "ok", "reason", "body_chars")
    d = with_page_state(detail_pages).select(
        F.lit("detail").alias("page_kind"), F.col("fetch_id").alias("page_id"), "ok", "reason", "body_chars"
    )
    return s.unionByName(d)


def quarantined_pages(pages: DataFrame) -> DataFrame:
    """Pages whose state is unusable, with reason and their HTML kept as evidence."""
    return with_page_state(pages).where(~F.col("ok")).drop("_state", "ok", "body_chars")


def explode_items(search_pages: DataFrame, keep_item: bool = False) -> DataFrame:
    """One row per kept result item of pages with usable state, in array order.

    Kept: objects whose id is a non-NULL, non-zero integer and whose slug is
    a non-empty string.  ``keep_item`` adds the item itself as ``_item``.
    """
    pages = with_page_state(search_pages).where("ok")
    items = F.try_variant_get(F.col("_state"), ITEMS_PATH, "array<variant>")
    exploded = pages.select(
        "page_id", "offer_type", "fetched_at", "harvest_run", "page_no", F.posexplode(items).alias("item_index", "_item")
    )
    it = F.col("_item")
    id_ok = J.is_integer(it, "$.id") & (J.long_at(it, "$.id") != 0)
    slug = J.string_at(it, "$.slug")
    kept = exploded.where(F.coalesce(id_ok & (slug != ""), F.lit(False)))
    cols = [
        "page_id",
        F.col("item_index").cast("int").alias("item_index"),
        J.long_at(it, "$.id").alias("offer_id"),
        slug.alias("slug"),
        "offer_type",
        "fetched_at",
        "harvest_run",
        "page_no",
    ]
    if keep_item:
        cols.append("_item")
    return kept.select(*cols)


def detail_descriptions(detail_pages: DataFrame) -> DataFrame:
    """Per offer: the description of its latest usable detail fetch, and how many fetches it had.

    Usable: HTTP 200, state parses, ``ad.description`` is a non-NULL string.
    Latest: greatest fetched_at, then greatest fetch_id.
    """
    fetches = detail_pages.groupBy("offer_id").agg(F.count(F.lit(1)).alias("fetches"))
    st = with_page_state(detail_pages.where(F.col("http_status") == 200))
    desc = J.string_at(F.col("_state"), "$.props.pageProps.ad.description")
    usable = st.where(F.col("ok")).select("offer_id", "fetched_at", "fetch_id", desc.alias("description")).where(
        F.col("description").isNotNull()
    )
    latest = usable.groupBy("offer_id").agg(
        F.max_by("description", F.struct("fetched_at", "fetch_id")).alias("description")
    )
    return fetches.join(latest, "offer_id", "left")
