"""Harvest: stored search and detail pages -> new raw offer documents to land.

    search pages --state--> quarantine (unusable pages, HTML kept)
                 \\--items--> latest item per (type, id) --skip landed--> + detail description
                 --> raw offer documents (item + description, offerType, scrapedAt) --> landing table

Also the sampling and stopping rules a harvest run applies to result pages.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kwatera.operators.dedupe import flag_duplicates
from kwatera.operators.normalize import normalize_documents
from kwatera.operators.ranking import top_per_group
from kwatera.operators.upsert import upsert
from kwatera.plans.load import DEFAULT_LOAD_TIME
from kwatera.schemas import LISTING_COLUMNS
from kwatera.sources import offers as O
from kwatera.sources.pages import detail_descriptions, explode_items, quarantined_pages, with_page_state


def candidates(search_pages: DataFrame) -> DataFrame:
    """Distinct harvested offer ids; offer_type 'sale' when the id shows on any sale page, else 'rent'."""
    items = explode_items(search_pages)
    return items.groupBy("offer_id").agg(
        F.when(F.max((F.col("offer_type") == "sale").cast("int")) == 1, F.lit("sale")).otherwise(F.lit("rent")).alias(
            "offer_type"
        )
    )


def land_new(search_pages: DataFrame, offer_files: DataFrame) -> DataFrame:
    """Per candidate: 'skipped' when a landed path already names it, else 'new'."""
    landed = O.landed_offer_keys(offer_files)
    c = candidates(search_pages).withColumn("_k", F.col("offer_id").cast("string"))
    j = c.join(landed, c["_k"] == landed["landed_key"], "left")
    status = F.when(F.col("landed_key").isNotNull(), F.lit("skipped")).otherwise(F.lit("new"))
    return j.select("offer_id", "offer_type", status.alias("status"))


def attach_detail(search_pages: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Per candidate: the description of its latest usable detail fetch (NULL if none) and its fetch count."""
    c = explode_items(search_pages).select("offer_id").distinct()
    d = detail_descriptions(detail_pages)
    return c.join(d, "offer_id", "left").select(
        "offer_id", "description", F.coalesce(F.col("fetches"), F.lit(0)).cast("bigint").alias("fetches")
    )


def harvest_summary(search_pages: DataFrame, detail_pages: DataFrame, offer_files: DataFrame) -> DataFrame:
    """One row: new offers per type, total new, skipped, new offers without a description."""
    status = land_new(search_pages, offer_files)
    desc = attach_detail(search_pages, detail_pages).select("offer_id", "description")
    j = status.join(desc, "offer_id", "left")
    is_new = F.col("status") == "new"
    return j.agg(
        F.count_if(is_new & (F.col("offer_type") == "sale")).alias("new_sale"),
        F.count_if(is_new & (F.col("offer_type") == "rent")).alias("new_rent"),
        F.count_if(is_new).alias("total_new"),
        F.count_if(F.col("status") == "skipped").alias("skipped"),
        F.count_if(is_new & F.col("description").isNull()).alias("missing_description"),
    )


def kept_items(search_pages: DataFrame) -> DataFrame:
    """Per item id the item from the most recently fetched page; sale pages win over rent pages."""
    items = explode_items(search_pages, keep_item=True).where(F.col("offer_type").isin("sale", "rent"))
    order = [F.col("offer_type").desc(), F.col("fetched_at").desc(), F.col("page_id").desc(), F.col("item_index")]
    return O.latest_per_key(items, ["offer_id"], order)


def harvested_items(search_pages: DataFrame, detail_pages: DataFrame, skip_landed: DataFrame | None) -> DataFrame:
    """Kept items with their detail description; items already landed are skipped when ``skip_landed`` is given."""
    items = kept_items(search_pages)
    if skip_landed is not None:
        landed = O.landed_offer_keys(skip_landed)
        items = items.join(landed, F.col("offer_id").cast("string") == F.col("landed_key"), "left_anti")
    desc = detail_descriptions(detail_pages).select("offer_id", "description")
    return items.join(desc, "offer_id", "left")


def raw_document(item: Column, description: Column, offer_type: Column, scraped_at: Column) -> Column:
    """The raw offer document landed for an item: the item's JSON plus description, offerType and scrapedAt."""
    item_json = F.to_json(item)
    extra = F.to_json(
        F.struct(description.alias("description"), offer_type.alias("offerType"), scraped_at.alias("scrapedAt")),
        {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"},
    )
    return F.concat(F.regexp_replace(item_json, r"\}$", ""), F.lit(","), F.regexp_replace(extra, r"^\{", ""))


def harvest_offers(
    search_pages: DataFrame, detail_pages: DataFrame, offer_files: DataFrame, with_document: bool = False
) -> DataFrame:
    """New offers to land: offer_id, offer_type (page tag), slug, page_id, description (NULL when none)."""
    h = harvested_items(search_pages, detail_pages, offer_files)
    cols = ["offer_id", "offer_type", "slug", "page_id", "description"]
    if with_document:
        h = h.withColumn("doc", raw_document(F.col("_item"), F.col("description"), F.col("offer_type"), F.col("fetched_at")))
        cols += ["doc", "fetched_at"]
    return h.select(*cols)


def landing_rows(harvested: DataFrame, landed_at: datetime | Column) -> DataFrame:
    """Landed-document rows (path, doc, landed_at) for harvested offers, one path per offer."""
    t = F.lit(landed_at) if not isinstance(landed_at, Column) else landed_at
    path = F.concat(
        F.lit("landing/portal/batch="), F.date_format(t, "yyyy-MM-dd"), F.lit("/harvest/offer-"),
        F.col("offer_id").cast("string"), F.lit(".json"),
    )
    return harvested.select(path.alias("path"), "doc", t.cast("timestamp").alias("landed_at"))


def unusable_pages(search_pages: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Pages of both kinds without usable state: source_table, id, reason and the HTML as evidence."""
    search, detail = quarantined_pages(search_pages), quarantined_pages(detail_pages)
    return search.select(F.lit("search_pages").alias("source_table"), F.col("page_id").alias("id"), "reason", "html").unionByName(
        detail.select(F.lit("detail_pages").alias("source_table"), F.col("fetch_id").alias("id"), "reason", "html")
    )


def run_harvest(
    search_pages: DataFrame,
    detail_pages: DataFrame,
    offer_files: DataFrame,
    landing_table: str,
    quarantine_path: str,
    landed_at: datetime,
) -> DataFrame:
    """Quarantine unusable pages, then append one landed document per new offer to the landing table."""
    unusable_pages(search_pages, detail_pages).write.mode("append").parquet(quarantine_path)
    new_docs = landing_rows(harvest_offers(search_pages, detail_pages, offer_files, with_document=True), landed_at)
    new_docs.write.mode("append").parquet(landing_table)
    return new_docs


def harvest_to_listings(
    search_pages: DataFrame,
    detail_pages: DataFrame,
    listings: DataFrame,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Stored pages straight into the listings table: harvest (landed ids not skipped), normalise, upsert, flag."""
    h = harvested_items(search_pages, detail_pages, None)
    # Items were validated when exploded; they are normalised straight from their VARIANT,
    # with the detail description and the page's tag supplied beside them.
    items = h.select("fetched_at", F.col("_item").alias("_v"), F.col("description").alias("_desc"), F.col("offer_type").alias("_tag"))
    records = normalize_documents(items, keep=["fetched_at"], description_col="_desc", tag_col="_tag").checkpoint()
    table = upsert(listings, records, load_time, ["fetched_at", "source_id"], with_raw_json=False)
    return flag_duplicates(table).select(*LISTING_COLUMNS)


def run_harvest_to_listings(
    search_pages: DataFrame,
    detail_pages: DataFrame,
    listings: DataFrame,
    table: str,
    quarantine_path: str,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Write the listings table that the stored pages lead to, and the unusable pages; returns the table as written.

    ``table`` must be another folder than the one ``listings`` is read from.
    """
    unusable_pages(search_pages, detail_pages).write.mode("overwrite").parquet(quarantine_path)
    harvest_to_listings(search_pages, detail_pages, listings, load_time).write.mode("overwrite").parquet(table)
    return listings.sparkSession.read.parquet(table)


def sample_pages(search_pages: DataFrame, n: int = 8, seed: int = 42) -> DataFrame:
    """Per harvest run, min(n, candidates) distinct result pages (page_no >= 2) drawn uniformly.

    Each candidate gets a seeded hash as its random key; the n smallest per
    run form the sample (a uniformly random subset), found with a per-run
    top-n that Spark cuts down map-side.
    """
    return _drawn_pages(search_pages, ["harvest_run"], n, seed).select("harvest_run", F.col("page_no").cast("int"))


def _drawn_pages(search_pages: DataFrame, run: list[str], n: int, seed: int) -> DataFrame:
    """Per run ``n`` of its result pages, never the promoted first one, with their random ``turn`` from 1."""
    pages = search_pages.where(F.col("page_no") >= 2).select(*run, "page_no").distinct()
    keyed = pages.withColumn("_r", F.xxhash64(F.lit(seed), *run, "page_no"))
    return top_per_group(keyed, run, ["_r", "page_no"], n, "turn").drop("_r")


def stratified_sample(search_pages: DataFrame, n: int = 54, seed: int = 42) -> DataFrame:
    """Exactly min(n, candidates of the type) offers per offer type, reproducibly random."""
    c = candidates(search_pages).withColumn("_r", F.xxhash64(F.lit(seed), F.col("offer_id")))
    return top_per_group(c, ["offer_type"], ["_r", "offer_id"], n, "_k").select("offer_type", "offer_id")


def cap_collected(search_pages: DataFrame, cap: int = 108) -> DataFrame:
    """Per page of a run (in fetch order): distinct offers gathered on earlier pages, and whether to collect it.

    Every offer id counts once, on the first page (in run order) showing it;
    per-page first-seen counts are summed over earlier pages.
    """
    pages = search_pages.select("harvest_run", "page_id", "fetched_at")
    items = explode_items(search_pages).select("harvest_run", "offer_id", "fetched_at", "page_id")
    first_seen = items.groupBy("harvest_run", "offer_id").agg(
        F.min(F.struct("fetched_at", "page_id")).alias("_first")
    )
    per_page = first_seen.groupBy("harvest_run", F.col("_first.page_id").alias("page_id")).agg(
        F.count(F.lit(1)).alias("_new")
    )
    j = pages.join(per_page, ["harvest_run", "page_id"], "left").fillna(0, ["_new"])
    w = Window.partitionBy("harvest_run").orderBy("fetched_at", "page_id").rowsBetween(Window.unboundedPreceding, -1)
    out = j.withColumn("unique_before", F.coalesce(F.sum("_new").over(w), F.lit(0)).cast("bigint"))
    return out.select("harvest_run", "page_id", "unique_before", (F.col("unique_before") < cap).alias("included"))


def balanced_harvest(
    search_pages: DataFrame,
    detail_pages: DataFrame,
    offer_files: DataFrame,
    seed: int = 42,
    pages: int = 8,
    enough: int = 108,
    offers: int = 54,
    with_document: bool = False,
) -> DataFrame:
    """Equally many random offers of every run (harvest_run and offer_type), and which of them are new.

    Per run, ``pages`` random result pages are collected one after the other
    until ``enough`` distinct offers are held; ``offers`` of these are drawn.
    An offer is new if it has not landed and no earlier run drew it.  Columns:
    harvest_run, offer_type, offer_id, page_no, is_new, description (NULL when
    none); with ``with_document`` also the raw document to land.  One seed
    always draws the same offers.
    """
    run = ["harvest_run", "offer_type"]
    drawn = _drawn_pages(search_pages, run, pages, seed)
    items = explode_items(search_pages.join(drawn, [*run, "page_no"], "left_semi"), keep_item=True).join(drawn, [*run, "page_no"])
    shown = F.struct("page_no", "fetched_at", "_item")
    held = items.groupBy(*run, "offer_id").agg(F.min("turn").alias("turn"), F.min_by(shown, F.struct("turn", "page_id", "item_index")).alias("shown"))
    before = Window.partitionBy(*run).orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)  # a few pages
    gathered = held.groupBy(*run, "turn").agg(F.count(F.lit(1)).alias("n")).withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    collected = held.join(gathered.where(F.col("before") < enough).select(*run, "turn"), [*run, "turn"])
    collected = collected.withColumn("_r", F.xxhash64(F.lit(seed), *run, "offer_id"))
    chosen = top_per_group(collected, run, ["_r", "offer_id"], offers, "_k").select(*run, "offer_id", "shown.*")

    started = search_pages.groupBy(*run).agg(F.min("fetched_at").alias("started"))
    turn = F.struct("started", "harvest_run", F.col("offer_type") != "sale")
    first = F.min(turn).over(Window.partitionBy("offer_id")) == turn  # an offer has one row for each run at most
    landed = O.landed_offer_keys(offer_files)
    chosen = chosen.join(started, run).withColumn("_first", first)
    chosen = chosen.join(landed, F.col("offer_id").cast("string") == F.col("landed_key"), "left")
    chosen = chosen.join(detail_descriptions(detail_pages).select("offer_id", "description"), "offer_id", "left")
    doc = raw_document(F.col("_item"), F.col("description"), F.col("offer_type"), F.col("fetched_at"))
    return chosen.select(
        *run, "offer_id", F.col("page_no").cast("int"), (F.col("_first") & F.col("landed_key").isNull()).alias("is_new"), "description",
        *([doc.alias("doc")] if with_document else []),
    )


def balanced_summary(harvested: DataFrame) -> DataFrame:
    """One row: new offers per type, total new, skipped ones, new offers without a description."""
    new = F.col("is_new")
    return harvested.agg(
        F.count_if(new & (F.col("offer_type") == "sale")).alias("new_sale"),
        F.count_if(new & (F.col("offer_type") == "rent")).alias("new_rent"),
        F.count_if(new).alias("total_new"),
        F.count_distinct(F.when(~new, F.col("offer_id"))).alias("skipped"),
        F.count_if(new & F.col("description").isNull()).alias("missing_description"),
    )


def run_balanced_harvest(
    search_pages: DataFrame,
    detail_pages: DataFrame,
    offer_files: DataFrame,
    landing_table: str,
    quarantine_path: str,
    report_path: str,
    landed_at: datetime,
    seed: int = 42,
) -> DataFrame:
    """Draw a balanced harvest, append one document per new offer to the landing table, and write report and quarantine."""
    unusable_pages(search_pages, detail_pages).write.mode("append").parquet(quarantine_path)
    # Materialised first: the landing table may be the one that tells which offers are new.
    harvested = balanced_harvest(search_pages, detail_pages, offer_files, seed, with_document=True).checkpoint()
    balanced_summary(harvested).write.mode("append").parquet(report_path)
    landing_rows(harvested.where("is_new"), landed_at).write.mode("append").parquet(landing_table)
    return harvested.drop("doc")


def quarantine_report(offer_files: DataFrame, search_pages: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Counts of unusable inputs by source table and reason."""
    docs = O.read_raw_offers(offer_files).where(~F.col("ok")).select(F.lit("offer_files").alias("source_table"), "reason")
    sp = with_page_state(search_pages).where(~F.col("ok")).select(F.lit("search_pages").alias("source_table"), "reason")
    dp = with_page_state(detail_pages).where(~F.col("ok")).select(F.lit("detail_pages").alias("source_table"), "reason")
    return docs.unionByName(sp).unionByName(dp).groupBy("source_table", "reason").agg(F.count(F.lit(1)).alias("rows"))
