"""Runnable jobs over a folder of input tables (``<tables_dir>/<name>.parquet``).

Each job takes (spark, tables_dir), reads the tables it needs and returns
the result DataFrame; nothing is collected.  Parameters that a caller would
normally pass (a search's filters, sample sizes, the load time) are fixed
here to representative values and can be changed by calling the operators
directly.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwatera.functions import display as D
from kwatera.functions.listing import first_where
from kwatera.functions.listing import resolve_offer_type as resolve_offer_type_expr
from kwatera.functions import jsonfields as J
from kwatera.functions.parse import floor_at, money_at, rooms_at
from kwatera.functions.text import with_plain_text
from kwatera.operators import dedupe as DD
from kwatera.operators import digest as DG
from kwatera.operators import enrich as E
from kwatera.operators import history as HI
from kwatera.operators import intent_model as IM
from kwatera.operators import intents as I
from kwatera.operators import match as M
from kwatera.operators import quality as Q
from kwatera.operators import relevance as RV
from kwatera.operators import requests as R
from kwatera.operators import search as S
from kwatera.operators.normalize import latest_normalized, normalize_offers as normalize_offers_op
from kwatera.operators.normalize import unparsed_values as unparsed
from kwatera.plans import harvest as H
from kwatera.plans import load as L
from kwatera.plans import publish as PB
from kwatera.schemas import LISTING_COLUMNS, NORMALIZED_COLUMNS
from kwatera.session import configure, run_dir
from kwatera.sources import offers as O
from kwatera.sources import pages as P
from kwatera.sources.tables import read_table

# Representative parameters of the single-search jobs.
SEARCH = S.SearchFilters(offer_type="sale", city="Warszawa", min_price=200_000, max_price=1_500_000, min_area=30.0, rooms=2)
TEXT_QUERY = "Garaż"
CITY_QUERY = "krakow"
RANGE = S.SearchFilters(min_price=300_000, max_price=900_000, min_area=40.0, rooms=2)
PAGED = S.SearchFilters(offer_type="rent", min_area=30.0, page=2, page_size=20)
FACET = S.SearchFilters(offer_type="sale", min_area=30.0)
CURSOR = (datetime(2026, 5, 1, tzinfo=timezone.utc), 10**15)
CURSOR_PAGE = 10
SAMPLE_SEED = 42


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, d, name)


def _valid_docs(spark, d):
    return O.valid_documents(_t(spark, d, "offer_files"))


# ---- sources -------------------------------------------------------------------------------

def read_raw_offers(spark, d):
    return O.read_raw_offers(_t(spark, d, "offer_files"))


def latest_offer_docs(spark, d):
    return O.latest_offer_docs(_t(spark, d, "offer_files"))


def extract_page_state(spark, d):
    return P.extract_page_state(_t(spark, d, "search_pages"), _t(spark, d, "detail_pages"))


def explode_items(spark, d):
    return P.explode_items(_t(spark, d, "search_pages")).select("page_id", "item_index", "offer_id", "slug", "offer_type")


def quarantine_report(spark, d):
    return H.quarantine_report(_t(spark, d, "offer_files"), _t(spark, d, "search_pages"), _t(spark, d, "detail_pages"))


# ---- per-document parsing ------------------------------------------------------------------

def parse_rooms(spark, d):
    return _valid_docs(spark, d).select("path", rooms_at(F.col("_v"), "$.roomsNumber").alias("rooms"))


def parse_floor(spark, d):
    return _valid_docs(spark, d).select("path", floor_at(F.col("_v"), "$.floorNumber").alias("floor"))


def parse_price(spark, d):
    v = F.col("_v")
    return _valid_docs(spark, d).select(
        "path",
        money_at(v, "$.totalPrice.value").alias("price"),
        money_at(v, "$.rentPrice.value").alias("monthly_fee"),
        money_at(v, "$.pricePerSquareMeter.value").alias("given_unit_price"),
    )


def strip_html(spark, d):
    raw = _valid_docs(spark, d).select("path", J.string_at(F.col("_v"), "$.description").alias("html"))
    return with_plain_text(raw, "html", "description").select("path", "description")


def first_district(spark, d):
    locs = F.try_variant_get(F.col("_v"), "$.location.reverseGeocoding.locations", "array<struct<locationLevel:string,name:string>>")
    return _valid_docs(spark, d).select("path", first_where(locs, "locationLevel", "district", "name").alias("district"))


def resolve_offer_type(spark, d):
    v = F.col("_v")
    return _valid_docs(spark, d).select(
        "path", resolve_offer_type_expr(J.string_at(v, "$.transaction"), J.string_at(v, "$.offerType")).alias("offer_type")
    )


def derive_unit_price(spark, d):
    n = normalize_offers_op(_t(spark, d, "offer_files"))
    return n.select("path", "price_per_m2")


def flag_incomplete(spark, d):
    return normalize_offers_op(_t(spark, d, "offer_files")).select("path", "is_incomplete")


def dedupe_key(spark, d):
    return normalize_offers_op(_t(spark, d, "offer_files")).select("path", "dedupe_hash")


def normalize_offers(spark, d):
    return normalize_offers_op(_t(spark, d, "offer_files")).select("path", *NORMALIZED_COLUMNS)


# ---- ingest and load -----------------------------------------------------------------------

def ingest_offers(spark, d):
    return L.ingest_offers(_t(spark, d, "offer_files"), _t(spark, d, "model_notes")).select(*NORMALIZED_COLUMNS)


def enrich_summary(spark, d):
    return L.enrich_summary(_t(spark, d, "offer_files"), _t(spark, d, "model_notes"))


def snapshot_json(spark, d):
    from kwatera.operators.upsert import snapshot_json as to_snapshot

    rows = L.ingest_offers(_t(spark, d, "offer_files"), _t(spark, d, "model_notes"))
    return rows.select("source_id", to_snapshot(rows).alias("raw_json"))


def gap_candidates(spark, d):
    return E.gap_candidates(latest_normalized(_t(spark, d, "offer_files")))


def extract_facts(spark, d):
    return E.extract_facts(latest_normalized(_t(spark, d, "offer_files")))


def fill_gaps_from_text(spark, d):
    out = E.fill_gaps_from_text(latest_normalized(_t(spark, d, "offer_files")))
    return out.select("source_id", "rooms", "area_m2", "floor", "price_per_m2", "is_incomplete", "dedupe_hash")


def apply_gap_fill(spark, d):
    out = E.apply_gap_fill(_t(spark, d, "listings"), _t(spark, d, "model_notes"))
    return out.select("id", "rooms", "area_m2", "floor", "price_per_m2", "is_incomplete", "dedupe_hash")


def fill_conflicts(spark, d):
    return E.fill_conflicts(_t(spark, d, "listings"), _t(spark, d, "model_notes"))


def upsert_listings(spark, d):
    return L.upsert_listings(_t(spark, d, "listings"), _t(spark, d, "offer_files")).select(*LISTING_COLUMNS)


def build_listings(spark, d):
    return L.build_listings(_t(spark, d, "listings"), _t(spark, d, "offer_files"), _t(spark, d, "model_notes"))


def upsert_changes(spark, d):
    return L.load_changes(_t(spark, d, "listings"), _t(spark, d, "offer_files"), _t(spark, d, "model_notes"))


def same_state(spark, d):
    return L.rerun_check(_t(spark, d, "listings"), _t(spark, d, "offer_files"), _t(spark, d, "model_notes"))


def price_changes(spark, d):
    from kwatera.operators.history import price_changes as changes

    return changes(_t(spark, d, "offer_files"))


def offer_versions(spark, d):
    return HI.offer_versions(_t(spark, d, "offer_files"))


def repost_groups(spark, d):
    return DD.repost_groups(_t(spark, d, "offer_files"))


def unparsed_values(spark, d):
    return unparsed(_t(spark, d, "offer_files"))


# ---- listings table: dedupe and quality ----------------------------------------------------

def flag_duplicates(spark, d):
    return DD.flag_duplicates(_t(spark, d, "listings")).select("id", "is_duplicate")


def duplicate_groups(spark, d):
    return DD.duplicate_groups(_t(spark, d, "listings"))


def dedupe_report(spark, d):
    return DD.dedupe_report(_t(spark, d, "listings"))


def stale_dedupe_hashes(spark, d):
    return DD.stale_dedupe_hashes(_t(spark, d, "listings"))


def stale_duplicate_flags(spark, d):
    return DD.stale_duplicate_flags(_t(spark, d, "listings"))


def load_summary(spark, d):
    return Q.load_summary(_t(spark, d, "listings"))


def populate_rates(spark, d):
    return Q.populate_rates(_t(spark, d, "listings"))


def city_coverage(spark, d):
    return Q.city_coverage(_t(spark, d, "listings"))


def city_price_stats(spark, d):
    return Q.city_price_stats(_t(spark, d, "listings"))


def approx_city_coverage(spark, d):
    return Q.approx_city_coverage(_t(spark, d, "listings"))


def approx_unit_price_quantiles(spark, d):
    return Q.approx_unit_price_quantiles(_t(spark, d, "listings"))


def audit_constraints(spark, d):
    return Q.audit_constraints(_t(spark, d, "listings"))


# ---- search --------------------------------------------------------------------------------

def visible_rows(spark, d):
    return _t(spark, d, "listings").where(S.visible("sale")).select("id")


def text_match(spark, d):
    return _t(spark, d, "listings").where(S.text_match(TEXT_QUERY)).select("id")


def city_match(spark, d):
    return _t(spark, d, "listings").where(S.city_match(CITY_QUERY)).select("id")


def range_bounds(spark, d):
    return _t(spark, d, "listings").where(S.range_bounds(RANGE)).select("id")


def filter_listings(spark, d):
    return S.filter_listings(_t(spark, d, "listings"), SEARCH).select("id")


def search_listings(spark, d):
    return S.search_page(_t(spark, d, "listings"), PAGED)


def page_listings(spark, d):
    return S.page_after(_t(spark, d, "listings"), S.SearchFilters(offer_type="sale"), CURSOR, CURSOR_PAGE)


def find_by_id(spark, d):
    listings = _t(spark, d, "listings")
    # The detail of the smallest id flagged duplicate: detail views include duplicates.
    target = listings.where("is_duplicate").agg(F.min("id")).scalar()
    return listings.where(F.col("id") == target).select(*S.DETAIL_COLUMNS)


def card_projection(spark, d):
    return S.card_projection(_t(spark, d, "listings"))


def facet_city_counts(spark, d):
    return S.facet_city_counts(_t(spark, d, "listings"), FACET)


def distinct_cities(spark, d):
    return S.distinct_cities(_t(spark, d, "listings"))


def sort_cities_polish(spark, d):
    return S.sort_cities_polish(_t(spark, d, "listings"))


def display_columns(spark, d):
    return _t(spark, d, "listings").select("id", *D.card_texts())


def detail_display_columns(spark, d):
    return _t(spark, d, "listings").select("id", *D.detail_texts())


def fact_line(spark, d):
    return _t(spark, d, "listings").select("id", D.fact_line().alias("facts"))


def publish_search_table(spark, d):
    return PB.publish_search_table(_t(spark, d, "listings"), run_dir(spark, "published"))


# ---- saved searches, requests, free text ---------------------------------------------------

def match_searches(spark, d):
    return M.match_searches(_t(spark, d, "saved_searches"), _t(spark, d, "listings"))


def rank_unknowns_last(spark, d):
    return M.rank_unknowns_last(_t(spark, d, "saved_searches"), _t(spark, d, "listings"))


def relevance_search(spark, d):
    return RV.relevance_search(_t(spark, d, "query_texts"), _t(spark, d, "listings"))


def search_success(spark, d):
    return DG.search_success(_t(spark, d, "saved_searches"), _t(spark, d, "listings"))


def page_count_label(spark, d):
    return DG.page_count_label(_t(spark, d, "saved_searches"), _t(spark, d, "listings"))


def saved_search_digest(spark, d):
    return DG.saved_search_digest(_t(spark, d, "saved_searches"), _t(spark, d, "listings"))


def price_ceiling(spark, d):
    s = _t(spark, d, "saved_searches")
    return s.select("search_id", I.price_ceiling(F.col("city"), F.col("offer_type")).alias("ceiling"))


def validate_requests(spark, d):
    return R.validate_requests(_t(spark, d, "search_requests"))


def request_issue_counts(spark, d):
    return R.request_issue_counts(R.validate_requests(_t(spark, d, "search_requests")))


def answer_requests(spark, d):
    return R.answer_requests(R.validate_requests(_t(spark, d, "search_requests")), _t(spark, d, "listings"))


def deep_page_requests(spark, d):
    return R.answer_after_cursor(R.validate_cursor_requests(_t(spark, d, "cursor_requests")), _t(spark, d, "listings"))


def unbacked_results(spark, d):
    listings = _t(spark, d, "listings")
    results = R.answer_requests(R.validate_requests(_t(spark, d, "search_requests")), listings)
    return R.unbacked_results(results, listings)


def tag_intents(spark, d):
    return I.tag_intents(_t(spark, d, "query_texts"), _t(spark, d, "listings"))


def intent_search(spark, d):
    return I.intent_search(_t(spark, d, "query_texts"), _t(spark, d, "listings"))


# ---- harvest -------------------------------------------------------------------------------

def land_new(spark, d):
    return H.land_new(_t(spark, d, "search_pages"), _t(spark, d, "offer_files"))


def attach_detail(spark, d):
    return H.attach_detail(_t(spark, d, "search_pages"), _t(spark, d, "detail_pages"))


def harvest_offers(spark, d):
    return H.harvest_offers(_t(spark, d, "search_pages"), _t(spark, d, "detail_pages"), _t(spark, d, "offer_files"))


def harvest_summary(spark, d):
    return H.harvest_summary(_t(spark, d, "search_pages"), _t(spark, d, "detail_pages"), _t(spark, d, "offer_files"))


def harvest_to_listings(spark, d):
    return H.harvest_to_listings(_t(spark, d, "search_pages"), _t(spark, d, "detail_pages"), _t(spark, d, "listings"))


def balanced_harvest(spark, d):
    return H.balanced_harvest(_t(spark, d, "search_pages"), _t(spark, d, "detail_pages"), _t(spark, d, "offer_files"), SAMPLE_SEED)


def sample_pages(spark, d):
    return H.sample_pages(_t(spark, d, "search_pages"), 8, SAMPLE_SEED)


def stratified_sample(spark, d):
    return H.stratified_sample(_t(spark, d, "search_pages"), 54, SAMPLE_SEED)


def cap_collected(spark, d):
    return H.cap_collected(_t(spark, d, "search_pages"), 108)


# ---- similarity, snapshots -------------------------------------------------------------------

def near_duplicate_descriptions(spark, d):
    from kwatera.operators.similarity import near_duplicate_pairs

    latest = latest_normalized(_t(spark, d, "offer_files")).select("offer_id", "description")
    return near_duplicate_pairs(latest, "offer_id", "description")


def snapshot_roundtrip(spark, d):
    rows = L.ingest_offers(_t(spark, d, "offer_files"), _t(spark, d, "model_notes")).select(*NORMALIZED_COLUMNS)
    path = f"{run_dir(spark, 'snapshot')}/snapshot"
    L.write_snapshot(rows, path)
    return L.read_snapshot(spark, path)


# ---- learned and generated texts -------------------------------------------------------------

def summarize_listings(spark, d):
    return _t(spark, d, "listings").select("id", D.summary_sentences().alias("summary"))


def learn_fact_extractor(spark, d):
    from kwatera.operators.learned import learn_fact_extractor as learn

    return learn(latest_normalized(_t(spark, d, "offer_files")))


def parse_intent_model(spark, d):
    listings = _t(spark, d, "listings")
    return IM.read_intents(_t(spark, d, "query_texts"), IM.fit_intents(_t(spark, d, "labelled_queries"), listings), listings)


def judge_intent_model(spark, d):
    return IM.judge_intent_model(_t(spark, d, "labelled_queries"), _t(spark, d, "listings"))


# ---- side outputs --------------------------------------------------------------------------

def price_drops(spark, d):
    from kwatera.operators.history import price_changes as changes
    from kwatera.operators.history import price_drops as drops

    return drops(changes(_t(spark, d, "offer_files")))


def invalid_requests(spark, d):
    return R.invalid_requests(R.validate_requests(_t(spark, d, "search_requests")))


def quarantined_offer_files(spark, d):
    return O.quarantined_documents(_t(spark, d, "offer_files"))
