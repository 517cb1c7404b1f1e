"""Each job next to its DuckDB SQL over the same tables: the rows must be equal."""

import datetime
import decimal
import glob
import math
import os

import duckdb
import pytest

from kwatera import jobs, jobs_sql
from kwatera.operators import normalize_sql

DOCUMENT_JOBS = [
    "read_raw_offers", "latest_offer_docs", "parse_rooms", "parse_floor", "parse_price", "strip_html",
    "first_district", "resolve_offer_type", "derive_unit_price", "flag_incomplete", "dedupe_key", "normalize_offers",
]
TABLE_JOBS = [
    "flag_duplicates", "duplicate_groups", "dedupe_report", "stale_dedupe_hashes", "stale_duplicate_flags",
    "load_summary", "populate_rates", "city_coverage", "city_price_stats", "audit_constraints", "visible_rows",
    "text_match", "city_match", "range_bounds", "filter_listings", "search_listings", "page_listings", "find_by_id",
    "card_projection", "facet_city_counts", "distinct_cities", "sort_cities_polish", "display_columns",
    "detail_display_columns", "fact_line", "match_searches", "search_success", "page_count_label",
    "saved_search_digest", "price_ceiling", "validate_requests", "request_issue_counts", "answer_requests",
    "unbacked_results", "tag_intents", "intent_search", "extract_page_state", "explode_items", "land_new",
    "attach_detail", "harvest_summary", "harvest_offers", "quarantine_report", "cap_collected", "apply_gap_fill",
    "fill_conflicts", "ingest_offers", "enrich_summary", "gap_candidates", "upsert_listings", "build_listings",
    "upsert_changes", "price_changes", "extract_facts", "fill_gaps_from_text", "price_drops", "invalid_requests", "harvest_to_listings",
    "offer_versions", "repost_groups", "unparsed_values", "relevance_search", "rank_unknowns_last", "deep_page_requests",
]


def _sql(name):
    mod = normalize_sql if name in DOCUMENT_JOBS else jobs_sql
    return getattr(mod, f"{name.upper()}_SQL")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for p in glob.glob(f"{folder}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM read_parquet('{p}')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", DOCUMENT_JOBS + TABLE_JOBS)
def test_job_equals_duckdb_sql(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)
    rel = _duck(folder).sql(_sql(name))
    want = sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=_key)
    assert df.columns == rel.columns
    assert got == want
