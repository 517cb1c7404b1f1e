"""The jobs that write: what a harvest lands, what a load stores, and that a second run changes nothing."""

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from kwatera.plans import harvest as H
from kwatera.plans import load as L
from kwatera.schemas import LISTINGS, LISTINGS_WITH_RAW

T = [datetime(2026, 3, day, 6, tzinfo=timezone.utc) for day in range(1, 10)]


def _state(state):
    return f'<html><script id="__NEXT_DATA__" type="application/json">{json.dumps(state)}</script></html>'


def _results(*ids):
    items = [{"id": i, "slug": f"flat-{i}", "title": f"Flat {i}", "totalPrice": {"value": 1000 * i}} for i in ids]
    return _state({"props": {"pageProps": {"data": {"searchAds": {"items": items}}}}})


def _detail(text):
    return _state({"props": {"pageProps": {"ad": {"description": text}}}})


@pytest.fixture(scope="module")
def pages(spark):
    # made-up pages: offer 12 on pages of both types, offer 11 on two pages, one page without state
    rows = [
        (1, "r1", "sale", 2, T[0], _results(11, 12)),
        (2, "r1", "sale", 3, T[1], _results(11, 13)),
        (3, "r2", "rent", 2, T[2], _results(12, 14)),
        (4, "r2", "rent", 3, T[3], "<html>blocked</html>"),
    ]
    search = spark.createDataFrame(rows, "page_id long, harvest_run string, offer_type string, page_no int, fetched_at timestamp, html string")
    # made-up fetches: a later one without success, and one page cut short
    fetches = [
        (1, 11, T[4], 200, _detail("<p>old</p>")),
        (2, 11, T[5], 200, _detail("<p>Two rooms</p>")),
        (3, 11, T[6], 500, _detail("error")),
        (4, 14, T[4], 200, _detail("short")[:-20]),
    ]
    detail = spark.createDataFrame(fetches, "fetch_id long, offer_id long, fetched_at timestamp, http_status int, html string")
    return search, detail


@pytest.fixture(scope="module")
def landed(spark):
    return spark.createDataFrame([("landing/offer-13.json", '{"id": 13}', T[0])], "path string, doc string, landed_at timestamp")


def test_harvest_lands_new_offers_once(spark, pages, landed, tmp_path):
    search, detail = pages
    status = {(r.offer_id, r.offer_type, r.status) for r in H.land_new(search, landed).collect()}
    assert status == {(11, "sale", "new"), (12, "sale", "new"), (13, "sale", "skipped"), (14, "rent", "new")}
    assert tuple(H.harvest_summary(search, detail, landed).first()) == (2, 1, 3, 1, 2)
    table, quarantine = str(tmp_path / "landing"), str(tmp_path / "quarantine")
    landed.write.parquet(table)
    for _ in range(2):  # the second run finds every offer landed
        H.run_harvest(search, detail, spark.read.parquet(table), table, quarantine, T[8])
    files = spark.read.parquet(table)
    docs = {d["id"]: d for d in (json.loads(r.doc) for r in files.collect())}
    assert files.count() == len(docs) == 4
    assert {i: (d["offerType"], d["description"]) for i, d in docs.items() if i != 13} == {
        11: ("sale", "<p>Two rooms</p>"), 12: ("sale", None), 14: ("rent", None),
    }
    assert docs[11]["scrapedAt"].startswith("2026-03-02T06:00:00.000")
    kept = {(r.source_table, r.id, r.reason) for r in spark.read.parquet(quarantine).collect()}
    assert kept == {("search_pages", 4, "no_script"), ("detail_pages", 4, "bad_json")}


def test_load_writes_table_quarantine_and_summary(spark, tmp_path):
    # made-up documents: two versions of one offer, another offer, and broken text
    docs = [
        ("a/offer-1.json", {"id": 1, "title": "Old", "offerType": "sale", "totalPrice": {"value": 500000}}, T[0]),
        ("b/offer-1.json", {"id": 1, "title": "New", "offerType": "sale", "totalPrice": {"value": 450000}}, T[1]),
        ("a/offer-2.json", {"id": 2, "title": "Room", "offerType": "rent", "totalPrice": {"value": 2000}}, T[2]),
    ]
    rows = [(p, json.dumps(d), t) for p, d, t in docs] + [("a/offer-3.json", "{", T[2])]
    files = spark.createDataFrame(rows, "path string, doc string, landed_at timestamp")
    notes = spark.createDataFrame(
        [(1, "1", T[3], 3, 50.0, 2, "Three rooms.")],
        "note_id long, source_id string, made_at timestamp, rooms int, area_m2 double, floor int, summary string",
    )
    out = L.LoadOutputs(*(str(tmp_path / n) for n in ("table", "quarantine", "summary")))
    first = L.run_load(spark.createDataFrame([], LISTINGS), files, notes, out)
    assert first.columns == LISTINGS_WITH_RAW
    got = {r.source_id: (r.id, r.title, r.price) for r in first.collect()}
    assert got == {"1": (1, "New", 450000), "2": (2, "Room", 2000)}
    assert {json.loads(r.raw_json)["title"] for r in first.collect()} == {"New", "Room"}
    assert [r.path for r in spark.read.parquet(out.quarantine).collect()] == ["a/offer-3.json"]
    assert spark.read.parquet(out.summary).count() == 1
    again = L.LoadOutputs(*(str(tmp_path / f"{n}-again") for n in ("table", "quarantine", "summary")))
    second = L.run_load(first, files, notes, again, T[8])
    assert first.exceptAll(second).count() == second.exceptAll(first).count() == 0
    assert second.where(F.col("created_at") == F.lit(T[8])).count() == 0


def test_pages_to_listings_table(spark, pages, tmp_path):
    search, detail = pages
    table, quarantine = str(tmp_path / "table"), str(tmp_path / "quarantine")
    first = H.run_harvest_to_listings(search, detail, spark.createDataFrame([], LISTINGS), table, quarantine)
    got = {r.source_id: (r.offer_type, r.description, r.price) for r in first.collect()}
    assert got == {"11": ("sale", "Two rooms", 11000), "12": ("sale", None, 12000), "13": ("sale", None, 13000), "14": ("rent", None, 14000)}
    assert spark.read.parquet(quarantine).count() == 2
