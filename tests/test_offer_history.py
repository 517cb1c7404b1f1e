"""Versions, reposts and unparsed values of landed offers, and the balanced harvest, on documents written here."""

import json
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from kwatera.operators.components import smallest_connected
from kwatera.operators.dedupe import repost_groups
from kwatera.operators.history import as_of, offer_versions
from kwatera.operators.normalize import unparsed_values
from kwatera.plans import harvest as H

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)
FILES = "path string, doc string, landed_at timestamp"


def _doc(offer, price, area=50, city="Kraków", **more):
    return json.dumps({"id": offer, "title": "Flat", "totalPrice": {"value": price}, "areaInSquareMeters": area, "location": {"address": {"city": {"name": city}}}, **more})


def _files(spark, docs):
    """One landing a day, in the given order."""
    return spark.createDataFrame([(f"{n:03d}/offer-{n}.json", d, T0 + timedelta(days=n)) for n, d in enumerate(docs)], FILES)


def test_versions_are_runs_of_equal_records(spark):
    docs = [_doc(1, 100), _doc(1, 100), _doc(2, 5), _doc(1, 90), "{broken", _doc(1, 90, unused=3), _doc(1, 100), _doc(2, None), _doc(2, None)]
    versions = offer_versions(_files(spark, docs))
    day = lambda t: None if t is None else (t.replace(tzinfo=timezone.utc) - T0).days
    rows = versions.withColumns({c: F.col(c).cast("string") for c in ("valid_from", "valid_to")}).orderBy("source_id", "version").collect()
    parse = lambda t: None if t is None else datetime.fromisoformat(t)
    got = [(r.source_id, r.version, day(parse(r.valid_from)), day(parse(r.valid_to)), r.files, r.price) for r in rows]
    assert got == [("1", 1, 0, 3, 2, 100), ("1", 2, 3, 6, 2, 90), ("1", 3, 6, None, 1, 100), ("2", 1, 2, 7, 1, 5), ("2", 2, 7, None, 2, None)]
    known = {r.source_id: r.price for r in as_of(versions, T0 + timedelta(days=5)).collect()}
    assert known == {"1": 90, "2": 5}
    assert as_of(versions, T0 - timedelta(days=1)).count() == 0


def test_reposts_are_linked_through_earlier_prices(spark):
    docs = [
        _doc(7, 500_000), _doc(7, 450_000), _doc(3, 450_000), _doc(3, 400_000), _doc(9, 400_000),  # one flat, each time cheaper
        _doc(20, 800_000), _doc(21, 800_000, city=None), _doc(22, 800_000, area=60), _doc(30, 1), _doc(30, 1),
    ]
    got = sorted(tuple(r) for r in repost_groups(_files(spark, docs)).collect())
    assert got == [(3, 3, 3), (7, 3, 3), (9, 3, 3)]
    assert sorted(tuple(r) for r in repost_groups(_files(spark, docs[::-1] + docs)).collect()) == got


def test_long_chains_and_stars_are_connected(spark):
    import random

    pairs = [(i, i + 1) for i in range(100, 400)] + [(1000, 1000 + i) for i in range(1, 300)] + [(5, 5), (2000, 2001), (2001, 2000)]
    names = list(range(3000))
    random.Random(1).shuffle(names)
    links = spark.createDataFrame([(names[a], names[b]) for a, b in pairs], "a long, b long")
    got = {r.node: r.root for r in smallest_connected(links).collect()}
    parts = [range(100, 401), range(1000, 1300), (2000, 2001)]
    assert got == {names[n]: min(names[k] for k in part) for part in parts for n in part}
    assert smallest_connected(links.limit(0)).count() == 0


def test_lost_texts_are_counted_as_written(spark):
    docs = [
        _doc(1, "Zapytaj", area="45 m²", roomsNumber="MORE", floorNumber=""), _doc(2, "zapytaj", area=45, roomsNumber="more", floorNumber=None),
        _doc(1, "Zapytaj", roomsNumber="THREE", rentPrice={"value": [1]}), "",
    ]
    got = {(r.field, r.raw_value): r.files for r in unparsed_values(_files(spark, docs)).collect()}
    assert got == {("price", "Zapytaj"): 2, ("price", "zapytaj"): 1, ("area_m2", "45 m²"): 1, ("rooms", "MORE"): 1, ("rooms", "more"): 1, ("floor", ""): 1}


def _page(*ids):
    state = {"props": {"pageProps": {"data": {"searchAds": {"items": [{"id": i, "slug": f"flat-{i}", "totalPrice": {"value": 7}} for i in ids]}}}}}
    return f'<script id="__NEXT_DATA__" type="application/json">{json.dumps(state)}</script>'


@pytest.fixture(scope="module")
def stored(spark):
    # made-up runs: r1 and r2 show the same offers, r3 has few, and one page is blocked
    rows = []
    for k, (run, kind) in enumerate([("r1", "sale"), ("r2", "sale"), ("r2", "rent"), ("r3", "rent")]):
        for page in range(1, 13 if run != "r3" else 4):
            html = "<html>blocked</html>" if (run, page) == ("r3", 3) else _page(*range(page * 20, page * 20 + 20))
            rows.append((len(rows), run, kind, page, T0 + timedelta(hours=100 * k + page), html))
    search = spark.createDataFrame(rows, "page_id long, harvest_run string, offer_type string, page_no int, fetched_at timestamp, html string")
    detail = spark.createDataFrame([], "fetch_id long, offer_id long, fetched_at timestamp, http_status int, html string")
    return search, detail


def test_balanced_harvest_lands_each_offer_once(spark, stored, tmp_path):
    search, detail = stored
    landing, quarantine, report = (str(tmp_path / n) for n in ("landing", "quarantine", "report"))
    _files(spark, [_doc(45, 1)]).withColumn("path", F.lit("old/offer-45.json")).write.parquet(landing)
    read = lambda: spark.read.parquet(landing)
    args = (landing, quarantine, report, T0)
    first = H.run_balanced_harvest(search, detail, read(), *args).toPandas()
    sizes = first.groupby(["harvest_run", "offer_type"]).offer_id.nunique().to_dict()
    assert sizes == {("r1", "sale"): 54, ("r2", "rent"): 54, ("r2", "sale"): 54, ("r3", "rent"): 20}
    assert first.page_no.min() >= 2 and (first.offer_id // 20 == first.page_no).all()
    assert (first.groupby(["harvest_run", "offer_type"]).page_no.nunique() <= 6).all()  # 6 pages of 20 hold over 108 offers
    new = first[first.is_new]
    assert new.offer_id.is_unique and set(new.offer_id) == set(first.offer_id) - {45}
    assert first[(first.harvest_run == "r1") & (first.offer_id != 45)].is_new.all()
    assert read().count() == 1 + len(new)
    doc = json.loads(read().where(F.col("path").endswith(f"offer-{new.offer_id.iloc[0]}.json")).first().doc)
    assert doc["offerType"] == new.offer_type.iloc[0] and doc["description"] is None and doc["scrapedAt"]
    again = H.run_balanced_harvest(search, detail, read(), *args).toPandas()
    assert not again.is_new.any() and len(again) == len(first) and read().count() == 1 + len(new)
    assert {r.total_new for r in spark.read.parquet(report).collect()} == {len(new), 0}
    assert spark.read.parquet(quarantine).count() == 2
    other = H.balanced_harvest(search, detail, read(), seed=7).toPandas()
    assert set(map(tuple, other[["harvest_run", "offer_id"]].values)) != set(map(tuple, first[["harvest_run", "offer_id"]].values))
