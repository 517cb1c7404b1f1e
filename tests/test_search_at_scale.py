"""Searches answered in bulk, on rows written here: relevance, unknown values, cursors, published table, text index."""

import math
import re
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from kwatera.operators.ranking import salted_join
from kwatera.operators.search import SearchFilters, filter_listings
from kwatera.schemas import LISTINGS

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)


def _listing(i, title="Flat", description=None, price=500_000, area=50, rooms=2, city="Kraków", offer_type="sale", duplicate=False, day=0):
    row = dict.fromkeys(LISTINGS.fieldNames())
    row.update(
        id=i, source="portal", source_id=str(i), offer_type=offer_type, source_url=f"u{i}", title=title, description=description, price=price,
        area_m2=area, rooms=rooms, city=city, is_incomplete=False, is_duplicate=duplicate, created_at=T0 + timedelta(days=day),
    )
    return row


def _listings(spark, rows):
    exact = lambda r: {**r, "area_m2": None if r["area_m2"] is None else Decimal(r["area_m2"])}
    return spark.createDataFrame([tuple(exact(r)[c] for c in LISTINGS.fieldNames()) for r in rows], LISTINGS)


def _searches(spark, rows):
    schema = "search_id long, offer_type string, q string, city string, min_price long, max_price long, min_area double, max_area double, rooms int"
    names = [c.split()[0] for c in schema.split(", ")]
    return spark.createDataFrame([tuple({"offer_type": "sale", **r, "search_id": i}.get(n) for n in names) for i, r in enumerate(rows, 1)], schema)


def test_hot_keys_are_split_without_another_shuffle(spark):
    rows = [("a", i) for i in range(40)] + [("b", 40), (None, 41), ("c", 42)]
    probe, build = spark.createDataFrame(rows, "k string, id long"), spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4), ("d", 5)], "k string, v long")
    joined = salted_join(probe, build, ["k"], "id", pairs_per_task=10)
    # each side once, and for each side the counts of the keys, which are computed once
    assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 4
    assert sorted(map(tuple, joined.select("k", "id", "v").collect())) == [("a", i, v) for i in range(40) for v in (1, 2)] + [("b", 40, 3)]


CURSORS = "request_id long, received_at timestamp, offer_type string, q string, city string, min_price string, max_price string, min_area string, max_area string, rooms string, after string, page_size string"


def _cursor_requests(spark, rows):
    names = [c.split()[0] for c in CURSORS.split(", ")]
    return spark.createDataFrame([tuple({"received_at": T0, **r}.get(n) for n in names) for r in rows], CURSORS)


def _files_read(frame):
    """Files that the scan of a query opens."""
    frame.write.format("noop").mode("overwrite").save()
    plan = frame._jdf.queryExecution().executedPlan()
    frame._jdf.queryExecution().executedPlan().executeCollect()
    leaf = plan.collectLeaves().head()
    leaf = leaf.executedPlan().collectLeaves().head() if "Adaptive" in leaf.getClass().getName() else leaf
    return leaf.metrics().apply("numFiles").value()


@pytest.fixture(scope="module")
def many(spark):
    cities = ["Kraków", "Łódź", "warszawa", None]
    return _listings(spark, [
        _listing(i, price=None if i % 11 == 0 else 1000 * 2 ** (i % 12), area=None if i % 13 == 0 else 10 * (i % 17), city=cities[i % 4],
                 offer_type=("sale", "rent")[i % 2], duplicate=i % 9 == 0, day=i % 5) for i in range(300)
    ])
