"""Column expressions on small rows built here (including odd ones)."""

import json

import pytest
from pyspark.sql import functions as F

from kwatera.functions import display as D
from kwatera.functions.listing import dedupe_key, derive_unit_price
from kwatera.functions.parse import floor_at, money_at, rooms_at
from kwatera.functions.text import fold, strip_html
from kwatera.sources.offers import read_raw_offers


def _one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def _doc_field(spark, fn, path, raw_json_value):
    doc = '{"id": 1, "x": ' + raw_json_value + "}"
    df = spark.createDataFrame([(doc,)], "doc string").select(F.try_parse_json("doc").alias("v"))
    return df.select(fn(F.col("v"), path).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "raw,expected",
    [('"THREE"', 3), ('"three"', 3), ('"10+"', 10), ('"3 pokoje"', 3), ('"0+"', None), ('"0"', 0), ('"MORE"', None),
     ('"constructor"', None), ('""', None), ("4", 4), ("null", None), ("true", None), ('" 2"', 2), ('"-1"', -1)],
)
def test_rooms(spark, raw, expected):
    assert _doc_field(spark, rooms_at, "$.x", raw) == expected


@pytest.mark.parametrize(
    "raw,expected",
    [('"GROUND"', 0), ('"first"', 1), ('"TENTH"', 10), ('"ABOVE_TENTH"', 11), ('"CELLAR"', -1), ('"3"', None),
     ('"above tenth"', None), ('""', None), ("5", 5), ("-1", -1), ("null", None), ('"GARRET"', None)],
)
def test_floor(spark, raw, expected):
    assert _doc_field(spark, floor_at, "$.x", raw) == expected


@pytest.mark.parametrize(
    "raw,expected",
    [("951000", 951000), ("2022.5", 2023), ('"951 000 zł"', 951000), ('"2022.30 zł"', 202230), ('"-5 zł"', 5),
     ('"Zapytaj o cenę"', None), ("null", None), ('""', None), ("1e3", 1000)],
)
def test_money(spark, raw, expected):
    assert _doc_field(spark, money_at, "$.x", raw) == expected


@pytest.mark.parametrize(
    "html,expected",
    [
        ("<p>Ładne&nbsp;mieszkanie</p>", "Ładne mieszkanie"),
        ("a &amp;lt; b", "a &lt; b"),
        ("&lt;b&gt;bold&lt;/b&gt;", "<b>bold</b>"),
        ("40 m&sup2; i &#x2013;", "40 m&sup2; i &#x2013;"),
        ("x&oacute;y", "x y"),
        ("&#65;&#322;&#128512;", "Ał😀"),
        ("a&#99999999;b", "a b"),
        ("<br/>      ", None),
        ("", None),
        (None, None),
        ("a&AMP;b &QUOT;c&quot;", 'a&b "c"'),
    ],
)
def test_strip_html(spark, html, expected):
    assert _one(spark, strip_html(F.col("s")), html) == expected


def test_fold(spark):
    assert _one(spark, fold(F.col("s")), "ŁÓDŹ Kraków Żółć ") == "lodz krakow zolc "


def test_dedupe_key_rules(spark):
    rows = [
        ("sale", "Kraków", "Podgórze", 500000, 50.4),
        ("sale", "kraków", "podgórze", 502400, 49.6),  # same bucket and rounded area
        ("sale", "Kraków", "Podgórze", 503000, 50.4),  # next price bucket
        ("rent", "Kraków", "Podgórze", 500000, 50.4),
        ("sale", None, None, None, None),
    ]
    df = spark.createDataFrame(rows, "t string, c string, d string, p long, a double")
    h = [r[0] for r in df.select(dedupe_key(F.col("t"), F.col("c"), F.col("d"), F.col("p"), F.col("a"))).collect()]
    assert h[0] == h[1]
    assert h[0] != h[2] and h[0] != h[3]
    assert h[4] is None
    import hashlib

    assert h[0] == hashlib.md5("sale|kraków|podgórze|100|50".encode()).hexdigest()


def test_unit_price(spark):
    df = spark.createDataFrame([(None, 600000, 40.0), (None, 100, 0.0), (7, 1, 1.0), (None, None, 3.0)], "g long, p long, a double")
    got = [r[0] for r in df.select(derive_unit_price(F.col("g"), F.col("p"), F.col("a"))).collect()]
    assert got == [15000, None, 7, None]


def test_read_raw_offers_reasons(spark):
    # Made-up landed documents: valid, truncated, empty, array, id zero, id as text.
    docs = [
        ("a", json.dumps({"id": 5, "offerType": "rent", "transaction": "RENT"})),
        ("b", '{"id": 6, "title": "x'),
        ("c", ""),
        ("d", "[1, 2]"),
        ("e", json.dumps({"id": 0})),
        ("f", json.dumps({"id": "7"})),
        ("g", '{"id": 8} trailing'),
    ]
    df = spark.createDataFrame(docs, "path string, doc string")
    got = {r.path: (r.ok, r.reason, r.offer_id, r.offer_tag) for r in read_raw_offers(df).collect()}
    assert got["a"] == (True, None, 5, "rent")
    assert got["b"][1] == "not_json" and got["c"][1] == "not_json" and got["d"][1] == "not_json"
    assert got["e"][1] == "no_id" and got["f"][1] == "no_id"
    assert got["g"][1] == "not_json"


def test_pln_and_labels(spark):
    df = spark.createDataFrame([(1234,), (12345,), (1234567,)], "n long")
    got = [r[0] for r in df.select(D.pln(F.col("n"))).collect()]
    assert got == ["1234 zł", "12 345 zł", "1 234 567 zł"]
    labels = spark.createDataFrame([(1,), (3,), (12,), (22,), (5,)], "n long").select(D.result_label(F.col("n")))
    assert [r[0] for r in labels.collect()] == ["1 ogłoszenie", "3 ogłoszenia", "12 ogłoszeń", "22 ogłoszenia", "5 ogłoszeń"]
