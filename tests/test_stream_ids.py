"""Ids of offers that arrive in a stream: given by an offer's first file, whatever the batches."""

import json
from datetime import datetime, timezone

from kwatera.operators.intents import tag_intents

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)


def test_cities_that_begin_with_a_sign_are_found(spark):
    names = ["'t Harde", "Harde", "Łódź", "Stara Łódź"]
    listings = spark.createDataFrame([(n,) for n in names], "city string")
    texts = ["flat in 't Harde", "x't harde", "harde 't harde", "stara lodz", "lodzka"]
    queries = spark.createDataFrame(list(enumerate(texts)), "query_id long, text string")
    got = {r.query_id: r.city for r in tag_intents(queries, listings).collect()}
    assert got == {0: "'t harde", 1: "harde", 2: "harde", 3: "stara lodz", 4: None}
