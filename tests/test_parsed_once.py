"""Offers are parsed by all tasks and no more often than needed."""

from datetime import datetime

from pyspark.sql import functions as F

from kwatera.operators.enrich import fill_gaps_from_text
from kwatera.operators.learned import learn_fact_extractor


def test_learning_facts_reads_the_offers_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(text):
        read.add(1)
        return text

    rows = [(str(i), f"{i % 3 + 1} pokoje, {40 + i} m2, piętro {i % 4}", *((i % 3 + 1, i % 4, 40.0 + i) if i % 5 else (None, None, None))) for i in range(40)]
    offers = spark.createDataFrame(rows, "source_id string, description string, rooms int, floor int, area_m2 double")
    offers = offers.withColumn("description", F.udf(counted, "string").asNondeterministic()("description"))
    assert learn_fact_extractor(offers).count() == 8
    assert read.value == 40


def test_gaps_are_filled_without_joining_records_to_themselves(spark):
    text = "3 pokoje, 52,5 m2, 4 piętro"
    rows = [("1", text, None, None, None), ("2", text, 1, None, 7), ("3", text, 2, 40.0, 1), ("4", None, None, None, None), ("5", "nic", None, 30.0, None)]
    records = spark.createDataFrame(rows, "source_id string, description string, rooms int, area_m2 double, floor int").selectExpr(
        "*", "'sale' offer_type", "'Łódź' city", "string(null) district", "525000L price", "bigint(null) price_per_m2", "true is_incomplete", "'old' dedupe_hash"
    )
    filled = fill_gaps_from_text(records)
    assert "Join" not in filled._jdf.queryExecution().optimizedPlan().toString()
    got = {r.source_id: (r.rooms, r.area_m2, r.floor, r.price_per_m2, r.is_incomplete, r.dedupe_hash == "old") for r in filled.collect()}
    assert got == {
        "1": (3, 52.5, 4, 10000, False, False), "2": (1, 52.5, 7, 10000, False, False), "3": (2, 40.0, 1, None, True, True),
        "4": (None, None, None, None, True, True), "5": (None, 30.0, None, None, True, True),
    }
    assert set(filled.columns) == set(records.columns)
