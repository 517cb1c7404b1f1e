"""Learned extractors scored on held-out rows built here; summaries carry only known facts."""

import random

from pyspark.sql import functions as F

from kwatera.functions.display import summary_sentences
from kwatera.operators.learned import fuzzy_cities, learn_fact_extractor

WORDS = ["pokoje", "pokój", "metrów", "m2", "piętro", "piętrze", "parter", "jasne", "ciche", "balkon", "blisko", "parku"]


def _record(i, rnd):
    rooms, floor, area = rnd.randint(1, 5), rnd.randint(0, 9), round(rnd.uniform(25, 120), 1)
    filler = " ".join(rnd.choice(WORDS[7:]) for _ in range(6))
    floor_txt = "parter" if floor == 0 else f"{floor} piętro"
    text = f"Mieszkanie {rooms} pokoje {filler}, {str(area).replace('.', ',')} m2, {floor_txt}. {filler}"
    return (str(i), text, rooms, float(area), floor)


def test_fact_extractor_held_out_accuracy(spark):
    rnd = random.Random(3)
    rows = [_record(i, rnd) for i in range(400)]
    held = {r[0] for r in rows[::5]}  # every fifth record is held out: its facts are hidden from training
    data = [(sid, text, None if sid in held else rooms, None if sid in held else area, None if sid in held else floor)
            for sid, text, rooms, area, floor in rows]
    df = spark.createDataFrame(data, "source_id string, description string, rooms int, area_m2 double, floor int")
    pred = {r.source_id: r for r in learn_fact_extractor(df).collect()}
    truth = {r[0]: r for r in rows if r[0] in held}
    assert set(pred) == held
    rooms_ok = sum(pred[k].rooms == truth[k][2] for k in held) / len(held)
    floor_ok = sum(pred[k].floor == truth[k][4] for k in held) / len(held)
    area_ok = sum(pred[k].area_m2 is not None and abs(pred[k].area_m2 - truth[k][3]) < 0.01 for k in held) / len(held)
    assert rooms_ok > 0.8 and floor_ok > 0.8 and area_ok > 0.8


def test_fuzzy_city_resolves_inflected_names(spark):
    listings = spark.createDataFrame([("Kraków",), ("Warszawa",), ("Gdańsk",)], "city string")
    q = spark.createDataFrame([(1, "mieszkanie w krakowie"), (2, "kawalerka warszawie"), (3, "dom nad morzem")],
                              "query_id long, text string")
    got = {r.query_id: r.fuzzy_city for r in fuzzy_cities(q, listings).collect()}
    assert got.get(1) == "krakow" and got.get(2) == "warszawa" and 3 not in got


def test_summary_mentions_only_known_facts(spark):
    rows = [(3, "Kraków", None, 55.5, 0, 650000, "sale", "Duży balkon"), (None, None, None, None, None, None, "rent", None)]
    df = spark.createDataFrame(rows, "rooms int, city string, district string, area_m2 double, floor int, price long, "
                                     "offer_type string, description string")
    s = [r[0] for r in df.select(summary_sentences()).collect()]
    assert s[0] == "3-pokojowe mieszkanie w mieście Kraków. Powierzchnia 55.5 m², parter, cena 650\u00a0000 zł, atuty: balkon."
    assert s[1] == "Mieszkanie."
