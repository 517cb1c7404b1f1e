"""Free-text searches read by learned tables: on texts made up for the test, and against the fixed rules on held-out ones."""

import itertools

from kwatera.operators import intent_model as M
from kwatera.sources.tables import read_table


def _labelled(spark, rows):
    names = ["query_id", "text", *M.FILTERS]
    schema = "query_id long, text string, " + ", ".join(f"{c} {t}" for c, t in M.FILTERS.items())
    return spark.createDataFrame([tuple({**r, "query_id": i}.get(n) for n in names) for i, r in enumerate(rows)], schema)


def test_numbers_and_phrases_are_learned_from_notes(spark):
    rows = []
    for city, (n, price) in itertools.product(["Kraków", "Gdańsk"], [(30 + k, 300_000 + 1000 * k) for k in range(12)]):
        rows += [
            {"text": f"nest in {city} over {n} m2", "city": city, "min_area": float(n)},
            {"text": f"nest for a pair at most {price} zł", "rooms": 2, "max_price": price},
            {"text": f"to hire: nest {city}, at most {n // 10} tys.", "city": city, "offer_type": "rent", "max_price": n // 10 * 1000},
            {"text": "just looking"},
        ]
    labelled = _labelled(spark, rows)
    listings = spark.createDataFrame([("Kraków",), ("Gdańsk",)], "city string")
    texts = ["Nest  for a PAIR over 51m2, at most 1 250 000 zł", "to hire in Krakowie", "", "looking", "at most 7 tys"]
    queries = spark.createDataFrame(list(enumerate(texts)), "query_id long, text string")
    got = {r.query_id: r.asDict() for r in M.read_intents(queries, M.fit_intents(labelled, listings), listings).collect()}
    said = {i: {c: r[c] for c in M.FILTERS if r[c] is not None} for i, r in got.items()}
    assert said == {0: {"rooms": 2, "min_area": 51.0, "max_price": 1_250_000}, 1: {"offer_type": "rent", "city": "krakow"}, 3: {}, 4: {"max_price": 7000}}
    assert got[1]["reading"] == "offer_type rent, city krakow"


def test_learned_reading_beats_the_rules_on_held_out_queries(spark, data_root):
    tables = f"{data_root}/sf0.1"
    judged = M.judge_intent_model(read_table(spark, tables, "labelled_queries"), read_table(spark, tables, "listings"))
    right = M.filters_right(judged).collect()
    assert len(right) == len(M.FILTERS) and all(r.queries > 300 for r in right)
    assert sum(r.learned for r in right) > sum(r.by_rules for r in right)
    assert all(r.learned >= 0.98 * r.by_rules for r in right), right
