"""Rows with expected values written by hand, and steps that must keep every row at any size."""

from pyspark.sql import functions as F

from kwatera.functions.display import summary_sentences
from kwatera.operators.history import consecutive_changes
from kwatera.operators.intents import tag_intents
from kwatera.operators.ranking import rank_within
from kwatera.sources.offers import read_raw_offers
from kwatera.sources.pages import with_page_state


def test_ranking_many_partitions_keeps_every_row(spark):
    n = 1_500_000
    rows = spark.range(n).select("id", (F.col("id") % 3).alias("g"), F.xxhash64("id").alias("k"), F.repeat(F.lit("x"), 40).alias("wide"))
    whole = rank_within(rows, [], [F.col("k"), F.col("id")], "r").agg(F.count("*"), F.count_distinct("r"), F.max("r")).first()
    assert tuple(whole) == (n, n, n)
    grouped = rank_within(rows, ["g"], [F.col("k"), F.col("id")], "r").groupBy("g").agg(F.count_distinct("r").alias("n"), F.max("r").alias("m"))
    assert all(r.n == r.m == n // 3 for r in grouped.collect())


def test_price_history_by_hand(spark):
    rows = [(1, "a", 1, 10), (1, "b", 2, 10), (1, "c", 3, None), (1, "d", 4, 8), (2, "e", 1, None), (2, "f", 2, None)]
    prices = spark.createDataFrame(rows, "offer_id long, path string, landed_at int, price long")
    got = {(r.path, r.old_price, r.new_price) for r in consecutive_changes(prices).collect()}
    assert got == {("c", 10, None), ("d", None, 8)}


def test_only_whole_json_documents_are_read(spark):
    # made-up documents, most of them deliberately broken
    docs = ['{"id":5}', ' {"id":5}\n', '{"id":5}{"id":6}', '{"id":5}}', '{"id":5} x }', '{"id":5},{"id":6}', '{"id":5}] [{}', '[{"id":5}]', "", '{"id":5']
    files = spark.createDataFrame([(str(i), d) for i, d in enumerate(docs)], "path string, doc string")
    assert {r.path for r in read_raw_offers(files).where("ok").collect()} == {"0", "1"}
    pages = spark.createDataFrame([(i, f'<script id="__NEXT_DATA__">{d}</script>') for i, d in enumerate(docs)], "page_id int, html string")
    assert {r.page_id for r in with_page_state(pages).where("ok").collect()} == {0, 1, 7}


def test_long_and_punctuated_city_names_are_found(spark):
    cities = ["Nowa Wieś nad Wielką Rzeką pod Lasem", "Warszawa (Wola)", "Warszawa", "Łódź"]
    listings = spark.createDataFrame([(c,) for c in cities], "city string")
    texts = ["mieszkanie nowa wieś nad wielką rzeką pod lasem", "kawalerka warszawa (wola) balkon", "Lodz 40m", "warszawart", "pokój w warszawa"]
    queries = spark.createDataFrame(list(enumerate(texts)), "query_id int, text string")
    got = {r.query_id: r.city for r in tag_intents(queries, listings).collect()}
    assert got == {0: "nowa wies nad wielka rzeka pod lasem", 1: "warszawa (wola)", 2: "lodz", 3: None, 4: "warszawa"}


def test_summaries_honour_denials(spark):
    rows = [("Ładne, bez balkonu, brak windy.",), ("Duży balkon i garaż, nie ma ogrodu",), (None,)]
    flats = spark.createDataFrame(rows, "description string")
    nulls = {"rooms": "int", "city": "string", "district": "string", "floor": "int", "price": "long", "offer_type": "string", "area_m2": "decimal(7,2)"}
    flats = flats.select("description", *[F.lit(None).cast(t).alias(c) for c, t in nulls.items()])
    got = [r.s for r in flats.select(summary_sentences().alias("s")).collect()]
    assert got == ["Mieszkanie.", "Mieszkanie. Atuty: balkon, garaż.", "Mieszkanie."]
