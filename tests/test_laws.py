"""Properties that must hold whatever the data: brute-force equality, idempotence, sizes, paging."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from kwatera.operators.dedupe import flag_duplicates
from kwatera.operators.history import consecutive_changes
from kwatera.operators.ranking import rank_within
from kwatera.operators.search import SearchFilters, filter_listings, page_after
from kwatera.operators.similarity import near_duplicate_pairs
from kwatera.plans import harvest as H
from kwatera.plans import load as L
from kwatera.sources.tables import read_table

T0 = datetime(2026, 1, 1, tzinfo=timezone.utc)


def _listings(spark):
    # Made-up listings: one hot city, null cities, null prices and areas, ties in created_at.
    rows = []
    cities = ["Warszawa"] * 6 + ["Kraków", "krakow", "Łódź", None, "", " Gdańsk"]
    for i in range(1, 121):
        city = cities[i % len(cities)]
        price = None if i % 11 == 0 else (i * 7919) % 900000 + 1000
        area = None if i % 13 == 0 else float(20 + i % 70)
        rooms = None if i % 7 == 0 else i % 5 + 1
        rows.append((i, "rent" if i % 3 == 0 else "sale", city, price, area, rooms, i % 17 == 0,
                     f"Tytuł {i}", "Garaż i balkon" if i % 4 == 0 else ("z_% znakiem" if i % 9 == 0 else None),
                     T0 + timedelta(days=i % 10)))
    schema = ("id long, offer_type string, city string, price long, area_m2 double, rooms int, is_duplicate boolean, "
              "title string, description string, created_at timestamp")
    return spark.createDataFrame(rows, schema)


def _searches(spark):
    rows = [
        (1, "sale", None, None, None, None, None, None, None),
        (2, "sale", None, "warszawa", 100000, 500000, None, None, 2),
        (3, "rent", "garaz", None, None, None, 30.0, 60.0, None),
        (4, "sale", "%", "KRAKÓW", 0, None, None, None, None),
        (5, "sale", "", None, 600000, 100000, None, None, None),  # min above max
        (6, "sale", "   ", None, None, 200000, None, None, None),
        (7, "rent", None, "", None, None, None, None, None),
        (8, "sale", "z\\_", "lodz", None, None, 0.0, None, 1),
    ]
    schema = ("search_id long, offer_type string, q string, city string, min_price long, max_price long, "
              "min_area double, max_area double, rooms int")
    return spark.createDataFrame(rows, schema)


def _brute(listings, searches):
    out = set()
    for s in searches.collect():
        f = SearchFilters(offer_type=s.offer_type, q=s.q, city=s.city, min_price=s.min_price, max_price=s.max_price,
                          min_area=s.min_area, max_area=s.max_area, rooms=s.rooms)
        for r in filter_listings(listings, f).select("id").collect():
            out.add((s.search_id, r.id))
    return out


def test_flag_duplicates_idempotent_and_one_keeper(spark):
    rows = [(1, "h1"), (2, "h1"), (3, "h2"), (4, None), (5, None), (6, "h1")]
    df = spark.createDataFrame(rows, "id long, dedupe_hash string").withColumn("is_duplicate", F.lit(True))
    once = flag_duplicates(df)
    twice = flag_duplicates(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    flags = {r.id: r.is_duplicate for r in once.collect()}
    assert flags == {1: False, 2: True, 3: False, 4: False, 5: False, 6: True}


def test_rank_within_matches_row_number(spark):
    rows = [(g, i, (i * 37) % 11) for g in ("a", "b", "hot") for i in range(300 if g == "hot" else 7)]
    df = spark.createDataFrame(rows, "g string, id long, k long")
    got = {(r.g, r.id): r.rank for r in rank_within(df, ["g"], [F.col("k").desc(), F.col("id")], "rank", 5).collect()}
    for g in ("a", "b", "hot"):
        ordered = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))
        for n, r in enumerate(ordered, 1):
            assert got[(g, r[1])] == n


def test_cursor_pages_concatenate_to_whole_filter(spark):
    listings = _listings(spark)
    f = SearchFilters(offer_type="sale")
    whole = [r.id for r in filter_listings(listings, f).orderBy(F.col("created_at").desc(), F.col("id").desc()).collect()]
    seen, cursor = [], None
    while True:
        page = page_after(listings, f, cursor, 7).orderBy("position").collect()
        if not page:
            break
        seen += [r.id for r in page]
        cursor = (page[-1].created_at.replace(tzinfo=timezone.utc), page[-1].id)
    assert seen == whole


def test_price_changes_brute_force(spark):
    rows = [(1, "p1", T0, 100), (1, "p2", T0 + timedelta(1), 100), (1, "p3", T0 + timedelta(2), None),
            (1, "p4", T0 + timedelta(3), 90), (2, "q1", T0, 5), (2, "q0", T0, 6), (3, "r1", T0, 1)]
    df = spark.createDataFrame(rows, "offer_id long, path string, landed_at timestamp, price long")
    got = {(r.path, r.old_price, r.new_price) for r in consecutive_changes(df).collect()}
    assert got == {("p3", 100, None), ("p4", None, 90), ("q1", 6, 5)}


def test_near_duplicates_brute_force(spark):
    import random

    rnd = random.Random(7)
    vocab = [f"w{i}" for i in range(400)]
    base = [rnd.choice(vocab) for _ in range(120)]
    texts = {1: base, 2: list(base), 3: base[:-2] + ["x", "y"], 4: [rnd.choice(vocab) for _ in range(120)],
             5: base[:30], 6: list(base)}
    texts[7] = base[:60] + [rnd.choice(vocab) for _ in range(60)]
    df = spark.createDataFrame([(k, " ".join(v)) for k, v in texts.items()], "id long, text string")
    got = {(r.id_a, r.id_b): r.similarity for r in near_duplicate_pairs(df, "id", "text").collect()}

    def sh(w):
        return {tuple(w[i:i + 3]) for i in range(len(w) - 2)}

    ids = [k for k, v in texts.items() if len(v) >= 50]
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            j = len(sh(texts[a]) & sh(texts[b])) / len(sh(texts[a]) | sh(texts[b]))
            if j >= 0.9:
                assert abs(got[(a, b)] - j) < 1e-9
            if j < 0.7:
                assert (a, b) not in got


def test_samples_exact_and_reproducible(spark, small):
    pages = read_table(spark, small, "search_pages")
    s1 = H.stratified_sample(pages, 5, 1).collect()
    s2 = H.stratified_sample(pages, 5, 1).collect()
    assert sorted(s1) == sorted(s2)
    cand = H.candidates(pages).groupBy("offer_type").count().collect()
    for r in cand:
        assert sum(1 for x in s1 if x.offer_type == r.offer_type) == min(5, r["count"])
    sp = H.sample_pages(pages, 2, 3).collect()
    assert all(r.page_no >= 2 for r in sp)


def test_load_is_idempotent(spark, small):
    listings = read_table(spark, small, "listings")
    files = read_table(spark, small, "offer_files")
    notes = read_table(spark, small, "model_notes")
    assert L.rerun_check(listings, files, notes).count() == 0
    built = L.build_listings(listings, files, notes)
    assert built.count() == built.select("source", "source_id").distinct().count()
    assert built.agg(F.min("id")).first()[0] == listings.agg(F.min("id")).first()[0]


def test_same_state_counts_repeats_in_one_shuffle(spark):
    schema = "source_id string, price long"
    first = spark.createDataFrame([("a", 1), ("a", 1), ("a", 1), ("b", None), ("c", 3), (None, 4)], schema)
    second = spark.createDataFrame([("a", 1), ("b", None), ("c", 4), ("c", 4), (None, 4)], schema)
    found = L.same_state(first, second)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted(map(tuple, found.collect())) == [("first_only", "a")] * 2 + [("first_only", "c")] + [("second_only", "c")] * 2
    assert L.same_state(first, first).count() == 0
