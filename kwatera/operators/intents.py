"""Free-text queries -> the same filter record a manual search uses, by fixed rules.

Rules work on the trimmed, folded text (lower case, no diacritics):
a known city mentioned as whole words, renting words, a size ('40m',
'40 m2'), a price ceiling ('do 3 tys', 'under 500000') or a 'cheap' word
(then the city tier's ceiling), and one concrete feature word as the text
filter.  When no rule fires the query degrades to a plain text search.

Known cities come from the listings table; the query's word n-grams are
joined to them, so there is no query x city product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kwatera.functions.text import fold, trim_ws
from kwatera.operators.pages import Hits

# The five metro cities with the higher 'cheap' ceilings.
METRO_CITIES = ["Warszawa", "Kraków", "Wrocław", "Gdańsk", "Poznań"]
# 'Cheap' ceilings in PLN: (metro rent, metro sale, other rent, other sale).
METRO_RENT_CEILING, METRO_SALE_CEILING = 3000, 650000
OTHER_RENT_CEILING, OTHER_SALE_CEILING = 2000, 450000

# Words that ask for something cheap, and concrete features that become the text filter (folded).
CHEAP_WORDS = ["tanie", "tanio", "tania", "tani", "niedrogie", "cheap"]
FEATURE_WORDS = ["balkon", "garaz", "ogrod", "taras", "winda", "piwnica", "komorka", "klimatyzacja"]

MAX_QUERY_CHARS = 300
_W = r"\p{L}\p{N}"


def price_ceiling(city: Column, offer_type: Column) -> Column:
    """'Cheap' ceiling by city tier (metros compared folded) and offer type (NULL type counts as sale)."""
    metros = F.array(*[fold(F.lit(m)) for m in METRO_CITIES])
    metro = F.coalesce(F.array_contains(metros, fold(city)), F.lit(False))
    rent = F.coalesce(offer_type == "rent", F.lit(False))
    return (
        F.when(metro & rent, F.lit(METRO_RENT_CEILING))
        .when(metro, F.lit(METRO_SALE_CEILING))
        .when(rent, F.lit(OTHER_RENT_CEILING))
        .otherwise(F.lit(OTHER_SALE_CEILING))
        .cast("bigint")
    )


def known_cities(listings: DataFrame) -> DataFrame:
    """Distinct non-empty listing cities, trimmed and folded."""
    k = fold(trim_ws(F.col("city")))
    return listings.select(k.alias("city_key")).where(F.col("city_key").isNotNull() & (F.col("city_key") != "")).distinct()


def _city_mentions(queries: DataFrame, cities: DataFrame) -> DataFrame:
    """Per query: the known city starting earliest in the text as whole words (longest on ties).

    Each word of a query meets the cities whose first word it is; the whole
    city name must then stand there, signs before its first word included
    ("'t Harde"), and must neither begin nor end inside a word.
    """
    pieces = F.regexp_extract_all(F.col("t"), F.lit(f"[{_W}]+|[^{_W}]+"), 0)
    p = queries.select("query_id", pieces.alias("pieces"))
    p = p.select("query_id", "pieces", F.posexplode("pieces").alias("pos", "first_word"))
    p = p.where(F.col("first_word").rlike(f"^[{_W}]"))
    joined = lambda start, n: F.array_join(F.slice("pieces", start, n), "")
    p = p.select("query_id", "first_word", joined(F.lit(1), F.col("pos")).alias("before"), joined(F.col("pos") + 1, F.size("pieces")).alias("rest"))
    named = cities.select("city_key", F.regexp_extract("city_key", f"^([^{_W}]*)([{_W}]+)", 1).alias("signs"), F.regexp_extract("city_key", f"[{_W}]+", 0).alias("first_word"))
    named = named.where(F.col("first_word") != "")
    name = F.substr("city_key", F.char_length("signs") + 1)
    after = F.substr(F.col("rest"), F.char_length(name), F.lit(2))  # the city's last character and the next
    start = F.char_length("before") - F.char_length("signs")
    inside = (F.col("signs") != "") & F.substr("before", F.lit(1), start).rlike(f"[{_W}]$")
    hits = p.join(named, "first_word").where(
        F.col("rest").startswith(name) & ~after.rlike(f"^[{_W}]{{2}}") & F.col("before").endswith(F.col("signs")) & ~inside
    )
    return hits.groupBy("query_id").agg(F.min_by("city_key", F.struct(start, -F.char_length("city_key"))).alias("city"))


def tag_intents(query_texts: DataFrame, listings: DataFrame) -> DataFrame:
    """Per usable query text: offer_type, q, city, min_area, max_price and whether it degraded."""
    q = query_texts.select("query_id", trim_ws(F.col("text")).alias("trimmed"))
    q = q.where((F.char_length("trimmed") >= 1) & (F.char_length("trimmed") <= MAX_QUERY_CHARS))
    q = q.withColumn("t", fold(F.col("trimmed")))
    city = _city_mentions(q, known_cities(listings))
    q = q.join(city, "query_id", "left")
    t = F.col("t")
    rent = t.rlike(f"(?<![{_W}])wynaj") | t.rlike(f"(?<![{_W}])rent(?![{_W}])")
    offer_type = F.when(rent, F.lit("rent"))
    area_re = rf"(?<![0-9])([0-9]+)\s*(?:m2|m²|m)(?![{_W}])"
    min_area = F.when(t.rlike(area_re), F.regexp_extract(t, area_re, 1).try_cast("double"))
    price_re = r"(?:do|under) ([0-9]+)(\s+tys)?"
    n = F.regexp_extract(t, price_re, 1).try_cast("bigint")
    thousands = F.regexp_extract(t, price_re, 2) != ""
    explicit = F.when(t.rlike(price_re), F.when(thousands, n * 1000).otherwise(n))
    cheap = t.rlike(f"(?<![{_W}])(?:{'|'.join(CHEAP_WORDS)})(?![{_W}])")
    max_price = F.coalesce(explicit, F.when(cheap, price_ceiling(F.col("city"), offer_type)))
    positions = [F.when(F.locate(w, t) > 0, F.struct(F.locate(w, t).alias("p"), F.lit(w).alias("w"))) for w in FEATURE_WORDS]
    feature = F.array_min(F.array(*positions))["w"]  # array_min skips the NULLs of absent words
    out = q.select(
        "query_id", "trimmed", offer_type.alias("offer_type"), feature.alias("q"), "city",
        min_area.alias("min_area"), max_price.cast("bigint").alias("max_price"),
    )
    none_set = (
        F.col("offer_type").isNull() & F.col("q").isNull() & F.col("city").isNull()
        & F.col("min_area").isNull() & F.col("max_price").isNull()
    )
    return out.select(
        "query_id", "offer_type",
        F.when(none_set, F.col("trimmed")).otherwise(F.col("q")).alias("q"),
        "city", "min_area", "max_price", none_set.alias("degraded"),
    )


def intent_search(query_texts: DataFrame, listings: DataFrame) -> DataFrame:
    """Per tagged query: its filter fields, number of matching visible listings and the two-hit success flag."""
    intents = tag_intents(query_texts, listings).checkpoint()  # read for the records and the result
    records = intents.select(
        "query_id",
        F.coalesce(F.col("offer_type"), F.lit("sale")).alias("offer_type"),
        "q", "city",
        F.lit(None).cast("bigint").alias("min_price"), "max_price", "min_area",
        F.lit(None).cast("double").alias("max_area"), F.lit(None).cast("int").alias("rooms"),
    )
    hits = Hits(records, listings, "query_id").totals().select("query_id", F.col("total").alias("hits"))
    j = intents.join(hits, "query_id", "left").withColumn("hits", F.coalesce(F.col("hits"), F.lit(0)).cast("bigint"))
    return j.select(
        "query_id", "offer_type", "q", "city", "min_area", "max_price", "degraded", "hits",
        (F.col("hits") >= 2).alias("success"),
    )
