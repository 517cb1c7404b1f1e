"""Free-text searches read by what people noted for earlier ones.

Two tables are learned from texts with noted filters.  The first tells from the
words around a number what it stands for (a price, an area, rooms, or nothing);
the second tells which filter a phrase without a number stands for ("for two",
"cheap", "to let").  Both are plain counts, joined with the words of new texts.
City names are matched by their letters, so inflected and misspelt ones count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kwatera.functions.text import fold, trim_ws
from kwatera.operators.intents import MAX_QUERY_CHARS, known_cities, price_ceiling, tag_intents

FILTERS = {
    "offer_type": "string", "q": "string", "city": "string", "min_price": "bigint", "max_price": "bigint",
    "min_area": "double", "max_area": "double", "rooms": "int",
}
_NUMERIC = ["min_price", "max_price", "min_area", "max_area", "rooms"]
#: Inflected words mostly differ after so many letters.
_STEM = 5
#: Least share of texts with a phrase that must agree on its value; one unseen text counts against it.
_SURE = 0.8
#: A phrase counts once its value would meet it by chance in fewer than one of e**9 cases.
_NO_CHANCE = 9.0
_LIKE_A_CITY = 0.37


@dataclass
class IntentModel:
    numbers: DataFrame  # cue, role, sure
    phrases: DataFrame  # filter, phrase, value, sure
    cities: DataFrame  # city_key


def _tokens(queries: DataFrame) -> DataFrame:
    """``query_id`` and ``tokens`` of usable texts: words and whole numbers, thousands written out."""
    t = F.regexp_replace(fold(trim_ws(F.col("text"))), r"\s+", " ")
    t = F.regexp_replace(t, "(?<=[0-9]) (?=[0-9]{3}(?![0-9]))", "")
    t = F.regexp_replace(t, r"(?<=[0-9]) ?(?:tys|k)(?![\p{L}])\.?", "000 zl")
    usable = F.char_length(trim_ws(F.col("text"))).between(1, MAX_QUERY_CHARS)
    words = F.regexp_extract_all(t, F.lit(r"[0-9]+(?:[.,][0-9]+)?|\p{L}[\p{L}\p{N}]*"), 0)
    return queries.where(usable).select("query_id", F.explode(F.array(words)).alias("tokens"))


def _is_number(token: Column) -> Column:
    return token.rlike("^[0-9]")


def _numbers(tokens: DataFrame) -> DataFrame:
    """Every number with the cues around it, from the most to the least specific."""
    stem = lambda at: F.coalesce(F.when(_is_number(F.get("tokens", at)), "#").otherwise(F.left(F.get("tokens", at), F.lit(_STEM))), F.lit(""))
    n = tokens.select("query_id", "tokens", F.posexplode("tokens").alias("pos", "token")).where(_is_number(F.col("token")))
    before2, before, after = stem(F.col("pos") - 2), stem(F.col("pos") - 1), stem(F.col("pos") + 1)
    cues = F.array(F.concat_ws(" ", before2, before, F.lit("#"), after), F.concat_ws(" ", before, F.lit("#"), after), F.concat_ws(" ", F.lit("#"), after), F.concat_ws(" ", before, F.lit("#")))
    number = F.replace("token", F.lit(","), F.lit(".")).try_cast("double")
    return n.select("query_id", "pos", number.alias("number"), F.posexplode(cues).alias("level", "cue"))


def _phrases(tokens: DataFrame) -> DataFrame:
    """Distinct runs of one to three word stems of every text."""
    stems = F.transform("tokens", lambda w: F.when(_is_number(w), "#").otherwise(F.left(w, F.lit(_STEM))))
    t = tokens.select("query_id", F.explode(F.array(stems)).alias("stems")).select("query_id", "stems", F.posexplode("stems").alias("pos", "_"))
    runs = F.array(*[F.when(F.col("pos") + n <= F.size("stems"), F.array_join(F.slice("stems", F.col("pos") + 1, F.lit(n)), " ")) for n in (1, 2, 3)])
    return t.select("query_id", F.explode(F.array_compact(runs)).alias("phrase")).where(~F.col("phrase").contains("#")).distinct()


def _surest(counts: DataFrame, by: list[str], value: str) -> DataFrame:
    """Per ``by`` its most frequent ``value`` with ``sure``; ``counts`` has ``n``, and NULL values count against all others."""
    best = counts.groupBy(*by).agg(F.max(F.struct("n", value)).alias("best"), F.sum("n").alias("all"))
    return best.select(*by, "best.*", (F.col("best.n") / (F.col("all") + 1)).alias("sure")).where(F.col(value).isNotNull())


def fit_intents(labelled: DataFrame, listings: DataFrame) -> IntentModel:
    """Learn from texts with the filters that a person noted for each (query_id, text and the columns of ``FILTERS``)."""
    tokens = _tokens(labelled).checkpoint()
    numbers = _numbers(tokens).join(labelled.select("query_id", *_NUMERIC), "query_id")
    roles = F.array_compact(F.array(*[F.when(F.col(c).cast("double") == F.col("number"), F.lit(c)) for c in _NUMERIC]))
    counts = numbers.where(F.size(roles) < 2).groupBy("cue", F.coalesce(F.get(roles, F.lit(0)), F.lit("none")).alias("role")).agg(F.count("*").alias("n"))

    stated = numbers.groupBy("query_id").agg(F.collect_set("number").alias("stated"))
    by_word = lambda c: ~F.array_contains(F.coalesce("stated", F.array().cast("array<double>")), F.col(c).cast("double"))
    ceiling = F.col("max_price") == price_ceiling(F.col("city"), F.col("offer_type"))
    noted = {
        "offer_type": F.col("offer_type"), "q": fold(F.col("q")), "rooms": F.when(by_word("rooms"), F.col("rooms").cast("string")),
        "ceiling": F.when(ceiling & by_word("max_price"), F.lit("yes")),
    }
    told = labelled.join(stated, "query_id", "left").select(
        "query_id", F.inline(F.array(*[F.struct(F.lit(f).alias("filter"), v.alias("value")) for f, v in noted.items()]))
    )
    said = _phrases(tokens).join(told, "query_id").groupBy("filter", "phrase", "value").agg(F.count("*").alias("n"))
    usual = told.groupBy("filter", "value").agg(F.count("*").alias("texts"))
    usual = usual.withColumn("rarity", F.log(F.sum("texts").over(Window.partitionBy("filter")) / F.col("texts")))  # a few values
    phrases = _surest(said, ["filter", "phrase"], "value").join(usual, ["filter", "value"])
    phrases = phrases.where((F.col("sure") >= _SURE) & (F.col("n") * F.col("rarity") >= _NO_CHANCE)).select("filter", "phrase", "value", "sure")
    cities = known_cities(listings).union(known_cities(labelled)).distinct()
    return IntentModel(_surest(counts, ["cue"], "role").drop("n").checkpoint(), phrases.checkpoint(), cities.checkpoint())


def _letters(c: str) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.concat(F.lit(" "), F.col(c), F.lit(" ")), F.lit("(?=(.{3}))"), 1))


def like_cities(tokens: DataFrame, cities: DataFrame) -> DataFrame:
    """Per query the known city that is most like one to three words in a row, if any is."""
    words = tokens.select("query_id", F.posexplode("tokens").alias("pos", "_"), "tokens")
    runs = F.array(*[F.when(F.col("pos") + n <= F.size("tokens"), F.array_join(F.slice("tokens", F.col("pos") + 1, F.lit(n)), " ")) for n in (1, 2, 3)])
    said = words.select("query_id", F.explode(F.array_compact(runs)).alias("name"))
    names = said.select("name").distinct().select("name", _letters("name").alias("x"))
    known = cities.select("city_key", _letters("city_key").alias("y"))
    pairs = names.select("name", F.size("x").alias("nx"), F.explode("x").alias("g")).join(known.select("city_key", F.size("y").alias("ny"), F.explode("y").alias("g")), "g")
    alike = pairs.groupBy("name", "city_key", "nx", "ny").agg(F.count("*").alias("k")).withColumn("alike", F.col("k") / (F.col("nx") + F.col("ny") - F.col("k")))
    alike = alike.where((F.col("alike") >= _LIKE_A_CITY) & (F.left("name", F.lit(2)) == F.left("city_key", F.lit(2))))
    best = alike.groupBy("name").agg(F.max(F.struct("alike", "city_key")).alias("best"))
    return said.join(best, "name").groupBy("query_id").agg(F.max("best")["city_key"].alias("like_city"))


def read_intents(queries: DataFrame, model: IntentModel, listings: DataFrame) -> DataFrame:
    """``query_id``, the filters that each usable text asks for, and ``reading``: the filters in one line."""
    tokens = _tokens(queries).checkpoint()
    surest = Window.partitionBy("query_id", "pos").orderBy(F.desc("sure"), "level")
    numbers = _numbers(tokens).join(model.numbers, "cue").withColumn("_k", F.row_number().over(surest)).where("_k = 1")
    numbers = numbers.groupBy("query_id").agg(*[F.min_by(F.when(F.col("role") == c, F.col("number")), F.when(F.col("role") == c, F.col("pos"))).alias(c) for c in _NUMERIC])
    told = _phrases(tokens).join(model.phrases, "phrase").groupBy("query_id", "filter").agg(F.max(F.struct("sure", "value"))["value"].alias("value"))
    of = lambda f: F.max(F.when(F.col("filter") == f, F.col("value")))
    told = told.groupBy("query_id").agg(of("offer_type").alias("offer_type"), of("q").alias("q"), of("rooms").alias("said_rooms"), of("ceiling").alias("ceiling"))
    exact = tag_intents(queries, listings).select("query_id", F.col("city").alias("exact_city"))
    read = tokens.select("query_id")
    for part in (numbers, told, like_cities(tokens, model.cities), exact):
        read = read.join(part, "query_id", "left")
    read = read.withColumn("city", F.coalesce("exact_city", "like_city"))
    cheap = F.when(F.col("ceiling").isNotNull(), price_ceiling(F.col("city"), F.col("offer_type")).cast("double"))
    read = read.withColumns({"max_price": F.coalesce("max_price", cheap), "rooms": F.coalesce("rooms", F.col("said_rooms").cast("double"))})
    read = read.select("query_id", *[F.col(c).cast(kind).alias(c) for c, kind in FILTERS.items()])
    return read.withColumn("reading", F.concat_ws(", ", *[F.concat(F.lit(f"{c} "), F.col(c).cast("string")) for c in FILTERS]))


def held_out(query_id: Column) -> Column:
    """Queries to judge by, never to learn from: about a fifth of all."""
    return F.left(F.md5(query_id.cast("string")), F.lit(1)).isin("0", "1", "2")


def _as_text(c: str) -> Column:
    value = F.col(c)
    if FILTERS[c] == "string":
        return fold(trim_ws(value))
    return F.regexp_replace(value.cast("decimal(20,4)").cast("string"), r"\.?0+$", "") if FILTERS[c] == "double" else value.cast("string")


def judge_intent_model(labelled: DataFrame, listings: DataFrame) -> DataFrame:
    """Per held-out query and filter what a person noted, what the fixed rules find and what the learned tables find."""
    usable = labelled.where(F.char_length(trim_ws(F.col("text"))).between(1, MAX_QUERY_CHARS))
    test = usable.where(held_out(F.col("query_id")))
    model = fit_intents(usable.where(~held_out(F.col("query_id"))), listings)
    values = lambda df, name: df.select(
        "query_id", F.inline(F.array(*[F.struct(F.lit(c).alias("filter"), (_as_text(c) if c in df.columns else F.lit(None).cast("string")).alias(name)) for c in FILTERS]))
    )
    keys = ["query_id", "filter"]
    found = values(tag_intents(test, listings), "by_rules").join(values(read_intents(test, model, listings), "learned"), keys, "full_outer")
    return values(test, "noted").join(found, keys, "left").select(*keys, "noted", "by_rules", "learned")


def filters_right(judged: DataFrame) -> DataFrame:
    """Per filter the number of judged queries, and how many the rules and the learned tables have right."""
    right = lambda c: F.count_if(F.col(c).eqNullSafe(F.col("noted")))
    return judged.groupBy("filter").agg(F.count("*").alias("queries"), right("by_rules").alias("by_rules"), right("learned").alias("learned"))
