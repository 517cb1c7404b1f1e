"""Learned extractors: facts from description text and fuzzy city mentions in free text.

Both learn from the data itself.  The fact extractor trains Spark ML models
on offers whose facts are known and predicts them where they are missing;
the intent parser resolves city mentions the fixed rules miss (inflected
or misspelt names, 'w krakowie') by character-trigram similarity to the
known cities, found with an equi-join on trigrams rather than a product.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kwatera.functions.text import fold
from kwatera.operators.intents import known_cities
from kwatera.session import written

HASH_FEATURES = 1 << 14


def _text_features(input_col: str) -> list:
    tok = RegexTokenizer(inputCol=input_col, outputCol="_tok", pattern=r"[^\p{L}\p{N}]+", toLowercase=True)
    bi = NGram(n=2, inputCol="_tok", outputCol="_bi")
    tf1 = HashingTF(inputCol="_tok", outputCol="_f1", numFeatures=HASH_FEATURES)
    tf2 = HashingTF(inputCol="_bi", outputCol="_f2", numFeatures=HASH_FEATURES)
    return [tok, bi, tf1, tf2, VectorAssembler(inputCols=["_f1", "_f2"], outputCol="features")]


def _fit_classifier(train: DataFrame, label: str):
    """Text features, a label index and a logistic regression fitted on rows whose label is known."""
    feats = Pipeline(stages=_text_features("description")).fit(train)
    idx = StringIndexer(inputCol=label, outputCol="_label").fit(train)
    lr = LogisticRegression(featuresCol="features", labelCol="_label", maxIter=15, regParam=0.01)
    model = lr.fit(idx.transform(feats.transform(train)))
    return feats, idx.labels, model


def _area_candidates(records: DataFrame) -> DataFrame:
    """Every number in a description with the word after it (its context) and its position."""
    t = F.lower(F.col("description"))
    nums = F.regexp_extract_all(t, F.lit(r"([0-9]+(?:[.,][0-9]+)?)\s*([^\s0-9]{0,6})"), 0)
    c = records.select("source_id", "area_m2", F.posexplode(nums).alias("pos", "cand"))
    c = c.withColumn("value", F.regexp_replace(F.regexp_extract("cand", r"^([0-9]+(?:[.,][0-9]+)?)", 1), ",", ".").try_cast("double"))
    c = c.withColumn("ctx", F.regexp_extract("cand", r"[0-9]\s*([^\s0-9]*)$", 1))
    c = c.withColumn("has_frac", F.col("cand").rlike(r"^[0-9]+[.,][0-9]"))
    return c.where(F.col("value").isNotNull())


def learn_fact_extractor(records: DataFrame, seed: int = 7) -> DataFrame:
    """Per record with a description and a missing fact: the predicted rooms, area_m2 and floor.

    rooms and floor: logistic regression over hashed words and word pairs of
    the description, trained on records where the fact is known.  area_m2:
    every number in the text is a candidate, described by the word after it;
    a logistic regression learns which candidate is the area (label: equals
    the known area) and the most likely candidate is taken.
    """
    base = records.where(F.col("description").isNotNull()).select(
        "source_id", "description", F.col("rooms").cast("string").alias("rooms_s"),
        F.col("floor").cast("string").alias("floor_s"), F.col("area_m2").cast("double").alias("area_m2"),
    )
    base = written(base, "known-facts")  # every model reads it several times, and parsing the offers costs more than learning
    missing = base.where(F.col("rooms_s").isNull() | F.col("floor_s").isNull() | F.col("area_m2").isNull())
    out = missing.select("source_id")
    for label, name in (("rooms_s", "rooms"), ("floor_s", "floor")):
        feats, labels, model = _fit_classifier(base.where(F.col(label).isNotNull()), label)
        pred = model.transform(feats.transform(missing.where(F.col(label).isNull())))
        to_label = F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("prediction").cast("int") + 1)
        out = out.join(pred.select("source_id", to_label.cast("int").alias(name)), "source_id", "left")

    cands = _area_candidates(base)
    lab = cands.withColumn("_label", (F.abs(F.col("value") - F.col("area_m2")) < 0.01).cast("double"))
    feats = [
        RegexTokenizer(inputCol="ctx", outputCol="_tok", pattern=r"\s+", minTokenLength=0),
        HashingTF(inputCol="_tok", outputCol="_fc", numFeatures=1 << 10),
        VectorAssembler(inputCols=["_fc", "has_frac_d"], outputCol="features"),
    ]
    lab = lab.withColumn("has_frac_d", F.col("has_frac").cast("double"))
    area_model = Pipeline(stages=[*feats, LogisticRegression(featuresCol="features", labelCol="_label", maxIter=30)]).fit(
        lab.where(F.col("area_m2").isNotNull())
    )
    scored = area_model.transform(lab.where(F.col("area_m2").isNull()))
    best = scored.select("source_id", "value", vector_to_array(F.col("probability"))[1].alias("p")).where(F.col("p") > 0.5)
    w = Window.partitionBy("source_id").orderBy(F.col("p").desc(), F.col("value"))
    best = best.withColumn("_r", F.row_number().over(w)).where("_r = 1").select("source_id", F.col("value").alias("area_m2"))
    return out.join(best, "source_id", "left").select("source_id", "rooms", "area_m2", "floor")


def _trigrams(col: str):
    padded = F.concat(F.lit(" "), F.col(col), F.lit(" "))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.char_length(padded) - 2), lambda i: F.substring(padded, i, 3)))


def fuzzy_cities(query_texts: DataFrame, listings: DataFrame, min_similarity: float = 0.45) -> DataFrame:
    """Per query, the known city most similar (character trigrams) to one of its words, with the score."""
    words = query_texts.select("query_id", F.explode(F.split(fold(F.col("text")), r"[^\p{L}\p{N}]+")).alias("word"))
    words = words.where("word <> ''").distinct()
    wt = words.select("query_id", "word", _trigrams("word").alias("tg"))
    ct = known_cities(listings).select("city_key", _trigrams("city_key").alias("ctg"))
    wx = wt.select("query_id", "word", F.size("tg").alias("nw"), F.explode("tg").alias("g"))
    cx = ct.select("city_key", F.size("ctg").alias("nc"), F.explode("ctg").alias("g"))
    shared = wx.join(cx, "g").groupBy("query_id", "word", "city_key", "nw", "nc").agg(F.count(F.lit(1)).alias("k"))
    scored = shared.withColumn("score", F.col("k") / (F.col("nw") + F.col("nc") - F.col("k"))).where(
        F.col("score") >= min_similarity
    )
    w = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("city_key"))
    return scored.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(
        "query_id", F.col("city_key").alias("fuzzy_city"), F.col("score").alias("city_score")
    )
