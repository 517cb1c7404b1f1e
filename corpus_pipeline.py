"""From raw documents to packed training sequences, one written table after each stage.

``STAGES`` lists the stages in order.  Each takes the session, the documents
that the stage before it kept, and the folder with the tables ``labels`` and
``benchmark``; all but the last return documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwatera.llm import decontamination, near_duplicates, packing, personal_data, quality
from kwatera.llm.jobs import held_out, tokenizer_file
from kwatera.llm.scratch import Stage


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier scores below 0.7."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out("doc_id"))
    model = quality.fit_quality_model(docs, "doc_id", "text", labels, "quality")
    if model is None:  # nothing to learn from, so nothing to reject
        return docs
    return quality.score_quality(docs, "text", model, "_score").where("_score >= 0.7").select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies keep the document with the smallest id."""
    groups = near_duplicates.near_duplicate_groups(docs.select("doc_id", "text"), "doc_id", "text")
    return docs.join(groups.where("doc_id <> group_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = decontamination.find_passages(docs, "doc_id", "text", items, "item_id", "text")
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind, and count the characters anew."""
    model = personal_data.fit_on_texts(docs, "doc_id", "text")
    masked = personal_data.mask_personal_data(docs, "text", model)
    return masked.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens, related ones together."""
    return packing.pack_documents(docs.select("doc_id", "text"), "text", tokenizer_file())


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_texts),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``<folder>/documents.parquet``; returns the packed pieces."""
    stage = Stage(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, step in STAGES:
        docs = stage.write(step(spark, docs, folder), name)
    return docs
