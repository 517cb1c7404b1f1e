"""The operators applied to whole tables: ``job(spark, folder)`` reads ``<folder>/<table>.parquet``."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kwatera.llm import (
    credentials,
    decontamination,
    language,
    manifest,
    near_duplicates,
    packing,
    personal_data,
    quality,
    ranked_search,
    repeated_passages,
    shards,
    term_fingerprints,
    warc,
)
from kwatera.llm.neighbours import with_next
from kwatera.llm.scratch import shared_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """The word-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out(id_col: str) -> Column:
    """Documents that no model learns from: a quarter of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def _span_columns(found: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Per document the number of pattern matches of each kind, their digest, and all spans as text."""
    joined = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(kind) for kind in kinds], F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes, copies of a text next to each other."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    placed = shards.size_balanced_shards(docs, "text_hash", "size", 40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Term fingerprints of all documents, compared with those of an edited text and of the next document.

    The edited text has its last third replaced by the start of the next
    document, which shows how much of a fingerprint survives an edit.
    """
    docs = _table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    words = term_fingerprints.lexicon(docs, "text")
    docs = with_next(docs, "doc_id", "text", ["text", "print"], {"print": term_fingerprints.fingerprint(F.col("text"), words)})
    docs = docs.withColumn("n_chars", F.char_length("text").cast("long"))
    cut = F.floor(F.col("n_chars") / 3).cast("int")
    docs = docs.withColumn(
        "edited",
        F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - cut), F.substring("next_text", F.lit(1), cut)),
    )
    docs = docs.withColumn("edited_print", term_fingerprints.fingerprint(F.col("edited"), words))
    return docs.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        term_fingerprints.as_text(F.col("print")).alias("fingerprint"),
        term_fingerprints.as_text(F.col("edited_print")).alias("edited_fingerprint"),
        term_fingerprints.likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        term_fingerprints.likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").where(~held_out("doc_id"))
    model = quality.fit_quality_model(docs.where(~held_out("doc_id")), "doc_id", "text", labels, "quality")
    return quality.score_quality(docs, "text", model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest id of its group of near copies."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"), "doc_id", "text")


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark passage, with the passage and how much of it."""
    docs, items = _table(spark, folder, "documents"), _table(spark, folder, "benchmark")
    return decontamination.find_passages(docs, "doc_id", "text", items, "item_id", "text")


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and digest of the pattern matches, and all spans."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, "text", personal_data.fit_on_texts(docs, "doc_id", "text"))
    return _span_columns(found, personal_data.KINDS)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, related ones together."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return packing.pack_documents(docs, "text", tokenizer_file())


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of those that state one."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    known = docs.where(~held_out("doc_id"))
    models = language.fit_language_models(known, "text", "lang")
    if models is not None:
        models = language.calibrate(models, known, "text", "lang")
    found = language.identify_language(docs.select("doc_id", "text"), "text", models)
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score", "accepted")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives, equal ones once, and the records as the archives return them."""
    archives = f"{shared_folder(spark)}/warc"
    warc.write_archives(_table(spark, folder, "pages"), "page_id", "url", "html", archives)
    found = warc.read_archives(spark, archives, with_payload=False).where("gap is null")
    return found.select(F.col("number").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that an earlier one has."""
    found = repeated_passages.remove_repeats(_table(spark, folder, "documents"), "doc_id", "text")
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def search_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that fit each benchmark item best, ranked over all documents."""
    docs, items = _table(spark, folder, "documents"), _table(spark, folder, "benchmark")
    return ranked_search.search_ranked(docs, "doc_id", "text", items, "item_id", "text")


def prove_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A Merkle proof for every document, and whether it still holds for stored copies of which some lost their line breaks."""
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    docs = _table(spark, folder, "documents").select(*columns)
    damaged = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    text = F.when(damaged, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = docs.withColumn("leaf", manifest.record_hash(columns)).withColumn("text", text)
    leaves = leaves.select("doc_id", "source", "leaf", manifest.record_hash(columns).alias("found_leaf"))
    proven = manifest.merkle_manifest(leaves, "source", "doc_id", "leaf")
    return proven.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(manifest.siblings(F.col("proof")), 256).alias("proof_sha256"),
        manifest.fold_proof(F.col("found_leaf"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def find_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts and digest of the pattern matches, and all spans."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return _span_columns(credentials.find_credentials(docs, "text"), ["assign", "access", "hex"])
