"""Landed offer documents: read, validate against the offer schema, pick latest versions.

A landed document is a (path, doc, landed_at) row.  Documents arrive either
as a table of that shape or as a folder of ``*.json`` files, which
``read_offer_folder`` turns into the same shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kwatera.functions import jsonfields as J


def read_offer_folder(spark: SparkSession, path: str, pattern: str = "*.json") -> DataFrame:
    """One row per file below ``path``: its path, whole text and modification time as landed_at."""
    raw = (
        spark.read.option("wholetext", True)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", pattern)
        .text(path)
    )
    return raw.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("value").alias("doc"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )


def with_document(files: DataFrame, doc_col: str = "doc") -> DataFrame:
    """Add the parsed VARIANT ``_v`` and validity columns: ok, reason, offer_id.

    ok: the text is exactly one JSON object whose id is a non-zero integer.
    reason: 'not_json' for empty text or anything but one JSON object,
    'no_id' for an object without a usable id, NULL when ok.

    The parsed document comes out of a generator: the optimiser copies a plain
    column's expression into every filter below, and so would parse each
    document once for every condition on it.
    """
    v = F.col("_v")
    parsed = files.select("*", F.explode(F.array(J.parse_document(F.col(doc_col)))).alias("_v"))
    id_ok = J.is_integer(v, "$.id") & (J.long_at(v, "$.id") != 0)
    return (
        parsed.withColumn("ok", v.isNotNull() & F.coalesce(id_ok, F.lit(False)))
        .withColumn(
            "reason",
            F.when(F.col("ok"), F.lit(None).cast("string"))
            .when(v.isNull(), F.lit("not_json"))
            .otherwise(F.lit("no_id")),
        )
        .withColumn("offer_id", F.when(F.col("ok"), J.long_at(v, "$.id")))
    )


def read_raw_offers(files: DataFrame) -> DataFrame:
    """Validate every landed document; nothing is dropped.

    Columns: path, ok, reason, offer_id, offer_tag (offerType), transaction
    (both as the JSON strings hold them, NULL when not ok or not a string).
    """
    d = with_document(files)
    v = F.col("_v")
    return d.select(
        "path",
        "ok",
        "reason",
        "offer_id",
        F.when(F.col("ok"), J.string_at(v, "$.offerType")).alias("offer_tag"),
        F.when(F.col("ok"), J.string_at(v, "$.transaction")).alias("transaction"),
    )


def quarantined_documents(files: DataFrame) -> DataFrame:
    """Broken documents with their text kept as evidence: path, reason, doc, landed_at."""
    d = with_document(files)
    return d.where(~F.col("ok")).select("path", "reason", "doc", "landed_at")


def valid_documents(files: DataFrame) -> DataFrame:
    """Valid documents only, with their parsed VARIANT ``_v`` and offer_id."""
    return with_document(files).where("ok").drop("ok", "reason")


def latest_per_key(df: DataFrame, key: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the first row in ``order``.

    A row_number filter lets Spark insert a partial group limit before the
    shuffle, so a key landed very many times is cut down map-side.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_offer_docs(files: DataFrame) -> DataFrame:
    """Per offer id: path and landed_at of its latest valid file, and how many valid versions landed.

    One aggregation with map-side partial aggregates, so an offer landed very
    many times never gathers its rows in one task.
    """
    ids = valid_documents(files).select("offer_id", "path", "landed_at")
    latest = ids.groupBy("offer_id").agg(
        F.max_by(F.struct("path", "landed_at"), F.struct("landed_at", "path")).alias("_w"),
        F.count(F.lit(1)).alias("versions"),
    )
    return latest.select("offer_id", "_w.path", "_w.landed_at", "versions")


def landed_offer_keys(files: DataFrame) -> DataFrame:
    """Offer ids, as decimal text, named by landed paths ending in 'offer-<id>.json' (valid or not)."""
    ident = F.regexp_extract(F.col("path"), r"offer-(-?[0-9]+)\.json$", 1)
    return files.select(ident.alias("landed_key")).where(F.col("landed_key") != "").distinct()
