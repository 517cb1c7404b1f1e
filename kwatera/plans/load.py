"""The batch load: landed offer files -> normalised, gap-filled snapshot -> listings table.

    offer files --validate--> quarantine (broken files, with reason)
                \\--latest valid version per offer--> normalise --notes--> gap fill + summary
                 --> snapshot (one row per offer) --upsert--> listings --> duplicate flags

The only shuffles are: latest version per offer, newest note per offer, the
note join, the keyed upsert join and the duplicate-keeper aggregation/join.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwatera.operators.dedupe import flag_duplicates
from kwatera.operators.enrich import FACTS, apply_fill, latest_notes
from kwatera.operators.normalize import latest_normalized, normalize_offers
from kwatera.operators.quality import load_summary
from kwatera.operators.upsert import upsert, upsert_changes
from kwatera.schemas import LISTING_COLUMNS, NORMALIZED_COLUMNS
from kwatera.sources.offers import latest_per_key, quarantined_documents

# Load time used when a caller does not pass one; fixed so reruns are comparable.
DEFAULT_LOAD_TIME = datetime(2026, 7, 21, 0, 0, 0, tzinfo=timezone.utc)


def ingest_offers(offer_files: DataFrame, model_notes: DataFrame, with_flags: bool = False) -> DataFrame:
    """One normalised, gap-filled, summarised record per offer id, with the latest file's landed_at.

    The newest note per offer fills missing facts (known values win) and
    gives the summary; offers without a note keep their values and get no
    summary.  ``with_flags`` adds ``_tried`` (a gap candidate) and ``_gained``
    (a fill was applied) for reporting.
    """
    records = latest_normalized(offer_files).drop("summary_ai")
    notes = latest_notes(model_notes.dropDuplicates(["note_id"])).select(
        "source_id", *FACTS, F.col("summary").alias("summary_ai")
    )
    records = records.join(notes.select("source_id", "summary_ai"), "source_id", "left")
    if with_flags:
        records = records.withColumn(
            "_tried",
            (F.col("rooms").isNull() | F.col("area_m2").isNull() | F.col("floor").isNull())
            & F.col("description").isNotNull(),
        )
    filled = apply_fill(records, notes.select("source_id", *FACTS), "source_id", "_gained" if with_flags else None)
    cols = [*NORMALIZED_COLUMNS, "landed_at", "path"] + (["_tried", "_gained"] if with_flags else [])
    return filled.select(*cols)


def enrich_summary(offer_files: DataFrame, model_notes: DataFrame) -> DataFrame:
    """One row: offers, gap candidates tried, candidates that gained a fact, summaries, still incomplete."""
    rows = ingest_offers(offer_files, model_notes, with_flags=True)
    return rows.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("_tried")).alias("tried"),
        F.count_if(F.col("_gained")).alias("gained"),
        F.count_if(F.col("summary_ai").isNotNull()).alias("summarized"),
        F.count_if(F.col("is_incomplete")).alias("still_incomplete"),
    )


def build_listings(
    listings: DataFrame,
    offer_files: DataFrame,
    model_notes: DataFrame,
    load_time: datetime = DEFAULT_LOAD_TIME,
    with_raw_json: bool = False,
) -> DataFrame:
    """The whole load: ingest offers, upsert them into ``listings``, recompute duplicate flags.

    New keys get ids above every earlier id in the order of their latest
    landed_at (ties source_id) and created_at = ``load_time``.
    """
    # Checkpointed to the shared folder: the upsert reads the updates several
    # times (join, id ranking, its range sample), the ingest runs once.
    updates = ingest_offers(offer_files, model_notes).checkpoint()
    table = upsert(listings, updates, load_time, ["landed_at", "source_id"], with_raw_json=with_raw_json)
    flagged = flag_duplicates(table)
    cols = LISTING_COLUMNS[:-1] + (["raw_json"] if with_raw_json else []) + ["created_at"]
    return flagged.select(*cols)


def upsert_listings(listings: DataFrame, offer_files: DataFrame, load_time: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Upsert every valid landed document, latest landing per key winning, without gap fill or flags."""
    updates = latest_per_key(
        normalize_offers(offer_files), ["source", "source_id"], [F.col("landed_at").desc(), F.col("path").desc()]
    ).checkpoint()
    return upsert(listings, updates, load_time, ["landed_at", "source_id"], with_raw_json=False)


def load_changes(listings: DataFrame, offer_files: DataFrame, model_notes: DataFrame) -> DataFrame:
    """Per key of the load's result: new, changed, unchanged or absent."""
    return upsert_changes(listings, ingest_offers(offer_files, model_notes))


def same_state(first: DataFrame, second: DataFrame, key: str = "source_id") -> DataFrame:
    """Rows of one state missing from the other, both ways, counting repeats; empty when equal."""
    rows = first.withColumn("_extra", F.lit(1)).unionAll(second.withColumn("_extra", F.lit(-1)))
    extra = rows.groupBy(*first.columns).agg(F.sum("_extra").cast("int").alias("_extra")).where("_extra != 0")
    side = F.when(F.col("_extra") > 0, F.lit("first_only")).otherwise(F.lit("second_only"))
    return extra.select(F.explode(F.array_repeat(side, F.abs("_extra"))).alias("side"), key)


def rerun_check(
    listings: DataFrame, offer_files: DataFrame, model_notes: DataFrame, load_time: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Idempotence: build once, build again on the result; report every difference."""
    # Stored like any loaded table: the second load and the comparison read it several times.
    a = build_listings(listings, offer_files, model_notes, load_time).checkpoint()
    b = build_listings(a, offer_files, model_notes, load_time)
    return same_state(a, b)


@dataclass
class LoadOutputs:
    table: str
    quarantine: str
    summary: str


def run_load(
    listings: DataFrame,
    offer_files: DataFrame,
    model_notes: DataFrame,
    out: LoadOutputs,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Run the load and write its outputs: the new table (with raw_json), the quarantine and the summary.

    The new table is written before the summary reads it back, which also
    cuts the lineage of the upsert and flag joins.
    """
    quarantined_documents(offer_files).write.mode("overwrite").parquet(out.quarantine)
    table = build_listings(listings, offer_files, model_notes, load_time, with_raw_json=True)
    table.write.mode("overwrite").parquet(out.table)
    written = table.sparkSession.read.parquet(out.table)
    load_summary(written).write.mode("overwrite").parquet(out.summary)
    return written


def write_snapshot(records: DataFrame, path: str) -> None:
    """Write the normalised records as the one current snapshot, replacing any earlier one."""
    records.select(*NORMALIZED_COLUMNS).write.mode("overwrite").parquet(path)


def read_snapshot(spark, path: str) -> DataFrame:
    """Read a snapshot back with the fixed normalised-record schema."""
    from kwatera.schemas import NORMALIZED_LISTING

    return spark.read.schema(NORMALIZED_LISTING).parquet(path)
