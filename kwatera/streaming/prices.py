"""Streaming price-drop alerts with the last price of every offer as state.

Landed documents stream in.  Each micro-batch's landings of an offer are taken
in (landed_at, path) order and compared with the previous one, for the first
with the price that earlier batches left; every drop from a known price to a
lower known price is written once.  The last prices are kept as a versioned
table beside the file progress in the checkpoint, so a restart neither repeats
nor misses a drop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kwatera.operators.history import landed_prices
from kwatera.streaming.land import read_landing_stream
from kwatera.streaming.store import VersionedTable

DROP_SCHEMA = "offer_id long, path string, landed_at timestamp, old_price long, new_price long"


def apply_price_batch(batch: DataFrame, batch_id: int, drops_path: str, last_prices: str) -> None:
    """Append the drops of one micro-batch and keep the last price of every offer for the next."""
    spark = batch.sparkSession
    store = VersionedTable(spark, last_prices)
    rows, known = landed_prices(batch), store.read(before=batch_id)
    if known is not None:
        rows = rows.unionByName(known, allowMissingColumns=True)  # without a path: before all landings
    by_landing = Window.partitionBy("offer_id").orderBy(F.col("path").isNotNull(), F.col("landed_at").asc_nulls_last(), "path")
    old, following = F.lag("price").over(by_landing), F.lead(F.lit(True)).over(by_landing)
    rows = rows.withColumns({"old_price": old, "is_last": following.isNull()}).checkpoint()  # read for the state and the drops

    drops = rows.where(F.col("path").isNotNull() & (F.col("price") < F.col("old_price")))
    drops = drops.select("offer_id", "path", "landed_at", "old_price", F.col("price").alias("new_price"))
    version = store.latest_version()
    if version is not None and version >= batch_id:  # replayed after a failure: its drops may have been written
        written = spark.read.schema(DROP_SCHEMA).parquet(drops_path)
        drops = drops.join(written.select("path"), "path", "left_anti").select(*drops.columns)
    else:
        store.commit(rows.where("is_last").select("offer_id", "price"), batch_id)
    drops.write.mode("append").parquet(drops_path)


def start_price_drop_stream(
    spark: SparkSession, landing_dir: str, drops_path: str, checkpoint: str,
    files_per_batch: int = 1, available_now: bool = True,
):
    """Start the alerts; ``drops_path`` holds a table of ``DROP_SCHEMA``, empty before the first drop."""
    spark.createDataFrame([], DROP_SCHEMA).write.mode("ignore").parquet(drops_path)
    stream = read_landing_stream(spark, landing_dir, files_per_batch)
    w = stream.writeStream.foreachBatch(lambda df, i: apply_price_batch(df, i, drops_path, f"{checkpoint}/last_prices"))
    w = w.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()
