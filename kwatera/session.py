"""Spark session settings the engine relies on, and shared storage locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC timestamps, adaptive execution (runtime
# broadcast of small join sides, skew-join splitting, partition coalescing)
# and JSON objects with repeated keys parsed as the last value wins.
ENGINE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the engine's runtime settings to an existing session."""
    for k, v in ENGINE_CONF.items():
        spark.conf.set(k, v)
    return spark


def build_session(master: str | None = None, app_name: str = "kwatera", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the engine's settings; extra ``conf`` entries win."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    b = b.config("spark.ui.enabled", "false")
    for k, v in {**ENGINE_CONF, **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables (spark.checkpoint.dir)."""
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that cut lineage or keep state need a shared folder")
    return str(d).rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the shared folder."""
    import uuid

    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, read back from a new table below the shared folder.

    Joins are planned by the table's real size.  After a checkpoint they would
    still go by the size that was estimated before, and could send a table to
    every task, through the driver, that has grown far beyond it.
    """
    path = f"{run_dir(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
