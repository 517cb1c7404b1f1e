"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


def shared_folder(spark: SparkSession) -> str:
    """A new folder name below ``spark.checkpoint.dir``.

    Without that setting only a local session, whose executors share the
    driver's disk, gets a temporary folder; on a cluster it is an error.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that driver and executors share")
        base = tempfile.mkdtemp(prefix="kwatera-")
        spark.conf.set("spark.checkpoint.dir", base)
    return f"{base.rstrip('/')}/{uuid.uuid4()}"


class Stage:
    """Writes DataFrames as Parquet below one new shared folder, and reads them back.

    A written table cuts the lineage and survives lost executors.  ``drop``
    removes a table of this stage that no later step reads.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = shared_folder(spark)
        self.names: set[str] = set()

    def write(self, df: DataFrame, name: str, rows_per_batch: int | None = None) -> DataFrame:
        """Write ``df``; its shuffle files go as soon as the table stands.

        Python functions get at most ``rows_per_batch`` rows at once: for rows
        of several megabytes each.
        """
        self.names.add(name)
        path, before = f"{self.folder}/{name}", {c: self.spark.conf.get(c) for c in (_CLEANUP, _BATCH)}
        self.spark.conf.set(_CLEANUP, "true")
        self.spark.conf.set(_BATCH, str(rows_per_batch or before[_BATCH]))
        try:
            df.write.parquet(path)
        finally:
            for c, value in before.items():
                self.spark.conf.set(c, value)
        return self.spark.read.schema(df.schema).parquet(path)

    def keep_only(self, df: DataFrame, name: str) -> DataFrame:
        """Write a result, then drop all tables that led to it."""
        df = self.write(df, name)
        for other in self.names - {name}:
            self.drop(other)
        return df

    def drop(self, name: str) -> None:
        self.names.discard(name)
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
