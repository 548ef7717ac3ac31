"""Spark session settings and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution (partition coalescing, skew-join
# splitting and runtime broadcast choice), and dynamic partition overwrite for slice replacement. Folders of tables with
# thousands of partitions are listed by a few tasks with many folders each, not by a task for each folder.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "128",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    "spark.sql.parquet.int96RebaseModeInWrite": "CORRECTED",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the library expects to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "touchline", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the library's defaults plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables: ``spark.checkpoint.dir``, or else the checkpoint folder set.

    Every executor and the driver can reach it, so tables written there survive executor loss.
    """
    folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run's tables."""
    return f"{shared_folder(spark)}/touchline/{label}-{uuid.uuid4().hex[:12]}"
