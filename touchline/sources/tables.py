"""Sinks and table maintenance: published tables, clustered rewrites and the build log."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.schemas import BUILD_LOG_SCHEMA


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` under a name without storing it; every read recomputes it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Publish ``df`` as the named table, replacing its rows and schema, and return it read by name.

    With ``path`` the table's files live there (an external table); otherwise in the session warehouse.
    """
    writer = df.write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


MAX_RECORDS_PER_FILE = 5_000_000


def write_clustered(df: DataFrame, path: str, by: list[str], hashed: Sequence[str] = ()) -> DataFrame:
    """Rewrite ``df`` range-partitioned and sorted on ``by`` so each file covers a contiguous range.

    Parquet min/max statistics then let range reads on the leading column skip whole files. Adaptive execution joins
    small ranges and no file exceeds MAX_RECORDS_PER_FILE, so file sizes suit small and large tables. Returns the rows
    read back from ``path``.

    ``hashed`` names columns of keys from ``hashed_key``, or lower-case hex text like them. Such text hardly compresses, so it
    is shuffled and sorted as bytes, which have half the length and the same order.
    """
    packed = df.select([F.unhex(c).alias(c) if c in hashed else F.col(c) for c in df.columns])
    clustered = packed.repartitionByRange(*by).sortWithinPartitions(*by)
    rows = clustered.select([F.lower(F.hex(c)).alias(c) if c in hashed else F.col(c) for c in df.columns])
    rows.write.mode("overwrite").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table at ``path`` and return it read back (which also cuts the lineage)."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def build_log_row(
    table: DataFrame, target: str, model: str, invocation_id: str, logged_at: dt.datetime
) -> DataFrame:
    """One audit row for a build: the table's total row count after it, not the number changed."""
    return table.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(logged_at).cast("timestamp").alias("logged_at"),
        F.lit(target).alias("target"),
        F.lit(model).alias("model"),
        F.col("row_count").cast("bigint"),
        F.lit(invocation_id).alias("invocation_id"),
    )


def append_build_log(
    table: DataFrame,
    log_path: str,
    target: str,
    model: str,
    invocation_id: str,
    logged_at: dt.datetime,
) -> None:
    """Append one build-log row to the Parquet log at ``log_path``."""
    build_log_row(table, target, model, invocation_id, logged_at).write.mode("append").parquet(log_path)


def read_build_log(spark: SparkSession, log_path: str) -> DataFrame:
    return spark.read.schema(BUILD_LOG_SCHEMA).parquet(log_path)
