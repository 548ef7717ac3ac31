"""Ingest downloaded files continuously as they arrive.

Each micro-batch of downloads is judged file by file with the load rules (invalid, skipped, rejected,
loaded) and, per slice, the latest loaded file's rows replace that slice of the raw table, stamped with the
file's download time. Verdicts go to a per-file report, in a folder for each batch, so a batch that is repeated
after a stop reports once. Files are never reprocessed: the stream checkpoint tracks which files were read, and
applied batch ids make a replayed batch a no-op.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.plans import ingest
from touchline.schemas import FETCHED_FILES_SCHEMA
from touchline.sources.inputs import stream_table
from touchline.sources.raw_table import SLICE_COLUMNS, RawTable
from touchline.streaming.batches import AppliedBatches


VERDICTS = "season string, div_code string, verdict string, fetched_at timestamp, batch bigint"


def _latest_files(spark: SparkSession, verdicts_path: str, batch_id: int) -> DataFrame:
    """When the latest file was fetched that batches before ``batch_id`` loaded into each slice."""
    found = spark.createDataFrame([], VERDICTS)
    if batch_id > 0:
        found = spark.read.schema(VERDICTS).parquet(verdicts_path).where((F.col("batch") < batch_id) & (F.col("verdict") == "loaded"))
    return found.groupBy(*SLICE_COLUMNS).agg(F.max("fetched_at").alias("_fetched_at"))


def start_file_ingest(
    spark: SparkSession,
    source: str,
    raw: RawTable,
    checkpoint: str,
    verdicts_path: str,
):
    """Start the stream over the table of downloads at ``source``, one file or a folder of files."""
    applied = AppliedBatches(spark, f"{checkpoint}/_applied")

    def apply(batch: DataFrame, batch_id: int) -> None:
        if applied.applied(batch_id):
            return
        # The batch feeds both the verdicts and the slice rows; parse its bodies once.
        plan = ingest.plan_load(batch, per_file=True)
        plan.rows = plan.rows.persist(StorageLevel.MEMORY_AND_DISK)
        # Downloads can arrive out of order: a slice keeps the latest one that the stream has loaded into it. Load times
        # of other runs say nothing of when their files were fetched, so they are not compared.
        earlier = _latest_files(spark, verdicts_path, batch_id)
        verdicts = ingest.load_report(plan).join(plan.report.select("file_id", "fetched_at"), "file_id")
        verdicts.write.mode("overwrite").parquet(f"{verdicts_path}/batch={batch_id}")
        raw.ensure_columns()
        rows = plan.stamped_rows().join(earlier, SLICE_COLUMNS, "left").where("_fetched_at is null or _loaded_at >= _fetched_at")
        raw.replace_slices(rows.drop("_fetched_at"))
        # A stream writes in a session of its own; this one still lists the files that were replaced.
        spark.catalog.refreshTable(raw.name)
        plan.rows.unpersist()
        applied.record(batch_id)

    stream = stream_table(spark, source, FETCHED_FILES_SCHEMA)
    return (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{checkpoint}/stream")
        .trigger(availableNow=True)
        .start()
    )
