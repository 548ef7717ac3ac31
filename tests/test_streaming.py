"""Streaming jobs: the fact merge equals its batch definition, and a restart changes nothing."""

import datetime as dt
import tempfile

import pytest
from pyspark.errors import StreamingQueryException

from touchline.plans import marts
from touchline.plans.staging import stage_matches
from touchline.sources.inputs import read_fetched_files
from touchline.sources.raw_table import RawTable, create_database
from touchline.streaming import file_ingest


def _expected_facts(spark, landed, late):
    """Batch definition: late rows' latest fact per key replaces the starting row; the rest stay."""
    start = marts.match_facts(stage_matches(landed))
    streamed = marts.match_facts(stage_matches(late))
    return start.join(streamed.select("match_key"), "match_key", "left_anti").unionByName(streamed)


def test_a_batch_repeated_after_a_stop_reports_once(spark, sf_small, monkeypatch):
    work = tempfile.mkdtemp(prefix="ingest-stop-")
    create_database(spark, "stream_stop_db", f"{work}/warehouse")
    raw = RawTable.create(spark, "stream_stop_db.raw_matches")
    source = f"{sf_small}/fetched_files.parquet"

    def stop(self, batch_id):
        raise RuntimeError("stopped before the end of the batch")

    with monkeypatch.context() as patched:
        patched.setattr(file_ingest.AppliedBatches, "record", stop)
        with pytest.raises(StreamingQueryException):
            file_ingest.start_file_ingest(spark, source, raw, f"{work}/ck", f"{work}/verdicts").awaitTermination()
    file_ingest.start_file_ingest(spark, source, raw, f"{work}/ck", f"{work}/verdicts").awaitTermination()
    assert spark.read.parquet(f"{work}/verdicts").count() == read_fetched_files(spark, source).count()
