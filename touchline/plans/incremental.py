"""Incremental builds of the match fact table: watermark, merge, full refresh and their differences."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators import checks
from touchline.operators.slices import replace_slices
from touchline.operators.upsert import (
    EMPTY_TARGET_WATERMARK,
    diff_tables,
    since_watermark,
    upsert,
    upsert_counts,
)
from touchline.plans import marts
from touchline.plans.staging import stage_matches
from touchline.plans.warehouse import full_build
from touchline.schemas import FACT_SCHEMA
from touchline.sources.tables import append_build_log
from touchline.sources.partitioned import PartitionedTable

FACT_KEYS = ["match_key"]
FACT_PARTITIONS = ["season", "div_code"]


def recent_facts(
    raw: DataFrame,
    previous: DataFrame | None,
    lookback_days: int = 3,
    cutoff: dt.datetime | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """Facts of raw rows loaded after the previous table's latest load minus the lookback.

    The load-time filter runs before staging's deduplication. Both order by ``_loaded_at``, so a match
    whose latest load passes the filter keeps the same winner, and only recent rows are shuffled.
    Team keys are hashes of the names, so they need no other rows.
    """
    recent = since_watermark(raw, previous, "_loaded_at", lookback_days, cutoff)
    return marts.match_facts(stage_matches(recent, columns))


@dataclass
class LateRun:
    """A nightly run after late slices landed: the previous facts, the new raw table and the merge."""

    previous: DataFrame
    raw: DataFrame
    changes: DataFrame
    columns: list[str] | None = None

    def merged(self, check_duplicates: bool = True) -> DataFrame:
        return upsert(self.previous, self.changes, FACT_KEYS, check_duplicates=check_duplicates)

    def counts(self) -> DataFrame:
        return upsert_counts(self.previous, self.changes, FACT_KEYS)

    def staged(self) -> DataFrame:
        return stage_matches(self.raw, self.columns)

    def full_refresh(self) -> DataFrame:
        return marts.match_facts(self.staged())


def late_run(landed: DataFrame, late: DataFrame, lookback_days: int = 3, columns: list[str] | None = None) -> LateRun:
    """Previous facts from ``landed``; the raw table after ``late`` replaced its slices; recent changes.

    With ``columns``, only those staged columns are read; they must include RESULT_COLUMNS and ``_loaded_at``.
    """
    previous = full_build(landed, columns).facts
    raw = replace_slices(landed, late)
    return LateRun(previous=previous, raw=raw, changes=recent_facts(raw, previous, lookback_days, columns=columns), columns=columns)


def incremental_vs_full_refresh(merged: DataFrame, refreshed: DataFrame) -> DataFrame:
    """Match keys where the incremental merge and a full refresh disagree."""
    return diff_tables(merged, refreshed, FACT_KEYS, only_a="only_incremental", only_b="only_full")


def orphan_facts(facts: DataFrame, staged: DataFrame) -> DataFrame:
    """Fact rows whose match key no longer exists in staging (re-dated or renamed matches)."""
    return facts.join(staged.select("match_key"), "match_key", "left_anti").select(
        "match_key", "match_date", "season", "div_code", "home_team_key", "away_team_key"
    )


def standings_change(before_facts: DataFrame, after_facts: DataFrame) -> DataFrame:
    """Per team and league-season, standings values that moved between two fact tables."""
    before = marts.league_table(marts.team_matches(before_facts))
    after = marts.league_table(marts.team_matches(after_facts))
    moved = checks.reconcile(
        before,
        after,
        ["season", "div_code", "team_key"],
        ["points", "goal_difference", "position"],
        names=("{}_before", "{}_after"),
    )
    return moved.select(
        "season",
        "div_code",
        "team_key",
        "points_before",
        "points_after",
        "goal_difference_before",
        "goal_difference_after",
        "position_before",
        "position_after",
    )


def fact_count_check(merged: DataFrame, staged: DataFrame) -> DataFrame:
    """One row when the merged fact table's row count differs from the staged match count."""
    return checks.counts_disagree(merged, staged, "fact_rows", "staged_rows")


def latest_load(facts: DataFrame) -> dt.datetime | None:
    """The table's latest ``_loaded_at``, read once so a rerun of a merge reuses the same cutoff."""
    return facts.agg(F.max("_loaded_at")).first()[0]


def _cutoff(table: PartitionedTable, ledger: MergeLedger | None, run_id: str) -> dt.datetime:
    """The watermark as the table stood before the run's first attempt (kept in the ledger)."""
    if ledger is not None:
        stored = ledger.cutoff(run_id)
        if stored is not None:
            return stored
    # An empty table has a watermark too: a rerun must not take it from what a stopped first merge wrote.
    cutoff = latest_load(table.read()) or EMPTY_TARGET_WATERMARK
    if ledger is not None:
        ledger.record_cutoff(run_id, cutoff)
    return cutoff


def merge_into(
    table: PartitionedTable,
    raw: DataFrame,
    staging: str,
    lookback_days: int = 3,
    log_path: str | None = None,
    target: str = "dev",
    invocation_id: str = "incremental",
    logged_at: dt.datetime | None = None,
    ledger: MergeLedger | None = None,
) -> None:
    """Merge recent facts of ``raw`` into the stored fact table.

    The watermark is read from the table before anything is written (and kept in ``ledger``, so a rerun
    of a stopped merge uses the same one); merged slices are staged under ``staging`` and then swapped in,
    so the previous partitions stay readable until then. Re-applying the merge gives the same table.
    """
    cutoff = _cutoff(table, ledger, invocation_id)
    table.merge(recent_facts(raw, None, lookback_days, cutoff), FACT_KEYS, staging)
    if log_path:
        append_build_log(
            table.read(), log_path, target, "fct_match", invocation_id, logged_at or dt.datetime.now(dt.timezone.utc)
        )


def full_refresh_into(
    table: PartitionedTable,
    raw: DataFrame,
    staging: str,
    log_path: str | None = None,
    target: str = "dev",
    invocation_id: str = "full-refresh",
    logged_at: dt.datetime | None = None,
) -> None:
    """Rebuild the fact table from scratch over ``raw``, replacing every partition."""
    table.replace_all(marts.match_facts(stage_matches(raw)), staging)
    if log_path:
        append_build_log(
            table.read(), log_path, target, "fct_match", invocation_id, logged_at or dt.datetime.now(dt.timezone.utc)
        )


class MergeLedger:
    """Append-only record of each merge run's watermark, read back when the run is repeated."""

    SCHEMA = "run_id string, cutoff timestamp"

    def __init__(self, spark, path: str):
        self.spark = spark
        self.path = path

    def cutoff(self, run_id: str) -> dt.datetime | None:
        try:
            rows = self.spark.read.schema(self.SCHEMA).parquet(self.path)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise
        found = rows.where(F.col("run_id") == run_id).agg(F.min("cutoff")).first()[0]
        return found

    def record_cutoff(self, run_id: str, cutoff: dt.datetime) -> None:
        self.spark.createDataFrame([(run_id, cutoff)], self.SCHEMA).coalesce(1).write.mode("append").parquet(self.path)


def fact_table(spark, name: str, grouped: bool = False) -> PartitionedTable:
    """The match fact table (created if absent), one partition for each season and league, or group of leagues."""
    return PartitionedTable.create(spark, name, FACT_SCHEMA, FACT_PARTITIONS, ["match_date"], "match_date", grouped)
