"""Watermark, keyed upsert, counts, additive columns and partition-scoped merges."""

import datetime as dt
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from touchline.operators import upsert as ops
from touchline.operators.slices import purge_slices, replace_slices
from touchline.plans import incremental, marts
from touchline.plans.staging import stage_matches
from touchline.sources.inputs import read_raw
from touchline.sources.raw_table import create_database, many_leagues
from tests.test_checks import CLEAN, LOADED, raw_frame, raw_row


def facts_of(raw):
    return marts.match_facts(stage_matches(raw))


def test_one_correction_updates_one_row_and_moves_points(spark):
    base = CLEAN + [raw_row("30/08/2025", "Beta", "Delta", "1", "1", "D")]
    previous = facts_of(raw_frame(spark, base))
    corrected = raw_frame(spark, [raw_row("30/08/2025", "Beta", "Delta", "2", "1", "H", loaded=LOADED + dt.timedelta(days=10))])
    changes = incremental.recent_facts(corrected, previous, lookback_days=0)
    counts = ops.upsert_counts(previous, changes, ["match_key"]).first().asDict()
    assert counts == {"source_rows": 1, "updated_rows": 1, "inserted_rows": 0}
    merged = ops.upsert(previous, changes, ["match_key"])
    assert merged.count() == previous.count()
    moved = {r.team_key: (r.points_before, r.points_after) for r in incremental.standings_change(previous, merged).collect()}
    assert sorted(after - before for before, after in moved.values()) == [-1, 2]


def test_watermark_is_strict_and_an_empty_target_takes_everything(spark):
    raw = raw_frame(spark, CLEAN + [raw_row("30/08/2025", "Alpha", "Gamma", loaded=LOADED - dt.timedelta(days=3))])
    target = facts_of(raw_frame(spark, CLEAN))
    kept = ops.since_watermark(raw, target, lookback_days=3)
    assert kept.count() == len(CLEAN)
    empty = target.where(F.lit(False))
    assert ops.since_watermark(raw, empty, lookback_days=3).count() == len(CLEAN) + 1
    assert ops.since_watermark(raw, None).count() == len(CLEAN) + 1


def test_duplicate_change_keys_are_rejected(spark):
    target = spark.createDataFrame([("a", 1)], "k string, v int")
    changes = spark.createDataFrame([("b", 1), ("b", 2)], "k string, v int")
    with pytest.raises(ops.DuplicateKeyError):
        ops.upsert(target, changes, ["k"])


def test_new_columns_are_appended_and_types_must_match(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    changes = spark.createDataFrame([("b", 20, "x"), ("c", 30, "y")], "k string, v int, extra string")
    merged = ops.upsert(target, changes, ["k"], append_new_columns=True)
    assert merged.columns == ["k", "v", "extra"]
    assert sorted(tuple(r) for r in merged.collect()) == [("a", 1, None), ("b", 20, "x"), ("c", 30, "y")]
    retyped = spark.createDataFrame([("b", "20")], "k string, v string")
    with pytest.raises(ops.ColumnTypeChangedError):
        ops.upsert(target, retyped, ["k"], append_new_columns=True)


def test_merging_the_same_changes_twice_is_idempotent(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    changes = spark.createDataFrame([("b", 20), ("c", 30)], "k string, v int")
    once = ops.upsert(target, changes, ["k"])
    twice = ops.upsert(once, changes, ["k"])
    assert Counter(tuple(r) for r in once.collect()) == Counter(tuple(r) for r in twice.collect())


def test_incremental_equals_full_refresh_when_keys_are_stable(spark):
    landed = raw_frame(spark, CLEAN)
    reloaded = LOADED + dt.timedelta(days=5)
    late = raw_frame(spark, [
        raw_row("16/08/2025", "Alpha", "Beta", "5", "0", "H", loaded=reloaded),
        raw_row("16/08/2025", "Gamma", "Delta", "2", "3", "A", loaded=reloaded),
        raw_row("23/08/2025", "Beta", "Gamma", "0", "1", "A", loaded=reloaded),
        raw_row("23/08/2025", "Delta", "Alpha", "3", "1", "H", loaded=reloaded),
    ])
    run = incremental.late_run(landed, late)
    diff = incremental.incremental_vs_full_refresh(run.merged(), run.full_refresh())
    assert diff.count() == 0


def test_slices_replace_and_purge(spark):
    landed = raw_frame(spark, CLEAN + [raw_row("16/08/2025", "Alpha", "Beta", season="2526", div="E1")])
    late = raw_frame(spark, [raw_row("17/08/2025", "Zeta", "Eta", season="2526", div="E1")])
    replaced = replace_slices(landed, late)
    assert replaced.where("div_code = 'E1'").select("home_team").collect()[0][0] == "Zeta"
    assert replaced.where("div_code = 'E0'").count() == len(CLEAN)
    assert Counter(tuple(r) for r in replaced.collect()) == Counter(tuple(r) for r in replace_slices(replaced, late).collect())
    slices = spark.createDataFrame([("2526", "E1"), ("0102", "XX")], "season string, div_code string")
    assert purge_slices(landed, slices).count() == len(CLEAN)


_KV_SCHEMA = StructType(
    [StructField("k", StringType()), StructField("v", IntegerType()), StructField("season", StringType())]
)


def test_stopped_merge_rerun_gives_the_single_run_result(spark):
    landed = raw_frame(spark, CLEAN)
    new_raw = raw_frame(spark, CLEAN + [raw_row("30/08/2025", "Alpha", "Gamma", loaded=LOADED + dt.timedelta(days=1))])
    folder = tempfile.mkdtemp(prefix="merge-rerun-")
    create_database(spark, "merge_rerun_db", f"{folder}/warehouse")
    single = incremental.fact_table(spark, "merge_rerun_db.single")
    incremental.full_refresh_into(single, landed, f"{folder}/a0")
    incremental.merge_into(single, new_raw, f"{folder}/a1", 3)
    stopped = incremental.fact_table(spark, "merge_rerun_db.stopped")
    incremental.full_refresh_into(stopped, landed, f"{folder}/b0")
    ledger = incremental.MergeLedger(spark, f"{folder}/ledger")
    cutoff = incremental.latest_load(stopped.read())
    ledger.record_cutoff("run", cutoff)
    stopped.merge(facts_of(new_raw).limit(1), ["match_key"], f"{folder}/b1")
    incremental.merge_into(stopped, new_raw, f"{folder}/b2", 3, invocation_id="run", ledger=ledger)
    assert Counter(tuple(r) for r in single.read().collect()) == Counter(tuple(r) for r in stopped.read().collect())


def test_first_merge_stopped_part_way_is_completed_by_a_rerun(spark, sf_small, monkeypatch):
    folder = tempfile.mkdtemp(prefix="first-merge-")
    create_database(spark, "first_merge_db", f"{folder}/warehouse")
    raw = read_raw(spark, f"{sf_small}/landed_matches.parquet")
    table, whole = (incremental.fact_table(spark, f"first_merge_db.{name}") for name in ("stopped", "whole"))
    ledger = incremental.MergeLedger(spark, f"{folder}/ledger")
    complete = table.merge

    def stop_after_one_season(changes, keys, staging):
        complete(changes.where("season = '2627'"), keys, staging)
        raise InterruptedError

    monkeypatch.setattr(table, "merge", stop_after_one_season)
    with pytest.raises(InterruptedError):
        incremental.merge_into(table, raw, f"{folder}/a", invocation_id="first", ledger=ledger)
    monkeypatch.setattr(table, "merge", complete)
    incremental.merge_into(table, raw, f"{folder}/b", invocation_id="first", ledger=ledger)
    incremental.merge_into(whole, raw, f"{folder}/c")
    assert Counter(map(tuple, table.read().collect())) == Counter(map(tuple, whole.read().collect()))


def test_merging_one_slice_leaves_the_files_of_all_others(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="one-slice-")
    create_database(spark, "one_slice_db", f"{folder}/warehouse")
    table = incremental.fact_table(spark, "one_slice_db.fct_match")
    facts = facts_of(read_raw(spark, f"{sf_small}/landed_matches.parquet"))
    table.replace_all(facts, f"{folder}/staging")

    def files():
        return {r[0] for r in table.read().select(F.input_file_name()).distinct().collect()}

    before = files()
    season, league = facts.select("season", "div_code").first()
    one = facts.where((F.col("season") == season) & (F.col("div_code") == league)).withColumn("home_goals", F.lit(9))
    table.merge(one, ["match_key"], f"{folder}/staging")
    assert {f for f in before if f"/season={season}/div_code={league}/" not in f} == before & files()
    assert table.read().where("home_goals = 9").count() >= one.count() > 0


def test_many_leagues_share_a_bounded_number_of_partitions(spark):
    folder = tempfile.mkdtemp(prefix="many-leagues-")
    create_database(spark, "many_leagues_db", f"{folder}/warehouse")
    rows = [raw_row("16/08/2025", f"Home{k}", f"Away{k}", div=f"L{k}") for k in range(150)]
    landed = raw_frame(spark, rows)
    assert many_leagues(landed) and not many_leagues(raw_frame(spark, rows[:100]))
    table = incremental.fact_table(spark, "many_leagues_db.fct_match", grouped=True)
    incremental.full_refresh_into(table, landed, f"{folder}/full")
    assert 1 < spark.sql("SHOW PARTITIONS many_leagues_db.fct_match").count() <= 32
    # One match changes, one moves to another league and one comes with a new league.
    later = LOADED + dt.timedelta(days=5)
    changed = [("Home1", "Away1", "L1"), ("Home2", "Away2", "L3"), ("New", "Other", "L999")]
    late = raw_frame(spark, [raw_row("16/08/2025", home, away, "7", "0", "H", div=div, loaded=later) for home, away, div in changed])
    expected = Counter(map(tuple, ops.upsert(facts_of(landed), facts_of(late), ["match_key"]).collect()))
    reopened = incremental.fact_table(spark, "many_leagues_db.fct_match")
    for k in range(2):
        incremental.merge_into(reopened, late, f"{folder}/merge{k}")
        assert Counter(map(tuple, table.read().collect())) == expected
    assert table.read().columns == facts_of(landed).columns
