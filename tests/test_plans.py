"""Physical plans: no Python in the hot path, pruned scans, and no window over a whole team."""

import datetime as dt

from tests.support import spark_rows
from touchline import jobs
from touchline.operators.checks import run_checks
from touchline.plans import marts, quality
from touchline.plans.warehouse import Models, full_build
from touchline.sources.inputs import read_raw
from touchline.sources.tables import write_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_marts_run_without_python_udfs(spark, sf_small):
    for name in ["stage_matches", "team_form", "league_table", "head_to_head", "read_source_csv", "load_report"]:
        plan = _plan(getattr(jobs, name)(spark, sf_small))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_form_window_is_split_by_day(spark, sf_small):
    plan = jobs.rolling_form(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    window_specs = [line for line in plan.splitlines() if "Window [" in line]
    assert window_specs
    assert all("team_key#" not in spec.split("], [")[-1] or "match_date" in spec for spec in window_specs)


def test_staging_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(jobs.season_dimension(spark, sf_small))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert scan and all("odds_home" not in line for line in scan)


def test_result_tables_leave_statistics_unread(spark, sf_small):
    raw = read_raw(spark, f"{sf_small}/landed_matches.parquet")
    pruned, whole = full_build(raw, marts.RESULT_COLUMNS), full_build(raw)
    for name in ["standings", "head_to_head", "home_advantage", "form"]:
        table = getattr(pruned, name)()
        assert "odds_home" not in _plan(table) and "home_shots" not in _plan(table), name
        assert spark_rows(table) == spark_rows(getattr(whole, name)()), name


def test_row_checks_of_a_table_share_one_scan(spark, sf_small, tmp_path):
    facts = write_table(full_build(read_raw(spark, f"{sf_small}/landed_matches.parquet")).facts, f"{tmp_path}/facts")
    report = run_checks(quality.fact_row_checks(models := Models(None, facts=facts)))
    assert _plan(report).count("FileScan") == 1
    listed = {f.__name__: f(models).count() for f in (quality.check_goals_range, quality.check_odds_range, quality.check_dates_in_season)}
    assert {r.check_name: r.failures for r in report.collect()} == listed
    assert sum(listed.values()) > 0


def test_facts_take_the_same_keys_from_the_team_dimension(spark, sf_small):
    models = full_build(read_raw(spark, f"{sf_small}/landed_matches.parquet"))
    assert spark_rows(marts.match_facts(models.staged, models.teams)) == spark_rows(models.facts)
