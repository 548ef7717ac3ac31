"""Nightly builds: publish each model in dependency order, run its checks, skip what depends on a failure.

Every model is written as a Parquet table under the build's folder and read back before its checks and
its children run, so consumers share one computation and each table's lineage starts at storage.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import checks as check_ops
from touchline.operators.checks import run_checks
from touchline.plans import marts, quality
from touchline.plans.warehouse import Models
from touchline.schemas import DEFAULT_LEAGUES
from touchline.sources.tables import append_build_log, write_table

log = logging.getLogger(__name__)

BUILD_REPORT_SCHEMA = "model string, status string, row_count bigint, failed_checks int"


STAGING_CHECKS = ["check_not_null", "check_unique", "check_accepted_values", "check_same_team"]
FACT_CHECKS = ["check_relationships", "check_goals_range", "check_odds_range", "check_season_size", "check_dates_in_season"]


def write_checked(m: Models, failed: set[str], folder: str) -> list[str]:
    """Write the tables derived from staging, except those downstream of a table with a failed check.

    Returns the names of the tables written.
    """
    tables = {
        "dim_season": (lambda: m.seasons, STAGING_CHECKS),
        "dim_team": (lambda: m.teams, STAGING_CHECKS),
        "fct_match": (lambda: m.facts, STAGING_CHECKS),
        "fct_team_match": (lambda: m.team_rows, STAGING_CHECKS + FACT_CHECKS),
        "league_table": (m.standings, STAGING_CHECKS + FACT_CHECKS + ["check_team_rows_double"]),
    }
    written = []
    for name, (compute, guards) in tables.items():
        if failed.isdisjoint(guards):
            write_table(compute(), f"{folder}/{name}")
            written.append(name)
        else:
            log.warning("table %s not written: %s failed", name, ", ".join(sorted(failed.intersection(guards))))
    return written


@dataclass
class Model:
    """A model: how to compute it from the published tables, its parents, and its checks."""

    name: str
    compute: Callable[[dict[str, DataFrame]], DataFrame]
    parents: list[str] = field(default_factory=list)
    checks: Callable[[dict[str, DataFrame]], dict[str, DataFrame]] = lambda tables: {}


def run_models(
    spark: SparkSession, models: list[Model], folder: str, gate_open: bool = True
) -> tuple[list[tuple], dict[str, DataFrame]]:
    """Build ``models`` in the given (dependency) order.

    A model is skipped when the gate is closed or when any ancestor was skipped or has a failing check;
    a model's own failing checks skip only its descendants. Returns one report row per model and the
    published tables by name.
    """
    published: dict[str, DataFrame] = {}
    blocked: set[str] = set()
    report = []
    for model in models:
        if not gate_open or any(p in blocked for p in model.parents):
            blocked.add(model.name)
            report.append((model.name, "skipped", None, None))
            log.warning("model %s skipped", model.name)
            continue
        table = write_table(model.compute(published), f"{folder}/{model.name}")
        published[model.name] = table
        found = model.checks(published)
        failed = 0
        if found:
            counts = run_checks(found).collect()
            failed = sum(1 for r in counts if r["failures"] > 0)
            for r in counts:
                if r["failures"] > 0:
                    log.warning("model %s: check %s failed with %d rows", model.name, r["check_name"], r["failures"])
        if failed:
            blocked.add(model.name)
        report.append((model.name, "written", table.count(), failed))
    return report, published


def _staged_models(tables: dict[str, DataFrame]) -> Models:
    return Models(
        staged=tables.get("stage_matches"),
        seasons=tables.get("season_dimension"),
        teams=tables.get("team_dimension"),
        facts=tables.get("match_facts"),
        team_rows=tables.get("team_matches"),
    )


def warehouse_models(
    staged: Callable[[], DataFrame],
    facts: Callable[[dict[str, DataFrame]], DataFrame],
    published_standings: DataFrame,
    leagues: list[str] = DEFAULT_LEAGUES,
    min_rows: int = 1500,
    current_season: str = "2627",
    extra_fact_checks: Callable[[dict[str, DataFrame]], dict[str, DataFrame]] | None = None,
) -> list[Model]:
    """The warehouse's models and checks: staging, dimensions, facts, team rows, form and standings."""

    def m(tables: dict[str, DataFrame]) -> Models:
        return _staged_models(tables)

    def staging_checks(t):
        s = t["stage_matches"]
        return {
            **quality.staging_row_checks(m(t)),
            "accepted_div_code": check_ops.accepted_values(s, "div_code", leagues),
            "accepted_full_time_result": check_ops.accepted_values(s, "full_time_result", quality.RESULT_CODES),
            "unique_match_key": check_ops.unique(s, "match_key"),
        }

    def fact_checks(t):
        found = {
            "check_relationships": quality.check_relationships(m(t)),
            **quality.fact_row_checks(m(t)),
            "check_season_size": quality.check_season_size(m(t), min_rows, current_season),
        }
        if extra_fact_checks:
            found.update(extra_fact_checks(t))
        return found

    def team_row_checks(t):
        return {
            "accepted_result": check_ops.accepted_values(t["team_matches"], "result", quality.RESULT_LABELS),
            "check_team_rows_double": quality.check_team_rows_double(m(t)),
        }

    def standings_checks(t):
        return {
            "check_league_balance": quality.check_league_balance(t["league_table"]),
            "reconcile_standings": quality.reconcile_standings(
                t["league_table"], t["team_dimension"], published_standings
            ),
        }

    return [
        Model("stage_matches", lambda t: staged(), [], staging_checks),
        Model(
            "season_dimension",
            lambda t: marts.season_dimension(t["stage_matches"]),
            ["stage_matches"],
            lambda t: {"unique_season_key": check_ops.unique(t["season_dimension"], "season_key")},
        ),
        Model(
            "team_dimension",
            lambda t: marts.team_dimension(t["stage_matches"]),
            ["stage_matches"],
            lambda t: {
                "unique_team_key": check_ops.unique(t["team_dimension"], "team_key"),
                "unique_team_name": check_ops.unique(t["team_dimension"], "team_name"),
            },
        ),
        Model("match_facts", facts, ["stage_matches", "team_dimension"], fact_checks),
        Model("team_matches", lambda t: marts.team_matches(t["match_facts"]), ["match_facts"], team_row_checks),
        Model("team_form", lambda t: marts.team_form(t["team_matches"]), ["team_matches"]),
        Model("league_table", lambda t: marts.league_table(t["team_matches"]), ["team_matches"], standings_checks),
    ]


def build_report(spark: SparkSession, report: list[tuple]) -> DataFrame:
    return spark.createDataFrame(report, BUILD_REPORT_SCHEMA)


def log_fact_build(
    published: dict[str, DataFrame], log_path: str, target: str, invocation_id: str, logged_at: dt.datetime
) -> None:
    """Append the build-log row of the fact table when it was written."""
    if "match_facts" in published:
        append_build_log(published["match_facts"], log_path, target, "fct_match", invocation_id, logged_at)


def gate_open(freshness: DataFrame) -> tuple[bool, str, int | None]:
    """Read the one-row freshness result: whether the build may run, the status and the age in hours."""
    row = freshness.first()
    return row["status"] != "error", row["status"], row["age_hours"]
