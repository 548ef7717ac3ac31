"""The warehouse's data-quality suite: each check applied to the models it guards."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators import checks
from touchline.plans import marts
from touchline.plans.warehouse import Models
from touchline.schemas import DEFAULT_LEAGUES

REQUIRED_STAGED_COLUMNS = [
    "match_key",
    "season",
    "match_date",
    "home_team",
    "away_team",
    "home_goals",
    "away_goals",
    "full_time_result",
]
RESULT_CODES = ["H", "D", "A"]
RESULT_LABELS = ["W", "D", "L"]
GOALS_RANGE = (0, 15)
ODDS_RANGE = (1.0, 100.0)


def check_not_null(m: Models) -> DataFrame:
    """Staged matches NULL in a required column: one row per (column_name, match_key)."""
    return checks.not_null(m.staged, REQUIRED_STAGED_COLUMNS, "match_key")


def _labelled(df: DataFrame, table: str, column: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "occurrences")


def check_unique(m: Models) -> DataFrame:
    """Key values occurring more than once in staging, the dimensions, the facts and the team rows."""
    parts = [
        _labelled(checks.unique(m.staged, "match_key"), "stage_matches", "match_key"),
        _labelled(checks.unique(m.teams, "team_key"), "team_dimension", "team_key"),
        _labelled(checks.unique(m.teams, "team_name"), "team_dimension", "team_name"),
        _labelled(checks.unique(m.seasons, "season_key"), "season_dimension", "season_key"),
        _labelled(checks.unique(m.facts, "match_key"), "match_facts", "match_key"),
        _labelled(checks.unique(m.team_rows, "team_match_key"), "team_matches", "team_match_key"),
    ]
    return reduce(DataFrame.unionByName, parts)


def check_accepted_values(m: Models, leagues: list[str] = DEFAULT_LEAGUES) -> DataFrame:
    """Distinct values outside the accepted league codes, result codes and W/D/L labels."""
    parts = [
        _labelled(checks.accepted_values(m.staged, "div_code", leagues), "stage_matches", "div_code"),
        _labelled(
            checks.accepted_values(m.staged, "full_time_result", RESULT_CODES), "stage_matches", "full_time_result"
        ),
        _labelled(checks.accepted_values(m.team_rows, "result", RESULT_LABELS), "team_matches", "result"),
    ]
    return reduce(DataFrame.unionByName, parts)


def check_relationships(m: Models) -> DataFrame:
    """Fact rows whose season or team key has no parent dimension row."""

    def orphans(column: str, parent: DataFrame, field: str) -> DataFrame:
        found = checks.relationships(m.facts, column, parent, field)
        return found.select(F.lit(column).alias("column_name"), "match_key", F.col(column).alias("value"))

    return reduce(
        DataFrame.unionByName,
        [
            orphans("season", m.seasons, "season_key"),
            orphans("home_team_key", m.teams, "team_key"),
            orphans("away_team_key", m.teams, "team_key"),
        ],
    )


def check_same_team(m: Models) -> DataFrame:
    """Staged matches in which a team is recorded as playing itself."""
    return checks.columns_equal(m.staged, "home_team", "away_team").select("match_key", "home_team", "away_team")


def check_goals_range(m: Models, low: int = GOALS_RANGE[0], high: int = GOALS_RANGE[1]) -> DataFrame:
    """Facts whose home goals lie outside 0..15."""
    return checks.values_outside(m.facts, "home_goals", low, high).select("match_key", "home_goals")


def check_odds_range(m: Models, low: float = ODDS_RANGE[0], high: float = ODDS_RANGE[1]) -> DataFrame:
    """Facts whose home odds, where present, lie outside 1.0..100."""
    return checks.values_outside(m.facts, "odds_home", low, high).select("match_key", "odds_home")


def check_season_size(m: Models, min_rows: int = 1500, current_season: str = "2627") -> DataFrame:
    """Completed seasons with fewer fact rows than ``min_rows``; the season in progress is excepted."""
    done = m.facts.where(F.col("season") != current_season)
    return checks.small_groups(done, ["season"], min_rows, count_as="matches")


def check_team_rows_double(m: Models) -> DataFrame:
    """One row when team rows are not exactly twice the fact rows."""
    return checks.counts_disagree(m.team_rows, m.facts, "team_rows", "match_rows", ratio=2)


def check_league_balance(standings: DataFrame) -> DataFrame:
    """League-seasons where total wins differ from losses, or goals for from goals against."""
    return checks.unbalanced_sums(
        standings, ["season", "div_code"], [("won", "lost"), ("goals_for", "goals_against")]
    ).select("season", "div_code", "won", "lost", "goals_for", "goals_against")


def check_dates_in_season(m: Models) -> DataFrame:
    """Facts dated outside the season they carry."""
    return checks.dates_outside_season(m.facts).select("match_key", "season", "match_date")


def named_standings(standings: DataFrame, teams: DataFrame) -> DataFrame:
    return standings.join(teams.select("team_key", "team_name"), "team_key", "left")


def reconcile_standings(standings: DataFrame, teams: DataFrame, published: DataFrame) -> DataFrame:
    """Teams whose computed position, points or goal difference differ from the published table.

    Only league-seasons present in the published table are compared.
    """
    official = published.dropDuplicates(["season", "div_code", "team_name"])
    slices = official.select("season", "div_code").distinct()
    mine = named_standings(standings, teams).join(slices, ["season", "div_code"], "left_semi")
    return checks.reconcile(
        mine, official, ["season", "div_code", "team_name"], ["position", "points", "goal_difference"]
    ).select(
        "season",
        "div_code",
        "team_name",
        "my_position",
        "official_position",
        "my_points",
        "official_points",
        "my_goal_difference",
        "official_goal_difference",
    )


def source_freshness(raw: DataFrame, as_of: dt.datetime, warn_days: int = 8, error_days: int = 15) -> DataFrame:
    """Age of the raw table's latest load: pass, warn after 8 days, error after 15."""
    return checks.freshness(
        raw, "_loaded_at", as_of, dt.timedelta(days=warn_days), dt.timedelta(days=error_days)
    ).select(F.col("max__loaded_at").alias("max_loaded_at"), "age_hours", "status")


def event_freshness(
    staged: DataFrame, season: str, as_of_date: dt.date, warn_days: int = 8, error_days: int = 15
) -> DataFrame:
    """Latest match date per league in ``season`` and how many days it lies before ``as_of_date``."""
    latest = staged.where(F.col("season") == season).groupBy("div_code").agg(F.max("match_date").alias("last_match_date"))
    quiet = F.datediff(F.lit(as_of_date), F.col("last_match_date"))
    return latest.select(
        "div_code",
        "last_match_date",
        quiet.cast("int").alias("days_quiet"),
        F.when(quiet > error_days, F.lit("error")).when(quiet > warn_days, F.lit("warn")).otherwise(F.lit("pass")).alias("status"),
    )


def staging_row_checks(m: Models) -> dict[str, checks.RowCheck]:
    """Checks that look at one staged match at a time, to be counted in one pass."""
    return {
        "check_not_null": checks.RowCheck(m.staged, F.size(checks.null_columns(REQUIRED_STAGED_COLUMNS))),
        "check_same_team": checks.RowCheck(m.staged, F.col("home_team") == F.col("away_team")),
    }


def fact_row_checks(m: Models) -> dict[str, checks.RowCheck]:
    """Checks that look at one fact at a time, with the limits of the checks that list the rows."""
    return {
        "check_goals_range": checks.RowCheck(m.facts, checks.is_outside("home_goals", *GOALS_RANGE)),
        "check_odds_range": checks.RowCheck(m.facts, checks.is_outside("odds_home", *ODDS_RANGE)),
        "check_dates_in_season": checks.RowCheck(m.facts, checks.is_outside_season()),
    }


def suite(
    m: Models,
    standings: DataFrame,
    published: DataFrame,
    leagues: list[str] = DEFAULT_LEAGUES,
    min_rows: int = 1500,
    current_season: str = "2627",
) -> dict[str, DataFrame | checks.RowCheck]:
    """Every check of the warehouse, by name, for ``run_checks``."""
    return {
        **staging_row_checks(m),
        **fact_row_checks(m),
        "check_unique": check_unique(m),
        "check_accepted_values": check_accepted_values(m, leagues),
        "check_relationships": check_relationships(m),
        "check_season_size": check_season_size(m, min_rows, current_season),
        "check_team_rows_double": check_team_rows_double(m),
        "check_league_balance": check_league_balance(standings),
        "reconcile_standings": reconcile_standings(standings, m.teams, published),
    }


def standings_of(m: Models) -> DataFrame:
    return marts.league_table(m.team_rows)
