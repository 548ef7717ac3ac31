"""Runnable jobs: each takes a session and the folder holding the input tables and returns a DataFrame.

Inputs are Parquet tables named ``landed_matches`` (the raw table), ``late_loads`` (slices landed after the
last build), ``fetched_files`` (downloads of a load run) and ``published_standings`` (the publisher's
tables). Jobs that publish or rewrite tables write them under a fresh folder inside the session's shared
checkpoint folder and return the rows read back. A published table keeps its name; it moves to the new folder.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions import (
    hashed_key,
    is_season_code,
    lenient_double,
    lenient_int,
    match_points as points_for,
    parse_day_first,
    result_label,
    season_end,
    season_label,
    season_start,
    season_start_year,
)
from touchline.operators import profiles
from touchline.operators import upsert as upsert_ops
from touchline.operators.checks import run_checks
from touchline.operators.dedupe import keep_latest as keep_latest_rows
from touchline.operators.slices import replace_slices as replace_slice_rows
from touchline.plans import (
    build,
    corrections,
    environments,
    forecast,
    history,
    ingest,
    marts,
    outlook,
    profiles as match_profiles,
    quality,
    quarantine,
    ratings,
    seasons,
    undo,
)
from touchline.plans import incremental as incremental_plan
from touchline.plans.incremental import LateRun, full_refresh_into, late_run, merge_into
from touchline.plans.staging import MATCH_IDENTITY, typed_rows
from touchline.plans.staging import stage_matches as stage
from touchline.plans.warehouse import full_build, models_from_staged
from touchline.schemas import ARCHIVE_SCHEMA, COUNT_COLUMNS, DEFAULT_LEAGUES, ODDS_COLUMNS
from touchline.session import new_work_folder
from touchline.sources import downloads, tables
from touchline.sources.inputs import read_fetched_files, read_published_standings, read_raw, table_path
from touchline.sources.partitioned import PartitionedTable
from touchline.sources.raw_table import RawTable, create_database, many_leagues
from touchline.streaming import fact_merge, file_ingest

log = logging.getLogger(__name__)

UTC = dt.timezone.utc
# The moment the scheduled run of these inputs starts, and the previous night's build.
RUN_TIME = dt.datetime(2027, 1, 10, 6, 0, 0, tzinfo=UTC)
PREVIOUS_BUILD_TIME = dt.datetime(2027, 1, 9, 6, 0, 0, tzinfo=UTC)
AS_OF = RUN_TIME
CURRENT_SEASON = "2627"
BACKFILL_SEASONS = ["1920", "2021", "2122", "2223", "2324", "2425", "2526", "2627", "9999"]
CURRENT_SEASON_START = dt.date(2026, 7, 1)

FACT_HASHES = ["match_key", "home_team_key", "away_team_key"]
TEAM_ROW_HASHES = ["team_match_key", "match_key", "team_key", "opponent_key"]


def _landed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, table_path(data_dir, "landed_matches"))


def _late(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, table_path(data_dir, "late_loads"))


# ---------------------------------------------------------------- column rules


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw date text of the landed and late tables with the date it parses to."""
    texts = (
        _landed(spark, data_dir)
        .select("date_raw")
        .unionByName(_late(spark, data_dir).select("date_raw"))
        .where(F.col("date_raw").isNotNull())
        .distinct()
    )
    return texts.select("date_raw", parse_day_first("date_raw").alias("match_date"))


def season_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct season code of the raw table and the downloads, validated, with its date window."""
    fetched = read_fetched_files(spark, table_path(data_dir, "fetched_files")).select("season")
    codes = _landed(spark, data_dir).select("season").unionByName(fetched).distinct()
    valid = is_season_code("season")
    return codes.select(
        "season",
        valid.alias("valid"),
        season_start("season").alias("window_start"),
        season_end("season").alias("window_end"),
        F.when(valid, season_start_year("season")).alias("season_start_year"),
        F.when(valid, season_label("season")).alias("season_label"),
    )


def match_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points and W/D/L labels each distinct full-time result code earns, NULL included."""
    codes = _landed(spark, data_dir).select("ft_result").distinct()
    return codes.select(
        "ft_result",
        points_for("ft_result", "home").alias("home_points"),
        points_for("ft_result", "away").alias("away_points"),
    ).select("*", result_label("home_points").alias("home_label"), result_label("away_points").alias("away_label"))


def typed_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw statistic and odds text per column with its lenient INT or DOUBLE value."""
    raw = _landed(spark, data_dir)
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in COUNT_COLUMNS + ODDS_COLUMNS]
    values = raw.select(F.inline(F.array(*cells))).where(F.col("raw_value").isNotNull()).distinct()
    is_count = F.col("column_name").isin(COUNT_COLUMNS)
    return values.select(
        "column_name",
        "raw_value",
        F.when(is_count, lenient_int("raw_value")).alias("int_value"),
        F.when(~is_count, lenient_double("raw_value")).alias("double_value"),
    )


# ---------------------------------------------------------------- staging


def stage_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, cleaned and deduplicated matches of the landed raw table, keyed by a hash."""
    return stage(_landed(spark, data_dir))


def keep_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest-loaded raw row of each dated match with the number of landed rows it stands for."""
    dated = (
        typed_rows(_landed(spark, data_dir))
        .where(F.col("match_date").isNotNull())
        .select(*MATCH_IDENTITY, "season", "div_code", "_loaded_at", "_source_file")
    )
    return keep_latest_rows(dated, keys=MATCH_IDENTITY, order_by=["_loaded_at"], count_as="rows_for_key")


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hashed match, team and team-match keys of every staged match."""
    staged = stage(_landed(spark, data_dir))
    keyed = staged.select(
        "match_key",
        "match_date",
        "home_team",
        "away_team",
        hashed_key("home_team").alias("home_key"),
        hashed_key("away_team").alias("away_key"),
    )
    return keyed.select(
        "*",
        hashed_key("match_key", "home_key").alias("home_team_match_key"),
        hashed_key("match_key", "away_key").alias("away_team_match_key"),
    )


# ---------------------------------------------------------------- marts


def team_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per team name with its key and first and last match dates.

    Other loads of a match have the same date and teams, so the latest need not be picked first.
    """
    return marts.team_dimension(typed_rows(_landed(spark, data_dir)).where(F.col("match_date").isNotNull()))


def season_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per staged season with start year and label."""
    return marts.season_dimension(stage(_landed(spark, data_dir), ["season"]))


def match_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full build of the fact table, written clustered on (match_date, div_code) and logged."""
    work = new_work_folder(spark, "match_facts")
    facts = full_build(_landed(spark, data_dir)).facts
    written = tables.write_clustered(facts, f"{work}/fct_match", ["match_date", "div_code"], FACT_HASHES)
    tables.append_build_log(written, f"{work}/pipeline_log", "dev", "fct_match", "full-build", RUN_TIME)
    return written


def team_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two team rows per match fact, written clustered on (match_date, team_key)."""
    work = new_work_folder(spark, "team_matches")
    rows = full_build(_landed(spark, data_dir)).team_rows
    return tables.write_clustered(rows, f"{work}/fct_team_match", ["match_date", "team_key"], TEAM_ROW_HASHES)


def _results(spark: SparkSession, data_dir: str, *more: str):
    """Models of the results alone: match statistics, and odds if not among ``more``, stay unread."""
    return full_build(_landed(spark, data_dir), marts.RESULT_COLUMNS + list(more))


def _stored_results(spark: SparkSession, data_dir: str, work: str):
    """``_results`` over staging written once, for jobs that derive several tables from it."""
    staged = stage(_landed(spark, data_dir), marts.RESULT_COLUMNS)
    return models_from_staged(tables.write_table(staged, f"{work}/stg_matches"))


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, season totals to date and position on the day for every team-match, written as a table."""
    work = new_work_folder(spark, "team_form")
    form = _results(spark, data_dir).form()
    return tables.write_table(form, f"{work}/fct_team_form")


def rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points and goals over each team's previous five matches, excluding the current one."""
    rows = _results(spark, data_dir).team_rows
    form = marts.rolling_form(rows.select("team_match_key", "team_key", "match_date", "match_key", "is_home", "points", "goals_for", "goals_against"))
    return form.select(
        "team_match_key", "is_home", "points_last_5", "goals_for_last_5", "goals_against_last_5", "matches_in_window"
    )


def season_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running season points, goal difference and matches played, including the current match."""
    rows = _results(spark, data_dir).team_rows
    return marts.season_to_date(rows).select(
        "team_match_key", "is_home", "season_points", "season_gd", "matches_played_season"
    )


def position_on_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of each team among the teams of its league-season that played the same date."""
    rows = _results(spark, data_dir).team_rows
    return marts.position_on_date(marts.season_to_date(rows)).select("team_match_key", "is_home", "position_on_date")


def league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standings for every season and league, written as the standings table."""
    work = new_work_folder(spark, "league_table")
    standings = _results(spark, data_dir).standings()
    return tables.write_table(standings, f"{work}/league_table")


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head-to-head record of every ordered pair of teams, published as a table."""
    work = new_work_folder(spark, "head_to_head")
    h2h = _stored_results(spark, data_dir, work).head_to_head()
    return tables.publish_table(h2h, "h2h", f"{work}/h2h")


def home_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home minus away points per game per team, league and season, published as a table."""
    work = new_work_folder(spark, "home_advantage")
    table = _results(spark, data_dir).home_advantage()
    return tables.publish_table(table, "home_advantage", f"{work}/home_advantage")


# ---------------------------------------------------------------- seasons, teams and forecasts


def standings_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full table of every league-season after each of its match days."""
    return seasons.standings_by_date(_results(spark, data_dir).team_rows)


def missing_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixtures of completed league-seasons that are absent or present more than once."""
    return seasons.missing_fixtures(_results(spark, data_dir).facts, CURRENT_SEASON)


def team_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest unbeaten and winless runs of each team in each season."""
    return seasons.team_streaks(_results(spark, data_dir).team_rows)


def team_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's strength in its league-season, from goal margins."""
    return ratings.team_ratings(_results(spark, data_dir).facts)


def match_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both teams' form, rest, season record and past meetings beside each match, written as the feature table."""
    work = new_work_folder(spark, "match_features")
    return tables.write_table(forecast.match_features(_results(spark, data_dir).facts), f"{work}/match_features")


def match_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chances of a home win, draw and away win for each match of the current season, learned from past ones."""
    work = new_work_folder(spark, "match_forecast")
    facts = tables.write_table(_results(spark, data_dir, *forecast.ODDS).facts, f"{work}/fct_match")
    features = tables.write_table(forecast.match_features(facts), f"{work}/match_features")
    return forecast.match_forecast(facts, features, CURRENT_SEASON, CURRENT_SEASON_START)


def season_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's expected final points and position in the current season, and its chance of finishing first."""
    return outlook.season_outlook(_results(spark, data_dir).facts, CURRENT_SEASON)


def referee_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards, fouls and home win rate of each referee in each league-season."""
    return match_profiles.referee_profile(full_build(_landed(spark, data_dir)).facts)


def odds_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities implied by odds against how often each outcome occurred, per league."""
    return match_profiles.odds_calibration(_results(spark, data_dir, *forecast.ODDS).facts)


def match_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each match over all loads, written as the history table."""
    work = new_work_folder(spark, "match_versions")
    loads = _landed(spark, data_dir).unionByName(_late(spark, data_dir))
    return tables.write_clustered(history.match_versions(loads), f"{work}/match_history", ["match_date", "div_code"], FACT_HASHES)


def quarantine_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table built from the rows that break no rule, with everything downstream; bad rows are set aside."""
    work = new_work_folder(spark, "quarantine_build")
    good, bad = quarantine.route_rows(_landed(spark, data_dir), f"{work}/judged_rows")
    tables.publish_table(bad, "quarantined_matches", f"{work}/quarantined_matches")
    return _rebuild(good, work, "quarantine-build")


def source_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value that the publisher changed in matches already loaded, with the old and the new one."""
    return corrections.source_corrections(_landed(spark, data_dir), _late(spark, data_dir))


def _rebuild(raw: DataFrame, work: str, run: str) -> DataFrame:
    """Write the fact table over ``raw`` and everything downstream of it, and log the build; returns the facts."""
    facts = tables.write_clustered(full_build(raw).facts, f"{work}/fct_match", ["match_date", "div_code"], FACT_HASHES)
    tables.append_build_log(facts, f"{work}/pipeline_log", "dev", "fct_match", run, RUN_TIME)
    team_rows = tables.write_clustered(marts.team_matches(facts), f"{work}/fct_team_match", ["match_date", "team_key"], TEAM_ROW_HASHES)
    tables.write_table(marts.team_form(team_rows), f"{work}/fct_team_form")
    tables.write_table(marts.league_table(team_rows), f"{work}/league_table")
    return facts


# ---------------------------------------------------------------- data quality




def _models(spark: SparkSession, data_dir: str):
    return _results(spark, data_dir, "odds_home")


def _published(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_published_standings(spark, table_path(data_dir, "published_standings"))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged matches NULL in a required column."""
    return quality.check_not_null(_models(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated key values in staging, dimensions, facts and team rows."""
    return quality.check_unique(_models(spark, data_dir))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """League codes, result codes and W/D/L labels outside their accepted lists."""
    return quality.check_accepted_values(_models(spark, data_dir))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose season or team key has no dimension row."""
    return quality.check_relationships(_models(spark, data_dir))


def check_same_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged matches of a team against itself."""
    return quality.check_same_team(_models(spark, data_dir))


def check_goals_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts with home goals outside 0..15."""
    return quality.check_goals_range(_models(spark, data_dir))


def check_odds_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts with home odds outside 1.0..100."""
    return quality.check_odds_range(_models(spark, data_dir))


def check_season_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed seasons with fewer than 1,500 fact rows."""
    return quality.check_season_size(_models(spark, data_dir), 1500, CURRENT_SEASON)


def check_team_rows_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row when team rows are not twice the fact rows."""
    return quality.check_team_rows_double(_models(spark, data_dir))


def check_league_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """League-seasons whose wins and losses or goals for and against do not balance."""
    return quality.check_league_balance(_models(spark, data_dir).standings())


def check_dates_in_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts dated outside the season they carry."""
    return quality.check_dates_in_season(_models(spark, data_dir))


def reconcile_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between computed standings and the publisher's tables."""
    m = _models(spark, data_dir)
    return quality.reconcile_standings(m.standings(), m.teams, _published(spark, data_dir))


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long before the run the raw table was last loaded: pass, warn or error."""
    return quality.source_freshness(_landed(spark, data_dir), AS_OF)


def event_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest match date per league in the current season after the late slices replaced theirs."""
    raw = replace_slice_rows(_landed(spark, data_dir), _late(spark, data_dir))
    return quality.event_freshness(stage(raw, ["season", "div_code", "match_date"]), CURRENT_SEASON, AS_OF.date())


def slice_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per raw slice and how many fill kick-off time, referee, odds and shots."""
    return profiles.fill_profile(
        _landed(spark, data_dir),
        ["season", "div_code"],
        {"time_filled": "time_raw", "referee_filled": "referee", "odds_filled": "odds_home", "shots_filled": "home_shots"},
    )


def check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole data-quality suite over the full build: failures and status per check.

    Staging is written once and everything is checked from it. Then the tables are written that no failed check
    of an earlier table blocks.
    """
    work = new_work_folder(spark, "check_report")
    m = models_from_staged(tables.write_table(stage(_landed(spark, data_dir)), f"{work}/stg_matches"))
    found = run_checks(quality.suite(m, m.standings(), _published(spark, data_dir)))
    report = tables.write_table(found, f"{work}/check_report")
    failed = {r["check_name"] for r in report.where("status = 'fail'").collect()}
    build.write_checked(m, failed, work)
    return report


def wrong_season_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw slices holding rows dated outside the season they were loaded under."""
    return profiles.rows_outside_season(_landed(spark, data_dir))


def duplicate_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines repeating another line exactly, counted per landed file."""
    return profiles.repeated_lines(_landed(spark, data_dir), ["season", "div_code", "_source_file"]).select(
        "season", "div_code", "_source_file", "lines", "distinct_lines", "extra_copies"
    )


# ---------------------------------------------------------------- raw slices and incremental builds


def _run_database(spark: SparkSession, label: str) -> tuple[str, str]:
    """A fresh database for one run's tables, located in the shared work folder."""
    work = new_work_folder(spark, label)
    db = f"touchline_{label}_{work.rsplit('-', 1)[1]}"
    create_database(spark, db, f"{work}/warehouse")
    return db, work


def _raw_table_from(spark: SparkSession, db: str, rows: DataFrame, by_league: bool = False) -> RawTable:
    """``rows`` as a raw table. Many leagues share partitions, unless each is to have its own with ``by_league``."""
    table = RawTable.create(spark, f"{db}.raw_matches", grouped=not by_league and many_leagues(rows))
    table.replace_slices(rows)
    return table


def replace_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table after the late slices overwrote theirs; every other slice is untouched."""
    db, _ = _run_database(spark, "replace_slices")
    table = _raw_table_from(spark, db, _landed(spark, data_dir))
    table.replace_slices(_late(spark, data_dir))
    return table.read()


def purge_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table after dropping the slices that hold rows outside their season."""
    db, _ = _run_database(spark, "purge_slices")
    landed = _landed(spark, data_dir)
    table = _raw_table_from(spark, db, landed)
    table.purge(profiles.rows_outside_season(landed))
    return table.read()


def undo_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table after the late slices of the current season proved bad and were undone; the others stay."""
    db, work = _run_database(spark, "undo_load")
    raw = _raw_table_from(spark, db, _landed(spark, data_dir))
    loads = undo.ReversibleLoads(raw, f"{work}/replaced")
    loads.apply("late", _late(spark, data_dir))
    loads.undo("late", F.col("season") == CURRENT_SEASON)
    return _rebuild(raw.read(), work, "undo-load")


def _late_run(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> LateRun:
    return late_run(_landed(spark, data_dir), _late(spark, data_dir), lookback_days=3, columns=columns)


def _late_results(spark: SparkSession, data_dir: str) -> LateRun:
    """``_late_run`` of the results alone: match statistics and odds stay unread."""
    return _late_run(spark, data_dir, [*marts.RESULT_COLUMNS, "_loaded_at"])


def since_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts of the late run loaded after the previous table's latest load minus three days."""
    return _late_run(spark, data_dir).changes


def _merged_table(spark: SparkSession, data_dir: str, label: str) -> tuple[PartitionedTable, str]:
    """The previous facts built over the landed table, then the late run merged into them."""
    db, work = _run_database(spark, label)
    table = incremental_plan.fact_table(spark, f"{db}.fct_match", many_leagues(_landed(spark, data_dir)))
    log_path = f"{work}/pipeline_log"
    full_refresh_into(table, _landed(spark, data_dir), f"{work}/staging/full", log_path, "dev", "run-1", PREVIOUS_BUILD_TIME)
    raw = replace_slice_rows(_landed(spark, data_dir), _late(spark, data_dir))
    ledger = incremental_plan.MergeLedger(spark, f"{work}/_merges")
    merge_into(table, raw, f"{work}/staging/merge", 3, log_path, "dev", "run-2", RUN_TIME, ledger)
    return table, log_path


def incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table after merging the late run's changes by match key, written and logged."""
    table, _ = _merged_table(spark, data_dir, "incremental_upsert")
    return table.read()


def upsert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source, updated and inserted row counts of the late run's merge."""
    return _late_results(spark, data_dir).counts()


def full_refresh_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table rebuilt from scratch after the late slices replaced theirs, published."""
    work = new_work_folder(spark, "full_refresh_facts")
    facts = _late_run(spark, data_dir).full_refresh()
    return tables.publish_table(facts, "fct_match", f"{work}/fct_match")


def incremental_vs_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match keys where the incremental merge and a full refresh disagree."""
    run = _late_run(spark, data_dir)
    return incremental_plan.incremental_vs_full_refresh(run.merged(), run.full_refresh())


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged fact rows whose match no longer exists in staging."""
    run = _late_results(spark, data_dir)
    return incremental_plan.orphan_facts(run.merged(), run.staged())


def standings_change_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standings values that moved when the late run was merged."""
    run = _late_results(spark, data_dir)
    return incremental_plan.standings_change(run.previous, run.merged())


def check_fact_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row when the merged fact table's count differs from the staged match count."""
    run = _late_results(spark, data_dir)
    return incremental_plan.fact_count_check(run.merged(), run.staged())


def build_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The build log after the full build and the late run's merge: one row per build."""
    _, log_path = _merged_table(spark, data_dir, "build_log")
    return tables.read_build_log(spark, log_path)


# ---------------------------------------------------------------- ingest of downloaded files


def _fetched(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_fetched_files(spark, table_path(data_dir, "fetched_files"))


def screen_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per download: length, usable or not, and whether it is its slice's effective download."""
    return downloads.screen_files(_fetched(spark, data_dir)).select(
        "file_id", "season", "div_code", "status", "chars", "usable", "effective"
    )


def read_source_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw text rows parsed from every usable download under the fixed raw column names."""
    return downloads.read_source_csv(_fetched(spark, data_dir))


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable download's header against the raw mapping: missing, extra and reordered columns."""
    return downloads.header_drift(_fetched(spark, data_dir))


def slice_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per readable requested slice: its dated rows, date range, and whether all dates lie in season."""
    return ingest.slice_guard(ingest.plan_load(_fetched(spark, data_dir)))


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One verdict per requested slice of the load run, with row and date counts; a failed run is logged as one."""
    work = new_work_folder(spark, "load_report")
    report = tables.write_table(ingest.load_report(ingest.plan_load(_fetched(spark, data_dir))), f"{work}/load_report")
    ingest.report_outcome(report, RUN_TIME.isoformat())
    return report


def _load_into_raw(spark: SparkSession, data_dir: str, files: DataFrame, label: str, expected: DataFrame | None = None, by_league: bool = False):
    db, work = _run_database(spark, label)
    raw = _raw_table_from(spark, db, _landed(spark, data_dir), by_league)
    result = ingest.load_slices(
        spark,
        files,
        raw,
        RUN_TIME,
        f"{work}/landing",
        f"{work}/archive",
        ingest.RunLedger(spark, f"{work}/_ledger"),
        expected=expected,
    )
    return raw, work, result


def load_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table after the daily load and backfill replaced each loaded slice."""
    raw, _, _ = _load_into_raw(spark, data_dir, _fetched(spark, data_dir), "load_slices", by_league=True)
    return raw.read()


def backfill_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a list of seasons for every known league, and say how each season went.

    Codes are validated first, so nothing is read for a malformed one. A league without a download counts as skipped.
    """
    wanted = spark.createDataFrame([(season,) for season in BACKFILL_SEASONS], "season string")
    valid = wanted.where(is_season_code("season"))
    leagues = _landed(spark, data_dir).select("div_code").distinct()
    # Seasons are few, so each league carries the list of them.
    expected = leagues.select(F.explode(valid.agg(F.collect_set("season")).scalar()).alias("season"), "div_code")
    files = _fetched(spark, data_dir).join(expected, ["season", "div_code"], "left_semi")
    _, work, result = _load_into_raw(spark, data_dir, files, "backfill_seasons", expected)
    outcomes = tables.write_table(ingest.season_outcomes(result.report, wanted), f"{work}/season_outcomes")
    for row in outcomes.where("status <> 'ok'").orderBy("season").collect():
        log.error("backfill of season %s: %s", row["season"], row["status"])
    return outcomes


def write_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded slices as landed: Parquet partitioned by season and league, read back."""
    work = new_work_folder(spark, "write_landing")
    plan = ingest.plan_load(_fetched(spark, data_dir))
    ingest.land(plan, RUN_TIME, f"{work}/landing")
    return ingest.read_landing(spark, f"{work}/landing")


def archive_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The original text of every loaded file, one record per season and league, read back."""
    work = new_work_folder(spark, "archive_source")
    ingest.archive(ingest.plan_load(_fetched(spark, data_dir)), f"{work}/archive")
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(f"{work}/archive").select("season", "div_code", "url", "text", "chars")


def backfill_merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updated and inserted matches when the raw table restaged after the load is merged into the facts."""
    work = new_work_folder(spark, "backfill_merge_counts")
    landed = _landed(spark, data_dir)
    columns = [*marts.RESULT_COLUMNS, "_loaded_at"]
    previous = full_build(landed, columns).facts
    # The counts need the loaded rows several times; the files are parsed once.
    loaded = tables.write_table(ingest.plan_load(_fetched(spark, data_dir)).stamped_rows(RUN_TIME), f"{work}/loaded")
    changes = incremental_plan.recent_facts(replace_slice_rows(landed, loaded), previous, lookback_days=3, columns=columns)
    return upsert_ops.upsert_counts(previous, tables.write_table(changes, f"{work}/changes"), ["match_key"])


# ---------------------------------------------------------------- nightly builds and publishing


def _warehouse_build(spark: SparkSession, data_dir: str, work: str) -> tuple[list, dict]:
    landed = _landed(spark, data_dir)
    open_, _, _ = build.gate_open(quality.source_freshness(landed, AS_OF))
    models = build.warehouse_models(
        staged=lambda: stage(landed),
        facts=lambda t: marts.match_facts(t["stage_matches"]),
        published_standings=_published(spark, data_dir),
    )
    report, published = build.run_models(spark, models, f"{work}/models", gate_open=open_)
    build.log_fact_build(published, f"{work}/pipeline_log", "dev", "nightly", RUN_TIME)
    return report, published


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nightly full build under the freshness gate and the checks: one status row per model."""
    work = new_work_folder(spark, "warehouse_build")
    report, _ = _warehouse_build(spark, data_dir, work)
    return build.build_report(spark, report)


def _incremental_build(spark: SparkSession, new_raw: DataFrame, previous_raw: DataFrame, published_standings: DataFrame, work: str):
    """Merge recent loads of ``new_raw`` into facts built from ``previous_raw``, rebuild everything downstream."""
    open_, _, _ = build.gate_open(quality.source_freshness(new_raw, AS_OF))
    db = f"touchline_build_{work.rsplit('-', 1)[1]}"
    create_database(spark, db, f"{work}/warehouse")
    table = incremental_plan.fact_table(spark, f"{db}.fct_match", many_leagues(previous_raw))
    log_path = f"{work}/pipeline_log"

    def merged_facts(tables: dict) -> DataFrame:
        full_refresh_into(table, previous_raw, f"{work}/staging/full", log_path, "dev", "previous", PREVIOUS_BUILD_TIME)
        ledger = incremental_plan.MergeLedger(spark, f"{work}/_merges")
        merge_into(table, new_raw, f"{work}/staging/merge", 3, log_path, "dev", "incremental", RUN_TIME, ledger)
        return table.read()

    def fact_count(tables: dict) -> dict:
        return {"check_fact_count": incremental_plan.fact_count_check(tables["match_facts"], tables["stage_matches"])}

    models = build.warehouse_models(
        staged=lambda: stage(new_raw),
        facts=merged_facts,
        published_standings=published_standings,
        extra_fact_checks=fact_count,
    )
    return build.run_models(spark, models, f"{work}/models", gate_open=open_)


def environment_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far a development copy built before the late slices landed has drifted from production."""
    db, work = _run_database(spark, "environments")
    facts, _ = _merged_table(spark, data_dir, "environment_facts")
    dev = environments.publish_environment(f"{db}_dev", stage(_landed(spark, data_dir)), work)
    raw = replace_slice_rows(_landed(spark, data_dir), _late(spark, data_dir))
    prod = environments.publish_environment(f"{db}_prod", stage(raw), work, facts.read())
    return tables.write_table(environments.environment_diff(dev, prod), f"{work}/environment_diff")


def incremental_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nightly build after late slices landed: merged facts, everything downstream rebuilt, checked."""
    work = new_work_folder(spark, "incremental_build")
    new_raw = replace_slice_rows(_landed(spark, data_dir), _late(spark, data_dir))
    report, _ = _incremental_build(spark, new_raw, _landed(spark, data_dir), _published(spark, data_dir), work)
    return build.build_report(spark, report)


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduled job: load the current season's files, gate on freshness, run the incremental build."""
    files = _fetched(spark, data_dir).where(F.col("season") == CURRENT_SEASON)
    expected = spark.createDataFrame([(CURRENT_SEASON, league) for league in DEFAULT_LEAGUES], "season string, div_code string")
    raw, work, result = _load_into_raw(spark, data_dir, files, "daily_run", expected)
    loaded_raw = raw.read()
    steps = [("load", "failed" if result.failed else "ok", result.loaded_slices.count())]
    fresh_open, fresh_status, age = build.gate_open(quality.source_freshness(loaded_raw, AS_OF))
    steps.append(("freshness", fresh_status, age))
    if result.failed or not fresh_open:
        steps.append(("build", "not_run", 0))
    else:
        report, _ = _incremental_build(spark, loaded_raw, _landed(spark, data_dir), _published(spark, data_dir), work)
        written = sum(1 for r in report if r[1] == "written")
        steps.append(("build", "ok" if written == len(report) else "partial", written))
    return spark.createDataFrame(steps, "step string, status string, detail bigint")


def notebook_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish head-to-head records and home advantage, replacing both tables, and count them back."""
    work = new_work_folder(spark, "notebook_marts")
    m = _stored_results(spark, data_dir, work)
    h2h = tables.publish_table(m.head_to_head(), "h2h", f"{work}/h2h")
    advantage = tables.publish_table(m.home_advantage(), "home_advantage", f"{work}/home_advantage")
    counts = h2h.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("h2h").alias("table_name"), "row_count")
    counts = counts.unionByName(
        advantage.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("home_advantage").alias("table_name"), "row_count")
    )
    return counts


def publish_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """League standings published under a table name, replacing any earlier table, and read by name."""
    work = new_work_folder(spark, "publish_table")
    standings = _results(spark, data_dir).standings()
    return tables.publish_table(standings, "league_table", f"{work}/league_table")


def clustered_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table rewritten range-clustered and sorted on (match_date, div_code), read back."""
    work = new_work_folder(spark, "clustered_write")
    facts = full_build(_landed(spark, data_dir)).facts
    return tables.write_clustered(facts, f"{work}/fct_match", ["match_date", "div_code"], FACT_HASHES)


# ---------------------------------------------------------------- streaming


def stream_fact_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table after streaming the late slices' rows into it, upserting each match by key."""
    db, work = _run_database(spark, "stream_fact_merge")
    table = fact_merge.streamed_fact_table(spark, f"{db}.fct_match", many_leagues(_landed(spark, data_dir)))
    query = fact_merge.start_fact_merge(
        spark, table_path(data_dir, "late_loads"), table, f"{work}/checkpoint", full_build(_landed(spark, data_dir)).facts
    )
    query.awaitTermination()
    return fact_merge.read_facts(table)


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table after streaming every download into it file by file."""
    db, work = _run_database(spark, "stream_file_ingest")
    raw = _raw_table_from(spark, db, _landed(spark, data_dir))
    query = file_ingest.start_file_ingest(
        spark, table_path(data_dir, "fetched_files"), raw, f"{work}/checkpoint", f"{work}/verdicts"
    )
    query.awaitTermination()
    return raw.read()
