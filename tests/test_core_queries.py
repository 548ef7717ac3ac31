"""Every query with a DuckDB statement, compared with it over the same tables."""

import pytest

from touchline import jobs, duckdb_sql
from tests.support import assert_same, duck

CORE = {
    "parse_dates": duckdb_sql.PARSE_DATES,
    "season_codes": duckdb_sql.SEASON_CODES,
    "match_points": duckdb_sql.MATCH_POINTS,
    "typed_casts": duckdb_sql.TYPED_CASTS,
    "stage_matches": duckdb_sql.STAGED_MATCHES,
    "keep_latest": duckdb_sql.KEEP_LATEST,
    "surrogate_keys": duckdb_sql.SURROGATE_KEYS,
    "team_dimension": duckdb_sql.TEAM_DIMENSION,
    "season_dimension": duckdb_sql.SEASON_DIMENSION,
    "match_facts": duckdb_sql.MATCH_FACTS,
    "team_matches": duckdb_sql.TEAM_MATCHES,
    "team_form": duckdb_sql.TEAM_FORM,
    "rolling_form": duckdb_sql.ROLLING_FORM,
    "season_to_date": duckdb_sql.SEASON_TO_DATE,
    "position_on_date": duckdb_sql.POSITION_ON_DATE,
    "league_table": duckdb_sql.LEAGUE_TABLE,
    "head_to_head": duckdb_sql.HEAD_TO_HEAD,
    "home_advantage": duckdb_sql.HOME_ADVANTAGE,
    "check_not_null": duckdb_sql.CHECK_NOT_NULL,
    "check_unique": duckdb_sql.CHECK_UNIQUE,
    "check_accepted_values": duckdb_sql.CHECK_ACCEPTED_VALUES,
    "check_relationships": duckdb_sql.CHECK_RELATIONSHIPS,
    "check_same_team": duckdb_sql.CHECK_SAME_TEAM,
    "check_goals_range": duckdb_sql.CHECK_GOALS_RANGE,
    "check_odds_range": duckdb_sql.CHECK_ODDS_RANGE,
    "check_season_size": duckdb_sql.CHECK_SEASON_SIZE,
    "check_team_rows_double": duckdb_sql.CHECK_TEAM_ROWS_DOUBLE,
    "check_league_balance": duckdb_sql.CHECK_LEAGUE_BALANCE,
    "check_dates_in_season": duckdb_sql.CHECK_DATES_IN_SEASON,
    "reconcile_standings": duckdb_sql.RECONCILE_STANDINGS,
    "source_freshness": duckdb_sql.SOURCE_FRESHNESS,
    "event_freshness": duckdb_sql.EVENT_FRESHNESS,
    "slice_profile": duckdb_sql.SLICE_PROFILE,
    "wrong_season_audit": duckdb_sql.WRONG_SEASON_AUDIT,
    "duplicate_line_audit": duckdb_sql.DUPLICATE_LINE_AUDIT,
    "replace_slices": duckdb_sql.REPLACE_SLICES,
    "purge_slices": duckdb_sql.PURGE_SLICES,
    "since_watermark": duckdb_sql.SINCE_WATERMARK,
    "incremental_upsert": duckdb_sql.INCREMENTAL_UPSERT,
    "upsert_counts": duckdb_sql.UPSERT_COUNTS,
    "full_refresh_facts": duckdb_sql.FULL_REFRESH_FACTS,
    "incremental_vs_full_refresh": duckdb_sql.INCREMENTAL_VS_FULL_REFRESH,
    "orphan_facts": duckdb_sql.ORPHAN_FACTS,
    "standings_change_after_merge": duckdb_sql.STANDINGS_CHANGE_AFTER_MERGE,
    "check_fact_count": duckdb_sql.CHECK_FACT_COUNT,
    "build_log": duckdb_sql.BUILD_LOG,
    "screen_files": duckdb_sql.SCREEN_FILES,
    "read_source_csv": duckdb_sql.READ_SOURCE_CSV,
    "header_drift_report": duckdb_sql.HEADER_DRIFT_REPORT,
    "load_report": duckdb_sql.LOAD_REPORT,
    "slice_guard": duckdb_sql.SLICE_GUARD,
    "write_landing": duckdb_sql.WRITE_LANDING,
    "archive_source": duckdb_sql.ARCHIVE_SOURCE,
    "load_slices": duckdb_sql.LOAD_SLICES,
    "backfill_merge_counts": duckdb_sql.BACKFILL_MERGE_COUNTS,
    "stream_file_ingest": duckdb_sql.STREAM_FILE_INGEST,
    "publish_table": duckdb_sql.PUBLISH_TABLE,
    "clustered_write": duckdb_sql.CLUSTERED_WRITE,
    "notebook_marts": duckdb_sql.NOTEBOOK_MARTS,
    "stream_fact_merge": duckdb_sql.STREAM_FACT_MERGE,
    "check_report": duckdb_sql.CHECK_REPORT,
    "warehouse_build": duckdb_sql.WAREHOUSE_BUILD,
    "incremental_build": duckdb_sql.INCREMENTAL_BUILD,
    "daily_run": duckdb_sql.DAILY_RUN,
}


@pytest.mark.parametrize("name", sorted(CORE))
def test_matches_duckdb_sql(spark, sf_small, name):
    df = getattr(jobs, name)(spark, sf_small)
    assert_same(df, duck(sf_small), CORE[name])


@pytest.mark.parametrize(
    "name",
    [
        "stage_matches",
        "team_form",
        "league_table",
        "head_to_head",
        "check_unique",
        "incremental_upsert",
        "wrong_season_audit",
        "read_source_csv",
        "load_report",
        "load_slices",
        "stream_file_ingest",
    ],
)
def test_matches_duckdb_sql_on_odd_rows(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    assert_same(df, duck(odd_dir), CORE[name])
