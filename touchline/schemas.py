"""Column layouts and schemas of the raw, staged and mart tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Source CSV header -> raw column name, in the order the raw table stores them. These are the
# publisher's column headers for league results files.
CSV_HEADER_TO_RAW = {
    "Div": "div_raw",
    "Date": "date_raw",
    "Time": "time_raw",
    "HomeTeam": "home_team",
    "AwayTeam": "away_team",
    "FTHG": "ft_home_goals",
    "FTAG": "ft_away_goals",
    "FTR": "ft_result",
    "HTHG": "ht_home_goals",
    "HTAG": "ht_away_goals",
    "HTR": "ht_result",
    "HS": "home_shots",
    "AS": "away_shots",
    "HST": "home_shots_on_target",
    "AST": "away_shots_on_target",
    "HC": "home_corners",
    "AC": "away_corners",
    "HF": "home_fouls",
    "AF": "away_fouls",
    "HY": "home_yellows",
    "AY": "away_yellows",
    "HR": "home_reds",
    "AR": "away_reds",
    "B365H": "odds_home",
    "B365D": "odds_draw",
    "B365A": "odds_away",
    "Referee": "referee",
}

# Match statistics headers in the order files normally carry them.
STATISTICS_HEADER_ORDER = ["HS", "AS", "HST", "AST", "HC", "AC", "HF", "AF", "HY", "AY", "HR", "AR"]

# Cell texts that stand for a missing value in source files.
MISSING_TOKENS = ["NA", "N/A", "NULL", "null", "NaN", "nan"]

MAPPED_RAW_COLUMNS = list(CSV_HEADER_TO_RAW.values())
LOAD_COLUMNS = ["season", "div_code", "_loaded_at", "_source_file"]
RAW_COLUMNS = MAPPED_RAW_COLUMNS + LOAD_COLUMNS

RAW_SCHEMA = StructType(
    [StructField(c, TimestampType() if c == "_loaded_at" else StringType()) for c in RAW_COLUMNS]
)

# Counts parsed leniently: half-time goals and the twelve match statistics.
COUNT_COLUMNS = [
    "ht_home_goals",
    "ht_away_goals",
    "home_shots",
    "away_shots",
    "home_shots_on_target",
    "away_shots_on_target",
    "home_corners",
    "away_corners",
    "home_fouls",
    "away_fouls",
    "home_yellows",
    "away_yellows",
    "home_reds",
    "away_reds",
]
ODDS_COLUMNS = ["odds_home", "odds_draw", "odds_away"]

STAGED_COLUMNS = (
    [
        "match_key",
        "season",
        "div_code",
        "match_date",
        "kickoff_time",
        "home_team",
        "away_team",
        "home_goals",
        "away_goals",
        "full_time_result",
    ]
    + COUNT_COLUMNS
    + ODDS_COLUMNS
    + ["referee", "_loaded_at", "_source_file"]
)

FACT_COLUMNS = (
    [
        "match_key",
        "match_date",
        "kickoff_time",
        "season",
        "div_code",
        "home_team_key",
        "away_team_key",
        "home_goals",
        "away_goals",
        "full_time_result",
    ]
    + COUNT_COLUMNS
    + ODDS_COLUMNS
    + ["referee", "home_points", "away_points", "_loaded_at"]
)

TEAM_MATCH_COLUMNS = [
    "team_match_key",
    "match_key",
    "match_date",
    "season",
    "div_code",
    "team_key",
    "opponent_key",
    "is_home",
    "goals_for",
    "goals_against",
    "points",
    "shots",
    "shots_on_target",
    "corners",
    "yellows",
    "reds",
    "result",
]

FETCHED_FILES_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("url", StringType()),
        StructField("season", StringType()),
        StructField("div_code", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("status", IntegerType()),
        StructField("body", StringType()),
    ]
)

PUBLISHED_STANDINGS_SCHEMA = StructType(
    [
        StructField("season", StringType()),
        StructField("div_code", StringType()),
        StructField("position", IntegerType()),
        StructField("team_name", StringType()),
        StructField("points", IntegerType()),
        StructField("goal_difference", IntegerType()),
    ]
)

BUILD_LOG_SCHEMA = StructType(
    [
        StructField("logged_at", TimestampType()),
        StructField("target", StringType()),
        StructField("model", StringType()),
        StructField("row_count", LongType()),
        StructField("invocation_id", StringType()),
    ]
)

# The six top-flight and second-tier leagues the warehouse accepts by default.
DEFAULT_LEAGUES = ["E0", "E1", "SP1", "D1", "I1", "F1"]

ARCHIVE_SCHEMA = StructType(
    [
        StructField("url", StringType()),
        StructField("text", StringType()),
        StructField("chars", IntegerType()),
        StructField("season", StringType()),
        StructField("div_code", StringType()),
    ]
)

_FACT_TYPES = {
    "match_date": DateType(),
    "_loaded_at": TimestampType(),
    **{c: IntegerType() for c in ["home_goals", "away_goals", "home_points", "away_points"] + COUNT_COLUMNS},
    **{c: DoubleType() for c in ODDS_COLUMNS},
}
FACT_SCHEMA = StructType([StructField(c, _FACT_TYPES.get(c, StringType())) for c in FACT_COLUMNS])
