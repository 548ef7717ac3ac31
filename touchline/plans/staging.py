"""Staging: typed, cleaned and deduplicated matches from raw slices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import (
    hashed_key,
    lenient_double,
    lenient_int,
    parse_day_first,
    strict_int,
    trim_spaces,
)
from touchline.operators.dedupe import keep_latest
from touchline.schemas import COUNT_COLUMNS, ODDS_COLUMNS, STAGED_COLUMNS

MATCH_IDENTITY = ["match_date", "home_team", "away_team"]


def typed_rows(raw: DataFrame) -> DataFrame:
    """Raw text rows typed and cleaned, one per raw row, undated rows included (``match_date`` NULL).

    Team names lose leading and trailing spaces (case kept), blank kick-off times and referees become
    NULL, goals are cast strictly and statistics and odds leniently.
    """
    return raw.select(
        "season",
        "div_code",
        parse_day_first("date_raw").alias("match_date"),
        F.nullif(F.col("time_raw"), F.lit("")).alias("kickoff_time"),
        trim_spaces("home_team").alias("home_team"),
        trim_spaces("away_team").alias("away_team"),
        strict_int("ft_home_goals", "ft_home_goals").alias("home_goals"),
        strict_int("ft_away_goals", "ft_away_goals").alias("away_goals"),
        F.col("ft_result").alias("full_time_result"),
        *[lenient_int(c).alias(c) for c in COUNT_COLUMNS],
        *[lenient_double(c).alias(c) for c in ODDS_COLUMNS],
        F.nullif(trim_spaces("referee"), F.lit("")).alias("referee"),
        "_loaded_at",
        "_source_file",
    )


def match_key(date_col: str = "match_date", home: str = "home_team", away: str = "away_team"):
    """MD5 of ``yyyy-MM-dd-home-away``."""
    return hashed_key(F.date_format(date_col, "yyyy-MM-dd"), home, away)


# Columns a staged match carries besides its identity, in the order that breaks ties between rows
# loaded at the same moment (the later columns only matter when all earlier ones are equal).
TIEBREAK_ORDER = (
    ["season", "div_code", "kickoff_time", "home_goals", "away_goals", "full_time_result"]
    + COUNT_COLUMNS
    + ODDS_COLUMNS
    + ["referee", "_source_file"]
)


def stage_matches(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per dated match (date, home, away): the latest-loaded raw row, typed, with ``match_key``.

    Rows whose date does not parse are dropped before deduplication. Season and league are not part of
    the match identity, so a match landed under two seasons keeps only its latest load.

    With ``columns``, only those staged columns are produced. The winner is still the row greatest in
    (``_loaded_at``, then the tie-break columns in order), and a prefix of that ordering picks the same
    values for its own columns, so only the prefix up to the last requested column is read and compared:
    a consumer of a few columns scans a few columns.
    """
    typed = typed_rows(raw).where(F.col("match_date").isNotNull())
    if columns is None:
        payload = TIEBREAK_ORDER
        out = STAGED_COLUMNS
    else:
        wanted = [c for c in columns if c in TIEBREAK_ORDER]
        cut = max((TIEBREAK_ORDER.index(c) for c in wanted), default=-1)
        payload = TIEBREAK_ORDER[: cut + 1]
        out = [c for c in STAGED_COLUMNS if c in columns]
    latest = keep_latest(typed.select(*MATCH_IDENTITY, "_loaded_at", *payload), keys=MATCH_IDENTITY, order_by=["_loaded_at"])
    return latest.withColumn("match_key", match_key()).select(*out)
