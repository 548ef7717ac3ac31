"""What the publisher has changed in matches between two loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import parse_day_first, season_end, season_start, trim_spaces
from touchline.schemas import MAPPED_RAW_COLUMNS

# A match is found again by these, as its date may have moved.
FIXTURE = ["season", "div_code", "home_team", "away_team"]
COMPARED = [c for c in MAPPED_RAW_COLUMNS if c not in ("div_raw", "home_team", "away_team")]


def _fixtures(raw: DataFrame, later: bool) -> DataFrame:
    """Raw rows with trimmed names and comparable values; rows dated outside their season are left out."""
    day = parse_day_first("date_raw")
    in_season = F.coalesce(day.between(season_start("season"), season_end("season")), day.isNull())
    texts = [F.nullif(trim_spaces(c), F.lit("")).alias(c) for c in COMPARED if c != "date_raw"]
    return raw.where(in_season).select(
        "season",
        "div_code",
        trim_spaces("home_team").alias("home_team"),
        trim_spaces("away_team").alias("away_team"),
        F.struct(F.date_format(day, "yyyy-MM-dd").alias("date_raw"), *texts).alias("values"),
        F.lit(later).alias("later"),
        "_loaded_at",
    )


def source_corrections(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """One row for each value that differs between the ``earlier`` and ``later`` raw rows of a match.

    Only matches in both are compared, and only if all of a match's rows on either side agree. Texts are compared
    without spaces around them, dates as dates. ``corrected_at`` is the latest load time of the match's later rows.

    Both sides meet in one aggregation, which reduces repeated rows before the only shuffle.
    """
    rows = _fixtures(earlier, False).unionByName(_fixtures(later, True))
    ends = [
        end(F.when(side, F.col("values"))).alias(name)
        for side, names in ((~F.col("later"), ("old", "old_max")), (F.col("later"), ("new", "new_max")))
        for end, name in zip((F.min, F.max), names)
    ]
    matches = rows.groupBy(*FIXTURE).agg(*ends, F.max(F.when(F.col("later"), F.col("_loaded_at"))).alias("corrected_at"))
    clear = matches.where("old = old_max and new = new_max and old <> new")
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(f"old.{c}").alias("old_value"), F.col(f"new.{c}").alias("new_value")) for c in COMPARED]
    changed = clear.select(*FIXTURE, F.inline(F.array(*cells)), "corrected_at")
    return changed.where(~F.col("old_value").eqNullSafe(F.col("new_value")))
