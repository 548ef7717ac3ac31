"""Profiles and audits of raw tables: fill rates, exact repeats and rows outside their season."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import is_season_code, parse_day_first, season_end, season_start


def fill_profile(df: DataFrame, by: list[str], filled: dict[str, str], rows_as: str = "rows") -> DataFrame:
    """Rows per group and, per named column, how many rows hold a non-NULL value (empty text counts)."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias(rows_as), *[F.count(F.col(c)).alias(name) for name, c in filled.items()]
    )


def repeated_lines(df: DataFrame, by: list[str]) -> DataFrame:
    """Per group with at least one exact repeat: lines, distinct lines and extra copies.

    Rows are equal when every column is equal, NULL equal to NULL. Copies collapse in the map-side
    pre-aggregation, so a group of many copies never reaches one task whole. A hash stands for the other columns
    of each row, so that tasks neither hold nor shuffle whole lines.
    """
    others = F.struct(*[c for c in df.columns if c not in by])
    # Missing values leave their field out, and times keep their microseconds.
    line = F.sha2(F.to_json(others, {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "true"}), 256)
    copies = df.select(*by, F.unhex(line).alias("_line")).groupBy(*by, "_line").agg(F.count(F.lit(1)).alias("_copies"))
    per_group = copies.groupBy(*by).agg(
        F.sum("_copies").alias("lines"), F.count(F.lit(1)).alias("distinct_lines")
    )
    return per_group.withColumn("extra_copies", F.col("lines") - F.col("distinct_lines")).where(
        F.col("extra_copies") > 0
    )


def rows_outside_season(raw: DataFrame, date_col: str = "date_raw") -> DataFrame:
    """Per (season, div_code) slice holding a parsed date outside its season, or with an invalid code.

    ``rows`` counts all rows, ``dated_rows`` those whose date parses, ``outside_rows`` the dated rows
    outside the season window (all dated rows when the code is invalid).
    """
    d = parse_day_first(date_col)
    valid = is_season_code("season")
    outside = d.isNotNull() & (~valid | (d < season_start("season")) | (d > season_end("season")))
    per_slice = raw.groupBy("season", "div_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(d).alias("dated_rows"),
        F.count_if(outside).alias("outside_rows"),
    )
    return per_slice.where((F.col("outside_rows") > 0) | ~is_season_code("season"))
