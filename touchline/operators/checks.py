"""Data-quality checks. Each returns the rows that violate it; an empty result means the check passes.

Row-level checks are narrow filters (one scan, no shuffle); group checks aggregate with map-side
pre-aggregation; relationship checks are anti joins whose small side the planner broadcasts when measured
small. ``run_checks`` turns any set of them into a one-row-per-check report.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions import season_start_year


@dataclass
class RowCheck:
    """A check of each row by itself: ``failures`` is how many violations a row has, as a number or a condition.

    ``run_checks`` counts all row checks of one table in one pass over it.
    """

    table: DataFrame
    failures: Column


def null_columns(columns: list[str]) -> Column:
    """Those of ``columns`` in which the row is NULL."""
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))


def not_null(df: DataFrame, columns: list[str], key: str) -> DataFrame:
    """One row per (column_name, key) where the row is NULL in that column; a single pass over ``df``."""
    return df.select(F.explode(null_columns(columns)).alias("column_name"), F.col(key))


def unique(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value occurring more than once, with its number of occurrences."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def accepted_values(df: DataFrame, column: str, values: list[str]) -> DataFrame:
    """One row per distinct non-NULL value outside ``values`` (exact match), with how many rows hold it."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(values))
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` has no ``field`` value in ``parent``."""
    keys = parent.select(F.col(field).alias("_parent_key")).distinct()
    return child.where(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("_parent_key"), "left_anti"
    )


def columns_equal(df: DataFrame, a: str, b: str) -> DataFrame:
    """Rows whose two columns hold the same non-NULL value (for instance a team playing itself)."""
    return df.where(F.col(a) == F.col(b))


def is_outside(column: str, low, high) -> Column:
    """Whether ``column`` lies outside ``low``..``high``, bounds inclusive; NULL if it is NULL."""
    return (F.col(column) < F.lit(low)) | (F.col(column) > F.lit(high))


def values_outside(df: DataFrame, column: str, low, high) -> DataFrame:
    """Rows whose non-NULL ``column`` lies outside ``low``..``high``, bounds inclusive."""
    return df.where(is_outside(column, low, high))


def small_groups(df: DataFrame, by: list[str], min_rows: int, count_as: str = "rows") -> DataFrame:
    """Groups with fewer than ``min_rows`` rows. A group with no rows at all cannot be reported."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias(count_as)).where(F.col(count_as) < min_rows)


def counts_disagree(a: DataFrame, b: DataFrame, a_as: str, b_as: str, ratio: int = 1) -> DataFrame:
    """One row holding both row counts when ``count(a) != ratio * count(b)``; no row when they agree.

    Both counts are aggregated in parallel and combined by a union, not a join.
    """
    counts = a.agg(F.count(F.lit(1)).alias(a_as)).select(a_as, F.lit(None).cast("bigint").alias(b_as)).unionByName(
        b.agg(F.count(F.lit(1)).alias(b_as)).select(F.lit(None).cast("bigint").alias(a_as), b_as)
    )
    both = counts.agg(F.max(a_as).alias(a_as), F.max(b_as).alias(b_as))
    return both.where(F.col(a_as) != F.col(b_as) * ratio)


def unbalanced_sums(df: DataFrame, by: list[str], pairs: list[tuple[str, str]]) -> DataFrame:
    """Groups where the sum of one column of a pair differs from the other's; a NULL sum never balances."""
    sums = df.groupBy(*by).agg(*[F.sum(c).alias(c) for pair in pairs for c in pair])
    broken = reduce(lambda x, y: x | y, [~F.coalesce(F.col(a) == F.col(b), F.lit(False)) for a, b in pairs])
    return sums.where(broken)


def is_outside_season(date_col: str = "match_date", season_col: str = "season") -> Column:
    """Whether a date lies before 1 July of 20YY or after 30 June of the next year, YY the season's first digits.

    Invalid season codes give no window; their rows are compared with the window the first two digits name.
    """
    start_year = season_start_year(season_col)
    start = F.make_date(start_year, F.lit(7), F.lit(1))
    end = F.make_date(start_year + 1, F.lit(6), F.lit(30))
    return (F.col(date_col) < start) | (F.col(date_col) > end)


def dates_outside_season(df: DataFrame, date_col: str = "match_date", season_col: str = "season") -> DataFrame:
    """Rows for which ``is_outside_season`` holds."""
    return df.where(is_outside_season(date_col, season_col))


def reconcile(
    mine: DataFrame,
    official: DataFrame,
    keys: list[str],
    columns: list[str],
    names: tuple[str, str] = ("my_{}", "official_{}"),
) -> DataFrame:
    """Full outer comparison on ``keys``: rows on one side only or differing in any of ``columns``.

    Output holds the keys, then the two sides' values per column named by ``names`` (``my_<c>`` and
    ``official_<c>`` by default), NULL where a side is absent. Values compare NULL-safely, so NULL on one
    side against a number is a difference.
    """
    a_name, b_name = names
    left = mine.select(*keys, *[F.col(c).alias(a_name.format(c)) for c in columns], F.lit(True).alias("_mine"))
    right = official.select(*keys, *[F.col(c).alias(b_name.format(c)) for c in columns], F.lit(True).alias("_official"))
    joined = left.join(right, keys, "full_outer")
    differs = F.col("_mine").isNull() | F.col("_official").isNull()
    for c in columns:
        differs = differs | ~F.col(a_name.format(c)).eqNullSafe(F.col(b_name.format(c)))
    out = [c for col in columns for c in (a_name.format(col), b_name.format(col))]
    return joined.where(differs).select(*keys, *out)


def freshness(
    df: DataFrame,
    column: str,
    as_of: dt.datetime,
    warn_after: dt.timedelta,
    error_after: dt.timedelta,
) -> DataFrame:
    """One row: the latest ``column`` value, its age in whole hours at ``as_of`` and pass/warn/error.

    The age compares exactly: 'error' when older than ``error_after``, 'warn' when older than
    ``warn_after``. An empty table yields NULL and 'error'.
    """
    latest = df.agg(F.max(column).alias(f"max_{column}"))
    as_of_ts = F.lit(as_of).cast("timestamp")
    seconds = F.unix_micros(as_of_ts) - F.unix_micros(F.col(f"max_{column}"))
    warn_us = int(warn_after.total_seconds() * 1_000_000)
    error_us = int(error_after.total_seconds() * 1_000_000)
    return latest.select(
        F.col(f"max_{column}"),
        F.floor(seconds / F.lit(3_600_000_000)).cast("bigint").alias("age_hours"),
        F.when(F.col(f"max_{column}").isNull() | (seconds > error_us), F.lit("error"))
        .when(seconds > warn_us, F.lit("warn"))
        .otherwise(F.lit("pass"))
        .alias("status"),
    )


def _count_rows(checks: dict[str, RowCheck]) -> DataFrame:
    """One row per check of one table, counted together."""
    table = next(iter(checks.values())).table
    counts = table.agg(*[F.coalesce(F.sum(c.failures.cast("bigint")), F.lit(0)).alias(name) for name, c in checks.items()])
    return counts.select(F.inline(F.array(*[F.struct(F.lit(name).alias("check_name"), F.col(name).alias("failures")) for name in checks])))


def run_checks(checks: dict[str, DataFrame | RowCheck]) -> DataFrame:
    """One row per check: ``check_name``, ``failures`` and 'pass' or 'fail'.

    A check is a DataFrame of its violations or a RowCheck. All row checks of the same DataFrame share one pass.
    """
    tables: dict[int, dict[str, RowCheck]] = {}
    counts = []
    for name, check in checks.items():
        if isinstance(check, RowCheck):
            tables.setdefault(id(check.table), {})[name] = check
        else:
            counts.append(check.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(name).alias("check_name"), "failures"))
    report = reduce(DataFrame.unionByName, counts + [_count_rows(of_table) for of_table in tables.values()])
    return report.select(
        "check_name",
        F.col("failures").cast("bigint"),
        F.when(F.col("failures") > 0, F.lit("fail")).otherwise(F.lit("pass")).alias("status"),
    )
