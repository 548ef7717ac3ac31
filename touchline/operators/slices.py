"""Slice replacement and removal as DataFrame operations on a raw table partitioned by (season, div_code)."""

from __future__ import annotations

from pyspark.sql import DataFrame

SLICE_KEYS = ["season", "div_code"]


def slices_of(df: DataFrame, keys: list[str] = SLICE_KEYS) -> DataFrame:
    """The distinct slice keys present in ``df``."""
    return df.select(*keys).distinct()


def replace_slices(raw: DataFrame, new_rows: DataFrame, keys: list[str] = SLICE_KEYS) -> DataFrame:
    """Every raw row of a slice absent from ``new_rows``, plus every new row, each kept as it is.

    Idempotent: applying the same new rows again gives the same table. The slice list is tiny next to
    the rows, so the anti join's build side is the list, broadcast when the planner measures it small.
    """
    kept = raw.join(slices_of(new_rows, keys), keys, "left_anti")
    return kept.unionByName(new_rows.select(*raw.columns))


def purge_slices(raw: DataFrame, slices: DataFrame, keys: list[str] = SLICE_KEYS) -> DataFrame:
    """Every raw row whose slice is not listed in ``slices``; listed slices without rows are ignored."""
    return raw.join(slices.select(*keys).distinct(), keys, "left_anti")
