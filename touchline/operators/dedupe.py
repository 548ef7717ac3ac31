"""Latest-wins deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_latest(
    df: DataFrame, keys: list[str], order_by: list[str], count_as: str | None = None
) -> DataFrame:
    """One row per ``keys``: the row greatest in ``order_by``, ties broken by the row's other columns.

    The tie-break makes the choice deterministic, so a recomputed task picks the same row. It runs as a
    grouped ``max`` of a struct, which Spark pre-aggregates on the map side: a key holding a large share of
    the rows (repeated lines, a file landed twice) is reduced to one row per task before the shuffle.
    With ``count_as``, the number of input rows of each key is added under that name.
    """
    others = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.struct(*[F.col(c) for c in order_by + others]).alias("_latest")
    aggs = [F.max(packed).alias("_latest")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    grouped = df.groupBy(*keys).agg(*aggs)
    out = [F.col(c) if c in keys else F.col(f"_latest.{c}").alias(c) for c in df.columns]
    if count_as:
        out.append(F.col(count_as))
    return grouped.select(*out)
