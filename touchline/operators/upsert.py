"""Incremental loading: a load-time watermark, a keyed upsert and its counts, and table diffs.

The target is never updated in place. An upsert is ``target minus changed keys, plus changes``: the
anti join's build side is the change set, which the planner broadcasts when it is measured small, so a
large target streams through without being shuffled.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An empty target counts as last loaded at this moment, so everything is newer.
EMPTY_TARGET_WATERMARK = dt.datetime(1900, 1, 1)


class DuplicateKeyError(ValueError):
    """The change set holds a key more than once, so a merge would be ambiguous."""


class ColumnTypeChangedError(ValueError):
    """A column's type differs between target and changes; additive evolution cannot merge it."""


def watermark(target: DataFrame, column: str = "_loaded_at") -> Column:
    """The target's latest ``column`` as a scalar subquery; an empty target gives 1900-01-01."""
    latest = target.agg(F.max(column).alias("_latest")).scalar()
    return F.coalesce(latest, F.lit(EMPTY_TARGET_WATERMARK).cast("timestamp"))


def since_watermark(
    source: DataFrame,
    target: DataFrame | None,
    column: str = "_loaded_at",
    lookback_days: int = 3,
    cutoff: Column | dt.datetime | None = None,
) -> DataFrame:
    """Rows of ``source`` loaded strictly after the target's latest load minus ``lookback_days``.

    A first build (``target`` None) has no filter. ``cutoff`` pins the latest load explicitly, for
    instance the value read before a merge began, so a rerun selects the same rows.
    """
    if target is None and cutoff is None:
        return source
    latest = watermark(target, column) if cutoff is None else F.lit(cutoff).cast("timestamp")
    return source.where(F.col(column) > latest - F.make_interval(days=F.lit(lookback_days)))


def reject_duplicate_keys(changes: DataFrame, keys: list[str]) -> None:
    """Raise ``DuplicateKeyError`` when a key occurs more than once in ``changes``."""
    dupes = changes.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).limit(1).collect()
    if dupes:
        raise DuplicateKeyError(f"changes hold key {[dupes[0][k] for k in keys]} {dupes[0]['_n']} times")


def evolved_columns(target: DataFrame, changes: DataFrame) -> list[str]:
    """Columns of ``changes`` the target lacks; raises when a shared column's type differs."""
    target_types = {f.name: f.dataType for f in target.schema.fields}
    for f in changes.schema.fields:
        if f.name in target_types and target_types[f.name] != f.dataType:
            raise ColumnTypeChangedError(
                f"column {f.name} is {target_types[f.name].simpleString()} in the target "
                f"and {f.dataType.simpleString()} in the changes"
            )
    return [f.name for f in changes.schema.fields if f.name not in target_types]


def upsert(
    target: DataFrame,
    changes: DataFrame,
    keys: list[str],
    append_new_columns: bool = False,
    check_duplicates: bool = True,
) -> DataFrame:
    """Matched keys take the change row, new keys are added, nothing is deleted.

    With ``append_new_columns``, columns only the changes carry are appended after the target's, and
    untouched target rows hold NULL in them; a changed column type fails the merge. Without it, the
    result has exactly the target's columns.
    """
    if check_duplicates:
        reject_duplicate_keys(changes, keys)
    added = evolved_columns(target, changes) if append_new_columns else []
    kept = target.join(changes.select(*keys).distinct(), keys, "left_anti")
    columns = target.columns + added
    for name in added:
        kept = kept.withColumn(name, F.lit(None).cast(changes.schema[name].dataType))
    return kept.select(*columns).unionByName(changes.select(*columns))


def _one_row(parts: dict[str, DataFrame]) -> DataFrame:
    """Combine one-row, one-column aggregates into one row without a join."""
    names = list(parts)
    rows = [
        df.select(*[(F.col(n) if n == name else F.lit(None).cast("bigint")).alias(n) for n in names])
        for name, df in parts.items()
    ]
    return reduce(DataFrame.unionByName, rows).agg(*[F.max(n).alias(n) for n in names])


def upsert_counts(target: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """One row: change rows, those updating an existing key (even when equal) and those inserted."""
    source = changes.agg(F.count(F.lit(1)).alias("source_rows"))
    updated = (
        target.select(*keys).join(changes.select(*keys).distinct(), keys, "inner").agg(F.count(F.lit(1)).alias("updated_rows"))
    )
    both = _one_row({"source_rows": source, "updated_rows": updated})
    return both.select(
        "source_rows", "updated_rows", (F.col("source_rows") - F.col("updated_rows")).alias("inserted_rows")
    )


def diff_tables(
    a: DataFrame, b: DataFrame, keys: list[str], only_a: str = "only_a", only_b: str = "only_b"
) -> DataFrame:
    """Keys where two tables disagree: present on one side only, or differing in any shared column.

    Values compare NULL-safely. One full outer join on the keys.
    """
    shared = [c for c in a.columns if c in b.columns and c not in keys]
    left = a.select(*keys, *[F.col(c).alias(f"_a_{c}") for c in shared], F.lit(True).alias("_in_a"))
    right = b.select(*keys, *[F.col(c).alias(f"_b_{c}") for c in shared], F.lit(True).alias("_in_b"))
    joined = left.join(right, keys, "full_outer")
    differs = reduce(
        lambda x, y: x | y, [~F.col(f"_a_{c}").eqNullSafe(F.col(f"_b_{c}")) for c in shared], F.lit(False)
    )
    kind = (
        F.when(F.col("_in_b").isNull(), F.lit(only_a))
        .when(F.col("_in_a").isNull(), F.lit(only_b))
        .when(differs, F.lit("values_differ"))
    )
    return joined.select(*keys, kind.alias("kind")).where(F.col("kind").isNotNull())
