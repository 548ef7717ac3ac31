"""Ordered window computations: trailing sums, running totals and ranks.

Per-team windows are where skew bites: one team name can play in every league and own a large share of
all rows, so a window partitioned by team alone would hand that share to one task. ``trailing_sums``
therefore splits each group by day and carries the last rows of earlier days forward through a per-day
summary whose groups are bounded by the calendar, not by the data volume.

Such summaries grow with the number of groups, so they are joined by a sort-merge join. Left to choose, the planner
would go by the size of the compressed files, take them for small and collect them for a broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _nullable_sum(values: Column, field: str) -> Column:
    """Sum of one field over an array of structs; NULL terms skipped, NULL when no term is set."""
    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        values,
        F.lit(None).cast("bigint"),
        lambda acc, x: F.when(x[field].isNull(), acc).otherwise(F.coalesce(acc, zero) + x[field]),
    )


def trailing_sums(
    df: DataFrame,
    by: list[str],
    day: str,
    tiebreak: list[Column | str],
    sums: dict[str, str],
    count_as: str,
    n: int = 5,
) -> DataFrame:
    """Add, per row, sums over the ``n`` rows immediately before it within its ``by`` group.

    Rows are ordered by ``day`` and then ``tiebreak``; the current row is excluded. ``sums`` maps input
    columns to output names (BIGINT, NULL if every term is NULL or there is none); ``count_as`` receives
    how many earlier rows the window holds, 0 to ``n``.

    Work is partitioned by (group, day): each day's last ``n`` rows are summarised, the summaries of the
    ``n`` previous days are collected per group (at most one summary row per day), and each row combines
    them with its own earlier rows of the same day. No task ever holds a whole group.
    """
    values = list(sums)
    vals = F.struct(*[F.col(c).cast("bigint").alias(c) for c in values])
    group_day = by + [day]
    within_day = Window.partitionBy(*group_day).orderBy(*tiebreak)
    rows = (
        df.withColumn("_vals", vals)
        .withColumn("_idx", F.row_number().over(within_day))
        .withColumn("_day_rows", F.count(F.lit(1)).over(Window.partitionBy(*group_day)))
        .withColumn("_same_day", F.collect_list("_vals").over(within_day.rowsBetween(-n, -1)))
    )
    tails = (
        rows.where(F.col("_idx") > F.col("_day_rows") - n)
        .groupBy(*group_day)
        .agg(F.array_sort(F.collect_list(F.struct("_idx", "_vals"))).alias("_tail"))
        .withColumn("_tail", F.transform("_tail", lambda x: x["_vals"]))
    )
    earlier_days = Window.partitionBy(*by).orderBy(day).rowsBetween(-n, -1)
    prior = tails.select(*group_day, F.flatten(F.collect_list("_tail").over(earlier_days)).alias("_prior"))
    joined = rows.join(prior.hint("merge"), on=group_day, how="left")
    both = F.concat(F.coalesce(F.col("_prior"), F.array().cast(joined.schema["_same_day"].dataType)), F.col("_same_day"))
    window_rows = F.slice(both, F.greatest(F.size(both) - n + 1, F.lit(1)), n)
    out = joined.withColumn("_window", window_rows)
    for c in values:
        out = out.withColumn(sums[c], _nullable_sum(F.col("_window"), c))
    out = out.withColumn(count_as, F.size("_window").cast("bigint"))
    return out.select(*df.columns, *[sums[c] for c in values], count_as)


def running_totals(
    df: DataFrame,
    by: list[str],
    order: list[Column | str],
    sums: dict[str, Column],
    ordinal_as: str | None = None,
) -> DataFrame:
    """Add running sums up to and including each row within ``by``, plus an optional 1-based ordinal."""
    ordered = Window.partitionBy(*by).orderBy(*order)
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = df
    for name, expr in sums.items():
        out = out.withColumn(name, F.sum(expr).over(running))
    if ordinal_as:
        out = out.withColumn(ordinal_as, F.row_number().over(ordered))
    return out


def counts_so_far(df: DataFrame, by: list[str], day: str, tiebreak: list[Column | str], flags: dict[str, Column]) -> DataFrame:
    """Add, per row, how many rows of its ``by`` group up to and including it meet each condition of ``flags``.

    Rows are ordered by ``day`` and then ``tiebreak``. As in ``trailing_sums`` each (group, day) is counted by itself,
    and only one row per day carries the counts of earlier days forward.
    """
    ones = {name: flag.cast("int") for name, flag in flags.items()}
    days = df.groupBy(*by, day).agg(*[F.sum(one).alias(f"_{name}") for name, one in ones.items()])
    earlier = Window.partitionBy(*by).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*by, day, *[F.coalesce(F.sum(f"_{name}").over(earlier), F.lit(0)).alias(f"_{name}") for name in flags])
    so_far = Window.partitionBy(*by, day).orderBy(*tiebreak).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = df.select("*", *[F.sum(one).over(so_far).alias(f"_own_{name}") for name, one in ones.items()])
    return rows.join(days.hint("merge"), [*by, day]).select(*df.columns, *[(F.col(f"_own_{name}") + F.col(f"_{name}")).alias(name) for name in flags])


def sums_before_day(df: DataFrame, by: list[str], day: str, last: Column | str, sums: list[str], n: int) -> DataFrame:
    """Per group and day: sums over the group's ``n`` latest rows of strictly earlier days, and the day before.

    Adds ``previous_day`` and the columns of ``sums`` (BIGINT, NULL where there is no earlier row). Rows of one day are
    ordered by ``last``. No task ever holds a whole group, only its last rows of each day.
    """
    order = F.col(last) if isinstance(last, str) else last
    latest = Window.partitionBy(*by, day).orderBy(order.desc())
    values = F.struct(*[F.col(c).cast("bigint").alias(c) for c in sums])
    tails = df.select(*by, day, values.alias("_row"), F.row_number().over(latest).alias("_back")).where(F.col("_back") <= n)
    tails = tails.groupBy(*by, day).agg(F.sort_array(F.collect_list(F.struct("_back", "_row"))).alias("_rows"))
    days = Window.partitionBy(*by).orderBy(F.col(day).desc()).rowsBetween(1, n)
    earlier = tails.select(
        *by, day, F.slice(F.flatten(F.collect_list("_rows._row").over(days)), 1, n).alias("_rows"), F.max(day).over(days).alias("previous_day")
    )
    return earlier.select(*by, day, "previous_day", *[_nullable_sum(F.col("_rows"), c).alias(c) for c in sums])


def rank_within(df: DataFrame, by: list[str], order: list[Column], rank_as: str) -> DataFrame:
    """Add a rank within ``by``: 1 + rows strictly ahead in ``order``; ties share a rank and leave a gap."""
    return df.withColumn(rank_as, F.rank().over(Window.partitionBy(*by).orderBy(*order)))
