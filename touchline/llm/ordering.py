"""Rows in one order over the whole cluster, whatever the size of a group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.storage import stored

PARTITION_BITS = 33  # monotonically_increasing_id keeps a row's place in its partition in these


def in_order(frame: DataFrame, deal: list, order: list, label: str) -> DataFrame:
    """``frame`` stored with ``at``, a number that ascends with ``order``.

    ``deal`` deals rows into ranges. It has to agree with ``order``, but may be coarser, as a sample of it passes
    through the driver. A group of any size is spread over several ranges.
    """
    dealt = frame.repartitionByRange(*deal).sortWithinPartitions(*order)
    return stored(dealt.withColumn("at", F.monotonically_increasing_id()), label)


def numbered(frame: DataFrame, group: str, order: list[str], label: str) -> DataFrame:
    """``frame`` with each row's ``position`` in its ``group`` by ``order``, from 0, and the group's row count ``n``.

    Rows are counted per range and group. Only these counts, at most one for each range and one for each group
    more, pass through a window. ``group`` holds no null.
    """
    rows = in_order(frame, [group, *order], [group, *order], label).withColumn("part", F.shiftright("at", PARTITION_BITS))
    runs = rows.groupBy(group, "part").agg(F.min("at").alias("first"), F.count("*").alias("run"))
    whole = Window.partitionBy(group)
    before = F.sum("run").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select(group, "part", (F.col("first") - F.coalesce(before, F.lit(0))).alias("zero"), F.sum("run").over(whole).alias("n"))
    return rows.join(runs, [group, "part"]).withColumn("position", F.col("at") - F.col("zero")).drop("part", "at", "zero")
