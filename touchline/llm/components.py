"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """node, component for every node of ``links`` (a, b); nodes of one component share a value.

    In each round every node follows the neighbour, or itself, that comes first in an order drawn for that
    round. Links are then drawn between the nodes followed. Because the order is new each time, even a long chain
    shrinks by a constant factor, so the number of rounds grows with the logarithm of the longest path.
    """
    links = stored(links.select("a", "b").filter("a <> b").distinct(), "links")
    labels = stored(links.select(F.col("a").alias("node")).union(links.select("b")).distinct().withColumn("component", F.col("node")), "labels")
    turn = 0
    while not links.isEmpty():
        turn += 1
        both = links.union(links.select("b", "a"))
        order = lambda x: F.struct(F.xxhash64(F.lit(turn), x).alias("order"), F.col(x).alias("node"))
        first = both.groupBy(F.col("a").alias("node")).agg(F.min(order("b")).alias("near"), F.first(order("a")).alias("own"))
        follows = stored(first.select("node", F.least("near", "own")["node"].alias("to")), "follows")
        labels = stored(
            labels.join(follows.withColumnRenamed("node", "component"), "component", "left").select("node", F.coalesce("to", "component").alias("component")),
            "labels",
        )
        links = stored(
            links.join(follows.select(F.col("node").alias("a"), F.col("to").alias("to_a")), "a")
            .join(follows.select(F.col("node").alias("b"), F.col("to").alias("to_b")), "b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
            .filter("a <> b")
            .distinct(),
            "links",
        )
    return labels
