"""Mix sources to target weights by Pareto order sampling.

A source's target divided by its size is the number of copies that its documents are due on average. Whole copies are
certain. One more copy is drawn with a probability that is higher for longer documents, as these hold more connected
text. For the draw, documents are ranked by their random odds divided by their inclusion odds, and the first ones are
taken until the source's target is met, so a sample has a fixed size in words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
BINS_PER_UNIT = 1 << 14  # of the logarithm by which documents are ranked
LONG_WORDS = 256.0  # documents of so many words are halfway between the shortest and the longest to the draw
PREFERENCE = 0.5  # how far probabilities may depend on length: 0 is not at all, under 1 leaves every document a chance


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def standing(size: Column) -> Column:
    """Where a length stands among all lengths, from 0 to 1."""
    return size / (size + F.lit(LONG_WORDS))


def inclusion_chance(mean: Column, size: Column, middle: Column) -> Column:
    """Probability that a document of ``size`` words gets one more copy.

    ``middle`` is the source's mean ``standing``, weighted by size. Differences to it cancel out over the words of the
    source, so the expected number of words is ``mean`` times the source's size. Values stay between 0 and 1.
    """
    difference = (standing(size) - middle) / F.greatest(middle, 1 - middle)
    return mean + PREFERENCE * F.least(mean, 1 - mean) * difference


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Words to take of each source: ``share`` of all words, dealt by weight, at most ``most`` times its own.

    What a full source leaves is dealt among the others, again and again. That ends at one level, the words per
    unit of weight that every source below its limit gets. With sources in the order in which they fill up, it
    follows from running totals. ``sources``: one row each of source and source_size.
    """
    order = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(order) - 1) % len(weights) + 1)
    full = F.col("source_size") * float(most)
    sized = sources.withColumn("weight", weight).withColumn("fills_at", full / F.col("weight"))
    filling = Window.orderBy("fills_at", F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum(full).over(filling), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filling), F.lit(0.0))
    levels = sized.withColumn("level", left / open_weight)
    # The first source that does not fill up at its level sets the level of all after it.
    level = F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", "level"))).over(everything)["level"]
    return levels.select("source", "source_size", F.least(full, F.coalesce(level * F.col("weight"), full)).alias("target"))


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 7
) -> DataFrame:
    """The copies of each document that the mix takes, one row per row of ``docs``.

    Returns doc_id, text_hash, source, size, source_size, target, inclusion, copies, taken. ``size`` counts words; a null
    text has none and is not taken. ``inclusion`` is the probability of one copy more than the certain ones. ``weights`` repeat over the sources in code point order, null last. The
    draw hashes doc_id, text and ``seed``, so a rerun takes the same documents. Rows that repeat all of them
    tie; as many are taken as the target asks for. Other columns are ignored.
    """
    sized = stored(
        docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"), n_words(F.col("text")).alias("size")), "sizes"
    )
    # Whole numbers add up to the same sum in any order.
    weighted = F.sum(F.round(1024 * F.col("size") * standing(F.col("size"))).cast("long")) / 1024
    sizes = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size"), weighted.alias("standings")), "source-sizes")
    middles = sizes.select(F.col("source").alias("in"), F.coalesce(F.try_divide("standings", "source_size"), F.lit(0.5)).alias("middle"))
    targets = source_targets(sizes.drop("standings"), weights, share, most)
    due = stored(targets.join(middles, F.col("source").eqNullSafe(F.col("in"))).drop("in"), "targets")
    due = due.withColumn("due", F.coalesce(F.try_divide("target", F.col("source_size").cast("double")), F.lit(0.0)))
    due = due.withColumn("whole", F.floor(F.col("due") + 1e-9)).withColumn("mean", F.greatest(F.col("due") - F.col("whole"), F.lit(0.0)))
    due = due.withColumn("rest", F.col("mean") * F.col("source_size")).withColumnRenamed("source", "of")

    draw = (F.xxhash64(F.lit(seed), "doc_id", "text_hash").bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / float(1 << 52)
    log_odds = lambda p: F.log(p) - F.log(1 - p)
    chance = F.when(F.col("size") > 0, inclusion_chance(F.col("mean"), F.col("size"), F.col("middle"))).otherwise(0.0)
    rank = log_odds(draw) - F.when(F.col("inclusion") > 0, log_odds(F.col("inclusion"))).otherwise(0.0)
    ranked = sized.join(due, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn("inclusion", chance).withColumn("rank", rank)
    ranked = ranked.withColumn("bin", F.floor(F.col("rank") * BINS_PER_UNIT))

    # The bin in which each source's sample ends, found from the bins' sizes alone.
    before = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = ranked.groupBy("source", "bin").agg(F.sum("size").alias("bin_size"), F.first("rest").alias("rest"))
    ends = (
        bins.withColumn("before", F.coalesce(F.sum("bin_size").over(before), F.lit(0)))
        .filter("before < rest and before + bin_size >= rest")
        .select(F.col("source").alias("of"), F.col("bin").alias("last_bin"), "before")
    )
    placed = ranked.join(ends, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    columns = ["doc_id", "text_hash", "source", "size", "source_size", "target", "inclusion"]
    whole = F.when(F.col("size") > 0, F.col("whole")).otherwise(0)
    clear = placed.filter("last_bin is null or bin <> last_bin")
    clear = clear.select(*columns, (whole + F.expr("int(size > 0 and coalesce(bin < last_bin, false))")).alias("copies"))
    # Within the last bin, a document is taken if its middle lies before the end.
    inside = Window.partitionBy("source").orderBy("rank", "doc_id", "text_hash").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.col("before") + F.coalesce(F.sum("size").over(inside), F.lit(0)) + F.col("size") / 2
    last = placed.filter("bin = last_bin").withColumn("middle", middle)
    last = last.select(*columns, (whole + F.expr("int(size > 0 and middle <= rest)")).alias("copies"))
    return clear.unionByName(last).withColumn("taken", F.col("copies") * F.col("size"))
