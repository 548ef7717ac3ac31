"""Drop lines that several documents share, keeping each in the first of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLANKS = " \t\n\x0b\f\r"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case. Only texts with other letters need the slower way."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def drop_shared_lines(docs: DataFrame, min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """One row per document: doc_id, text (what is left), n_lines, n_dropped, kept_sha256.

    A line of at least ``min_chars`` characters found in ``min_docs`` documents or more stays only in the one
    with the smallest doc_id. A null text is one empty line. Rows that repeat a doc_id count as one document.
    Rows without doc_id are returned whole and hold no line for others. Other columns are ignored.

    Hashes are counted instead of lines; each task sends a hash once, however frequent the line. Only the
    positions of dropped lines go back to the documents, which are then put together from the other positions.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    lines = (
        texts.filter("doc_id is not null")
        .select("doc_id", "text_hash", F.posexplode(F.split("text", "\n")).alias("position", "line"))
        .filter(F.char_length("line") >= min_chars)
        .withColumn("line", F.btrim("line", F.lit(BLANKS)))
        .filter(F.char_length("line") >= min_chars)
        .withColumn("key", lower_ascii(F.col("line")))
        # Two chained 64-bit hashes: one alone would join different lines among 10^12 of them.
        .select("doc_id", "text_hash", "position", F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("hash2"))
    )
    lines = stored(lines, "lines")
    if min_docs == 2:
        shared = lines.groupBy("hash", "hash2").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        shared = shared.filter("first_id < last_id")
    else:
        shared = lines.groupBy("hash", "hash2", "doc_id").agg(F.lit(1).alias("one")).groupBy("hash", "hash2")
        shared = shared.agg(F.min("doc_id").alias("first_id"), F.sum("one").alias("n_docs")).filter(F.col("n_docs") >= min_docs)
    # Stored, so that the join can deal a frequent line over several tasks.
    shared = stored(shared.select("hash", "hash2", "first_id"), "shared-lines")
    dropped = (
        lines.join(shared, ["hash", "hash2"])
        .filter("doc_id > first_id")
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("position").alias("dropped"))
    )
    split = texts.select("doc_id", "text_hash", F.split("text", "\n").alias("lines"))
    left = F.expr("array_except(sequence(0, size(lines) - 1), coalesce(dropped, array()))")
    return (
        split.join(dropped, ["doc_id", "text_hash"], "left")
        .select("doc_id", "lines", left.alias("left"))
        .select(
            "doc_id",
            F.expr("array_join(transform(left, i -> lines[i]), '\n')").alias("text"),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size("left")).cast("long").alias("n_dropped"),
        )
        .withColumn("kept_sha256", F.sha2("text", 256))
    )
