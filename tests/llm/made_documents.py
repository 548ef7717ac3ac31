"""Small document tables that tests build. All texts are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

# The columns of documents, and some whose names operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, text_hash string, size string, n int, node string, hash string"
WORDS = "river stone lamp Garden cloud seven winter paper bread Harbour quiet music été naïve straße 日本 don't e-mail 3.14 x#y".split()


def words(seed: int, count: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", "s", "ing", ","]) for _ in range(count))


def table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Documents from rows of doc_id, text and, optionally, lang and source."""
    full = [(*r, "en", "web")[: max(4, len(r))] if len(r) in (2, 4) else (*r, "web") for r in rows]
    full = [(r[0], r[1], r[2], r[3], len(r[1] or ""), "a", "b", 1, "c", "d") for r in full]
    return spark.createDataFrame(full, SCHEMA).repartition(3)


def odd_rows() -> list[tuple]:
    """Missing, empty, blank, repeated and very long texts, and rows without an id."""
    long_text = words(1, 30_000)
    return [
        (1, None),
        (2, ""),
        (3, " \n\t\n "),
        (4, "one"),
        (4, "one"),
        (4, "two words"),
        (None, "one"),
        (None, None),
        (None, words(2, 200)),
        (5, words(2, 200)),
        (6, long_text),
        (7, long_text + " end"),
        ((1 << 62) + 1, words(3, 120)),
        ((1 << 62) + 2, words(3, 120)),
        (8, " wide blank\u0085\x00 zero " + words(4, 60)),
    ]
