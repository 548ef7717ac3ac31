"""Language of texts and web pages, from all the evidence there is for it.

Evidence is combined by Bayes' rule: the likelihood of the text under a letter model of each language, how often pages
of a language declare what this one declares, and which languages its host has. The host's languages are smoothed
towards those of its address suffix, and these towards those of all rows. No declaration is taken at its word: how
far it can be trusted follows from the texts that go with it.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from touchline.llm.storage import map_batches, stored
from touchline.llm.text_arrays import encoded, range_hashes, text_batches

GRAM_BINS = 1 << 13
LANGUAGE_DOCS = 5_000  # that teach the letters of one language, about
# Neighbouring letters repeat each other's evidence, and a long text could never be overruled: this many grams count.
MAX_EVIDENCE = 40.0

HIDDEN = re.compile(r"<(script|style|nav)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", re.S | re.I)


def visible_text(page: str | None) -> str:
    """Text of a page without markup, scripts, styles and navigation."""
    return html.unescape(HIDDEN.sub(" ", page)) if page else ""


def gram_counts(texts: list[bytes]) -> np.ndarray:
    """Counts of three-byte grams in lower case, hashed into GRAM_BINS, one row per text."""
    counts = np.zeros((len(texts), GRAM_BINS), np.float32)
    for first, last, data, offsets in text_batches([x.decode().lower().encode() for x in texts]):
        if len(data) > 3:
            starts = np.arange(len(data) - 2)
            bins = (range_hashes(data, starts, starts + 3) % np.uint64(GRAM_BINS)).astype(np.int64)
            for k in range(first, last):
                a, b = offsets[k - first], max(offsets[k - first], offsets[k - first + 1] - 3)
                counts[k] = np.bincount(bins[a:b], minlength=GRAM_BINS)
    return counts


def fit_letters(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """(languages, log likelihood of each gram) from rows of text and lang.

    Every language is learned, from all of its rows or, if it has many, from about LANGUAGE_DOCS chosen by hash.
    """
    texts = labelled.filter("lang is not null and text is not null").select("lang", "text")
    texts = texts.withColumn("draw", F.pmod(F.xxhash64("text"), F.lit(1 << 32)))
    sizes = texts.groupBy("lang").agg(F.count("*").alias("size"), F.min("draw").alias("first")).withColumnRenamed("lang", "of")
    chosen = F.col("draw") <= F.greatest("first", F.lit(float(LANGUAGE_DOCS << 32)) / F.col("size"))
    sample = texts.join(F.broadcast(sizes), (F.col("lang") == F.col("of")) & chosen).select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                total = sum(gram_counts([x]).astype(np.int64) for x in encoded(rows["text"]))[0]
                at = np.flatnonzero(total)
                yield pd.DataFrame({"lang": lang, "gram": at, "n": total[at]})

    counted = stored(sample.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")), "grams")
    found = sorted(counted.groupBy("lang").agg(F.collect_list(F.struct("gram", "n")).alias("grams")).select("lang", "grams.gram", "grams.n").collect())
    languages = [r.lang for r in found]
    counts = np.zeros((len(languages), GRAM_BINS))
    for row, r in zip(counts, found):
        row[r.gram] = r.n
    smoothed = counts + 0.5
    return languages, np.log(smoothed / smoothed.sum(axis=1, keepdims=True))


def identify_language(rows: DataFrame, labelled: DataFrame, strength: float = 10.0) -> DataFrame:
    """``rows`` without text and page, with lang_found, probability and text_lang (by the text alone).

    ``rows`` has text or page (HTML), host, suffix and declared; any may be null, which is no evidence. Further
    columns pass through. ``labelled`` (text, lang) teaches the letter models; without it, lang_found is null. A row's own text is
    taken out of the host's and suffix's counts that it is judged by. Ties go to the language first in order.
    """
    # Further columns have names of their own until the end, whatever they are called.
    evidence_columns = ("text", "page", "host", "suffix", "declared")
    names_kept = {x: f"kept_{x}" for x in rows.columns if x not in evidence_columns}
    order = [x for x in rows.columns if x not in ("text", "page")]
    languages, likelihood = fit_letters(labelled)
    if not languages:
        return rows.drop("text", "page").selectExpr("*", "string(null) lang_found", "double(null) probability", "string(null) text_lang")
    rows = rows.select(*[F.col(x).alias(names_kept.get(x, x)) for x in rows.columns])
    carried = [x for x in rows.columns if x not in ("text", "page")]
    schema = rows.select(*carried).schema.add("evidence", ArrayType(DoubleType()))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at : at + 256]
                texts = [x if isinstance(x, str) else visible_text(p) for x, p in zip(part["text"], part["page"])]
                counts = gram_counts(encoded(texts))
                size = counts.sum(axis=1, keepdims=True)
                evidence = counts @ likelihood.T * np.minimum(1, MAX_EVIDENCE / np.maximum(size, 1))
                found = part[carried].copy()
                found["evidence"] = list(evidence - evidence.max(axis=1, keepdims=True))
                yield found

    read_rows = stored(map_batches(rows, read, schema), "evidence")
    n = len(languages)
    total = F.expr("aggregate(evidence, 0D, (t, x) -> t + exp(x))")
    texts = read_rows.withColumn("own", F.transform("evidence", lambda x: F.exp(x) / total))

    def shares(frame: DataFrame, by: list[str], name: str) -> DataFrame:
        sums = F.array(*[F.sum(F.col("own")[k]) for k in range(n)])
        return frame.groupBy(*[F.col(x).alias(f"of_{name}_{x}") for x in by]).agg(sums.alias(name), F.count("*").cast("double").alias(f"{name}_n"))

    same = lambda name, by: [F.col(x).eqNullSafe(F.col(f"of_{name}_{x}")) for x in by]
    everything = shares(texts, [], "all")
    joined = texts.join(everything, F.lit(True))
    for name, by in (("suffixes", ["suffix"]), ("hosts", ["suffix", "host"]), ("declarations", ["declared"])):
        joined = joined.join(stored(shares(texts, by, name), name), same(name, by))

    # Shares of each language, level by level, without the row itself; then the likelihood of the declaration.
    level = lambda sums, above: f"transform(sequence(0, {n - 1}), k -> ({sums}[k] - own[k] + {strength} * {above}[k]) / ({sums}_n - 1 + {strength}))"
    declared = (
        f"transform(sequence(0, {n - 1}), k -> if(declared is null, 0D, "
        f"ln((declarations[k] - own[k] + {strength} * declarations_n / all_n * (all[k] / all_n)) / (all[k] + 1))))"
    )
    best = "array_position(odds, array_max(odds))"
    fused = (
        joined.withColumn("base", F.expr("transform(all, x -> (x + 1) / (all_n + size(all)))"))
        .withColumn("by_suffix", F.expr(level("suffixes", "base")))
        .withColumn("by_host", F.expr(level("hosts", "by_suffix")))
        .withColumn("by_declaration", F.expr(declared))
        .withColumn("odds", F.expr("transform(evidence, (x, k) -> x + ln(greatest(by_host[k], 1e-9D)) + by_declaration[k])"))
    )
    names = F.array(*map(F.lit, languages))
    return fused.select(
        *[F.col(names_kept.get(x, x)).alias(x) for x in order],
        F.element_at(names, F.expr(f"int({best})")).alias("lang_found"),
        F.expr("1 / aggregate(odds, 0D, (t, x) -> t + exp(x - array_max(odds)))").alias("probability"),
        F.element_at(names, F.expr("int(array_position(evidence, array_max(evidence)))")).alias("text_lang"),
    )
