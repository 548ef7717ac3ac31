"""Quality of documents and web pages, from their own text and from the site and section they come from.

A logistic classifier reads the words of a text and shares of its characters. Its evidence is then weighed against what
is known of the text's neighbours: the share of good texts in its section, shrunk towards that of its site, shrunk towards
that of all. The fewer texts a site or section has, the more it takes from the level above. How much follows from the
data: the more sites differ among each other compared with the texts of one site, the more each is believed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from touchline.llm.storage import map_batches, stored
from touchline.llm.text_arrays import encoded, range_hashes, text_batches, word_bounds

MAX_LABELS = 8_000  # labelled texts that the classifier is fitted on, about
WORD_BINS = 1 << 10  # words are hashed into so many
STRENGTHS = 1.0, 10_000.0  # the least and the most texts that the level above may count as

# Shares of a text that its quality shows in: symbols, ends of excited sentences, capitals, digits and line breaks.
COUNTED = [np.isin(np.arange(256), list(x)) for x in (b"#*$%&|<>{}\\^~_=+@", b"!?", range(65, 91), range(48, 58), b"\n")]
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def text_features(texts: list[bytes]) -> Iterator[np.ndarray]:
    """Matrices with a row for each text, in order.

    A row marks the bins of the words that the text has, scaled to length 1. Then follow the square roots of the
    COUNTED characters and the words per byte, and the logarithm of the size.
    """
    for first, last, data, offsets in text_batches(texts):
        starts, ends = word_bounds(data)
        docs = np.searchsorted(offsets, starts, side="right") - 1
        sizes = np.diff(offsets)
        found = np.zeros((last - first, WORD_BINS + len(COUNTED) + 2), np.float32)
        found[docs, (range_hashes(_LOWER[data], starts, ends) % np.uint64(WORD_BINS)).astype(np.int64)] = 1
        found /= np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1))
        for k, is_counted in enumerate(COUNTED):
            found[:, WORD_BINS + k] = np.sqrt(np.add.reduceat(is_counted[data], offsets[:-1], dtype=np.int64) / sizes)
        found[:, -2] = np.sqrt(np.bincount(docs, minlength=last - first) / sizes)
        found[:, -1] = np.log(sizes) / 10
        yield found


@dataclass
class Classifier:
    """Log odds of good quality: ``weights`` times the features, plus ``constant``."""

    weights: np.ndarray
    constant: float

    def log_odds(self, texts: list[bytes]) -> np.ndarray:
        parts = [x @ self.weights for x in text_features(texts)]
        return np.clip(np.concatenate(parts or [np.empty(0)]) + self.constant, -12, 12).astype(float)


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """text, quality of about MAX_LABELS labelled documents, chosen by the hash of their doc_id."""
    known = labels.filter("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    known = stored(known.withColumn("draw", F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32))), "labels")
    share = int((1 << 32) * min(1.0, MAX_LABELS / max(1, known.count())))
    chosen = F.broadcast(known.filter(F.col("draw") < share).select("doc_id", "quality"))
    return docs.join(chosen, "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"), F.first("quality").alias("quality"))


def fit_classifier(labelled: DataFrame, steps: int = 300, penalty: float = 1e-4) -> Classifier:
    """Fit on rows of text and quality (0 or 1) by accelerated gradient descent.

    Without both classes, every text gets even odds.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [row.tobytes() for part in text_features(encoded(batch["text"])) for row in part]
            yield pd.DataFrame({"features": rows, "quality": batch["quality"].to_numpy(), "doc_id": batch["doc_id"].to_numpy()})

    rows = labelled.select("doc_id", "text", "quality").mapInPandas(read, "features binary, quality double, doc_id long").toPandas()
    rows = rows.sort_values("doc_id")  # so that a rerun adds up in the same order
    width = WORD_BINS + len(COUNTED) + 2
    y = rows["quality"].to_numpy(np.float32)
    if len(set(y)) < 2:
        return Classifier(np.zeros(width, np.float32), 0.0)
    x = np.frombuffer(b"".join(rows["features"]), np.float32).reshape(len(y), width)
    middle, scale = x.mean(axis=0), np.ones(width, np.float32)
    scale[WORD_BINS:] = x[:, WORD_BINS:].std(axis=0) + 1e-6
    z = np.column_stack([(x - middle) / scale, np.ones(len(y), np.float32)])
    longest = np.ones(width + 1, np.float32)  # approaches the direction in which rows vary most
    for _ in range(20):
        longest = z.T @ (z @ longest)
        curve = np.linalg.norm(longest)
        longest /= curve
    step = 1 / (0.3 * curve / len(y) + penalty)
    w = ahead = np.zeros(width + 1, np.float32)
    for k in range(steps):
        p = 1 / (1 + np.exp(-np.clip(z @ ahead, -30, 30)))
        following = ahead - np.float32(step) * (z.T @ (p - y) / len(y) + np.float32(penalty) * ahead)
        w, ahead = following, following + np.float32(k / (k + 3)) * (following - w)
    weights = w[:-1] / scale
    return Classifier(weights, float(w[-1] - weights @ middle))


def _strength(within: Column, between: Column, groups: Column, spread: Column) -> Column:
    """How many texts the level above counts as: the variance within groups over that of the groups' true shares.

    ``between`` is the sum of squares of group means around the level above, ``groups`` its degrees of freedom, and
    ``spread`` what one unit of true variance adds to it.
    """
    true_variance = F.try_divide(between - groups * within, spread)
    least, most = map(F.lit, STRENGTHS)
    return F.when(true_variance > 0, F.greatest(least, F.least(most, within / true_variance))).otherwise(most)


def site_levels(scored: DataFrame) -> DataFrame:
    """One row per section: sums and numbers of ``good`` at each level, and the strengths estimated from all of them."""
    sections = scored.groupBy("site", "section").agg(
        F.sum("good").alias("section_good"), F.count("*").alias("section_n"), F.sum(F.col("good") ** 2).alias("squares")
    )
    sections = stored(sections, "sections")
    sites = sections.groupBy(F.col("site").alias("of_site")).agg(
        F.sum("section_good").alias("site_good"),
        F.sum("section_n").alias("site_n"),
        F.sum("squares").alias("squares"),
        F.sum(F.expr("section_good * section_good / section_n")).alias("section_means"),
        F.sum(F.expr("double(section_n) * section_n")).alias("section_sizes"),
        F.count("*").alias("n_sections"),
    )
    sites = stored(sites, "sites")
    total = sites.agg(
        F.sum("site_good").alias("all_good"),
        F.sum("site_n").alias("all_n"),
        F.sum("squares").alias("squares"),
        F.sum("section_means").alias("section_means"),
        F.sum(F.expr("site_good * site_good / site_n")).alias("site_means"),
        F.sum(F.expr("section_sizes / site_n")).alias("section_sizes"),
        F.sum(F.expr("double(site_n) * site_n")).alias("site_sizes"),
        F.sum("n_sections").alias("n_sections"),
        F.count("*").alias("n_sites"),
    )
    in_site = _strength(
        F.expr("(squares - section_means) / greatest(1, all_n - n_sections)"),
        F.expr("section_means - site_means"),
        F.expr("n_sections - n_sites"),
        F.expr("all_n - section_sizes"),
    )
    in_all = _strength(
        F.expr("(squares - site_means) / greatest(1, all_n - n_sites)"),
        F.expr("site_means - all_good * all_good / all_n"),
        F.expr("n_sites - 1"),
        F.expr("all_n - site_sizes / all_n"),
    )
    total = total.select("all_good", "all_n", in_site.alias("section_strength"), in_all.alias("site_strength"))
    levels = sections.drop("squares").join(sites.select("of_site", "site_good", "site_n"), F.col("site").eqNullSafe(F.col("of_site")))
    return levels.join(total, F.lit(True)).withColumnsRenamed({"site": "in_site", "section": "in_section"}).drop("of_site")


def judge_quality(
    docs: DataFrame, labels: DataFrame, site: str, section: str, ids: tuple[str, ...] = ("doc_id",), threshold: float = 0.5
) -> DataFrame:
    """One row per row of ``docs``: its ``ids``, text_odds, site_share, section_share, quality, kept.

    ``labels`` (doc_id, quality) cover some rows. ``site`` and ``section`` are columns of ``docs``; sections
    belong to their site, and null is a value like any other. A text's own score is taken out of the shares it is judged
    by. ``quality`` is the posterior probability; from ``threshold`` on the row is kept. A null text is judged as an empty
    one. Rows that repeat an id are judged each. Other columns are ignored, whatever their names.
    """
    texts = docs.select(*ids, "text", F.col(site).cast("string").alias("site"), F.col(section).cast("string").alias("section"))
    classifier = fit_classifier(labelled_texts(docs.select("doc_id", "text"), labels))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.drop(columns="text").assign(text_odds=classifier.log_odds(encoded(batch["text"])))

    schema = StructType(texts.drop("text").schema.fields).add("text_odds", DoubleType())
    scored = stored(map_batches(texts, score, schema), "text-odds").withColumn("good", F.expr("1 / (1 + exp(-text_odds))"))

    def shrunk(level: str, above: str) -> Column:
        """The share of good texts among the others of a level, with the level above counting as some texts more."""
        strength = F.col(f"{level}_strength")
        share = (F.col(f"{level}_good") - F.col("good") + strength * F.col(above)) / (F.col(f"{level}_n") - 1 + strength)
        return F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), share))

    log_odds = lambda p: F.log(p) - F.log(1 - p)
    here = F.col("site").eqNullSafe(F.col("in_site")) & F.col("section").eqNullSafe(F.col("in_section"))
    return (
        scored.join(site_levels(scored), here)
        .withColumn("share", F.expr("(all_good + 1) / (all_n + 2)"))
        .withColumn("site_share", shrunk("site", "share"))
        .withColumn("section_share", shrunk("section", "site_share"))
        # The classifier's odds already hold the overall share, so only the difference to it is added.
        .withColumn("odds", F.col("text_odds") + log_odds(F.col("section_share")) - log_odds(F.col("share")))
        .withColumn("quality", F.expr("1 / (1 + exp(-odds))"))
        .select(*ids, "text_odds", "site_share", "section_share", "quality", (F.col("quality") >= threshold).alias("kept"))
    )
