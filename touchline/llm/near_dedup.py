"""Near duplicates by min-max hashing.

A document is the set of its five-word shingles. Under each random order of all shingles both the first and the
last one of the set are kept, so half as many orders give a signature of the same length. Sets that agree in a
whole band of their signatures become candidates, and every link is confirmed on the full sets. Small sets miss all
bands more often, so they become candidates by their first shingles instead, which finds all of their links.

Equal sets are one node throughout. Candidates in a band are first compared with one of them; that joins most
groups of copies without looking at their pairs. Nodes that are still apart then look for similar sets in an inverted
index of shingles, block by block, so no table of pairs is made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.components import connected_components
from touchline.llm.storage import map_batches, stored
from touchline.llm.text_arrays import encoded, mix, range_hashes, sequence_hashes, text_batches, word_bounds

SHINGLE_WORDS = 5
PERCENT = 75
# Each band has the minima and maxima of 3 orders. Sets of similarity 0.75 agree in a given band with probability
# 0.75^6, and miss all 48 in fewer than 1 of 10,000 cases; at 0.8, in fewer than 1 of 2,000,000.
BANDS, ORDERS = 48, 3
FACTORS = np.random.default_rng(11).integers(0, 2**63, BANDS * ORDERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# One bit of each of 256 signature values. Sets of similarity 0.75 agree in 224 of them on average, with a standard
# deviation of 5.3; pairs that agree in under 192 are not compared.
BITS, MIN_EQUAL_BITS = 256, 192
FEW_SHINGLES = 64  # a set of up to so many is small
GROUP_SHINGLES = 1_000_000  # compared in one task at a time

SETS = "doc_id long, text_hash long, n_shingles long, node binary, bands array<long>, bits array<long>"


def shingle_sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; A-Z count as lower case. Short texts are one shingle."""
    for first, last, data, offsets in text_batches([x.lower() for x in texts]):
        starts, ends = word_bounds(data)
        words = range_hashes(data, starts, ends)
        shingles = sequence_hashes(words, SHINGLE_WORDS)
        at = np.searchsorted(starts, offsets)
        for a, b in zip(at, at[1:]):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(shingles[a : b - SHINGLE_WORDS + 1])
            else:
                yield sequence_hashes(words[a:b], int(b - a)) if b > a else np.empty(0, np.uint64)


def node_of(shingles: np.ndarray) -> bytes:
    """128 bits that stand for a set."""
    return np.array([shingles.sum(dtype=np.uint64), mix(shingles ^ np.uint64(5)).sum(dtype=np.uint64)]).tobytes()


def first_shingles(shingles: np.ndarray) -> np.ndarray:
    """Band hashes of so many of the first shingles that sets with a link have one of them in common.

    A link needs PERCENT of the larger set in common, so the first common shingle has at most the rest before it.
    """
    needed = -(-PERCENT * len(shingles) // 100)
    return mix(shingles[: len(shingles) - needed + 1] + np.uint64(BANDS))


def signatures(sets: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """(bands, bits) of non-empty, sorted sets: hashes by which candidates meet, and BITS bits in words of 64.

    Small sets have their first shingles for bands. Sets that are larger, but can have a link with a small one, have both.
    """
    sizes = np.array([len(x) for x in sets])
    values = np.concatenate(sets)
    ends = np.empty((len(sets), 2 * len(FACTORS)), np.uint64)
    # As many sets at a time as stay in a processor's cache.
    first, cuts = 0, np.cumsum(sizes)
    while first < len(sets):
        done = cuts[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(cuts, done + (1 << 15), side="right")))
        part, at = values[done : cuts[last - 1]], np.concatenate([[0], cuts[first : last - 1] - done])
        for k, factor in enumerate(FACTORS):
            ordered = part * factor
            ends[first:last, 2 * k] = np.minimum.reduceat(ordered, at)
            ends[first:last, 2 * k + 1] = np.maximum.reduceat(ordered, at)
        first = last
    bands = np.zeros((len(sets), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for k in range(2 * ORDERS):
        bands = mix(bands + ends[:, k :: 2 * ORDERS])
    bits = np.packbits((ends[:, :BITS] >> np.uint64(40) & np.uint64(1)).astype(np.uint8), axis=1)
    found = list(bands.view(np.int64))
    for k in np.flatnonzero(PERCENT * sizes <= 100 * FEW_SHINGLES):
        first = first_shingles(sets[k]).view(np.int64)
        found[k] = first if sizes[k] <= FEW_SHINGLES else np.concatenate([found[k], first])
    return found, np.ascontiguousarray(bits).view(np.int64)


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = list(shingle_sets(encoded(batch["text"])))
        found = batch[["doc_id", "text_hash"]].reset_index(drop=True)
        found["n_shingles"] = [len(x) for x in sets]
        found["node"] = [node_of(x) if len(x) else None for x in sets]
        full = [k for k, x in enumerate(sets) if len(x)]
        signed = dict(zip(full, zip(*signatures([sets[k] for k in full])))) if full else {}
        found["bands"], found["bits"] = zip(*(signed.get(k, (None, None)) for k in range(len(sets)))) if sets else ([], [])
        yield found


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents are linked if their sets have at least PERCENT of their union in common. ``component_id`` is the
    smallest doc_id that links lead to, and the document with that id is kept. A text without words has an empty
    set and no links. A document without doc_id is kept only if nothing it is linked with has an id. Rows
    that repeat a doc_id are one document to the verdict. Other columns are ignored.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    sets = stored(map_batches(texts, _sets, SETS), "shingle-sets")
    nodes = stored(
        sets.filter("node is not null")
        .groupBy("node")
        .agg(
            F.min("doc_id").alias("min_id"),
            F.min(F.struct("doc_id", "text_hash")).alias("at"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("bands").alias("bands"),
            F.first("bits").alias("bits"),
        ),
        "nodes",
    )
    linked = _components(nodes, texts)
    components = (
        nodes.select("node", "min_id")
        .join(linked, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    smallest = components.groupBy("component").agg(F.min("min_id").alias("component_id"))
    components = components.join(smallest, "component").select("node", "component_id")
    return (
        sets.select("doc_id", "n_shingles", "node")
        .join(components, "node", "left")
        .withColumn("component_id", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
        .select("doc_id", "n_shingles", "component_id", F.expr("doc_id <=> component_id").alias("kept"))
    )


def _components(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """node, component of all nodes that have a link."""
    members = nodes.select("node", "n_shingles", "bits", F.explode("bands").alias("band"))
    hubs = members.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("last")).filter("hub < last").select("band", "hub")
    # Stored, so that the join can deal a frequent band over several tasks.
    shared = stored(members.join(stored(hubs, "hubs"), "band"), "bands")
    candidates = shared.select("node").distinct()
    # The texts of candidates, fetched once for all comparisons.
    wanted = nodes.join(candidates, "node", "left_semi").select("node", "at.doc_id", "at.text_hash")
    same = texts["doc_id"].eqNullSafe(wanted["doc_id"]) & texts["text_hash"].eqNullSafe(wanted["text_hash"])
    bodies = stored(texts.join(wanted, same).select("node", "text").dropDuplicates(["node"]), "candidate-texts")

    sketch = nodes.select(F.col("node").alias("hub"), F.col("n_shingles").alias("hub_size"), F.col("bits").alias("hub_bits"))
    pairs = shared.filter("node <> hub").select("hub", "node", "n_shingles", "bits").dropDuplicates(["hub", "node"]).join(sketch, "hub")
    links = confirmed_links(pairs.filter(_may_link("hub_size", "hub_bits", "n_shingles", "bits")).select("hub", "node", "n_shingles"), bodies)
    parts = connected_components(links)

    # Bands whose members are still in several parts. Those of one hub's part are searched together.
    parted = shared.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    spans = parted.groupBy("band").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.max(F.when(F.col("node") == F.col("hub"), F.col("component"))).alias("main")
    )
    spans = stored(spans.filter("low < high").select("band", "main"), "open-bands")
    apart = stored(parted.join(spans, "band").select("main", "node", "component", "n_shingles").distinct(), "apart")
    return connected_components(links.unionByName(links_between_parts(apart, bodies)))


def links_between_parts(apart: DataFrame, bodies: DataFrame) -> DataFrame:
    """a, b: components with a link between them, among the rows of ``apart`` with the same ``main``.

    Nodes outside of the main component are seeds, and look for similar sets among all. Seeds and sets are dealt into
    blocks of about GROUP_SHINGLES, and every block of seeds meets every block of sets.
    """
    is_seed = F.col("component") != F.col("main")
    load = apart.groupBy("main").agg(F.sum("n_shingles").alias("load"), F.sum(F.when(is_seed, F.col("n_shingles")).otherwise(0)).alias("seeds"))
    load = load.select("main", *[F.expr(f"int({x} div {GROUP_SHINGLES})").alias(x) for x in ("load", "seeds")])
    placed = apart.join(stored(load, "loads"), "main").withColumn("draw", F.xxhash64("node"))
    sets = placed.withColumn("i", F.explode(F.expr("sequence(0, seeds)"))).withColumn("j", F.expr("int(pmod(draw, load + 1))"))
    seeds = placed.filter(is_seed).withColumn("j", F.explode(F.expr("sequence(0, load)"))).withColumn("i", F.expr("int(pmod(draw, seeds + 1))"))
    dealt = sets.withColumn("seed", F.lit(False)).unionByName(seeds.withColumn("seed", F.lit(True)))
    dealt = stored(dealt.select("main", "i", "j", "node", "component", "n_shingles", "seed"), "blocks")
    n_groups = -(-(dealt.agg(F.sum("n_shingles")).first()[0] or 0) // GROUP_SHINGLES) or 1
    rows = dealt.withColumn("group", F.pmod(F.xxhash64("main", "i", "j"), F.lit(n_groups))).join(bodies, "node")

    def search(group: pd.DataFrame) -> pd.DataFrame:
        found = set()
        for _, block in group.groupby(["main", "i", "j"]):
            wanted, among = block[block["seed"]], block[~block["seed"]]
            if len(wanted) and len(among):
                parts, of = pd.factorize(among["component"])
                sets = list(shingle_sets(encoded(among["text"])))
                seeds = shingle_sets(encoded(wanted["text"]))
                for component, near in zip(wanted["component"], similar_sets(seeds, sets)):
                    found |= {(component, of[k]) for k in np.unique(parts[near]) if of[k] != component}
        return pd.DataFrame(list(found), columns=["a", "b"])

    return stored(rows.groupBy("group").applyInPandas(search, "a binary, b binary"), "between")


def similar_sets(seeds: Iterator[np.ndarray], sets: list[np.ndarray]) -> Iterator[np.ndarray]:
    """For each seed, the positions of the sets that it is linked with, by an inverted index of their shingles."""
    sizes = np.array([len(x) for x in sets])
    order = np.argsort(np.concatenate(sets), kind="stable")
    shingles, owners = np.concatenate(sets)[order], np.repeat(np.arange(len(sets)), sizes)[order]
    for seed in seeds:
        low, high = np.searchsorted(shingles, seed, "left"), np.searchsorted(shingles, seed, "right")
        counts = high - low
        at = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        common = np.bincount(owners[at], minlength=len(sets))
        yield np.flatnonzero(100 * common >= PERCENT * (sizes + len(seed) - common))


def _may_link(size_a: str, bits_a: str, size_b: str, bits_b: str):
    """Whether sizes allow the similarity, and sketches make it possible. Small sets are compared whatever their sketches."""
    equal = " + ".join(f"bit_count({bits_a}[{k}] ^ {bits_b}[{k}])" for k in range(BITS // 64))
    return F.expr(
        f"100 * least({size_a}, {size_b}) >= {PERCENT} * greatest({size_a}, {size_b}) "
        f"and (least({size_a}, {size_b}) <= {FEW_SHINGLES} or {equal} <= {BITS - MIN_EQUAL_BITS})"
    )


def confirmed_links(pairs: DataFrame, bodies: DataFrame) -> DataFrame:
    """a, b for the pairs (hub, node) whose full sets are similar enough.

    Pairs are dealt into groups of about GROUP_SHINGLES. A hub with many partners is in several groups.
    """
    pairs = stored(pairs, "pairs")
    load = pairs.groupBy("hub").agg(F.sum("n_shingles").alias("load"))
    n_groups = -(-(pairs.agg(F.sum("n_shingles")).first()[0] or 0) // GROUP_SHINGLES) or 1
    salted = pairs.join(load, "hub").withColumn("salt", F.expr(f"pmod(xxhash64(node), 1 + load div {GROUP_SHINGLES})"))
    dealt = salted.select(F.pmod(F.xxhash64("hub", "salt"), F.lit(n_groups)).alias("group"), "hub", "node")
    rows = dealt.union(dealt.select("group", "hub", "hub").distinct()).join(bodies, "node")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        distinct = group.drop_duplicates("node")
        sets = dict(zip(distinct["node"], shingle_sets(encoded(distinct["text"]))))
        found = []
        for hub, node in zip(group["hub"], group["node"]):
            a, b = sets[hub], sets[node]
            if hub != node:
                common = int((a[np.minimum(np.searchsorted(a, b), len(a) - 1)] == b).sum())
                if 100 * common >= PERCENT * (len(a) + len(b) - common):
                    found.append((hub, node))
        return pd.DataFrame(found, columns=["a", "b"])

    return stored(rows.groupBy("group").applyInPandas(compare, "a binary, b binary"), "confirmed")
