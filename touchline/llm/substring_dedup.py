"""Remove long strings that occur more than once anywhere in the corpus.

Strings of a fixed length are dealt into shards by their own content: each belongs to its anchor, the third of
its bytes, anywhere within it, that has the smallest hash. Equal strings have equal anchors, so they meet in one shard.
Neighbouring strings mostly share their anchor and travel together, as one stretch of text. Where a text goes on
repeating itself, equal stretches follow each other, and they travel as one row too.

Stretches that are equal as a whole are counted, not compared. Where an anchor has different stretches, a suffix
array of the shard finds the strings that they share. A frequent anchor is dealt over several shards; each
sends its strings once, and they are merged by binary search in the sorted strings of all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.storage import map_batches, stored
from touchline.llm.suffix_arrays import common_prefixes, suffix_order
from touchline.llm.text_arrays import encoded, mix, range_hashes, text_batches, window_hashes

SHARD_BYTES = 2 << 20
BLOCK_STARTS = 1 << 17  # handled at a time: their arrays stay in a processor's cache
STRETCHES = "doc_id long, text_hash long, start long, n_starts long, repeats long, anchor long, stretch long"


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[pd.DataFrame]:
    """Neighbouring strings of ``length`` bytes with the same anchor: text, start, n_starts, repeats, anchor, stretch.

    ``data`` holds the texts that begin at ``offsets``, each with one byte after it. ``stretch`` is a hash of all
    bytes that the strings cover, and of the anchor's place among them. The stretch follows itself ``repeats`` times,
    the first included, each ``n_starts`` after the one before.
    """
    anchor_bytes = length // 3
    span = length - anchor_bytes + 1  # places of the anchor in one string
    low_bits = np.uint64((1 << 24) - 1)
    for block in range(0, len(data) - length + 1, BLOCK_STARTS):
        part = data[block : block + BLOCK_STARTS + length - 1]
        hashes = window_hashes(part, anchor_bytes)
        # The place in the low bits settles ties, and tells where the minimum is.
        ranked = np.full(-(-len(hashes) // span) * span, np.iinfo(np.uint64).max, np.uint64)
        ranked[: len(hashes)] = (hashes & ~low_bits) | np.arange(len(hashes), dtype=np.uint64)
        ranked = ranked.reshape(-1, span)
        upto = np.minimum.accumulate(ranked, axis=1).ravel()
        onward = np.minimum.accumulate(ranked[:, ::-1], axis=1)[:, ::-1].ravel()
        n = len(part) - length + 1
        anchors = (np.minimum(onward[:n], upto[span - 1 : span - 1 + n]) & low_bits).astype(np.int64)
        # Strings that reach the byte after a text belong to none.
        ends = offsets[1:][(offsets[1:] > block) & (offsets[1:] < block + len(part) + 1)] - 1 - block
        outside = np.bincount(np.clip(ends - length + 1, 0, n), minlength=n + 1) - np.bincount(np.clip(ends + 1, 0, n), minlength=n + 1)
        anchors[np.cumsum(outside[:n]) > 0] = -1
        starts = np.flatnonzero(np.diff(anchors, prepend=-2))
        counts = np.diff(np.append(starts, n))
        inside = anchors[starts] >= 0
        starts, counts = starts[inside], counts[inside]
        place = (anchors[starts] - starts).astype(np.uint64)
        covered = range_hashes(part, starts, starts + counts - 1 + length, seed=1)
        text = np.searchsorted(offsets, starts + block, side="right") - 1
        anchor, stretch = hashes[anchors[starts]], mix(covered + place)
        again = (starts[1:] == (starts + counts)[:-1]) & (np.diff(text) == 0) & (np.diff(counts) == 0)
        again &= (anchor[1:] == anchor[:-1]) & (stretch[1:] == stretch[:-1])
        first = np.flatnonzero(np.append(True, ~again)[: len(starts)])
        yield pd.DataFrame(
            {
                "text": text[first],
                "start": (starts + block - offsets[text])[first],
                "n_starts": counts[first],
                "repeats": np.diff(np.append(first, len(starts))),
                "anchor": anchor[first].view(np.int64),
                "stretch": stretch[first].view(np.int64),
            }
        )


def repeated_starts(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, whether the string of ``length`` bytes at each start is found elsewhere in ``texts``."""
    symbols = np.concatenate([np.append(np.frombuffer(x, np.uint8).astype(np.int16) + 1, 0) for x in texts]).astype(np.int16)
    order = suffix_order(symbols, length)
    shared = common_prefixes(symbols, order, length)
    repeated = shared >= length
    previous = order[:-1][repeated[order[1:]]]
    repeated[previous] = True
    ends = np.cumsum([len(x) + 1 for x in texts])
    return [repeated[e - len(x) - 1 : e - length] for x, e in zip(texts, ends)]


def found_elsewhere(strings: np.ndarray, shards: np.ndarray) -> np.ndarray:
    """Which strings (as hashes) another shard has too, by binary search in all of them."""
    order = np.lexsort((shards, strings))
    strings_in_order, shards_in_order = strings[order], shards[order]
    low = np.searchsorted(strings_in_order, strings, side="left")
    high = np.searchsorted(strings_in_order, strings, side="right") - 1
    return shards_in_order[low] != shards_in_order[high]


def drop_repeated_strings(docs: DataFrame, length: int = 400) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept_bytes.

    Every byte is removed that is covered by a string of ``length`` bytes that also starts anywhere else, in the
    same document or another. Texts are judged as they come, as UTF-8; null is empty. Spans are runs of removed
    bytes. Repeated rows are copies of each other. Other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, _, data, offsets in text_batches(encoded(batch["text"])):
                for found in stretches(data, offsets, length):
                    of = batch[["doc_id", "text_hash"]].iloc[first + found.pop("text")].reset_index(drop=True)
                    yield pd.concat([of, found], axis=1)

    long_texts = texts.filter(F.octet_length("text") >= length)
    runs = stored(map_batches(long_texts.select("doc_id", "text_hash", "text"), cut, STRETCHES), "stretches")
    anchors = runs.groupBy("anchor").agg(F.sum("repeats").alias("n"), F.min("stretch").alias("least"), F.max("stretch").alias("greatest"))
    # Stored, so that the join can deal a frequent anchor over several tasks.
    shared = stored(runs.join(stored(anchors.filter("n > 1"), "anchors"), "anchor"), "shared")

    # Repeats of a stretch overlap, as do the strings found in them, so together they cover one span.
    further = F.expr("(repeats - 1) * n_starts")
    whole = shared.filter("least = greatest").select("doc_id", "text_hash", "start", (F.col("start") + further + F.col("n_starts") - 1 + length).alias("end"))
    mixed = shared.filter("least <> greatest")
    kinds = mixed.groupBy("anchor", "stretch").agg(
        F.sum("repeats").alias("copies"), F.min(F.struct("doc_id", "text_hash", "start", "n_starts")).alias("at")
    )
    found = _matched(stored(kinds, "kinds"), texts, length)
    parts = mixed.join(found, ["anchor", "stretch"]).select(
        "doc_id", "text_hash", (F.col("start") + F.col("first")).alias("start"), (F.col("start") + further + F.col("last") + length).alias("end")
    )
    spans = whole.union(parts).groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    joined = texts.join(
        spans.withColumnsRenamed({"doc_id": "of", "text_hash": "of_hash"}), F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("of_hash")), "left"
    )
    joined = joined.select("doc_id", "text", F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends"))
    return map_batches(joined, _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_bytes binary")


def _matched(kinds: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """anchor, stretch, first, last: runs of strings, counted from the stretch's start, that are found elsewhere."""
    size = F.col("at.n_starts") + length
    load = kinds.groupBy("anchor").agg(F.sum(size).alias("load"))
    total, split = load.agg(F.sum("load"), F.sum(F.when(F.col("load") >= SHARD_BYTES, F.col("load")))).first()
    n_shards, n_ranges = -(-(total or 0) // SHARD_BYTES) or 1, -(-(split or 0) // SHARD_BYTES) or 1
    dealt = kinds.join(load, "anchor").select(
        "anchor", "stretch", "copies", "at.*", F.expr(f"load div {SHARD_BYTES}").alias("n_salts"),
    )
    salt = F.expr("pmod(stretch, n_salts + 1)")
    dealt = dealt.withColumn("shard", F.pmod(F.xxhash64("anchor", salt), F.lit(n_shards))).withColumnsRenamed({"doc_id": "of", "text_hash": "of_hash"})
    same = texts["doc_id"].eqNullSafe(dealt["of"]) & (texts["text_hash"] == dealt["of_hash"])
    body = F.expr(f"substring(cast(text as binary), int(start) + 1, int(n_starts) - 1 + {length})")
    rows = texts.join(dealt, same).select("shard", "anchor", "stretch", "copies", (F.col("n_salts") > 0).alias("split"), body.alias("body"))

    def match(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates(["anchor", "stretch"], ignore_index=True)
        bodies = [bytes(x) for x in group["body"]]
        rows, first, last = [], [], []
        for row, (copies, repeated) in enumerate(zip(group["copies"], repeated_starts(bodies, length))):
            edges = np.flatnonzero(np.diff(repeated | (copies > 1), prepend=False, append=False))
            rows.append(np.full(len(edges) // 2, row))
            first.append(edges[::2])
            last.append(edges[1::2] - 1)
        found = group.iloc[np.concatenate(rows)][["anchor", "stretch", "shard"]].assign(first=np.concatenate(first), last=np.concatenate(last))
        found = found.assign(range=-1, strings=None, anchors=None, stretches=None, starts=None)
        split = np.flatnonzero(group["split"])
        if not len(split):
            return found
        # Other shards hold strings with these anchors too. Each string goes out once, matched here or not, in
        # sorted arrays: one for each range of hashes.
        starts = [np.arange(len(bodies[k]) - length + 1) for k in split]
        strings = np.concatenate([window_hashes(np.frombuffer(bodies[k], np.uint8), length, seed=2) for k in split])
        strings, once = np.unique(strings, return_index=True)
        of = np.repeat(split, [len(x) for x in starts])[once]
        ranges, cuts = np.unique((strings >> np.uint64(32)) * np.uint64(n_ranges) >> np.uint64(32), return_index=True)
        sent = {
            "strings": strings.view(np.int64),
            "anchors": group["anchor"].to_numpy()[of],
            "stretches": group["stretch"].to_numpy()[of],
            "starts": np.concatenate(starts)[once],
        }
        sent = pd.DataFrame({name: np.split(x, cuts[1:]) for name, x in sent.items()})
        return pd.concat([found, sent.assign(anchor=0, stretch=0, first=0, last=0, shard=group["shard"].iloc[0], range=ranges.astype(np.int64))])

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        strings, anchors, stretches, starts = (np.concatenate(group[x]) for x in ("strings", "anchors", "stretches", "starts"))
        again = found_elsewhere(strings, np.repeat(group["shard"], group["strings"].map(len)).to_numpy())
        return pd.DataFrame({"anchor": anchors[again], "stretch": stretches[again], "first": starts[again], "last": starts[again]})

    schema = "anchor long, stretch long, first long, last long"
    arrays = ", shard long, range long, strings array<long>, anchors array<long>, stretches array<long>, starts array<long>"
    matched = stored(rows.groupBy("shard").applyInPandas(match, schema + arrays), "matched")
    merged = matched.filter("range >= 0").groupBy("range").applyInPandas(merge, schema)
    return matched.filter("range < 0").select("anchor", "stretch", "first", "last").union(merged)


def _remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = []
        for doc_id, text, starts, ends in zip(batch["doc_id"], encoded(batch["text"]), batch["starts"], batch["ends"]):
            kept, upto, n_spans = [], 0, 0
            if starts is not None:
                for start, end in sorted(zip(starts, ends)):
                    if start > upto or not n_spans:
                        kept.append(text[upto:start])
                        n_spans += 1
                    upto = max(upto, end)
            left = b"".join([*kept, text[upto:]])
            found.append((doc_id, len(text), len(text) - len(left), n_spans, hashlib.sha256(left).hexdigest(), left))
        yield pd.DataFrame(found, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_bytes"])
