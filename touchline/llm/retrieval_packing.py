"""Pack documents into sequences of fixed length, each with its lexical neighbours.

Documents are dealt into shards that fit a task, in the order of their most telling shared words, so that related
documents meet. Every shard has an inverted index scored by BM25, with the rarity of words among all documents. The
first unused document opens a window; the unused documents most like it follow until the window is full. A document
that does not fit goes on in the next window and is its seed.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.storage import stored, with_null_ids, without_null_ids
from touchline.llm.text_arrays import encoded
from touchline.llm.word_rarity import Rarity, count_documents, words_by_document
from touchline.llm.word_tokens import pieces_of, worker_words

SHARD_BYTES = 4 << 20
K1, B = 1.2, 0.75  # the usual BM25 constants
TOKEN_BYTES = 4  # of ordinary prose

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class Index:
    """Inverted index of one shard: postings by word, each with the document's BM25 weight for it."""

    def __init__(self, owners: np.ndarray, hashes: np.ndarray, n_docs: int, rarity: Rarity):
        self.n_docs = n_docs
        words, distinct = pd.factorize(hashes)
        n_words = len(distinct)
        pairs, counts = np.unique(words.astype(np.int64) * n_docs + owners, return_counts=True)
        self.docs, terms = pairs % n_docs, pairs // n_docs
        frequency = np.bincount(terms, minlength=n_words)
        self.starts = np.concatenate([[0], np.cumsum(frequency)])
        lengths = np.bincount(owners, minlength=n_docs)
        self.rarity = rarity.weights(distinct)
        norm = K1 * (1 - B + B * lengths / max(lengths.mean(), 1))
        self.weights = self.rarity[terms] * counts * (K1 + 1) / (counts + norm[self.docs])
        # The query of each document: all its words that another document has.
        shared = np.flatnonzero(frequency[terms] > 1)
        order = shared[np.argsort(self.docs[shared], kind="stable")]
        self.terms_of, self.first_of = terms[order], np.searchsorted(self.docs[order], np.arange(n_docs + 1))
        # Words of many documents have a full row of weights each, which is faster to add up than postings.
        common = frequency > max(1, n_docs // 16)
        self.row_of = np.where(common, np.cumsum(common) - 1, -1)
        self.rows = np.zeros((int(common.sum()), n_docs), np.float32)
        dense = common[terms]
        self.rows[self.row_of[terms[dense]], self.docs[dense]] = self.weights[dense]

    def neighbours(self, seed: int, among: np.ndarray | bool = True) -> np.ndarray:
        """Documents marked in ``among`` that share a word with ``seed``, best first."""
        query = self.terms_of[self.first_of[seed] : self.first_of[seed + 1]]
        rows = self.row_of[query]
        rare = query[rows < 0]
        low, counts = self.starts[rare], self.starts[rare + 1] - self.starts[rare]
        at = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        scores = np.bincount(self.docs[at], self.weights[at], self.n_docs) + self.rows[rows[rows >= 0]].sum(axis=0)
        near = np.flatnonzero((scores != 0) & among)
        return near[np.argsort(-scores[near], kind="stable")]


def reading_order(index: Index, lengths: np.ndarray, window: int) -> list[int]:
    """All documents, so that those in one window are neighbours of the one that opens it."""
    unused, order, following, filled = np.ones(len(lengths), bool), [], 0, 0
    while True:
        if filled == 0 or not order:  # a window begins between two documents
            while following < len(lengths) and not unused[following]:
                following += 1
            if following == len(lengths):
                return order
            order.append(following)
            unused[following] = False
            filled += int(lengths[following])
        if filled >= window:
            filled %= window
            continue
        near = index.neighbours(order[-1], unused)
        within = int(np.searchsorted(np.cumsum(lengths[near]), window - filled)) + 1
        order += near[:within].tolist()
        unused[near[:within]] = False
        filled += int(lengths[near[:within]].sum())
        if filled < window:  # no neighbours are left: any document fills up the rest
            while following < len(lengths) and not unused[following]:
                following += 1
            if following == len(lengths):
                return order
            order.append(following)
            unused[following] = False
            filled += int(lengths[following])
        filled %= window


def window_edges(total: int, window: int) -> np.ndarray:
    """Where sequences begin, and the end: full windows, then powers of two, which need no padding."""
    edges = list(range(0, total + 1, window))
    while edges[-1] < total:
        edges.append(edges[-1] + (1 << (total - edges[-1]).bit_length() - 1))
    return np.array(edges)


def content_keys(texts: list[bytes], ties: np.ndarray, tokenizer_path: str, rarity: Rarity, enough: int) -> np.ndarray:
    """Numbers that are close for related texts.

    The highest bits stand for the text's most telling word among those that ``enough`` documents have, the next for
    its most telling word that any other document has. The lowest come from ``ties`` and part large groups.
    """
    keys = (ties.astype(np.uint64) >> np.uint64(44)).astype(np.int64)
    for first, docs, distinct, codes, counts in words_by_document(texts, tokenizer_path):
        frequency = rarity.frequency(distinct)
        weights = rarity.weights_at(frequency)[codes] * counts / (counts + K1)
        frequency = frequency[codes]
        begins = np.flatnonzero(np.diff(docs, prepend=-1))
        sizes = np.diff(np.append(begins, len(docs)))
        for least, bits, shift in ((enough, 23, 40), (2, 20, 20)):
            telling = np.where(frequency >= least, weights, 0)
            highest = np.repeat(np.maximum.reduceat(telling, begins), sizes) if len(docs) else telling
            best = np.where((telling == highest) & (telling > 0), distinct[codes], np.uint64(2**64 - 1))
            if len(docs):
                chosen = np.minimum.reduceat(best, begins) & np.uint64((1 << bits) - 1)
                keys[first + docs[begins]] |= chosen.astype(np.int64) << shift
    return keys


def dealt_by_content(texts: DataFrame, n_shards: int, tokenizer_path: str, sent, enough: int) -> DataFrame:
    """``texts`` with the column shard: ranges of ``content_keys`` that have about the same number of bytes."""

    def key(tie: pd.Series, text: pd.Series) -> pd.Series:
        return pd.Series(content_keys(encoded(text), tie.to_numpy(), tokenizer_path, sent.value, enough))

    keyed = stored(texts.withColumn("key", F.pandas_udf(key, "long")(F.xxhash64("doc_id"), "text")), "content-keys")
    # A long text counts once for every 4 KB.
    weighted = keyed.select(F.explode(F.expr("array_repeat(key, int(1 + octet_length(text) div 4096))")).alias("key"))
    parts = [k / n_shards for k in range(1, n_shards)]
    edges = np.array(weighted.agg(F.percentile_approx("key", parts, 100 * n_shards)).first()[0])

    def shard(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, key.to_numpy(), side="right"))

    return keyed.select(F.pandas_udf(shard, "long")("key").alias("shard"), "doc_id", "text")


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = 4096, end_id: int = 2) -> DataFrame:
    """One row per piece of a document: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    Each document's ids end with ``end_id``; a null or empty text has only that. Sequences hold ``window`` ids.
    What a shard has left at its end is cut into sequences whose lengths are powers of two. Repeated rows are
    packed each; other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text").cast("long") + 8)).first()[0] or 0
    n_shards = -(-size // SHARD_BYTES) or 1
    rarity = count_documents(texts, tokenizer_path, size)
    sent = docs.sparkSession.sparkContext.broadcast(rarity)

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        shard = int(group["shard"].iloc[0])
        group = group.sort_values("doc_id", kind="stable", ignore_index=True)
        texts, cache = encoded(group["text"]), worker_words(tokenizer_path)
        text, starts, ends, hashes, first = pieces_of(tokenizer_path, texts)
        begins, counts = cache.lookup(text, starts, ends, hashes)
        upto = np.concatenate([[0], np.cumsum(counts)])
        stream = cache.ids[np.repeat(begins - upto[:-1], counts) + np.arange(upto[-1])]
        streams = [np.append(stream[a:b], end_id).astype("<u4") for a, b in zip(upto[first], upto[first[1:]])]
        lengths = np.array([len(x) for x in streams])
        index = Index(np.repeat(np.arange(len(texts)), np.diff(first)), hashes, len(texts), sent.value)
        order = np.array(reading_order(index, lengths, window))
        ends = np.cumsum(lengths[order])
        edges = window_edges(int(ends[-1]), window)
        cuts = np.union1d(edges, np.concatenate([[0], ends]))
        starts = cuts[:-1]
        rank = np.searchsorted(ends, starts, side="right")
        owner, sequence = order[rank], np.searchsorted(edges, starts, side="right") - 1
        begin = starts - (ends - lengths[order])[rank]
        size = np.diff(cuts)
        return pd.DataFrame(
            {
                "doc_id": group["doc_id"].iloc[owner].to_numpy(),
                "start": begin,
                "length": size,
                "ids_crc32": [zlib.crc32(streams[d][a : a + n].tobytes()) for d, a, n in zip(owner, begin, size)],
                "doc_tokens": lengths[owner],
                "sequence_id": (shard << 32) + sequence,
                "offset": starts - edges[sequence],
            }
        )

    if n_shards == 1:
        dealt = texts.select(F.lit(0).cast("long").alias("shard"), "doc_id", "text")
    else:
        enough = max(2, window * TOKEN_BYTES * rarity.n_docs // size)  # as many documents as fill a sequence
        dealt = dealt_by_content(texts, n_shards, tokenizer_path, sent, enough)
    return with_null_ids(without_null_ids(dealt).groupBy("shard").applyInPandas(pack, PIECES))
