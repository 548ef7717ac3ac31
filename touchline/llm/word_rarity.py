"""In how many of all documents each word occurs.

Tasks add up their own words first and pass them on as sorted arrays, each with the words of one range of hashes.
Words of a single document are dropped at the end: no other document can be found by them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from touchline.llm.text_arrays import encoded, text_batches
from touchline.llm.word_tokens import pieces

RANGE_BYTES = 16 << 20  # of text for each range of hashes


@dataclass
class Rarity:
    """Sorted hashes of the words that several documents have, and how many do."""

    words: np.ndarray
    counts: np.ndarray
    n_docs: int

    def frequency(self, words: np.ndarray) -> np.ndarray:
        """Documents that have each of ``words``; 1 for a word that is not shared."""
        if not len(self.words):
            return np.ones(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.counts[at], 1).astype(np.int64)

    def weights(self, words: np.ndarray) -> np.ndarray:
        """Inverse document frequency as BM25 has it."""
        return self.weights_at(self.frequency(words))

    def weights_at(self, frequency: np.ndarray) -> np.ndarray:
        return np.log1p((self.n_docs - frequency + 0.5) / (frequency + 0.5))


def words_by_document(texts: list[bytes], tokenizer_path: str) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(first, docs, words, codes, counts) for neighbouring texts: each document's distinct words, by ascending document.

    Codes are places in ``words``, which ascend.
    """
    for first, last, data, offsets in text_batches(texts):
        _, starts, _, hashes = pieces(tokenizer_path, data)
        codes, distinct = pd.factorize(hashes)
        order = np.argsort(distinct)
        codes, distinct = np.argsort(order)[codes], distinct[order]
        owners = np.repeat(np.arange(last - first), np.diff(np.searchsorted(starts, offsets)))
        pairs, counts = np.unique(owners * max(1, len(distinct)) + codes, return_counts=True)
        docs = pairs // max(1, len(distinct))
        yield first, docs, distinct, pairs - docs * len(distinct), counts


def _summed(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, codes = np.unique(words, return_inverse=True)
    return distinct, np.bincount(codes, counts, len(distinct)).astype(np.int64)


def count_documents(texts: DataFrame, tokenizer_path: str, size: int) -> Rarity:
    """Rarity of the words in the column text, whose texts have about ``size`` bytes. Repeated rows count each."""
    n_ranges = 1 + size // RANGE_BYTES

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [words[codes] for _, _, words, codes, _ in words_by_document(encoded(batch["text"]), tokenizer_path)]
            words, counts = np.unique(np.concatenate(found or [np.empty(0, np.uint64)]), return_counts=True)
            ranges = (words >> np.uint64(32)) * np.uint64(n_ranges) >> np.uint64(32)
            cuts = np.searchsorted(ranges, np.arange(n_ranges + 1, dtype=np.uint64))
            rows = [(k, words[a:b].tobytes(), counts[a:b].tobytes(), len(batch) if k == 0 else 0) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield pd.DataFrame(rows, columns=["range", "words", "counts", "n_docs"])

    def add(group: pd.DataFrame) -> pd.DataFrame:
        words, counts = _summed(np.frombuffer(b"".join(group["words"]), np.uint64), np.frombuffer(b"".join(group["counts"]), np.int64))
        shared = counts > 1
        row = (group["range"].iloc[0], words[shared].tobytes(), counts[shared].astype(np.uint32).tobytes(), group["n_docs"].sum())
        return pd.DataFrame([row], columns=["range", "words", "counts", "n_docs"])

    schema = "range long, words binary, counts binary, n_docs long"
    rows = sorted(texts.select("text").mapInPandas(count, schema).groupBy("range").applyInPandas(add, schema).collect())
    words, counts = b"".join(r.words for r in rows), b"".join(r.counts for r in rows)
    return Rarity(np.frombuffer(words, np.uint64), np.frombuffer(counts, np.uint32), sum(r.n_docs for r in rows))
