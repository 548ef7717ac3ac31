"""Token counts by a two-tier lookup, without moving any text or word between machines.

The lengths of frequent words travel to every task as two sorted arrays. Other words are encoded where they
occur, once per worker.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.storage import map_batches
from touchline.llm.text_arrays import encoded, text_batches
from touchline.llm.word_tokens import encode_words, pieces, worker_words

LOOKUP_BYTES = 4 << 20  # of texts whose words are looked up together: each time, new words are put into the cache
FREQUENT_WORDS = 1 << 16
SAMPLE_DOCS, SAMPLE_CHARS = 2000, 4000


def frequent_lengths(docs: DataFrame, tokenizer_path: str) -> tuple[np.ndarray, np.ndarray]:
    """(sorted hashes, token counts) of up to FREQUENT_WORDS words.

    The words come from the beginnings of some documents. Which words are found decides how fast the count is,
    never its result.
    """
    sample = docs.select(F.substring("text", 1, SAMPLE_CHARS).alias("text")).filter("text is not null").limit(SAMPLE_DOCS)
    seen, lengths = Counter(), {}
    for _, _, data, _ in text_batches([x.text.encode() for x in sample.collect()], LOOKUP_BYTES):
        text, starts, ends, hashes = pieces(tokenizer_path, data)
        distinct, first, counts = np.unique(hashes, return_index=True, return_counts=True)
        seen.update(dict(zip(distinct.tolist(), counts.tolist())))
        lengths.update((int(h), text[starts[k] : ends[k]].decode()) for h, k in zip(distinct, first))
    keys = sorted(h for h, n in seen.most_common(FREQUENT_WORDS) if n > 1)
    _, counts = encode_words(tokenizer_path, [lengths[h] for h in keys])
    return np.array(keys, np.uint64), counts


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_tokens, over_limit (more than ``limit`` tokens).

    Counts are those of the tokenizer for the whole text, without tokens added around it. A null or empty text
    has none. Repeated rows are counted each; other columns are ignored.
    """
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_lengths(docs, tokenizer_path))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, lengths = frequent.value
        cache = worker_words(tokenizer_path)
        for batch in batches:
            texts = encoded(batch["text"])
            totals = np.zeros(len(texts), np.int64)
            for first, last, data, offsets in text_batches(texts, LOOKUP_BYTES):
                text, starts, ends, hashes = pieces(tokenizer_path, data)
                counts = np.zeros(len(hashes) + 1, np.int64)
                at = np.minimum(np.searchsorted(keys, hashes), max(0, len(keys) - 1))
                hit = keys[at] == hashes if len(keys) else np.zeros(len(hashes), bool)
                counts[:-1][hit] = lengths[at[hit]]
                miss = np.flatnonzero(~hit)
                if len(miss):
                    _, counts[miss] = cache.lookup(text, starts[miss], ends[miss], hashes[miss])
                running = np.concatenate([[0], np.cumsum(counts[:-1])])
                totals[first:last] = np.diff(running[np.searchsorted(starts, offsets)])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": [len(x) for x in texts], "n_tokens": totals})

    counted = map_batches(docs.select("doc_id", "text"), count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
