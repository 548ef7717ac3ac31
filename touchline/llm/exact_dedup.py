"""Exact duplicates by composable polynomial fingerprints.

A fingerprint is a polynomial in the text's bytes modulo a prime. The fingerprint of two joined parts follows
from theirs: shift the first by the length of the second and add. So a text is cut into chunks that are
hashed side by side, and a text of any length costs the same memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.storage import stored

CHUNK = 1024  # bytes hashed by one dot product; sums stay below 2^53, so float64 is exact
SHIFTED = 1024  # chunks hashed side by side
COMPARED = 1 << 16  # characters compared at a time

# Two primes just below 2^31 and a base for each: 62 bits, besides the length.
PRIMES = (2147483647, 2147483629)
BASES = (1103515245, 1640531527)


def _powers(base: int, prime: int, count: int) -> np.ndarray:
    found = [1]
    for _ in range(count - 1):
        found.append(found[-1] * base % prime)
    return np.array(found[::-1])


CHUNK_POWERS = [_powers(b, p, CHUNK).astype(np.float64) for b, p in zip(BASES, PRIMES)]
SHIFT_POWERS = [_powers(pow(b, CHUNK, p), p, SHIFTED) for b, p in zip(BASES, PRIMES)]


def combine(left: int, right: int, right_bytes: int, which: int) -> int:
    """Fingerprint of two joined parts from the fingerprints of both and the length of the second."""
    return (left * pow(BASES[which], right_bytes, PRIMES[which]) + right) % PRIMES[which]


def _joined_chunks(padded: bytes, counts: np.ndarray) -> list[np.ndarray]:
    """Both polynomials of each text: ``counts`` says how many chunks of ``padded`` it has."""
    chunks = np.frombuffer(padded, np.uint8).reshape(-1, CHUNK).astype(np.float64)
    first = np.cumsum(counts) - counts
    # The last chunk of each text is not shifted, the one before it by one, and so on.
    shifts = np.arange(len(chunks)) - np.repeat(first + counts, counts)
    found = []
    for prime, powers, shifted in zip(PRIMES, CHUNK_POWERS, SHIFT_POWERS):
        hashes = np.einsum("ij,j->i", chunks, powers).astype(np.int64) % prime
        found.append(np.add.reduceat(hashes * shifted[shifts] % prime, first) % prime)
    return found


def _padded(text: bytes) -> bytes:
    """Leading zeros add nothing to a polynomial, so the first chunk is the one that is filled up."""
    return text.rjust(max(1, -(-len(text) // CHUNK)) * CHUNK, b"\0")


def fingerprint(text: bytes) -> int:
    """Both polynomials of ``text`` in one integer below 2^62."""
    found = [0, 0]
    for at in range(0, max(1, len(text)), CHUNK * SHIFTED):
        part = text[at : at + CHUNK * SHIFTED]
        padded = _padded(part)
        joined = _joined_chunks(padded, np.array([len(padded) // CHUNK]))
        found = [combine(found[k], int(joined[k][0]), len(part), k) for k in (0, 1)]
    return found[0] << 31 | found[1]


def fingerprints(texts: list[bytes]) -> np.ndarray:
    """``fingerprint`` of each text; short ones are hashed side by side."""
    found, waiting, size = np.zeros(len(texts), np.int64), [], 0
    for k, text in enumerate(texts):
        if len(text) > CHUNK * SHIFTED // 4:
            found[k] = fingerprint(text)
        else:
            waiting.append(k)
            size += len(text) + CHUNK
        if waiting and (size > CHUNK * SHIFTED or k == len(texts) - 1):
            padded = [_padded(texts[j]) for j in waiting]
            first, second = _joined_chunks(b"".join(padded), np.array([len(x) // CHUNK for x in padded]))
            found[waiting] = first << 31 | second
            waiting, size = [], 0
    return found


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when their bytes are; a null text is empty. The largest doc_id of equal texts stays. Rows
    that repeat both doc_id and text are one document: they count in group_size and get the same verdict. A
    null doc_id stays only if no row with the same text has an id. Other columns of ``docs`` are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    @F.pandas_udf("long")
    def printed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(fingerprints([x.encode() for x in batch]))

    prints = stored(
        texts.select(
            "doc_id",
            F.octet_length("text").cast("long").alias("n_bytes"),
            printed("text").alias("print"),
            F.sha2("text", 256).alias("text_sha256"),
        ),
        "fingerprints",
    )
    key = ["n_bytes", "print"]
    groups = prints.groupBy(key).agg(F.count("*").alias("group_size"), F.max("doc_id").alias("keep_id"))
    # Stored, so that the joins can deal a group of any size over several tasks.
    groups = stored(groups.filter("group_size > 1"), "copied")
    unequal = stored(_unequal_prints(texts, prints, groups), "unequal")

    # Texts that share a fingerprint by chance are told apart by their digest; that table is all but empty.
    apart = prints.join(unequal, key, "left_semi")
    apart = apart.groupBy(*key, "text_sha256").agg(F.count("*").alias("own_size"), F.max("doc_id").alias("own_id"))
    found = F.when(F.col("own_size").isNotNull(), F.col("own_id")).when(F.col("group_size").isNotNull(), F.col("keep_id")).otherwise(F.col("doc_id"))
    return (
        prints.join(groups, key, "left")
        .join(apart, [*key, "text_sha256"], "left")
        .select("doc_id", found.alias("keep_id"), F.coalesce("own_size", "group_size", F.lit(1)).alias("group_size"), "text_sha256")
        .select("doc_id", "keep_id", "group_size", F.expr("doc_id <=> keep_id").alias("kept"), "text_sha256")
    )


def _unequal_prints(texts: DataFrame, prints: DataFrame, groups: DataFrame) -> DataFrame:
    """Fingerprints whose texts differ: at some position, the least and the greatest chunk are not the same.

    Each task reduces its chunks to one pair per position before the shuffle, so a text with any number of
    copies sends one from each task.
    """
    members = prints.join(groups, ["n_bytes", "print"], "left_semi").select(F.col("doc_id").alias("of"), "n_bytes", "print").distinct()
    members = stored(members, "members")
    pieces = f"transform(sequence(0, int((char_length(text) - 1) / {COMPARED})), k -> substring(text, k * {COMPARED} + 1, {COMPARED}))"
    # A merge join at every size: the list of members grows with the documents, so it is never sent whole to each task.
    return (
        texts.join(members.hint("merge"), F.col("doc_id").eqNullSafe(F.col("of")) & (F.octet_length("text") == F.col("n_bytes")))
        .select("n_bytes", "print", F.posexplode(F.expr(pieces)).alias("piece", "chunk"))
        .groupBy("n_bytes", "print", "piece")
        .agg(F.min("chunk").alias("least"), F.max("chunk").alias("greatest"))
        .filter("least <> greatest")
        .select("n_bytes", "print")
        .distinct()
    )
