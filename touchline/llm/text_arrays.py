"""Whole texts as numpy arrays: word boundaries and hashes of byte ranges, many documents at a time.

A byte range is hashed as a polynomial over Z/2^64 whose prefix sums are kept, so that every range of a
block costs one subtraction and one multiplication, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
BLOCK, LONG_BLOCK = 1 << 16, 1 << 20  # bytes whose prefix sums are held at a time, besides the longest range: at least, at most
BATCH_BYTES = 1 << 18  # texts handled together, so few that their arrays stay in a core's cache; a longer text is handled alone

# ASCII white space, the only characters that end a word: space and \x09 to \x0D.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        size = 1 << (n - 1).bit_length()
        for name, base in (("up", int(BASE)), ("down", pow(int(BASE), -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def _prefix_sums(data: np.ndarray, seed: int) -> np.ndarray:
    values = mix(_BYTE_VALUES + np.uint64(seed)) if seed else _BYTE_VALUES
    terms = values[data]
    terms *= _power_tables(len(data) + 1)[0][: len(data)]
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(terms, out=total[1:])
    return total


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash of ``data[start:end]`` for each pair; ``starts`` ascend. Equal bytes give equal hashes anywhere."""
    found = np.empty(len(starts), np.uint64)
    # Neighbouring blocks share the bytes of ranges that reach from one into the next, so long ranges need longer blocks.
    block = min(max(BLOCK, int((ends - starts).max(initial=0))), LONG_BLOCK)
    done = 0
    while done < len(starts):
        base = starts[done]
        upto = int(np.searchsorted(starts, base + block))
        total = _prefix_sums(data[base : ends[done:upto].max()], seed)
        low, high = starts[done:upto] - base, ends[done:upto] - base
        found[done:upto] = mix((total[high] - total[low]) * _powers["down"][low] + (high - low).astype(np.uint64))
        done = upto
    return found


def window_hashes(data: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """``range_hashes`` of the ``length`` bytes at every position that has so many."""
    total = _prefix_sums(data, seed)
    found = total[length:] - total[: len(total) - length]
    found *= _powers["down"][: len(found)]
    found += np.uint64(length)
    return mix(found)


def sequence_hashes(items: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` neighbouring items, by the position where it starts."""
    count = max(0, len(items) - length + 1)
    found = np.full(count, length, np.uint64)
    for k in range(length):
        found = found * BASE + items[k : k + count]
    return mix(found)


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs without white space."""
    edges = np.flatnonzero(np.diff(~IS_SPACE[data], prepend=False, append=False))
    return edges[::2], edges[1::2]


def text_batches(texts: list[bytes], most: int = BATCH_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first, last + 1, bytes, offsets): neighbouring texts joined by line feeds, up to ``most`` bytes together.

    Text ``first + i`` begins at ``offsets[i]``; ``offsets`` has one more entry, past the end.
    """
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (last == first or size + len(texts[last]) <= most):
            size += len(texts[last]) + 1
            last += 1
        offsets = np.cumsum([0] + [len(x) + 1 for x in texts[first:last]])
        yield first, last, np.frombuffer(b"\n".join(texts[first:last]) + b"\n", np.uint8), offsets
        first = last


def encoded(texts) -> list[bytes]:
    """UTF-8 bytes of a pandas column of texts; a missing text is empty."""
    return [x.encode() if isinstance(x, str) else b"" for x in texts]
