"""Suffix arrays and common prefixes in numpy, for texts that fit a task."""

from __future__ import annotations

import numpy as np

SPELLED = 7  # nine-bit symbols in one 63-bit number


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Positions sorted by the ``depth`` symbols that begin there or more, by Larsson and Sadakane's refinement.

    Symbols are below 512. Suffixes are first sorted by SPELLED symbols. Then groups that are still equal are
    sorted by the rank of what follows, which doubles the length compared; sorted suffixes are not touched again.
    """
    n = len(symbols)
    padded = np.concatenate([symbols, np.zeros(SPELLED, symbols.dtype)]).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for k in range(SPELLED):
        key = key << np.uint64(9) | padded[k : k + n]
    order = np.argsort(key, kind="stable")
    key = key[order]
    heads = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    sizes = np.diff(np.append(heads, n))
    rank = np.empty(n + 1, np.int64)
    rank[n] = 0
    rank[order] = np.repeat(heads, sizes) + 1
    length = SPELLED
    open_slots = np.flatnonzero(np.repeat(sizes > 1, sizes))
    while length < depth and len(open_slots):
        at = order[open_slots]
        group = rank[at]
        key = group << 32 | rank[np.minimum(at + length, n)]
        sorting = np.argsort(key, kind="stable")
        at, key, group = at[sorting], key[sorting], group[sorting]
        order[open_slots] = at
        first = np.concatenate([[True], key[1:] != key[:-1]])
        heads = np.flatnonzero(first)
        sizes = np.diff(np.append(heads, len(at)))
        rank[at] = np.repeat(open_slots[heads], sizes) + 1
        open_slots = open_slots[np.repeat(sizes > 1, sizes)]
        length *= 2
    return order


def common_prefixes(symbols: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """For each position, the symbols it shares with the suffix before it in ``order``, up to ``limit``.

    By Kasai's rule a position shares at most one less than the position before it. Where both suffixes follow
    the same symbol it is exactly one less, so only the other positions are compared.
    """
    n = len(symbols)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    at = np.arange(n)
    follows = (before > 0) & (at > 0)
    follows[follows] = symbols[at[follows] - 1] == symbols[before[follows] - 1]
    # The suffix before the previous position must be the one before this one, moved by one.
    follows[1:] &= before[1:] == before[:-1] + 1
    # No position is further than the limit from a compared one, so comparing twice the limit settles all.
    start = np.maximum.accumulate(np.where(follows, 0, at))
    follows &= (at - start) % limit > 0
    start = np.maximum.accumulate(np.where(follows, 0, at))
    shared = np.zeros(n, np.int64)
    open_at = np.flatnonzero(~follows & (before >= 0))
    for depth in range(2 * limit):
        open_at = open_at[(open_at + depth < n) & (before[open_at] + depth < n)]
        open_at = open_at[symbols[open_at + depth] == symbols[before[open_at] + depth]]
        if not len(open_at):
            break
        shared[open_at] = depth + 1
    return np.minimum(np.where(follows, np.maximum(shared[start] - (at - start), 0), shared), limit)
