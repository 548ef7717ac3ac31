"""Token ids of whole texts, encoded once per distinct word.

The tokenizer drops white space and never joins what lies on both sides of it, nor a letter and an ASCII
punctuation mark. So texts can be cut there, and equal pieces get equal ids. Pieces are told apart by a 64-bit hash
of their bytes, for many texts at a time; only those that a worker has not met yet reach the tokenizer.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd

from touchline.llm.text_arrays import range_hashes, text_batches, word_bounds

CACHED_WORDS = 2_000_000  # about 40 bytes each
SEPARATOR = "\0"  # a control character: always a token of its own

LETTER, MARK = 1, 2
_KINDS = np.zeros(256, np.uint8)
_KINDS[[*range(65, 91), *range(97, 123)]] = LETTER
# Every ASCII punctuation mark but the apostrophe, which begins endings such as 's.
_KINDS[[*range(33, 39), *range(40, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = MARK


@lru_cache(maxsize=2)
def load_tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=2)
def _plain_letters(path: str) -> tuple[re.Pattern, dict[int, str]]:
    """Words of these letters reach the tokenizer's model as they are, spelled in the given signs for bytes."""
    from tokenizers.pre_tokenizers import ByteLevel

    spelled = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
    letters = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
    tokenizer = load_tokenizer(path)
    model = tokenizer.model
    # Only if the tokenizer treats such a word so; a tokenizer that does not encodes every word the longer way.
    if [x.id for x in model.tokenize(spelled(letters)[0][0])] != tokenizer.encode(letters, add_special_tokens=False).ids:
        return re.compile(r"(?!)"), {}
    return re.compile(f"[{letters}]+"), {ord(x): spelled(x)[0][0] for x in letters if not x.isascii()}


def encode_words(path: str, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(ids of all words in a row, how many each word has)."""
    plain, signs = _plain_letters(path)
    tokenize = load_tokenizer(path).model.tokenize
    found = [tokenize(x if x.isascii() else x.translate(signs)) if plain.fullmatch(x) else None for x in words]
    others = iter(_encode_others(path, [x for x, tokens in zip(words, found) if tokens is None]))
    ids = [next(others) if tokens is None else [x.id for x in tokens] for tokens in found]
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    return np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes.sum())), sizes


def _encode_others(path: str, words: list[str]) -> list[list[int]]:
    """Ids of each word. Words are encoded together, with a separator between them, which is faster."""
    tokenizer = load_tokenizer(path)
    mark = tokenizer.encode(SEPARATOR, add_special_tokens=False).ids
    found = []
    for at in range(0, len(words), 256):
        part = words[at : at + 256]
        ids = tokenizer.encode(f" {SEPARATOR} ".join(part), add_special_tokens=False).ids
        cuts = [k for k, x in enumerate(ids) if x == mark[0]]
        if len(mark) == 1 and len(cuts) == len(part) - 1 and not any(SEPARATOR in x for x in part):
            found += [ids[a + 1 : b] for a, b in zip([-1, *cuts], [*cuts, len(ids)])]
        else:
            found += [x.ids for x in tokenizer.encode_batch(part, add_special_tokens=False)]
    return found


def special_words(path: str) -> list[bytes]:
    return [x.content.encode().lower() for x in load_tokenizer(path).get_added_tokens_decoder().values()]


def pieces(path: str, data: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """(text, starts, ends, hashes) of the pieces of ``data`` that can be encoded alone."""
    text = data.tobytes()
    lower = text.lower()
    starts, ends = word_bounds(data)
    if not any(x in lower for x in special_words(path)):  # else words stay whole, in their own case
        text, data = lower, np.frombuffer(lower, np.uint8)
        kinds = _KINDS[data]
        # Latin-1 letters take two bytes, the first of them C3.
        lead = np.flatnonzero(data[:-1] == 0xC3)
        lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]
        kinds[lead] = kinds[lead + 1] = LETTER
        cuts = np.flatnonzero((kinds[:-1] | kinds[1:] << 2 == LETTER | MARK << 2) | (kinds[:-1] | kinds[1:] << 2 == MARK | LETTER << 2)) + 1
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    return text, starts, ends, range_hashes(data, starts, ends)


def pieces_of(path: str, texts: list[bytes]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``pieces`` of all ``texts`` in a row, and where each text's begin among them, with one more entry for the end."""
    joined, found, firsts, base, count = [], [], [np.zeros(1, np.int64)], 0, 0
    for _, _, data, offsets in text_batches(texts):
        text, starts, ends, hashes = pieces(path, data)
        joined.append(text)
        found.append((starts + base, ends + base, hashes))
        firsts.append(np.searchsorted(starts, offsets[1:]) + count)
        base, count = base + len(text), count + len(starts)
    starts, ends, hashes = map(np.concatenate, zip(*found))
    return b"".join(joined), starts, ends, hashes, np.concatenate(firsts)


class WordIds:
    """A worker's ids of the words met so far, up to CACHED_WORDS of them; then it starts anew.

    ``ids`` has the ids of all words in a row. The word with hash ``keys[k]`` has ``sizes[k]`` of them from ``begins[k]``.
    """

    def __init__(self, path: str):
        self.path = path
        self.clear()

    def clear(self) -> None:
        self.keys, self.begins, self.sizes = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def lookup(self, text: bytes, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(begin, size) of each piece's run in ``ids``, which hold until the next call."""
        codes, distinct = pd.factorize(hashes)
        if len(self.keys) > CACHED_WORDS:
            self.clear()
        at = np.searchsorted(self.keys, distinct)
        known = np.append(self.keys, np.uint64(0))[at] == distinct
        known &= at < len(self.keys)
        missing = np.flatnonzero(~known)
        if len(missing):
            first = np.empty(len(distinct), np.int64)
            first[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
            first = first[missing]
            words = [text[a:b].decode() for a, b in zip(starts[first].tolist(), ends[first].tolist())]
            ids, sizes = encode_words(self.path, words)
            begins = len(self.ids) + np.cumsum(sizes) - sizes
            self.ids = np.concatenate([self.ids, ids])
            order = np.argsort(distinct[missing])
            place = at[missing][order]
            self.keys = np.insert(self.keys, place, distinct[missing][order])
            self.begins = np.insert(self.begins, place, begins[order])
            self.sizes = np.insert(self.sizes, place, sizes[order])
            at = np.searchsorted(self.keys, distinct)
        return self.begins[at][codes], self.sizes[at][codes]


@lru_cache(maxsize=2)
def worker_words(path: str) -> WordIds:
    """The cache that all tasks of one Python worker share."""
    return WordIds(path)
