"""Deduplication operators against brute-force versions on small tables."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.made_documents import odd_rows, table, words
from touchline.llm import exact_dedup, near_dedup, substring_dedup
from touchline.llm.components import connected_components
from touchline.llm.exact_dedup import combine, exact_duplicates, fingerprint
from touchline.llm.line_dedup import drop_shared_lines
from touchline.llm.near_dedup import near_duplicates
from touchline.llm.substring_dedup import drop_repeated_strings
from touchline.llm.suffix_arrays import common_prefixes, suffix_order
from touchline.llm.text_arrays import text_batches

BLANKS = " \t\n\x0b\f\r"


def lowered(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def rows_of(frame, *columns) -> Counter:
    return Counter(tuple(r) for r in frame.select(*columns).collect())


# Exact duplicates


def test_fingerprints_of_parts_combine_into_that_of_the_whole():
    text = words(5, 400_000).encode()
    whole = fingerprint(text)
    for cut in (0, 1, 1023, 1 << 20, len(text)):
        parts = fingerprint(text[:cut]), fingerprint(text[cut:])
        joined = [combine(parts[0] >> s & (1 << 31) - 1, parts[1] >> s & (1 << 31) - 1, len(text) - cut, k) for k, s in ((0, 31), (1, 0))]
        assert joined[0] << 31 | joined[1] == whole


def test_fingerprints_are_polynomials():
    texts = [words(k, k * k // 3).encode() for k in range(60)] + [b"", b"\0", words(7, 90_000).encode(), b"z"]
    for text, found in zip(texts, exact_dedup.fingerprints(texts)):
        parts = [0, 0]
        for byte in text:
            parts = [(x * b + byte) % p for x, b, p in zip(parts, exact_dedup.BASES, exact_dedup.PRIMES)]
        assert found == parts[0] << 31 | parts[1] == fingerprint(text)


def brute_exact(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    found = Counter()
    for doc_id, text in rows:
        ids = groups[text or ""]
        keep = max((x for x in ids if x is not None), default=None)
        found[doc_id, keep, len(ids), doc_id == keep, sha((text or "").encode())] += 1
    return found


@pytest.mark.parametrize("collide", [False, True])
def test_exact_duplicates_match_brute_force(spark, monkeypatch, collide):
    if collide:  # texts of one length then share a fingerprint
        monkeypatch.setattr(exact_dedup, "fingerprints", lambda texts: np.zeros(len(texts), np.int64))
        monkeypatch.setattr(exact_dedup, "COMPARED", 16)
    rows = odd_rows() + [(20 + k, words(k % 4, 30)) for k in range(12)] + [(40, "abcd" * 30), (41, "abcd" * 29 + "abce"), (42, "abcd" * 30)]
    assert rows_of(exact_duplicates(table(spark, rows)), "doc_id", "keep_id", "group_size", "kept", "text_sha256") == brute_exact(rows)


# Lines


def brute_lines(rows, min_docs=2):
    holders = defaultdict(set)
    key = lambda line: lowered(line.strip(BLANKS))
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(key(line)) >= 10:
                holders[key(line)].add(doc_id)
    found = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc_id is None or len(holders[key(x)]) < min_docs or min(holders[key(x)]) == doc_id]
        found[doc_id, len(lines), len(lines) - len(kept), sha("\n".join(kept).encode())] += 1
    return found


@pytest.mark.parametrize("min_docs", [2, 3])
def test_shared_lines_match_brute_force(spark, min_docs):
    lines = ["A shared line of text", "\ta shared LINE of text \r", "short", "", "another shared line", "ÉTÉ stays in upper case", "été stays in upper case", "only here, number "]
    rows = odd_rows() + [(20 + k, "\n".join(lines[(k * j) % 8] + (str(k) if (k * j) % 8 == 7 else "") for j in range(1, 9))) for k in range(12)]
    rows += [(50, lines[0]), (51, lines[0] + "\n"), (51, lines[0])]
    assert rows_of(drop_shared_lines(table(spark, rows), min_docs=min_docs), "doc_id", "n_lines", "n_dropped", "kept_sha256") == brute_lines(rows, min_docs)


# Repeated strings


def test_suffix_order_and_prefixes_match_sorting():
    symbols = np.array([ord(c) for c in "abracadabra" * 6 + "banana" * 9 + "abracadabra"], np.int16)
    text, depth = symbols.tolist(), 40
    order = suffix_order(symbols, depth)
    assert sorted(order.tolist()) == list(range(len(text)))
    heads = [text[k : k + depth] for k in order]
    assert heads == sorted(heads)
    shared = common_prefixes(symbols, order, depth)
    for before, at in zip(order, order[1:]):
        same = 0
        while same < depth and max(at, before) + same < len(text) and text[at + same] == text[before + same]:
            same += 1
        assert shared[at] == same


@pytest.mark.parametrize("block", [700, 1 << 17])
def test_stretches_cover_every_string_once(monkeypatch, block):
    monkeypatch.setattr(substring_dedup, "BLOCK_STARTS", block)
    texts = [words(k, n).encode() for k, n in enumerate((3, 80, 0, 1500, 12, 13, 14, 90, 90))]
    texts[-1] = texts[-2]
    texts += [b"-" * 900, b"ab" * 500, b"one line\n" * 90]
    strings, found = defaultdict(set), Counter()
    for first, _, data, offsets in text_batches(texts):
        for part in substring_dedup.stretches(data, offsets, 64):
            for text, start, n, repeats, anchor, _ in part.itertuples(index=False):
                for k in range(start, start + n * repeats):
                    found[first + text, k] += 1
                    strings[texts[first + text][k : k + 64]].add(anchor)
    assert found == Counter((k, at) for k, text in enumerate(texts) for at in range(len(text) - 63))
    assert all(len(anchors) == 1 for anchors in strings.values())


def test_a_text_that_repeats_itself_takes_few_rows():
    texts = [b"-" * 3_000_000, b"=-" * 500_000]
    found = [part for _, _, data, offsets in text_batches(texts) for part in substring_dedup.stretches(data, offsets, 400)]
    assert sum(map(len, found)) < 200
    assert sum((part["n_starts"] * part["repeats"]).sum() for part in found) == sum(len(x) - 399 for x in texts)


def brute_strings(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    seen = Counter(t[k : k + length] for t in texts for k in range(len(t) - length + 1))
    found = Counter()
    for (doc_id, _), text in zip(rows, texts):
        gone = np.zeros(len(text) + 1, bool)
        for k in range(len(text) - length + 1):
            if seen[text[k : k + length]] > 1:
                gone[k : k + length] = True
        left = bytes(c for c, x in zip(text, gone) if not x)
        found[doc_id, len(text), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), sha(left)] += 1
    return found


@pytest.mark.parametrize("shard_bytes", [1 << 21, 300])
def test_repeated_strings_match_brute_force(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", shard_bytes)  # small shards split frequent anchors
    passages = [words(100 + k, 25) for k in range(4)]
    rows = [r for r in odd_rows() if len(r[1] or "") < 5000]
    for k in range(40):
        own = [words(200 + k, 8 + k % 9), words(300 + k, k % 7)]
        cut = passages[k % 4][k % 11 : 170 - k % 13]
        rows.append((100 + k, own[0] + cut + own[1] + (cut[:90] if k % 5 == 0 else "")))
    rows += [(206, words(9, 12) + "-" * 700 + words(10, 12)), (207, "-" * 90), (208, "abc" * 300 + words(11, 9)), (209, "line\n" * 99 + "lin")]
    rows += [(210, words(12, 5) + "+" * 65), (211, "*" * 64), (212, "-=" * 40 + "-" * 80)]
    rows += [(200, "ab" * 100), (201, "x" * 150), (202, "x" * 60), (203, passages[0]), (204, passages[0]), (205, rows[20][1])]
    got = drop_repeated_strings(table(spark, rows), length=64)
    assert rows_of(got, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == brute_strings(rows, 64)


# Near duplicates


def brute_near(rows):
    def shingles(text):
        found = [w for w in "".join(" " if c in BLANKS else c for c in lowered(text or "")).split(" ") if w]
        return frozenset(tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))) if found else frozenset()

    sets = [shingles(text) for _, text in rows]
    part = list(range(len(rows)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            same = rows[a][0] is not None and rows[a] == rows[b]
            if same or x and y and 100 * len(x & y) >= 75 * len(x | y):
                part = [part[b] if p == part[a] else p for p in part]
    smallest = {}
    for p, (doc_id, _) in zip(part, rows):
        if doc_id is not None:
            smallest[p] = min(doc_id, smallest.get(p, doc_id))
    return Counter(
        (doc_id, len(x), smallest.get(p) if x else doc_id, doc_id == (smallest.get(p) if x else doc_id)) for (doc_id, _), x, p in zip(rows, sets, part)
    )


def test_near_duplicates_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "GROUP_SHINGLES", 3000)  # comparisons are dealt over several groups
    rows = odd_rows()
    for family in range(6):  # chains of small changes, whose ends are not alike
        text = words(400 + family, 150).split(" ")
        for step in range(8):
            rows.append((100 + family * 10 + (step * 3) % 8, " ".join(text).upper() if step % 3 == 0 else "\n".join(text)))
            text[step * 15 : step * 15 + 1 + family] = [f"changed{step}x{k}" for k in range(1 + family)]
    assert rows_of(near_duplicates(table(spark, rows)), "doc_id", "n_shingles", "component_id", "kept") == brute_near(rows)


@pytest.mark.parametrize("common, more", [(3, 1), (6, 2), (48, 16), (63, 21)])
def test_small_sets_with_a_link_are_always_candidates(common, more):
    draw = np.random.default_rng(1)
    larger = [draw.integers(0, 2**64, common + more, dtype=np.uint64) for _ in range(8000)]
    bands, _ = near_dedup.signatures([np.sort(x) for x in larger] + [np.sort(x[:common]) for x in larger])
    assert all(set(a) & set(b) for a, b in zip(bands[:8000], bands[8000:]))


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(60)] + [(100, k) for k in range(101, 140)] + [(200, 200)]
    found = defaultdict(set)
    for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect():
        found[r.component].add(r.node)
    assert sorted(map(sorted, found.values())) == [list(range(61)), list(range(100, 140))]


@pytest.mark.parametrize("operator", [exact_duplicates, drop_shared_lines, drop_repeated_strings, near_duplicates])
def test_empty_table_gives_no_rows(spark, operator):
    assert operator(table(spark, odd_rows()).limit(0)).collect() == []
