"""The dataset manifest and web archives against brute-force versions on small tables."""

import gzip
import hashlib
import io
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.made_documents import odd_rows, table, words
from touchline.llm.dataset_manifest import build_manifest, check_rows
from touchline.llm.web_archives import parse_archive, read_archives, with_payloads, write_archives


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(digests: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of a tree over ``digests``, and the siblings before and after each of them at every level."""
    proofs, places, level = [[] for _ in digests], list(range(len(digests))), digests
    while len(level) > 1:
        for k, at in enumerate(places):
            run = at // fanout * fanout
            proofs[k].append(("".join(level[run:at]), "".join(level[at + 1 : run + fanout])))
            places[k] = at // fanout
        level = [sha(*level[k : k + fanout]) for k in range(0, len(level), fanout)]
    return level[0], proofs


@pytest.mark.parametrize("fanout", [2, 3])
def test_manifest_matches_brute_force(spark, fanout):
    rows = [(*r, "xx" if k % 3 else None, "web") for k, r in enumerate(odd_rows())] + [(100 + k, f"text {k}", "en", "web") for k in range(23)]
    rows.append((99, "alone", "zz", None))
    trees = defaultdict(list)
    for doc_id, text, lang, source in rows:
        trees[lang].append((doc_id is not None, doc_id or 0, leaf(doc_id, text, lang, source)))
    names = sorted(trees, key=lambda x: (x is not None, x or ""))
    climbed = {name: climb([x[2] for x in sorted(trees[name])], fanout) for name in names}
    root, above = climb([climbed[name][0] for name in names], fanout)
    expected = []
    for name, tree_proof in zip(names, above):
        subroot, proofs = climbed[name]
        for (known, doc_id, digest), proof in zip(sorted(trees[name]), proofs):
            expected.append((doc_id if known else None, digest, subroot, root, proof + tree_proof))

    docs = table(spark, rows)
    found = check_rows(docs, build_manifest(docs, "doc_id", "lang", ["doc_id", "text", "lang", "source"], fanout)).collect()
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, [tuple(x) for x in r.proof]) for r in found), key=str) == sorted(expected, key=str)
    assert all(r.verified and r.folded_root == root for r in found)


def test_manifest_finds_changed_and_missing_rows(spark):
    docs = table(spark, [(k, f"text {k}", "en" if k % 4 else "de", "web") for k in range(40)] + [(7, "a second row", "en", "web")])
    manifest = build_manifest(docs, "doc_id", "lang", ["doc_id", "text"])
    now = docs.filter("doc_id <> 5").withColumn("text", F.when(F.col("doc_id") == 9, "changed").otherwise(F.col("text")))
    found = {(r.doc_id, r.leaf): r for r in check_rows(now, manifest).collect()}
    assert len(found) == 41
    assert {k[0] for k, r in found.items() if not r.verified} == {5, 9}
    assert [r.folded_root for k, r in found.items() if k[0] == 5] == [None]


def test_manifest_of_an_empty_table_is_empty(spark):
    docs = table(spark, odd_rows()).limit(0)
    assert check_rows(docs, build_manifest(docs, "doc_id", "lang", ["text"])).count() == 0


# Addresses and pages are made up for the test.
PAGE = "<html>" + "ä page " * 40
PAGES = [
    (5, "http://a.example/1", PAGE),
    (3, "http://a.example/\r\nWARC-Type: revisit", PAGE),
    (9, None, PAGE),
    (9, None, PAGE),
    (None, "http://b.example/", PAGE),
    (None, "http://b.example/", "no other page has this " * 9),
    (4, "http://b.example/", None),
    (6, "http://b.example/", ""),
    (7, "http://b.example/", "short"),
    (8, "http://b.example/", "short"),
    (9, "http://c.example/", "the same id, another page " * 9),
    (10, "http://c.example/", "quotes an archive\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 4),
    (11, "http://c.example/", "line ends\r\n\r\n\r\n"),
    (12, "http://c.example/", words(1, 60_000)),
    (13, "http://c.example/", words(1, 60_000)),
]


def test_archives_hold_each_payload_once_and_give_all_back(spark, tmp_path):
    pages = spark.createDataFrame([(*p, 1, "x") for p in PAGES], "page_id long, url string, html string, block int, payload_digest string")
    write_archives(pages.repartition(4), f"{tmp_path}/archives", "2027-01-10T06:00:00Z")
    records = read_archives(spark, f"{tmp_path}/archives")
    found = records.collect()
    assert sorted((str(r.page_id), r.payload_bytes, r.payload_digest) for r in found) == sorted((str(i), len((h or "").encode()), sha(h or "")) for i, _, h in PAGES)
    revisits = sorted((str(r.page_id), r.refers_to) for r in found if r.record_type == "revisit")
    assert revisits == [("13", 12), ("5", 3), ("9", 3), ("9", 3), ("None", 3)]
    assert all(r.intact is (None if r.record_type == "revisit" else True) for r in found)
    assert {r.url for r in found if r.page_id == 3} == {"http://a.example/%0D%0AWARC-Type: revisit"}
    whole = with_payloads(records).collect()
    assert sorted((str(r.page_id), bytes(r.payload).decode()) for r in whole) == sorted((str(i), h or "") for i, _, h in PAGES)


def test_a_damaged_payload_is_noticed(spark, tmp_path):
    page = spark.createDataFrame([(1, "http://a.example/", PAGE)], "page_id long, url string, html string")
    write_archives(page, f"{tmp_path}/archives", "2027-01-10T06:00:00Z")
    text = b"".join(gzip.decompress(x.read_bytes()) for x in (tmp_path / "archives").glob("*.gz"))
    assert [r[7] for r in parse_archive(io.BytesIO(text))] == [True]
    assert [r[7] for r in parse_archive(io.BytesIO(text.replace(b"<html>", b"<HTML>")))] == [False]


def test_archives_of_an_empty_table_are_empty(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/archives", "2027-01-10T06:00:00Z")
    assert read_archives(spark, f"{tmp_path}/archives").count() == 0
