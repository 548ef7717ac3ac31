"""Token counts and packing against the tokenizer itself."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.made_documents import odd_rows, table, words
from touchline.llm import retrieval_packing, token_counts
from touchline.llm.retrieval_packing import Index, pack_documents
from touchline.llm.token_counts import count_tokens
from touchline.llm.text_arrays import BATCH_BYTES
from touchline.llm.word_rarity import Rarity, count_documents, words_by_document
from touchline.llm.word_tokens import pieces_of


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def tricky_texts() -> list[str]:
    """Random strings of characters that tokenizers treat in special ways."""
    draw = random.Random(8)
    parts = ["'s", "'LL", "’s", "é", "é", "İ", "ß", "ſ", "K", "١٢", "½", "...", "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "​", " ", "　", "\u0085",
             "\x00", "\x1c", "日本語", "👩‍👩‍👧", "�", "a", "B", "9", "-", "_", "'", " ", " ", "\n", "\t", "×", "÷", "̀", "ﬁ", "</w>"]
    return ["".join(draw.choice(parts) for _ in range(draw.randint(1, 30))) for _ in range(1500)]


def all_rows() -> list[tuple]:
    return odd_rows() + [(1000 + k, x) for k, x in enumerate(tricky_texts())] + [(9000, "don't stop e-mail " * 900)]


@pytest.mark.parametrize("sampled", [2000, 0])
def test_counts_are_those_of_the_tokenizer(spark, monkeypatch, path, sampled):
    monkeypatch.setattr(token_counts, "SAMPLE_DOCS", sampled)
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in all_rows():
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        expected[doc_id, len((text or "").encode()), n, n > 2048] += 1
    assert Counter(map(tuple, count_tokens(table(spark, all_rows()), path).collect())) == expected


@pytest.mark.parametrize("shard_bytes", [4 << 20, 20_000])
def test_packing_holds_every_id_once(spark, monkeypatch, path, shard_bytes):
    monkeypatch.setattr(retrieval_packing, "SHARD_BYTES", shard_bytes)
    tokenizer = Tokenizer.from_file(path)
    rows = all_rows()
    expected = defaultdict(list)
    for doc_id, text in rows:
        expected[doc_id].append(np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4"))
    pieces = pack_documents(table(spark, rows), path, window=512).collect()
    sequences, found = defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
        found[p.doc_id].append(p)
    for parts in sequences.values():
        assert [o for o, _ in sorted(parts)] == [0, *np.cumsum([n for _, n in sorted(parts)])[:-1]]
    sizes = [sum(n for _, n in parts) for parts in sequences.values()]
    assert max(sizes) <= 512 and all(n & (n - 1) == 0 for n in sizes)
    for doc_id, streams in expected.items():
        assert sum(p.length for p in found[doc_id]) == sum(map(len, streams))
        if len(streams) == 1:
            upto = 0
            for p in sorted(found[doc_id], key=lambda p: p.start):
                assert p.start == upto and p.doc_tokens == len(streams[0])
                assert p.ids_crc32 == zlib.crc32(streams[0][p.start : p.start + p.length].tobytes())
                upto += p.length


def test_related_documents_meet_across_shards(spark, monkeypatch, path):
    monkeypatch.setattr(retrieval_packing, "SHARD_BYTES", 20_000)
    draw = random.Random(6)
    topics = [words(k, 1).strip(",") + f"topic{k}" for k in range(40)]
    rows = [(k, " ".join(draw.choice([topics[k % 40], "the", "and", f"word{draw.randrange(300)}"]) for _ in range(80))) for k in range(800)]
    shards = defaultdict(set)
    for p in pack_documents(table(spark, rows), path, window=512).collect():
        shards[p.doc_id % 40].add(p.sequence_id >> 32)
    assert len(set.union(*shards.values())) > 10
    assert np.mean([len(x) for x in shards.values()]) < 4


def test_rarity_counts_all_documents(spark, path):
    rows = [(k, f"common common word{k % 5} only{k}") for k in range(50)] + [(99, None)]
    rarity = count_documents(table(spark, rows), path, 100 << 20)
    found = [next(words_by_document([x], path))[2][0] for x in (b"common", b"word3", b"only7")]
    assert rarity.n_docs == 51 and rarity.frequency(np.array(found)).tolist() == [50, 10, 1]


def test_pieces_of_many_texts_are_those_of_each(path):
    texts = [words(k, 20).encode() for k in range(200)] + [b"", b"e-mail " * (BATCH_BYTES // 7), b"last one"]
    text, starts, ends, hashes, first = pieces_of(path, texts)
    assert len(first) == len(texts) + 1 and first[-1] == len(starts)
    for k in (0, 57, 199, 200, 201, 202):
        alone = pieces_of(path, [texts[k]])
        own = slice(first[k], first[k + 1])
        assert hashes[own].tolist() == alone[3].tolist()
        assert b"".join(text[a:b] for a, b in zip(starts[own], ends[own])).lower() == b"".join(texts[k].lower().split())


def test_words_of_one_document_do_not_crowd_out_shared_ones():
    own = np.arange(100, 140, dtype=np.uint64)  # in the first document only
    hashes = np.concatenate([own, np.array([7, 7, 8, 9], np.uint64)])
    owners = np.array([0] * 41 + [1, 1, 2])
    rarity = Rarity(np.array([7], np.uint64), np.array([2]), 3)
    assert set(Index(owners, hashes, 3, rarity).neighbours(0)) == {0, 1}


def test_neighbours_share_a_window(spark, path):
    topics = [f"{a}{b}" for a in ("zinc", "opal", "fern", "moss") for b in ("lake", "hill")]
    draw = random.Random(4)
    rows = [(k, " ".join(draw.choice([topics[k % 8], f"{topics[k % 8]}s", "the", "and"]) for _ in range(60))) for k in range(200)]
    sequences = defaultdict(set)
    for p in pack_documents(table(spark, rows), path, window=512).collect():
        sequences[p.sequence_id].add(p.doc_id % 8)
    assert np.mean([len(x) for x in sequences.values()]) < 3


def test_empty_table(spark, path):
    nothing = table(spark, odd_rows()).limit(0)
    assert count_tokens(nothing, path).collect() == []
    assert pack_documents(nothing, path).collect() == []
