"""Byte-level BPE against the tokenizer library, one merge at a time, and there and back."""

import random

import numpy as np
import pytest
import tiktoken

from flightlab.llm import byte_pairs
from flightlab.llm.queries import vocabulary_file

#: A made-up vocabulary in which longer tokens may have smaller ranks than their parts.
SMALL = {bytes([b]): b for b in range(256)} | {
    token: 256 + n for n, token in enumerate([b"ab", b"aba", b"ba", b"aa", b"bab", b"aaa", b"bb", b"abab", b"aab", b"bbb", b"baba"])
}


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(vocabulary_file("byte_bpe_50k.tiktoken").read_bytes())


def library(ranks):
    return tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def one_merge_at_a_time(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    if piece in ranks:
        return [ranks[piece]]
    parts = [piece[i : i + 1] for i in range(len(piece))]
    while True:
        pairs = [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]
        if not pairs:
            return [ranks[p] for p in parts]
        i = min(pairs)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]


@pytest.mark.parametrize("widest", [64, 1])  # in matrices, and as long rows
def test_merges_in_the_order_of_rank_then_place(widest):
    random.seed(4)
    pieces = ["".join(random.choice("aab") for _ in range(random.randint(1, 40))) for _ in range(2000)]
    found = byte_pairs.Encoder(SMALL, widest=widest).encode(pieces)
    assert [list(f) for f in found] == [one_merge_at_a_time(p.encode(), SMALL) for p in pieces]


def test_same_ids_as_the_library(ranks, odd_texts):
    random.seed(5)
    texts = [t or "" for t in odd_texts.values()] + ["it's 12 o'clock,  they'll\n\n wait\t ", "中文字符" * 500, "<|endoftext|>", "🙂👩‍👩‍👧 é", "\x00\x7f"]
    texts += ["".join(random.choice("the and in '1.\n é中") for _ in range(200)) for _ in range(200)]
    found = byte_pairs.Encoder(ranks).encode(texts)
    assert [list(f) for f in found] == library(ranks).encode_ordinary_batch(texts)


def test_very_long_run_of_blanks(ranks):
    (found,) = byte_pairs.Encoder(ranks).encode([" " * 2_000_000 + "x"])
    blank = ranks[b" "]
    assert (found[:-1] == blank).all() and len(found) == 2_000_000 and found[-1] == ranks[b" x"]


def test_forgetting_known_pieces_changes_nothing(ranks):
    texts = [f"word{n} other{n % 7}" for n in range(300)]
    forgetful, plain = byte_pairs.Encoder(ranks, remembered=3), byte_pairs.Encoder(ranks)
    for at in range(0, 300, 50):
        part = texts[at : at + 50]
        assert all(np.array_equal(a, b) for a, b in zip(forgetful.encode(part), plain.encode(part)))


def test_documents_there_and_back(ranks, make_documents, odd_texts):
    documents = make_documents(odd_texts).selectExpr("*", "'old' ids", "'old' decoded", "'own' _row")
    encoded = byte_pairs.with_ids(documents, ranks)
    rows = byte_pairs.with_bytes(encoded, ranks).collect()
    assert len(rows) == len(odd_texts) and {r["_row"] for r in rows} == {"own"}
    for r in rows:
        assert bytes(r["decoded"]).decode() == (odd_texts[r["doc_id"]] or "") and r["text"] == odd_texts[r["doc_id"]]
        assert r["ids"] == library(ranks).encode_ordinary(odd_texts[r["doc_id"]] or "")
    assert byte_pairs.with_bytes(byte_pairs.with_ids(documents.limit(0), ranks), ranks).count() == 0


def test_null_and_unknown_ids(spark, ranks):
    rows = spark.createDataFrame([(1, None), (2, []), (3, [ranks[b"a"], 999_999, ranks[b"b"]])], "doc_id long, ids array<int>")
    found = {r["doc_id"]: r["decoded"] for r in byte_pairs.with_bytes(rows, ranks).collect()}
    assert found == {1: None, 2: b"", 3: b"ab"}
