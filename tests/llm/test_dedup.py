"""Repeated strings, near-duplicate texts and vectors against brute force."""

import hashlib
import itertools
import random

import numpy as np
import pytest

from flightlab.llm import embedding_dedup, minhash_dedup, substring_dedup
from flightlab.llm import text as tx
from flightlab.llm.components import connected_components
from made_up import words


def brute_removal(texts: dict, length: int) -> dict:
    """Bytes left of each text without every string of ``length`` bytes that starts twice."""
    data = {k: (t or "").encode() for k, t in texts.items()}
    seen: dict = {}
    for k, d in data.items():
        for i in range(len(d) - length + 1):
            seen.setdefault(d[i : i + length], []).append((k, i))
    gone = {k: np.zeros(len(d), bool) for k, d in data.items()}
    for places in seen.values():
        if len(places) > 1:
            for k, i in places:
                gone[k][i : i + length] = True
    return {k: (np.frombuffer(d, np.uint8)[~gone[k]].tobytes(), int(gone[k].sum())) for k, d in data.items()}


def repeating_texts() -> dict:
    """Texts that share passages of lengths around the limit, at their edges and inside."""
    r = random.Random(3)
    shared = [" ".join(words(100 + k, 90)) for k in range(4)]
    texts = {}
    for k in range(60):
        passage = r.choice(shared)
        size = r.choice([150, 199, 200, 201, 230, 290, len(passage)])
        start = r.randint(0, len(passage) - size)
        parts = [" ".join(words(k, r.randint(0, 60))), passage[start : start + size], " ".join(words(k + 500, r.randint(0, 60)))]
        texts[k] = "".join(parts)
    texts |= {100: texts[0], 101: "ab" * 300, 102: "z" * 450, 103: "z" * 199, 104: None, 105: "", 106: "é" * 150, 107: shared[0] + shared[0]}
    texts |= {108: "onon " * 40 + "end", 109: "abcd " * 41, 110: "efgh " * 40}
    return texts


@pytest.mark.parametrize("hot", [200_000, 3])
def test_repeated_strings_match_brute_force(make_documents, hot, monkeypatch):
    texts = repeating_texts()
    find = substring_dedup.find_repeats
    monkeypatch.setattr(substring_dedup, "find_repeats", lambda *a: find(*a, task_snippets=50, hot_snippets=hot))
    found = {r["doc_id"]: r for r in substring_dedup.removal_report(make_documents(texts)).collect()}
    wanted = brute_removal(texts, 200)
    assert found.keys() == texts.keys()
    for k, (left, removed) in wanted.items():
        assert (found[k]["n_removed"], found[k]["kept_sha256"]) == (removed, hashlib.sha256(left).hexdigest()), k
    assert any(0 < removed < len(texts[k]) for k, (_, removed) in wanted.items() if texts[k])


def test_strings_with_equal_polynomial_hashes_are_not_repeats(make_documents):
    """Two made-up texts that differ by a multiple of the hash's modulus."""
    difference = [-4, -11, -6, -11, 9, 0, 4, 16, 12, 5, -4, 6, 4, 0]
    one = " ".join(words(9, 90))[:186].encode() + b"M" * 14
    two = one[:186] + bytes(77 + d for d in difference)
    assert tx.prefix_hash(tx.as_array(one))[-1] == tx.prefix_hash(tx.as_array(two))[-1] and len(one) == 200
    for hot in (200_000, 0):
        texts = make_documents({1: one.decode(), 2: two.decode()})
        assert substring_dedup.find_repeats(texts, hot_snippets=hot).count() == 0


def test_edges_without_a_repeat():
    """Two segments that share an anchor but no whole window, made up."""
    snippets = [b"x" * 60 + b"anchor" * 8 + b"y" * 100, b"z" * 60 + b"anchor" * 8 + b"w" * 100]
    member, window = substring_dedup.repeated_windows(snippets, np.array([9, 9]), np.array([60, 60]), 200)
    assert len(member) == len(window) == 0


def test_cleaned_texts_keep_whole_characters(make_documents):
    texts = {1: "é" * 150 + "a", 2: "b" + "é" * 150, 3: None, 4: "short"}
    cleaned = substring_dedup.without_repeats(make_documents(texts))
    assert cleaned.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert {r["doc_id"]: r["text"] for r in cleaned.collect()} == {1: "a", 2: "b", 3: None, 4: "short"}


def test_repeats_are_cut_from_their_own_text(spark, make_documents):
    """Texts without doc_id and two texts under one doc_id, all made up."""
    shared, other = " ".join(words(1, 80)), " ".join(words(2, 120))
    rows = [(None, "A" + shared), (None, other), (7, "B" + shared), (7, other[::-1]), (8, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    wanted = [(None, "A"), (None, other), (7, "B"), (7, other[::-1]), (8, None)]
    assert sorted(map(tuple, substring_dedup.without_repeats(documents).collect()), key=str) == sorted(wanted, key=str)
    report = substring_dedup.removal_report(documents).collect()
    assert sorted((str(r["doc_id"]), r["n_removed"]) for r in report) == sorted([("None", len(shared)), ("None", 0), ("7", len(shared)), ("7", 0), ("8", 0)])


def shingles(text: str | None) -> set:
    w = (text or "").lower().split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def brute_groups(names: list, linked) -> dict:
    group = {n: n for n in names}
    for _ in names:
        for a, b in itertools.combinations(names, 2):
            if linked(a, b):
                group[a] = group[b] = min(group[a], group[b])
    return group


@pytest.mark.parametrize("block", [600_000, 400])
def test_near_duplicates_match_brute_force(make_documents, block):
    r, texts = random.Random(8), {}
    for family in range(4):
        base = words(family, 110)
        for copy in range(9):
            changed = list(base)
            for _ in range(r.choice([0, 1, 1, 2, 3, 6])):
                changed[r.randrange(len(changed))] = f"new{r.random()}"
            texts[family * 10 + copy] = " ".join(changed)
    texts |= {50: None, 51: "", 52: " \n", 53: "two words", 54: "Two\tWORDS", 55: "two", 56: texts[0].upper()}
    found = {r["doc_id"]: r for r in minhash_dedup.near_duplicate_groups(make_documents(texts), 85, block_shingles=block).collect()}
    sets = {k: shingles(t) for k, t in texts.items()}
    wanted = brute_groups(list(texts), lambda a, b: sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]))
    assert {k: x["component_id"] for k, x in found.items()} == wanted
    assert all(x["n_shingles"] == len(sets[k]) and x["kept"] == (wanted[k] == k) for k, x in found.items())


@pytest.mark.parametrize("block", [600_000, 20_000])
def test_large_family_of_short_texts(make_documents, block):
    """Thousands of near copies, some linked only with another copy, all made up."""
    base = words(1, 30)
    texts = {k: " ".join([*base, f"end{k}"]) for k in range(3_000)}
    texts |= {5_000 + k: " ".join([*base[k:], f"end{k}"]) for k in range(1, 8)}
    sets = {k: shingles(t) for k, t in texts.items()}
    group = {k: 0 if k < 5_000 else k for k in texts}
    odd = [k for k in texts if k >= 5_000]
    for _ in odd:
        for a in odd:
            for b in texts:
                if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = minhash_dedup.near_duplicate_groups(make_documents(texts).repartition(4), 85, block_shingles=block).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == group


@pytest.mark.parametrize("dimensions", [3, 4, 8])
def test_cells_hold_the_neighbours_of_structured_vectors(dimensions):
    """Vectors that vary in few directions, with 70 codewords for each half."""
    random_ = np.random.default_rng(dimensions)
    spread = random_.normal(size=(dimensions, 64))
    old = random_.normal(size=(12_000, dimensions))
    v = np.concatenate([old, old[:3_000] + 0.15 * random_.normal(size=(3_000, dimensions))]) @ spread
    v /= np.sqrt((v**2).sum(axis=1, keepdims=True))
    sample = v[random_.permutation(len(v))[:10_000]]
    books = embedding_dedup.codebook(sample[:, :32], 70), embedding_dedup.codebook(sample[:, 32:], 70)
    limit = embedding_dedup.visit_limit(sample, books, 0.98, 0.9999)
    (a, near_a), (b, near_b) = (embedding_dedup.least_distances(half, book) for half, book in zip((v[:, :32], v[:, 32:]), books))
    met = links = 0
    for i in range(0, len(v), 10):
        near = np.flatnonzero(v @ v[i] >= 0.98)
        met += np.isin((a * len(books[1]) + b)[near], embedding_dedup.cells_within(near_a[i], near_b[i], limit)).sum()
        links += len(near)
    assert links > 1_600 and met >= 0.999 * links


@pytest.mark.parametrize("block", [2_000, 7])
def test_vector_links_match_brute_force(spark, block):
    random_ = np.random.default_rng(4)
    rows, at = [], 0
    for family in range(12):
        centre = random_.normal(size=8)
        for _ in range(10):
            rows.append((at, [float(x) for x in np.float32(centre + random_.normal(size=8) * random_.choice([0, 0.1, 0.3]))], family % 3))
            at += 1
    rows += [(200, None, 1), (201, [0.0] * 8, 1), (202, [float("nan")] * 8, 1), (203, [None] * 8, 1), (204, rows[0][1], None), (205, [1.0, 2.0], 0), (206, [2.0, 4.0], 0), (207, [], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {r["vec_id"]: r for r in embedding_dedup.embedding_groups(table, words=4, block_rows=block).collect()}

    good = {k: (np.array(v, float), label) for k, v, label in rows if v and None not in v and label is not None and np.isfinite(v).all() and any(v)}

    def linked(a, b):
        if a not in good or b not in good or good[a][1] != good[b][1] or len(good[a][0]) != len(good[b][0]):
            return False
        x, y = good[a][0], good[b][0]
        return x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.98

    names = [r[0] for r in rows]
    wanted = brute_groups(names, linked)
    assert {k: r["component_id"] for k, r in found.items()} == wanted
    assert {k: r["n_links"] for k, r in found.items()} == {a: sum(a != b and bool(linked(a, b)) for b in names) for a in names}


def test_components_of_paths_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 130)] + [(200, 201), (201, 202), (202, 200), (300, 300)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {200: 200, 201: 200, 202: 200}


def test_odd_and_empty_tables(make_documents, odd_texts):
    for texts in (odd_texts, {}):
        documents = make_documents(texts)
        report = {r["doc_id"]: r for r in substring_dedup.removal_report(documents).collect()}
        groups = {r["doc_id"]: r for r in minhash_dedup.near_duplicate_groups(documents).collect()}
        assert report.keys() == groups.keys() == texts.keys()
    assert embedding_dedup.embedding_groups(documents.selectExpr("doc_id vec_id", "array(1f) embedding", "1 label")).count() == 0
