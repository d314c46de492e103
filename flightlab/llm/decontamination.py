"""Training documents that contain benchmark items.

The items form an inverted index with BM25 weights, scaled so that an item's own words
score 1.  Every passage of every document is a query.  Block-max WAND skips what cannot
reach the threshold: items are kept in blocks, and the highest weight of each word in a
block bounds the score of all its items.  Only in blocks above the threshold are posting
lists walked, with the same bounds choosing the next item worth scoring.  All items above
the threshold are then checked for real overlap: both the question and the answer must have
most of their word shingles in the passage.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlab.llm import text as tx

K1, B = 1.2, 0.75
BLOCK = 8  # items per block
INDEX_ITEMS = 2_000  # larger item sets are split over several indexes


def terms(text: bytes | None) -> np.ndarray:
    """Hashes of the words of a text in order, without case and punctuation."""
    start, end = tx.runs(tx.IS_WORD[tx.as_array(text)])
    return tx.mix(tx.span_hash(tx.prefix_hash(tx.LOWER[tx.as_array(text)]), start, end))


class ItemIndex:
    """Inverted index over (id, question, answer) items; items without words are left out."""

    def __init__(self, items: list[tuple[int, bytes, bytes]]):
        found = [(name, terms(q), terms(a)) for name, q, a in items]
        found = [(name, q, a) for name, q, a in found if len(q) + len(a)]
        self.names = [name for name, _, _ in found]
        self.parts = [[part for part in (q, a) if len(part)] for _, q, a in found]
        words = [np.concatenate((q, a)) for _, q, a in found]
        self.longest = max(map(len, words), default=1)
        mean = sum(map(len, words)) / max(1, len(words))
        counts = [Counter(w.tolist()) for w in words]
        holders = Counter(t for c in counts for t in c)
        lists = defaultdict(lambda: ([], []))
        for item, c in enumerate(counts):
            norm = K1 * (1 - B + B * len(words[item]) / mean)
            weight = {t: math.log(1 + (len(found) - holders[t] + 0.5) / (holders[t] + 0.5)) * n * (K1 + 1) / (n + norm) for t, n in c.items()}
            own = sum(weight.values())
            for t, w in weight.items():
                lists[t][0].append(item)
                lists[t][1].append(w / own)
        self.vocabulary = np.sort(np.array(list(lists), np.uint64))
        self.postings = [lists[t] for t in self.vocabulary.tolist()]
        self.block_tops = np.zeros((len(self.postings), len(found) // BLOCK + 1), np.float32)
        for t, (held, weights) in enumerate(self.postings):
            np.maximum.at(self.block_tops[t], np.array(held) // BLOCK, weights)

    def walk(self, query: np.ndarray, block: int, threshold: float) -> list[int]:
        """WAND over the postings of one block."""
        cursors, out = [], []  # [current item, position, highest weight, items, weights]
        for t in query[self.block_tops[query, block] > 0]:
            items, weights = self.postings[t]
            at = bisect_left(items, block * BLOCK)
            cursors.append([items[at], at, float(self.block_tops[t, block]), items, weights])
        while cursors:
            cursors.sort(key=lambda c: c[0])
            bound, pivot = 0.0, None
            for cursor in cursors:
                bound += cursor[2]
                if bound >= threshold - 1e-4:
                    pivot = cursor[0]
                    break
            if pivot is None:
                break
            if cursors[0][0] == pivot:
                if sum(c[4][c[1]] for c in cursors if c[0] == pivot) >= threshold:
                    out.append(pivot)
                pivot += 1
            for cursor in cursors:
                if cursor[0] < pivot:
                    cursor[1] = bisect_left(cursor[3], pivot, cursor[1])
                    cursor[0] = cursor[3][cursor[1]] if cursor[1] < len(cursor[3]) else math.inf
            cursors = [c for c in cursors if c[0] < (block + 1) * BLOCK]
        return out

    def leaks(self, text: bytes | None, threshold: float, overlap: float) -> list[int]:
        """Ids of the items that the text contains, whatever its length."""
        words = terms(text)
        if not len(words) or not self.names:
            return []
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        known = np.flatnonzero(self.vocabulary[at] == words)
        if not len(known):
            return []
        # Passages overlap by half, so any run of as many words as the longest item lies within one.
        step, size = self.longest, len(self.vocabulary)
        pairs = np.concatenate([(known // step - back) * size + at[known] for back in (0, 1)])
        pairs = np.unique(pairs[pairs >= 0] if len(words) > step else at[known])
        passage, term = pairs // size, pairs % size
        first = np.flatnonzero(np.diff(passage, prepend=-1))
        bounds = np.add.reduceat(self.block_tops[term], first, axis=0)
        found = set()
        for row, block in zip(*np.nonzero(bounds >= threshold - 1e-4)):
            query = term[first[row] : first[row + 1] if row + 1 < len(first) else None]
            candidates = [i for i in self.walk(query, int(block), threshold) if i not in found]
            if candidates:
                start = passage[first[row]] * step
                here = words[start : start + 2 * step]
                found.update(i for i in candidates if all(contained(part, here) >= overlap for part in self.parts[i]))
        return [self.names[i] for i in sorted(found)]


def contained(part: np.ndarray, passage: np.ndarray) -> float:
    """Share of a part's five-word shingles (all its words, if fewer) that the passage has."""
    size = min(5, len(part))
    return float(np.isin(tx.shingle_hashes(part, size), tx.shingle_hashes(passage, size)).mean())


def item_indexes(benchmark: DataFrame, question: str | None = None, answer: str | None = None, key: str = "item_id", text: str = "text") -> list[ItemIndex]:
    """Indexes over all items; without separate columns the first half of an item's words is its question.

    A benchmark is a test set of limited size and is held in memory by every task.
    """
    if question is None:
        words = F.split(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"\s+", " ")), " ")
        half = F.ceil(F.size(words) / 2).cast("int")
        parts = F.array_join(F.slice(words, F.lit(1), half), " "), F.array_join(F.slice(words, half + 1, F.size(words)), " ")
    else:
        parts = F.coalesce(question, F.lit("")), F.coalesce(answer, F.lit(""))
    rows = benchmark.where(F.col(key).isNotNull()).select(key, *(p.cast("binary") for p in parts)).distinct().collect()
    items = sorted((r[0], bytes(r[1]), bytes(r[2])) for r in rows)
    return [ItemIndex(items[k : k + INDEX_ITEMS]) for k in range(0, len(items), INDEX_ITEMS)]


def leak_finder(benchmark: DataFrame, threshold: float, overlap: float) -> Callable[[bytes | None], list[int]]:
    """A function from a text to the ids of the items it contains."""
    indexes = item_indexes(benchmark)
    return lambda text: sorted({i for index in indexes for i in index.leaks(text, threshold, overlap)})


def find_leaks(documents: DataFrame, benchmark: DataFrame, threshold: float = 0.7, overlap: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, item_ids) of every document that contains a benchmark item; others are left out."""
    leaks = leak_finder(benchmark, threshold, overlap)

    def find(batch):
        return {key: batch.column(key), "item_ids": [leaks(t) for t in tx.byte_column(batch, text)]}

    schema = f"`{key}` {documents.schema[key].dataType.simpleString()}, item_ids array<{benchmark.schema['item_id'].dataType.simpleString()}>"
    return tx.map_batches(documents.select(key, text), find, schema).where(F.size("item_ids") > 0)


def keep_clean(documents: DataFrame, benchmark: DataFrame, threshold: float = 0.7, overlap: float = 0.8, text: str = "text") -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    leaks = leak_finder(benchmark, threshold, overlap)
    return tx.filter_texts(documents, text, lambda texts: [not leaks(t) for t in texts])
