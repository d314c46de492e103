"""Removal of long byte strings that occur more than once in a corpus.

A sparse suffix array finds them.  Every 200-byte window holds 161 strings of 40 bytes;
the one with the smallest hash is its anchor, and equal windows have the same anchor.
So only suffixes that start at anchors need sorting, about one in 80.  Neighbouring
windows with one anchor form a segment:

1. Segments whose anchor occurs nowhere else are done.
2. Equal segments, the inside of every long repeat, are found by a cryptographic digest of their bytes.
3. What is left are the edges of repeats.  Their suffixes are sorted by a merge sort that
   compares two suffixes through prefix hashes: binary search finds the common extension.
   Neighbours in that order show how far each window's right part is shared, and a hash of
   its left part decides.  Matches are confirmed on the bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlab.llm import text as tx
from flightlab.plans.storage import materialize

GRAM = 40


def segments(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: first window, windows, bytes before the anchor, and anchor."""
    windows = len(data) - length + 1
    if windows <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    h = tx.prefix_hash(data)
    grams = tx.mix(tx.window_hash(h, GRAM))
    # Smallest hash first, then the leftmost place.
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    width, wanted = 1, length - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    count = np.diff(np.append(first, windows))
    place = place[first]
    return first, count, place - first, grams[place].view(np.int64)


def digests(data: bytes, start: np.ndarray, end: np.ndarray) -> list[bytes]:
    """A 128-bit digest of each piece of ``data``; different pieces do not share one, even if made to deceive."""
    return [hashlib.blake2b(data[a:b], digest_size=16).digest() for a, b in zip(start.tolist(), end.tolist())]


class Suffixes:
    """Suffixes of a buffer, each with an end of its own, compared by prefix hashes."""

    def __init__(self, data: np.ndarray, start: np.ndarray, end: np.ndarray):
        self.data, self.start, self.room = data, start, end - start
        self.hash = tx.prefix_hash(data)

    def extension(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Length of the longest common prefix of suffixes ``x`` and ``y``, by binary search."""
        a, b = self.start[x], self.start[y]
        low, high = np.zeros(len(x), np.int64), np.minimum(self.room[x], self.room[y])
        while (open_ := low < high).any():
            middle = (low + high + 1) // 2
            same = tx.span_hash(self.hash, a, a + middle) == tx.span_hash(self.hash, b, b + middle)
            low, high = np.where(open_ & same, middle, low), np.where(open_ & ~same, middle - 1, high)
        return low

    def before(self, x: np.ndarray, y: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        """Whether suffix ``x`` sorts before ``y`` (or, where asked for, equals it)."""
        n = self.extension(x, y)
        ended_x, ended_y = n == self.room[x], n == self.room[y]
        last = len(self.data) - 1
        byte_x, byte_y = self.data[np.minimum(self.start[x] + n, last)], self.data[np.minimum(self.start[y] + n, last)]
        return np.where(ended_x | ended_y, (ended_x & ~ended_y) | (ended_x & ended_y & or_equal), byte_x < byte_y)

    def sort(self) -> np.ndarray:
        """Bottom-up merge sort; all pairs of runs of one width are merged together."""
        n, width = len(self.start), 1
        order, at = np.arange(n), np.arange(n)
        while width < n:
            run = at // width
            left = run % 2 == 0
            low = np.minimum((run + np.where(left, 1, -1)) * width, n)  # the run to merge with
            other, high = low.copy(), np.minimum(low + width, n)
            while (open_ := low < high).any():  # how many of its suffixes come first
                middle = np.minimum((low + high) // 2, n - 1)
                first = self.before(order[middle], order, ~left)
                low, high = np.where(open_ & first, middle + 1, low), np.where(open_ & ~first, middle, high)
            merged = np.empty(n, np.int64)
            merged[at - np.where(left, 0, width) + low - other] = order
            order, width = merged, 2 * width
        return order


def repeated_windows(snippets: list[bytes], count: np.ndarray, lead: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(snippet, window) pairs of all windows that occur in two of the snippets.

    Snippet ``i`` holds ``count[i]`` windows and its anchor starts after ``lead[i]`` bytes.
    """
    data = tx.as_array(b"".join(snippets))
    size = np.array([len(s) for s in snippets], np.int64)
    base = np.cumsum(size) - size
    suffixes = Suffixes(data, base + lead, base + size)
    order = suffixes.sort()
    shared = suffixes.extension(order[:-1], order[1:])
    anchor, found = suffixes.start, []
    for left in range(int(lead.max()) + 1):
        # Windows that start this far before their anchor share the rest if no smaller extension lies between them.
        run = np.concatenate(([0], np.cumsum(shared < length - left)))
        holds = (lead[order] >= left) & (lead[order] - left < count[order])
        member, run = order[holds], run[holds]
        name = tx.span_hash(suffixes.hash, anchor[member] - left, anchor[member])
        _, twin, name, times = np.unique(tx.mix(name + tx.mix(run.astype(np.uint64) + np.uint64(1))), return_index=True, return_inverse=True, return_counts=True)
        again = times[name] > 1
        # Each window is compared with the first of its kind, and the first with the last.
        at = np.arange(len(member))
        last = np.zeros(len(twin), np.int64)
        last[name] = at
        mate = member[np.where(twin[name] == at, last[name], twin[name])]
        found.append(np.stack([member[again], mate[again], np.full(again.sum(), left)]))
    member, mate, left = np.concatenate(found, axis=1)
    if not len(member):
        return member, left
    a, b = anchor[member] - left, anchor[mate] - left
    # One byte comparison per run of neighbouring windows with the same mate covers all of them.
    by = np.lexsort((left, mate, member))
    cut = np.flatnonzero(np.diff(member[by], prepend=-1) | np.diff(mate[by], prepend=-1) | (np.diff(left[by], prepend=-2) != 1))
    ends = np.append(cut[1:], len(by)) - 1
    true = np.ones(len(by), bool)
    for edge in (cut, ends):
        for at in range(0, len(edge), 10_000):
            part = by[edge[at : at + 10_000]]
            window = np.arange(length)
            true[part] &= (data[a[part][:, None] + window] == data[b[part][:, None] + window]).all(axis=1)
    return member[true], (lead[member] - left)[true]


def find_repeats(documents: DataFrame, length: int = 200, key: str = "doc_id", text: str = "text", task_snippets: int = 15_000, hot_snippets: int = 200_000) -> DataFrame:
    """(key, spans): byte spans [start, end) covered by a string of ``length`` bytes that starts elsewhere too.

    Spans of one document may overlap.  An anchor with more than ``hot_snippets`` different
    surroundings is not sorted in one task: its windows are counted by digest across the cluster.
    """
    kind = documents.schema[key].dataType.simpleString()
    documents = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def cut(batch):
        texts = tx.byte_column(batch, "text")
        found = [segments(tx.as_array(t), length) for t in texts]
        columns = [np.concatenate(c) for c in zip(*found)] or [[]] * 4
        owner = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
        whole = [d for t, (first, count, *_) in zip(texts, found) for d in digests(t or b"", first, first + count - 1 + length)]
        return {"key": batch.column("key").take(pa.array(owner)), "whole": whole} | dict(zip(("start", "count", "lead", "anchor"), columns))

    cuts = tx.map_batches(documents, cut, f"key {kind}, start int, count int, lead int, anchor long, whole binary")
    known = materialize(cuts.groupBy("anchor").count().where("count > 1").select("anchor"), "repeated_anchors", reliable=True)
    cuts = materialize(cuts.join(known, "anchor"), "anchored_segments", reliable=True)

    place = F.struct("key", "start", "count", "lead")
    kinds = cuts.groupBy("anchor", "whole").agg(F.count("*").alias("copies"), F.min(place).alias("place"))
    kinds = materialize(kinds, "segment_kinds", reliable=True)
    equal = cuts.join(kinds.where("copies > 1").select("anchor", "whole"), ["anchor", "whole"])
    spans = equal.select("key", "start", (F.col("start") + F.col("count") - 1 + length).alias("end"))

    mixed = materialize(kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1"), "mixed_anchors", reliable=True)
    edges = kinds.join(mixed, "anchor").select("anchor", "kinds", "copies", "place.*")
    wanted = edges.groupBy("key").agg(F.collect_list(F.struct("anchor", "kinds", "copies", "start", "count", "lead")).alias("edges"))

    def snip(batch):
        out = {name: [] for name in ("anchor", "kinds", "copies", "key", "start", "count", "lead", "snippet")}
        for name, t, parts in zip(batch.column("key").to_pylist(), tx.byte_column(batch, "text"), batch.column("edges").to_pylist()):
            for p in parts:
                for column, value in (p | {"key": name, "snippet": t[p["start"] : p["start"] + p["count"] - 1 + length]}).items():
                    out[column].append(value)
        return out

    schema = f"anchor long, kinds long, copies long, key {kind}, start int, count int, lead int, snippet binary"
    snippets = materialize(tx.map_batches(documents.join(wanted, "key"), snip, schema), "repeat_edges", reliable=True)

    def sort_suffixes(table: pa.Table) -> pa.Table:
        count, lead = (table.column(c).to_numpy().astype(np.int64) for c in ("count", "lead"))
        owner, window = repeated_windows(table.column("snippet").to_pylist(), count, lead, length)
        open_ = table.column("copies").to_numpy()[owner] == 1  # equal segments are covered already
        return spans_of(table, owner[open_], window[open_])

    def spans_of(table: pa.Table, owner: np.ndarray, window: np.ndarray) -> pa.Table:
        order = np.lexsort((window, owner))
        owner, window = owner[order], window[order]
        new = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(window, prepend=-2) > 1))
        last = np.append(new[1:], len(owner)) - 1 if len(new) else new
        start = table.column("start").to_numpy()[owner[new]]
        names = table.column("key").combine_chunks().take(pa.array(owner[new]))
        return pa.table({"key": names, "start": pa.array(start + window[new], pa.int32()), "end": pa.array(start + window[last] + length, pa.int32())})

    cool, hot = snippets.where(F.col("kinds") <= hot_snippets), snippets.where(F.col("kinds") > hot_snippets)
    tasks = cool.count() // task_snippets + 1
    task = F.pmod(F.xxhash64("anchor"), F.lit(tasks))
    sorted_spans = cool.groupBy(task.alias("task")).applyInArrow(sort_suffixes, f"key {kind}, start int, end int")

    def windows(batch):
        starts = [np.arange(len(s) - length + 1) for s in batch.column("snippet").to_pylist()]
        found = [digests(s, at, at + length) for s, at in zip(batch.column("snippet").to_pylist(), starts)]
        return {c: batch.column(c) for c in ("anchor", "copies", "key", "start")} | {"windows": found}

    hashed = tx.map_batches(hot, windows, f"anchor long, copies long, key {kind}, start int, windows array<binary>")
    hashed = hashed.select("anchor", "copies", "key", "start", F.posexplode("windows").alias("at", "window"))
    again = materialize(hashed.groupBy("anchor", "window").count().where("count > 1").select("anchor", "window"), "hot_windows", reliable=True)
    first = F.col("start") + F.col("at")
    counted = hashed.where("copies = 1").join(again, ["anchor", "window"]).select("key", first.alias("start"), (first + length).alias("end"))

    spans = spans.unionByName(sorted_spans).unionByName(counted)
    return spans.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans")).withColumnRenamed("key", key)


def with_row_name(documents: DataFrame, key: str, text: str, row: str) -> DataFrame:
    """Add ``row``, which tells texts apart that share a key or have none, and is never null itself."""
    return documents.withColumn(row, F.struct(F.col(key).alias("id"), F.xxhash64(text).alias("hash")))


def covered(size: int, spans: list[dict] | None) -> np.ndarray:
    """Which of ``size`` bytes lie in a span."""
    depth = np.zeros(size + 1, np.int64)
    if spans:
        np.add.at(depth, [s["start"] for s in spans], 1)
        np.add.at(depth, [s["end"] for s in spans], -1)
    return np.cumsum(depth)[:size] > 0


def removal_report(documents: DataFrame, length: int = 200) -> DataFrame:
    """Bytes, removed bytes, removed runs and a digest of what is left, for every document."""

    def report(batch):
        out = {"doc_id": batch.column("doc_id"), "n_bytes": [], "n_removed": [], "n_spans": [], "kept_sha256": []}
        for t, spans in zip(tx.byte_column(batch, "text"), batch.column("spans").to_pylist()):
            data = tx.as_array(t)
            gone = covered(len(data), spans)
            out["n_bytes"].append(len(data))
            out["n_removed"].append(int(gone.sum()))
            out["n_spans"].append(len(tx.runs(gone)[0]))
            out["kept_sha256"].append(hashlib.sha256(data[~gone].tobytes()).hexdigest())
        return out

    kind = documents.schema["doc_id"].dataType.simpleString()
    named = with_row_name(documents.select("doc_id", "text"), "doc_id", "text", "_row")
    rows = named.join(find_repeats(named, length, "_row"), "_row", "left")
    return tx.map_batches(rows, report, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def without_repeats(documents: DataFrame, length: int = 200, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with repeated strings cut out of their texts; only whole characters are removed."""
    schema = documents.schema
    row, column = tx.free_name(documents, "_row"), tx.free_name(documents, "_repeated_spans")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.small_batches(batches):
            texts = []
            for t, spans in zip(tx.byte_column(batch, text), batch.column(column).to_pylist()):
                if spans:
                    data = tx.as_array(t)
                    gone = covered(len(data), spans)
                    character = np.cumsum((data & 0xC0) != 0x80) - 1
                    kept = np.zeros(character[-1] + 1, bool)
                    kept[character[~gone]] = True
                    t = data[kept[character]].tobytes()
                texts.append(t)
            at = batch.schema.get_field_index(text)
            changed = batch.set_column(at, batch.schema.field(at), pa.array(texts, pa.binary()).cast(batch.schema.field(at).type))
            yield changed.select([f.name for f in schema])

    named = with_row_name(documents, key, text, row)
    spans = find_repeats(named, length, row, text).withColumnRenamed("spans", column)
    return named.join(spans, row, "left").select(*schema.names, column).mapInArrow(clean, schema)
