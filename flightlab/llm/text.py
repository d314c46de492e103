"""Byte-level text helpers shared by the document operators.

Texts are handled as UTF-8 bytes in numpy arrays.  A prefix polynomial hash (mod
2**64, odd base) gives the hash of any substring in constant time, so words,
n-grams and windows are all hashed without a Python loop over characters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

#: White space is the blank and the bytes from tab to carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

#: ASCII letters, digits and all bytes of non-ASCII characters.
IS_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])

#: Lower-cases A-Z and leaves every other byte alone.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

_powers = {"base": np.ones(1, np.uint64), "inverse": np.ones(1, np.uint64)}


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the hash base and of its inverse; the tables grow with the longest text seen."""
    if len(_powers["base"]) <= n:
        for name, factor in (("base", BASE), ("inverse", INVERSE)):
            table = np.full(max(n + 1, 1 << 14), factor, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["base"][: n + 1], _powers["inverse"][: n + 1]


def as_array(text: bytes | None) -> np.ndarray:
    return np.frombuffer(text or b"", np.uint8)


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """``h[i]`` is the hash of the first ``i`` bytes."""
    power, _ = _powers_to(len(data))
    h = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:-1], out=h[1:])
    return h


def span_hash(h: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of every substring ``[start, end)``, independent of where it stands."""
    _, inverse = _powers_to(len(h) - 1)
    return (h[end] - h[start]) * inverse[start]


def window_hash(h: np.ndarray, length: int) -> np.ndarray:
    """Hash of the substring of ``length`` bytes at every position that has one."""
    n = len(h) - length
    if n <= 0:
        return np.zeros(0, np.uint64)
    _, inverse = _powers_to(len(h) - 1)
    return (h[length:] - h[:n]) * inverse[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value over all bits (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def runs(member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], member, [False]))))
    return edges[0::2], edges[1::2]


def word_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of each white-space separated word, A-Z lower-cased."""
    start, end = runs(~IS_SPACE[data])
    return mix(span_hash(prefix_hash(LOWER[data]), start, end))


def shingle_hashes(words: np.ndarray, size: int = 5) -> np.ndarray:
    """Hash of each run of ``size`` words in order; a shorter text is one shingle as a whole."""
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    total = np.full(count, size, np.uint64)
    for k in range(size):
        total = total * np.uint64(BASE) + words[k : k + count]
    return mix(total)


def shingle_set(text: bytes | None, size: int = 5) -> np.ndarray:
    """The distinct word shingles of a text as sorted 64-bit hashes; none for a text without words."""
    return np.unique(shingle_hashes(word_hashes(as_array(text)), size))


def byte_column(batch: pa.RecordBatch, name: str) -> list[bytes | None]:
    return batch.column(name).cast(pa.binary()).to_pylist()


def portions(texts: list[bytes | None], size: int = 4 << 20) -> Iterator[list[str]]:
    """The texts in order, decoded (null: empty), in lists of about ``size`` bytes."""
    held, total = [], 0
    for t in texts:
        held.append((t or b"").decode("utf-8", "replace"))
        total += len(t or b"")
        if total >= size:
            yield held
            held, total = [], 0
    yield held


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that a worker holds few texts in several forms at once."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], Iterator[dict] | dict], schema: str) -> DataFrame:
    """Apply ``function`` to Arrow batches of limited size; it returns the columns of one output batch."""
    fields = StructType.fromDDL(schema)
    arrow = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            out = function(batch)
            yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, fields)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if the table has a column of that name in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def filter_texts(df: DataFrame, column: str, keep: Callable[[list[bytes | None]], list[bool]]) -> DataFrame:
    """The rows whose text ``keep`` wants, decided for a batch of texts at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield batch.filter(pa.array(keep(byte_column(batch, column)), pa.bool_()))

    return df.mapInArrow(run, df.schema)


def bucket_of_id(column: str, buckets: int):
    """A document's fold: the CRC-32 of its id as text, modulo ``buckets``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % buckets


def bounded_sample(df: DataFrame, key: str, label: str, text: str, rows_per_label: int, max_bytes: int = 65_536, more: tuple[str, ...] = ()) -> list[tuple]:
    """About ``rows_per_label`` (label, text bytes, columns ``more``) rows of each label, chosen by a hash of the key.

    Only texts of at most ``max_bytes`` are candidates, so what reaches the driver
    has a fixed bound whatever the size of the corpus.
    """
    df = df.where(F.col(label).isNotNull() & (F.octet_length(text) <= max_bytes))
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    if not counts:
        return []
    shares = {value: int(min(1.0, rows_per_label / count) * 1_000_000) for value, count in counts.items()}
    share = F.lit(0)
    for value, rows in shares.items():
        share = F.when(F.col(label) == F.lit(value), rows).otherwise(share)
    place = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1_000_000))
    # The second filter needs only the key, so it reaches the scan below a join with the labels.
    chosen = df.where(place < share).where(place < max(shares.values()))
    rows = chosen.select(key, label, F.col(text).cast("binary"), *more).collect()
    return [(r[1], bytes(r[2]), *r[3:]) for r in sorted(rows, key=lambda r: (str(r[1]), r[0]))]
