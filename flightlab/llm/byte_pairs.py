"""Byte-level BPE encoding and decoding in numpy matrices.

A text is cut into pieces (words, numbers, signs, white space), and each piece starts as
its bytes.  Pieces of similar length form the rows of one padded matrix.  In every round
each row merges its leftmost pair of smallest rank; rows close the gap and leave the matrix
when no pair of theirs is a token.  Pairs are looked up in a hash table.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, StructType

from flightlab.llm import text as tx

#: How a byte-level BPE vocabulary cuts a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NO_TOKEN = np.uint32(0xFFFFFFFF)  # pads short rows, and is the result for pairs that are no token
FREE = np.uint64(0xFFFFFFFFFFFFFFFE)  # a slot of the hash table without a pair


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Tokens and their ranks from the content of a ``.tiktoken`` file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


class PairTable:
    """The token that a pair of tokens forms, in a hash table with open addresses."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [
            (ranks[token[:cut]] << 32 | ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        pair, merged = np.array(pairs, np.uint64).reshape(-1, 2).T
        bits = max(4, (2 * len(pair)).bit_length())
        self.shift, self.last = np.uint64(64 - bits), (1 << bits) - 1
        self.pair, self.merged = np.full(1 << bits, FREE), np.full(1 << bits, NO_TOKEN)
        slot = self.slot(pair)
        while len(pair):
            free = self.pair[slot] == FREE
            self.pair[slot[free]] = pair[free]
            stored = self.pair[slot] == pair  # one of those that wanted the slot
            self.merged[slot[stored]] = merged[stored]
            pair, merged, slot = pair[~stored], merged[~stored], slot[~stored] + 1 & self.last

    def slot(self, pair: np.ndarray) -> np.ndarray:
        return (pair * np.uint64(tx.BASE) >> self.shift).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left.astype(np.uint64) << np.uint64(32) | right
        slot = self.slot(pair)
        there = self.pair[slot]
        found = np.where(there == pair, self.merged[slot], NO_TOKEN)
        on = np.nonzero((there != pair) & (there != FREE))
        while len(on[0]):
            slot[on] = slot[on] + 1 & self.last
            there = self.pair[slot[on]]
            found[on] = np.where(there == pair[on], self.merged[slot[on]], NO_TOKEN)
            more = (there != pair[on]) & (there != FREE)
            on = tuple(axis[more] for axis in on)
        return found


def merge_rows(ids: np.ndarray, table: PairTable) -> np.ndarray:
    """Merge each row of a matrix of byte tokens (padded on the right) to its final tokens."""
    out = np.full_like(ids, NO_TOKEN)
    row, rank = np.arange(len(ids)), table(ids[:, :-1], ids[:, 1:])
    while len(row) and rank.shape[1]:
        at = rank.argmin(axis=1)
        merged = rank[np.arange(len(row)), at]
        done = merged == NO_TOKEN
        out[row[done], : ids.shape[1]] = ids[done]
        row, ids, rank, at, merged = (x[~done] for x in (row, ids, rank, at, merged))
        # Everything right of the merged pair moves one place to the left.
        each, place = np.arange(len(row)), np.arange(ids.shape[1] - 1)
        source = place + (place > at[:, None])
        ids = np.take_along_axis(ids, source, axis=1)
        ids[each, at] = merged
        rank = np.take_along_axis(rank, source[:, :-1], axis=1)
        for first in (at - 1, at):
            inside = (first >= 0) & (first < rank.shape[1])
            rank[each[inside], first[inside]] = table(ids[each[inside], first[inside]], ids[each[inside], first[inside] + 1])
    out[row, : ids.shape[1]] = ids
    return out


def merge_long(ids: np.ndarray, table: PairTable) -> np.ndarray:
    """The same for one long row, merging equal pairs of smallest rank together.

    They are merged from the left up to the first one that brings a pair of smaller rank, which is next
    in turn; so the order of merges, and the result, is that of one merge at a time.
    """
    rank = table(ids[:-1], ids[1:])
    while len(rank) and (least := rank.min()) != NO_TOKEN:
        at = np.flatnonzero(rank == least)
        # In a run of overlapping pairs every second one is merged.
        start = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, at, 0))
        at = at[(at - start) % 2 == 0]
        framed = np.concatenate(([NO_TOKEN], ids, [NO_TOKEN]))
        before = np.where(np.diff(at, prepend=-3) == 2, least, framed[at])
        token = np.full(len(at), least)
        smaller = np.flatnonzero(np.minimum(table(before, token), table(token, framed[at + 3])) < least)
        at = at[: smaller[0] + 1] if len(smaller) else at
        ids[at] = least
        kept = np.ones(len(ids), bool)
        kept[at + 1] = False
        ids, rank = ids[kept], rank[kept[:-1]][: kept.sum() - 1]
        place = at - np.arange(len(at))
        place = np.unique(np.concatenate((place - 1, place)))
        place = place[(place >= 0) & (place < len(rank))]
        rank[place] = table(ids[place], ids[place + 1])
    return ids


class Encoder:
    """Token ids of texts; pieces met before are remembered, up to ``remembered`` of them."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, widest: int = 64, remembered: int = 500_000):
        self.ranks, self.table, self.pieces = ranks, PairTable(ranks), regex.compile(pattern)
        self.byte_token = np.array([ranks.get(bytes([b]), NO_TOKEN) for b in range(256)], np.uint32)
        self.widest, self.remembered, self.known = widest, remembered, {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        cut = [self.pieces.findall(t) for t in texts]
        if len(self.known) > self.remembered:
            self.known = {}
        new = list(set().union(*cut) - self.known.keys())
        self.known.update(zip(new, self.merge([p.encode("utf-8", "replace") for p in new])))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), np.uint32) for pieces in cut]

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The tokens of each piece, as the bytes of 32-bit ids."""
        out = [self.ranks[p].to_bytes(4, "little") if p in self.ranks else b"" for p in pieces]
        size = np.array([0 if ready else len(p) for p, ready in zip(pieces, out)], np.int64)
        for i in np.flatnonzero(size > self.widest):
            out[i] = merge_long(self.byte_token[tx.as_array(pieces[i])], self.table).tobytes()
        width = 2
        while width // 2 < self.widest:  # rows of more than half the width to the full width
            bucket = np.flatnonzero((size > width // 2) & (size <= min(width, self.widest)))
            for at in range(0, len(bucket), 20_000):
                rows = bucket[at : at + 20_000]
                filled = np.arange(width) < size[rows][:, None]
                ids = np.full(filled.shape, NO_TOKEN)
                ids[filled] = self.byte_token[tx.as_array(b"".join(pieces[i] for i in rows))]
                merged = merge_rows(ids, self.table)
                tokens = merged != NO_TOKEN
                joined, ends = merged[tokens].tobytes(), np.cumsum(tokens.sum(axis=1) * merged.itemsize).tolist()
                for i, start, end in zip(rows.tolist(), [0, *ends], ends):
                    out[i] = joined[start:end]
            width *= 2
        return out


def with_ids(documents: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "ids") -> DataFrame:
    """The rows with the token ids of their text in column ``ids``, in place of any column of that name.

    A null text is an empty one and has no ids.  Every text is encoded whole.  Letters and digits are those
    of the installed ``regex`` library, which may know newer characters than other tokenizers do.
    """
    fields = StructType([f for f in documents.schema if f.name != ids]).add(ids, ArrayType(IntegerType()))
    arrow = to_arrow_schema(fields)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks)
        for batch in batches:
            first = 0
            for texts in tx.portions(tx.byte_column(batch, text)):
                found = encoder.encode(texts)
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                values = np.concatenate([*found, np.zeros(0, np.uint32)]).view(np.int32)
                columns = [batch.column(n).slice(first, len(texts)) for n in arrow.names[:-1]]
                yield pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(values)).cast(arrow.field(ids).type)], schema=arrow)
                first += len(texts)

    return documents.mapInArrow(encode, fields)


def with_bytes(encoded: DataFrame, ranks: dict[bytes, int], ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """The rows with the bytes of their token ids in column ``decoded``, in place of any column of that name.

    Null ids decode to null; an id that the vocabulary lacks has no bytes.
    """
    fields = StructType([f for f in encoded.schema if f.name != decoded]).add(decoded, "binary")
    arrow = to_arrow_schema(fields)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = [b""] * (max(ranks.values(), default=0) + 2)  # the last one is for ids without a token
        for piece, rank in ranks.items():
            token[rank] = piece
        for batch in batches:
            column = batch.column(ids)
            known = column.values.fill_null(len(token) - 1).to_numpy()
            known, ends = np.where((known >= 0) & (known < len(token)), known, len(token) - 1), column.offsets.to_numpy()
            texts = [b"".join(map(token.__getitem__, known[a:b].tolist())) for a, b in zip(ends[:-1], ends[1:])]
            texts = [text if there else None for text, there in zip(texts, column.is_valid().to_pylist())]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in arrow.names[:-1]), pa.array(texts, arrow.field(decoded).type)], schema=arrow)

    return encoded.mapInArrow(decode, fields)
