"""Packing of tokenized documents into fixed-length training sequences.

Each task keeps a fixed number of open sequences.  A document is cut into full
sequences and a rest; the rest goes to the open sequence it fills best, and when none
has room the fullest is closed.  What is still open at the end of a task is gathered
with that of other tasks and filled up, cutting documents where a sequence ends.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flightlab.llm import text as tx
from flightlab.llm.byte_pairs import SPLIT_PATTERN, Encoder
from flightlab.plans.storage import materialize

ID_BYTES = 4  # token ids are little-endian unsigned 32-bit numbers
END_OF_DOCUMENT = bytes(ID_BYTES)
TASK_SEQUENCES = 1 << 33  # sequence numbers each task may give out

PIECE_COLUMNS = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, open boolean"


def byte_characters() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary file: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


def byte_level_encoder(tokenizer_json: str) -> Callable[[str], bytes]:
    """A function from text to its token ids as bytes.

    ``tokenizer_json`` is the content of a ``tokenizers`` file of a byte-level BPE vocabulary whose
    merges are in the order of their ids; ``tiktoken`` gives the same ids several times faster.  It refuses
    texts with very long runs of white space, which are encoded here.
    """
    import regex
    import tiktoken

    parts, byte = json.loads(tokenizer_json), byte_characters()
    special = {t["content"]: t["id"] for t in parts["added_tokens"]}
    ranks = {bytes(byte[c] for c in piece): i for piece, i in parts["model"]["vocab"].items() if piece not in special}
    encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    marks = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
    own = cache(lambda: Encoder(ranks))

    def encode(text: str) -> bytes:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
        except ValueError:
            parts = marks.split(text) if marks else [text]
            return b"".join(special[p].to_bytes(ID_BYTES, "little") if p in special else own().encode([p])[0].astype("<u4").tobytes() for p in parts)

    return encode


class OpenSequences:
    """Best-fit placement into at most ``limit`` open sequences of ``size`` tokens."""

    def __init__(self, size: int, limit: int, first_id: int):
        self.size, self.limit, self.next_id = size, limit, first_id
        self.open: dict[int, list] = {}  # sequence id -> pieces placed
        self.used: dict[int, int] = {}

    def new(self) -> int:
        self.next_id += 1
        return self.next_id - 1

    def place(self, piece: dict) -> list[dict]:
        """Put the piece in place; returns the pieces of the sequence this closes, if any."""
        length, closed = piece["length"], []
        best = max((s for s in self.open if self.used[s] + length <= self.size), key=self.used.__getitem__, default=None)
        if best is None:
            if len(self.open) == self.limit:
                closed = self.close(max(self.open, key=self.used.__getitem__))
            best = self.new()
            self.open[best], self.used[best] = [], 0
        self.open[best].append(piece | {"sequence_id": best, "offset": self.used[best]})
        self.used[best] += length
        return closed + (self.close(best) if self.used[best] == self.size else [])

    def close(self, sequence: int) -> list[dict]:
        del self.used[sequence]
        return self.open.pop(sequence)


def pack(
    documents: DataFrame, tokenizer_json: str, size: int = 1024, open_limit: int = 48, tasks_per_merge: int = 32, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Pieces of all documents in sequences of at most ``size`` tokens.

    Each document's ids are followed by id 0 (a null or empty text is that id alone) and
    every id lies in exactly one piece: ``start`` and ``length`` say which, ``ids`` holds them,
    ``sequence_id`` and ``offset`` where they went.  Sequence ids are unique, not consecutive.
    """
    key_type = documents.schema[key].dataType.simpleString()
    schema = f"`{key}` {key_type}, {PIECE_COLUMNS}"
    fields = StructType.fromDDL(schema)
    arrow = to_arrow_schema(fields)

    def batch_of(pieces: list[dict], is_open: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([p | {"open": is_open} for p in pieces], schema=arrow)

    def cut_and_place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level_encoder(tokenizer_json)
        window = OpenSequences(size, open_limit, 2 * TaskContext.get().partitionId() * TASK_SEQUENCES)
        for batch in tx.small_batches(batches):
            done = []
            for name, raw in zip(batch.column(key).to_pylist(), tx.byte_column(batch, text)):
                ids = encode((raw or b"").decode("utf-8", "replace")) + END_OF_DOCUMENT
                total = len(ids) // ID_BYTES
                for start in range(0, total, size):
                    part = ids[start * ID_BYTES : (start + size) * ID_BYTES]
                    piece = {key: name, "start": start, "length": len(part) // ID_BYTES, "ids": part, "doc_tokens": total}
                    if piece["length"] == size:
                        done.append(piece | {"sequence_id": window.new(), "offset": 0})
                    else:
                        done += window.place(piece)
                if len(done) >= 4096:
                    yield batch_of(done, False)
                    done = []
            yield batch_of(done, False)
        yield batch_of([p for s in list(window.open) for p in window.close(s)], True)

    def fill_up(table: pa.Table) -> pa.Table:
        """Lay the pieces end to end and cut at every ``size`` tokens."""
        first = (table.column("sequence_id")[0].as_py() // TASK_SEQUENCES + 1) * TASK_SEQUENCES
        out, at = [], 0
        for p in table.sort_by([("sequence_id", "ascending"), ("offset", "ascending")]).to_pylist():
            done = 0
            while done < p["length"]:
                n = min(p["length"] - done, size - at % size)
                ids = p["ids"][done * ID_BYTES : (done + n) * ID_BYTES]
                out.append(p | {"start": p["start"] + done, "length": n, "ids": ids, "sequence_id": first + at // size, "offset": at % size})
                done, at = done + n, at + n
        return pa.Table.from_pylist(out, schema=arrow)

    placed = materialize(documents.select(key, text).mapInArrow(cut_and_place, fields), "packed_pieces", reliable=True)
    # The numbers of a group of tasks are free for it: each task used the lower half of its range.
    group = F.floor(F.col("sequence_id") / F.lit(2 * TASK_SEQUENCES * tasks_per_merge))
    merged = placed.where("open").groupBy(group.alias("tasks")).applyInArrow(fill_up, fields)
    return placed.where("not open").unionByName(merged).drop("open")


def packed_pieces(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """Where every piece of every document went, with a checksum of its ids instead of the ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack(documents, tokenizer_json).select("doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset")
