"""Cheapest repair of damaged conversations.

A sound conversation opens with at most one system turn and then alternates between user
and assistant, ending with the assistant.  Blank and repeated turns must go; every other
turn can be kept (K), given another role (R) or deleted (D), and empty turns can be
inserted (I).  The least cost still to come after a turn is a vector over four states, and
up to a common amount only few vectors occur.  Tables over all blocks of turn kinds give the
vector before a block from the one behind it, so long conversations are read a block at a
time, from their end.  The edits are then traced from the start, each block being expanded
backward to its vectors, which tells all equally cheap edits apart.

Only kinds of turns are gathered per conversation, never texts; those meet their edits in
one sorted stream.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flightlab.llm import text as tx

#: What the turn before was; a conversation may end in START or ASSISTANT.
START, SYSTEM, USER, ASSISTANT = range(4)
INSERTED = np.array([USER, USER, ASSISTANT, USER])  # the role that an inserted or renamed turn takes after each state
RENAME, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
NEVER = 1_000

#: A turn's kind is 4 * role + fault.
ROLES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}  # by first letter; all others are 0
SOUND, CUT_OFF, REPEATED, BLANK = range(4)
KINDS, BLOCK = 16, 3

SPACE = r"\x20\x09-\x0D"


def with_inserts(costs: np.ndarray) -> np.ndarray:
    """The least cost from each state when up to two turns may be inserted first."""
    once = np.minimum(costs, INSERT + costs[INSERTED])
    return np.minimum(once, INSERT + once[INSERTED])


def turn_options(kind: int, state: int) -> list[tuple[str, int, int]]:
    """(edit, cost, next state) for a turn of ``kind`` after ``state``, in the order of the letters."""
    role, fault = divmod(kind, 4)
    options = [("D", DELETE, state)]
    if fault < REPEATED:
        extra = TRUNCATED if fault == CUT_OFF else 0
        if role == INSERTED[state] or (role == SYSTEM and state == START):
            options.append(("K", extra, role))
        options.append(("R", RENAME + extra, INSERTED[state]))
    return options


@dataclass
class Tables:
    """Transitions between normalised cost vectors, for single turns and for blocks of turns."""

    vectors: list[tuple[int, ...]]
    before: list[list[int]]  # [vector behind][kind] -> vector before
    added: list[list[int]]  # ... and the cost that normalising took off
    block_before: list[list[int]]  # the same for [vector behind][block]
    block_added: list[list[int]]
    edits: list[list[list[tuple[str, int]]]]  # [vector behind][kind][state] -> (letters, next state)
    closing: list[str]  # edits after the last turn, by state


@cache
def tables() -> Tables:
    end = with_inserts(np.array([0, NEVER, NEVER, 0]))
    vectors, before, added, edits = [tuple(int(x) for x in end)], [], [], []
    for behind in vectors:  # grows while new vectors turn up
        rows = []
        for kind in range(KINDS):
            options = [turn_options(kind, state) for state in range(4)]
            costs = with_inserts(np.array([min(cost + behind[to] for _, cost, to in o) for o in options]))
            least = costs.min()
            vector = tuple(int(x) for x in costs - least)
            if vector not in vectors:
                vectors.append(vector)
            rows.append((vectors.index(vector), int(least), [first_edits(options, costs, behind, state) for state in range(4)]))
        before.append([r[0] for r in rows])
        added.append([r[1] for r in rows])
        edits.append([r[2] for r in rows])
    before, added = np.array(before), np.array(added)
    # A block's last turn is its lowest digit, so blocks grow by a turn in front.
    block_before, block_added = before, added
    for length in range(1, BLOCK):
        front = np.arange(KINDS)[None, :, None]
        block_added = (added[block_before[:, None, :], front] + block_added[:, None, :]).reshape(len(vectors), -1)
        block_before = before[block_before[:, None, :], front].reshape(len(vectors), -1)
    return Tables(vectors, *(x.tolist() for x in (before, added, block_before, block_added)), edits, ["", "II", "I", ""])


def first_edits(options: list, costs: np.ndarray, behind: tuple[int, ...], state: int) -> tuple[str, int]:
    """The least letters among the cheapest edits up to and including this turn, and the state after it."""
    letters = ""
    while True:
        cheapest = [(edit, to) for edit, cost, to in options[state] if cost + behind[to] == costs[state]]
        if INSERT + costs[INSERTED[state]] == costs[state]:
            cheapest.append(("I", None))
        edit, to = min(cheapest, key=lambda c: c[0])
        letters += edit
        if edit != "I":
            return letters, int(to)
        state = INSERTED[state]


def cheapest_edits(kinds: np.ndarray) -> tuple[int, list[str]]:
    """Cost and edits of a conversation: letters up to and including each turn, then those after the last one."""
    t = tables()
    odd = len(kinds) % BLOCK  # turns in front of the first whole block
    front, digits = kinds[:odd].tolist(), kinds[odd:].reshape(-1, BLOCK)
    vector, cost, behind = 0, 0, []
    for block in (digits @ KINDS ** np.arange(BLOCK - 1, -1, -1))[::-1].tolist():
        behind.append(vector)
        cost += t.block_added[vector][block]
        vector = t.block_before[vector][block]
    parts = [(front, vector), *zip(digits.tolist(), behind[::-1])]
    for kind in front[::-1]:
        cost += t.added[vector][kind]
        vector = t.before[vector][kind]

    state, out = START, []
    for part, last in parts:
        vectors = [last]
        for kind in part[:0:-1]:
            vectors.append(t.before[vectors[-1]][kind])
        for kind, v in zip(part, vectors[::-1]):
            letters, state = t.edits[v][kind][state]
            out.append(letters)
    return cost + t.vectors[vector][START], [*out, t.closing[state]]


def ordered_turns(conversations: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """Turns with a digest of role and text; ``turn``, ``role`` and ``digest`` give their order."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text))
    digest = F.unhex(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256))
    return conversations.select(F.col(key).alias("key"), F.col(turn).cast("long").alias("turn"), role.alias("role"), text.alias("text"), digest.alias("digest"))


def kind_of_turn() -> Column:
    """The kind of a turn, as far as it shows without the others."""
    role = F.lit(0)
    for letter, value in ROLES.items():
        role = F.when(F.startswith("role", F.lit(letter)), value).otherwise(role)
    fault = (
        F.when(~F.col("text").rlike(rf"[^{SPACE}]"), BLANK)
        .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), CUT_OFF)
        .otherwise(SOUND)
    )
    return 4 * role + fault


def plan_repairs(conversations: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Faults, cost and edits of every conversation.

    ``gaps`` counts missing turn numbers between the first and the last, ``blank``, ``duplicate`` and
    ``truncated`` the turns with that fault (the first that applies), ``illegal`` the neighbours whose
    roles cannot follow each other.  ``audit`` holds the letters of the cheapest edits, of equally cheap
    ones those first in the alphabet.  ``turns`` lists turn, role and digest of each turn in order and
    ``edits`` the letters up to and including it; the last of ``edits`` follow all turns.

    Turns without a number come first, turns of one number in the order of role and digest.  A null role or text
    is an empty one.  Turns without a conversation form one of their own.  An ``audit`` has a letter for every turn,
    so it and the kinds of turns (not their texts) of one conversation must fit in one row.
    """
    rows = ordered_turns(conversations, key, turn, role, text)
    kinds = rows.select("key", "turn", "role", "digest", kind_of_turn().alias("kind"))
    kinds = kinds.withColumn("copy", F.expr("row_number() OVER (PARTITION BY key, digest ORDER BY turn NULLS FIRST)"))
    fault = F.col("kind") % 4
    kind = F.when((F.col("copy") > 1) & (fault != BLANK), F.col("kind") - fault + REPEATED).otherwise(F.col("kind"))
    ordered = F.array_sort(F.collect_list(F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", "role", "digest", kind.alias("kind"))))
    numbers = F.expr("size(array_distinct(filter(turns.turn, t -> t IS NOT NULL)))")
    gathered = kinds.groupBy("key").agg((F.max("turn") - F.min("turn") + 1).alias("range"), ordered.alias("turns"))
    gathered = gathered.select("key", F.coalesce(F.col("range") - numbers, F.lit(0)).alias("gaps"), "turns")
    key_type = conversations.schema[key].dataType.simpleString()
    turns_type = "array<struct<numbered: boolean, turn: bigint, role: string, digest: binary, kind: int>>"

    def plan(batch):
        out = {name: [] for name in ("blank", "duplicate", "truncated", "illegal", "cost", "audit", "edits")}
        turns = batch.column("turns")
        every, ends = turns.values.field("kind").to_numpy(zero_copy_only=False), turns.offsets.to_numpy()
        for low, high in zip(ends[:-1], ends[1:]):
            kinds = every[low:high].astype(np.int64)
            roles, faults = kinds // 4, np.bincount(kinds % 4, minlength=4)
            follows = ((roles[:-1] == SYSTEM) & (roles[1:] == USER)) | ((roles[:-1] == USER) & (roles[1:] == ASSISTANT)) | ((roles[:-1] == ASSISTANT) & (roles[1:] == USER))
            cost, edits = cheapest_edits(kinds)
            values = (faults[BLANK], faults[REPEATED], faults[CUT_OFF], (~follows).sum(), cost, "".join(edits), edits)
            for column, value in zip(out.values(), values):
                column.append(value)
        return out | {name: batch.column(name) for name in ("key", "gaps", "turns")}

    counts = ", ".join(f"{name} long" for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    planned = tx.map_batches(gathered, plan, f"key {key_type}, {counts}, audit string, turns {turns_type}, edits array<string>")
    return planned.withColumnRenamed("key", key)


def repaired_turns(conversations: DataFrame, plans: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The repaired conversations: one row (key, turn, role, text) per turn, inserted ones with an empty text.

    ``plans`` comes from ``plan_repairs`` on the same turns.  The turns of a conversation stand together and
    in order within their partition.  Texts are sorted next to their edits and read as a stream, so a task
    holds one batch of them however long a conversation is.
    """
    key_type = conversations.schema[key].dataType.simpleString()
    steps = plans.select(F.col(key).alias("key"), F.explode(F.arrays_zip("turns", "edits")).alias("step"))
    # The letters after the last turn have no turn beside them; they sort behind all others.
    place = F.col("step.turns")
    steps = steps.select(
        "key", F.coalesce(place["numbered"].cast("int"), F.lit(2)).alias("part"), place["turn"].alias("turn"), place["role"].alias("role"),
        place["digest"].alias("digest"), F.lit(0).alias("kind"), F.col("step.edits").alias("content"),
    )
    texts = ordered_turns(conversations, key, turn, role, text).select(
        "key", F.col("turn").isNotNull().cast("int").alias("part"), "turn", "role", "digest", F.lit(1).alias("kind"), F.col("text").alias("content")
    )
    both = steps.unionByName(texts).repartition("key").sortWithinPartitions("key", "part", "turn", "role", "digest", "kind")

    fields = StructType.fromDDL(f"key {key_type}, turn long, role string, text string")
    arrow = to_arrow_schema(fields)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = {USER: "user", ASSISTANT: "assistant"}
        now, state, turn, pending = None, START, 0, []
        for batch in batches:
            out = []
            for name, role, kind, content in zip(*(batch.column(c).to_pylist() for c in ("key", "role", "kind", "content"))):
                if (name,) != now:
                    now, state, turn, pending = (name,), START, 0, []
                if kind == 0:
                    for letter in content:
                        if letter == "I":
                            state = int(INSERTED[state])
                            out.append((name, turn, names[state], ""))
                            turn += 1
                    if content[-1:] in ("K", "R", "D"):
                        pending.append(content[-1])  # copies of a turn have an edit each
                elif pending:
                    letter = pending.pop(0)
                    if letter != "D":
                        state = ROLES[role[0]] if letter == "K" else int(INSERTED[state])
                        out.append((name, turn, role if letter == "K" else names[state], content))
                        turn += 1
            yield pa.RecordBatch.from_pylist([dict(zip(arrow.names, row)) for row in out], schema=arrow)

    return both.mapInArrow(rewrite, fields).withColumnRenamed("key", key)


def digest_of_runs(rows: DataFrame, key: str, content: Column, separator: str) -> DataFrame:
    """(key, sha256) of the joined ``content`` of each run of rows with one key, in the order of the rows.

    The rows of a key must stand together in one partition; they are read as a stream.  Null content is empty.
    """
    fields = StructType([rows.schema[key]]).add("sha256", "string")
    arrow = to_arrow_schema(fields)
    joint = separator.encode()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, sha = None, None
        for batch in batches:
            done = []
            for name, part in zip(batch.column(0).to_pylist(), tx.byte_column(batch, "content")):
                part = part or b""
                if (name,) != now:
                    if now:
                        done.append((*now, sha.hexdigest()))
                    now, sha = (name,), hashlib.sha256(part)
                else:
                    sha.update(joint + part)
            yield pa.RecordBatch.from_pylist([dict(zip(arrow.names, row)) for row in done], schema=arrow)
        if now:
            yield pa.RecordBatch.from_pylist([dict(zip(arrow.names, (*now, sha.hexdigest())))], schema=arrow)

    return rows.select(key, content.alias("content")).mapInArrow(digest, fields)
