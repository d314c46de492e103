"""Prefix trie of conversations from vertical bitmaps.

A shard of conversations indexes every (position, turn) to the set of its conversations, a
bitset.  Going down from the root, a node's conversations that share their next turn are its
bitset intersected with that turn's; the number of bits is the number of conversations, and
those without a next turn end there.  Conversations are dealt to shards evenly, whatever they
share.  Nodes of different shards that stand for the same turns carry the same digest and are
added up; sums over subtrees go through the shards once more.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlab.llm.conversation_repair import digest_of_runs
from flightlab.plans.storage import materialize

ROOT = b""


def shard_nodes(size: int, owner: np.ndarray, turn: list[bytes]) -> dict[str, list]:
    """Nodes of the trie over conversations 0 .. ``size - 1`` in depth-first order.

    ``turn`` holds the digests of all turns, those of one conversation in order; ``owner`` says whose they are.
    ``last`` is the number behind a node's last descendant, ``row`` one of the turns that a node ends with.
    """
    index: dict[tuple, int] = defaultdict(int)
    path: list[list[int]] = [[] for _ in range(size)]  # rows of each conversation in order
    for row, conversation in enumerate(owner.tolist()):
        path[conversation].append(row)
    for conversation, rows in enumerate(path):
        for depth, row in enumerate(rows):
            index[depth, turn[row]] |= 1 << conversation
    nodes: dict[str, list] = {name: [] for name in ("digest", "parent", "depth", "row", "members", "first", "ends", "last")}
    waiting = [(ROOT, None, 0, -1, (1 << size) - 1)]
    while waiting:
        digest, parent, depth, row, members = waiting.pop()
        left, ends = members, []
        while left:
            conversation = (left & -left).bit_length() - 1
            if depth == len(path[conversation]):
                ends.append(conversation)
                left &= left - 1
                continue
            next_row = path[conversation][depth]
            child = members & index[depth, turn[next_row]]
            waiting.append((hashlib.blake2b(digest + turn[next_row], digest_size=16).digest(), digest, depth + 1, next_row, child))
            left &= ~child
        values = (digest, parent, depth, row, members.bit_count(), (members & -members).bit_length() - 1, ends, 0)
        for column, value in zip(nodes.values(), values):
            column.append(value)
    open_: list[int] = []  # nodes whose descendants are still coming
    for number, depth in enumerate([*nodes["depth"], 0]):
        while open_ and nodes["depth"][open_[-1]] >= depth:
            nodes["last"][open_.pop()] = number
        open_.append(number)
    return nodes


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", position: str = "position", role: str = "role", text: str = "text", shard_size: int = 2_000
) -> DataFrame:
    """One row per distinct beginning (the first ``depth`` turns) of the conversations.

    ``turns`` are in the order of ``position`` within their conversation (null first, equal ones by what they say);
    ``conversations`` may name more keys, whose conversations have no turns.  A node is named by the smallest key of its members.  ``n_leaves`` counts the beginnings in
    its subtree that nothing follows, ``saved_tokens`` sums over the subtree the length of each last text
    times the members that need not store it again, ``ends_sha256`` digests the keys of the conversations that
    end there, in order.  Equal turns have equal role and text, null being empty.  Without conversations there is no row.
    A conversation is one task's work; only digests and lengths of its turns are moved, never texts.
    """
    kind = turns.schema[key].dataType.simpleString()
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text))
    digest = F.unhex(F.substring(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32))
    steps = turns.select(F.col(key).alias("key"), F.col(position).cast("long").alias("position"), F.lit(1).alias("is_turn"), digest.alias("turn"), F.char_length(text).cast("long").alias("length"))
    every = turns.select(F.col(key).alias("key"))
    if conversations is not None:
        every = every.unionByName(conversations.select(F.col(key).alias("key")))
    every = materialize(every.distinct(), "trie_conversations", reliable=True)
    shards = every.count() // shard_size + 1
    nothing = {"position": "bigint", "turn": "binary", "length": "bigint"}
    present = every.withColumns({"is_turn": F.lit(0)} | {name: F.lit(None).cast(t) for name, t in nothing.items()})
    dealt = steps.unionByName(present).withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(shards)))

    def build(table: pa.Table) -> pa.Table:
        order = pc.sort_indices(table, [(c, "ascending") for c in ("key", "is_turn", "position", "turn")], null_placement="at_start")
        table = table.take(order).combine_chunks()
        is_turn = table.column("is_turn").to_numpy() == 1
        keys, said = table.column("key").combine_chunks().filter(pa.array(~is_turn)), table.filter(pa.array(is_turn))
        length = said.column("length").to_numpy()
        nodes = shard_nodes(len(keys), (np.cumsum(~is_turn) - 1)[is_turn], said.column("turn").to_pylist())
        count = len(nodes["depth"])
        columns = {
            "shard": pa.array([table.column("shard")[0].as_py()] * count, pa.int64()),
            "number": pa.array(np.arange(count), pa.int64()),
            "last": pa.array(nodes["last"], pa.int64()),
            "node": pa.array(nodes["digest"], pa.binary()),
            "parent": pa.array(nodes["parent"], pa.binary()),
            "depth": pa.array(nodes["depth"], pa.int64()),
            "length": pa.array([length[r] if r >= 0 else 0 for r in nodes["row"]], pa.int64()),
            "members": pa.array(nodes["members"], pa.int64()),
            "first": keys.take(pa.array(nodes["first"])),
            "ends": pa.array([keys.take(pa.array(e, pa.int64())).to_pylist() for e in nodes["ends"]], pa.list_(keys.type)),
        }
        return pa.table(columns)

    schema = f"shard long, number long, last long, node binary, parent binary, depth long, length long, members long, first {kind}, ends array<{kind}>"
    parts = materialize(dealt.groupBy("shard").applyInArrow(build, schema), "trie_parts", reliable=True)

    # The same beginning in several shards is one node; the shard with its smallest member answers for it.
    owner = F.min(F.struct("first", "shard")).alias("owner")
    nodes = parts.groupBy("node").agg(
        F.sum("members").alias("n_convs"), owner, F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("length").alias("length")
    )
    nodes = materialize(nodes, "trie_nodes", reliable=True)
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = materialize(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "trie_families", reliable=True)

    own = nodes.select(
        "node", F.col("owner.shard").alias("shard"), (F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("length")).alias("saved")
    )
    valued = parts.select("shard", "number", "last", "node").join(own, ["node", "shard"], "left").fillna(0, ["leaf", "saved"])

    def sum_subtrees(table: pa.Table) -> pa.Table:
        table = table.sort_by("number")
        number, last = table.column("number").to_numpy(), table.column("last").to_numpy()
        sums = {}
        for name in ("leaf", "saved"):
            total = np.concatenate(([0], np.cumsum(table.column(name).to_numpy())))
            sums[name] = pa.array(total[last] - total[number], pa.int64())
        return pa.table({"node": table.column("node"), **sums})

    subtrees = valued.groupBy("shard").applyInArrow(sum_subtrees, "node binary, leaf long, saved long")
    subtrees = subtrees.groupBy("node").agg(F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))

    ending = parts.select("node", F.explode("ends").alias("end")).repartition("node").sortWithinPartitions("node", "end")
    ends = digest_of_runs(ending, "node", F.col("end").cast("string"), ",").withColumnRenamed("sha256", "ends_sha256")
    above = nodes.select(F.col("node").alias("parent"), F.col("owner.first").alias(f"parent_{key}"))
    return (
        nodes.join(subtrees, "node")
        .join(ends, "node", "left")
        .join(above, "parent", "left")
        .select(
            F.col("owner.first").alias(key), "depth", f"parent_{key}", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
        )
    )
