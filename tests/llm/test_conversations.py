"""Conversation repair and prefix trie against plain searches on made-up conversations."""

import functools
import hashlib
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from flightlab.llm import conversation_repair as repair
from flightlab.llm import conversation_trie as trie

TURNS = "conv_id long, turn long, role string, text string"
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def cheapest(turns):
    """Least (cost, letters) over all edits; a turn is (first letter of its role, fault)."""

    @functools.lru_cache(None)
    def best(at, last, inserted):
        options = []
        if at == len(turns):
            options += [(0, "")] if last in ("", "a") else []
        else:
            role, fault = turns[at]

            def then(letter, cost, state):
                after = best(at + 1, state, 0)
                options.append((cost + after[0], letter + after[1]))

            then("D", 4, last)
            if fault in ("", "truncated"):
                extra = 3 if fault else 0
                then("R", 3 + extra, NEXT[last])
                if role == NEXT[last] or (role, last) == ("s", ""):
                    then("K", extra, role)
        if inserted < 3:
            after = best(at, NEXT[last], inserted + 1)
            options.append((3 + after[0], "I" + after[1]))
        return min(options, default=(10**6, ""))

    return best(0, "", 0)


def test_block_tables_find_the_first_of_the_cheapest_edits():
    random.seed(6)
    faults = ["", "truncated", "duplicate", "blank"]
    for length in range(12):
        for _ in range(150):
            kinds = [random.randrange(16) if random.random() < 0.5 else random.choice([4, 8, 12]) for _ in range(length)]
            cost, edits = repair.cheapest_edits(np.array(kinds, np.int64))
            assert (cost, "".join(edits)) == cheapest(tuple(("xsua"[k // 4], faults[k % 4]) for k in kinds)) and len(edits) == length + 1


# Made-up chat turns with every fault.
CHATS = {
    1: [(0, "user", "Hi."), (1, "assistant", "Hello!")],
    2: [(None, "user", "No number?"), (3, "user", "cut off"), (3, "user", "cut off"), (7, "assistant", " \t"), (8, None, "Who?"), (9, "user", None)],
    3: [(0, "system", "Be brief."), (1, "assistant", "Ok."), (2, "system", "Be kind.")],
    4: [(5, "user", "")],
    5: [(0, "user", "Tail blank. \n"), (1, "assistant", "Same."), (2, "user", "Same."), (4, "assistant", "Same.")],
    None: [(0, "user", "Lost.")],
}


def repaired(spark, chats):
    rows = spark.createDataFrame([(c, *t) for c, turns in chats.items() for t in turns], TURNS).withColumn("key", F.lit("clash"))
    plans = repair.plan_repairs(rows).persist()
    turns = defaultdict(list)
    for r in repair.repaired_turns(rows, plans).orderBy("conv_id", "turn").collect():
        turns[r["conv_id"]].append((r["role"], r["text"]))
    plan = {r["conv_id"]: r for r in plans.collect()}
    plans.unpersist()
    return plan, turns


def test_repair_counts_faults_and_rewrites_turns(spark):
    plan, turns = repaired(spark, CHATS)
    counts = {c: tuple(r[n] for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")) for c, r in plan.items()}
    assert counts[1] == (0, 0, 0, 0, 0, 0) and plan[1]["audit"] == "KK" and turns[1] == [("user", "Hi."), ("assistant", "Hello!")]
    assert counts[2][:4] == (3, 2, 1, 1)
    assert plan[3]["audit"] == "KDD" if counts[3][5] == 0 else counts[3][5] == cheapest((("s", ""), ("a", ""), ("s", "")))[0]
    assert counts[4] == (0, 1, 0, 0, 0, 4) and plan[4]["audit"] == "D" and turns[4] == []
    assert counts[5] == (1, 0, 1, 0, 0, cheapest((("u", ""), ("a", ""), ("u", ""), ("a", "duplicate")))[0])
    assert plan[None]["audit"] == "D" or turns[None] == [("user", "Lost."), ("assistant", "")]
    for c, said in turns.items():
        roles = "".join(role[0] for role, _ in said)
        assert roles.removeprefix("s") == "ua" * (len(roles) // 2) and roles != "s", c


def test_long_conversation_and_empty_table(spark):
    long = {1: [(n, "user" if n % 2 == 0 else "assistant", f"Turn {n}.") for n in range(25_001)], 2: [(0, "user", "x")]}
    plan, turns = repaired(spark, long)
    assert plan[1]["cost"] == 3 and plan[1]["audit"] == "I" * 0 + "K" * 25_001 + "I" and len(turns[1]) == 25_002
    assert [t for _, t in turns[1][:-1]] == [t for _, _, t in long[1]]
    empty = spark.createDataFrame([], TURNS)
    assert repair.plan_repairs(empty).count() == 0


def test_digest_of_runs(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (2, "")], "k long, t string").coalesce(1)
    found = {r["k"]: r["sha256"] for r in repair.digest_of_runs(rows, "k", F.col("t"), ",").collect()}
    assert found == {k: hashlib.sha256(t).hexdigest() for k, t in {1: b"a,b", None: b"c", 2: b""}.items()}


def plain_trie(chats):
    """Every node from a dictionary of beginnings."""
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in chats.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(c)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])

    def below(node):
        parts = [below(child) for child in children[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        return (sum(p[0] for p in parts) or 1), saved + sum(p[1] for p in parts)

    out = []
    for node, held in members.items():
        ends = ",".join(str(c) for c in sorted(held) if chats[c] == node)
        parent = min(members[node[:-1]]) if node else None
        out.append((min(held), len(node), parent, len(held), len(children[node]), *below(node), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def test_trie_over_any_number_of_shards(spark):
    random.seed(7)
    # Made-up chat turns; a third of the conversations are equal, another third begins alike.
    same = tuple(("user" if n % 2 == 0 else "assistant", f"turn {n}") for n in range(6))
    chats = {}
    for c in range(120):
        own = tuple((random.choice(["user", "assistant"]), random.choice(["", "é", "long text"])) for _ in range(random.randrange(5)))
        chats[c] = same if c % 3 == 0 else same[:2] + own if c % 3 == 1 else own
    rows = [(c, n, r, t or None) for c, turns in chats.items() for n, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, position long, role string, text string").withColumn("key", F.lit("clash"))
    every = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    for shard_size in (10, 1000):
        found = trie.prefix_trie(turns, every, shard_size=shard_size).collect()
        assert sorted((tuple(r) for r in found), key=str) == plain_trie(chats)


def test_trie_of_odd_tables(spark):
    turns = spark.createDataFrame([(None, None, None, None), (3, 1, "user", "a"), (3, None, "user", "b")], "conv_id long, position long, role string, text string")
    found = {(r["conv_id"], r["depth"]): r["n_convs"] for r in trie.prefix_trie(turns).collect()}
    assert found == {(None, 0): 2, (None, 1): 1, (3, 1): 1, (3, 2): 1}
    assert trie.prefix_trie(turns.limit(0)).count() == 0
