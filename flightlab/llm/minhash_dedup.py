"""Near-duplicate texts by min-max hashing.

Each hash function gives two signature entries, the smallest and the largest value over
a text's word shingles.  Both are unbiased signs of set similarity, so half as many
functions are evaluated for the same signature.  Texts that agree on all entries of a
band are candidates; candidates are compared on their full shingle sets, and only
confirmed links form groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlab.llm import text as tx
from flightlab.llm.components import connected_components
from flightlab.plans.storage import materialize

#: 20 bands of 6 entries (60 functions): a pair that shares 85 % of its shingles is missed once in 10,000
#: times, one of 80 % once in 400 times, before links through a third text.
BANDS, BAND_ENTRIES = 20, 6

_random = np.random.default_rng(20)
FACTORS = _random.integers(0, 1 << 63, BANDS * BAND_ENTRIES // 2, np.uint64) * np.uint64(2) + np.uint64(1)


def band_keys(shingles: np.ndarray, block: int = 4096) -> np.ndarray:
    """One key per band for a non-empty shingle set."""
    least, most = None, None
    for at in range(0, len(shingles), block):
        values = (shingles[at : at + block, None] * FACTORS) >> np.uint64(20)
        low, high = values.min(axis=0), values.max(axis=0)
        least = low if least is None else np.minimum(least, low)
        most = high if most is None else np.maximum(most, high)
    entries = np.stack([least, most], axis=1).reshape(BANDS, BAND_ENTRIES)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in entries.T:
        key = tx.mix(key * np.uint64(tx.BASE) + column)
    return key.view(np.int64)


def signatures(documents: DataFrame, key: str, text: str) -> DataFrame:
    """Size, two 64-bit digests and the band keys of each document's shingle set."""

    def sign(batch):
        sets = [tx.shingle_set(t) for t in tx.byte_column(batch, text)]
        return {
            key: batch.column(key),
            "n_shingles": [len(s) for s in sets],
            "digest_a": [int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets],
            "digest_b": [int(tx.mix(s).sum(dtype=np.uint64).view(np.int64)) for s in sets],
            "bands": [band_keys(s) if len(s) else [] for s in sets],
        }

    kind = documents.schema[key].dataType.simpleString()
    return tx.map_batches(
        documents.select(key, text), sign, f"`{key}` {kind}, n_shingles long, digest_a long, digest_b long, bands array<long>"
    )


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one of its group, groups being joined by links of ``percent`` or more.

    One set at a time is compared with all others through an index of shingles.  Sets that it is linked with
    are passed over at first.  Of these, the largest group needs no comparisons of its own: every link that
    leads out of it is found from the other side.  So a family of near copies takes one comparison a text.
    """
    size = np.array([len(s) for s in sets], np.int64)
    _, number = np.unique(np.concatenate(sets), return_inverse=True)
    holder = np.repeat(np.arange(len(sets)), size)[np.argsort(number, kind="stable")]
    holders = np.bincount(number)
    place, first = np.cumsum(holders) - holders, np.cumsum(size) - size
    group = np.arange(len(sets))

    def compare(i: int) -> np.ndarray:
        own = number[first[i] : first[i] + size[i]]
        ends = np.cumsum(holders[own])
        at = np.arange(ends[-1]) + np.repeat(place[own] - ends + holders[own], holders[own])
        common = np.bincount(holder[at], minlength=len(sets))
        linked = 100 * common >= percent * (size + size[i] - common)
        joined = np.unique(group[linked])
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]
        return linked

    passed, compared = np.zeros(len(sets), bool), np.zeros(len(sets), bool)
    for i in range(len(sets)):
        if not passed[i]:
            passed |= compare(i)
            compared[i] = True
    largest = np.bincount(group).argmax()
    for i in np.flatnonzero(~compared):
        if group[i] != group[largest]:
            compare(i)
    return group


def near_duplicate_groups(
    documents: DataFrame, similarity_percent: int = 80, key: str = "doc_id", text: str = "text", block_shingles: int = 600_000
) -> DataFrame:
    """Shingle count, group and whether it is the one to keep, for every document.

    ``component_id`` is the smallest key in a document's group.  A text without words is linked with
    nothing.  Equal shingle sets are reduced to one first.  A family of candidates with more than
    ``block_shingles`` shingles is dealt into blocks, each of which also gets the family's first text.  Texts that
    are not grouped with it there are then compared with all blocks, a block of them at a time.
    """
    signed = materialize(signatures(documents, key, text), "minhash_signatures", reliable=True)
    digest = ["digest_a", "digest_b", "n_shingles"]
    sets = signed.where("n_shingles > 0").groupBy(*digest).agg(F.min(key).alias("first"), F.min_by("bands", key).alias("bands"))
    sets = materialize(sets, "minhash_sets", reliable=True)

    banded = sets.select("first", F.explode("bands").alias("band"))
    shared = materialize(banded.groupBy("band").agg(F.min("first").alias("least"), F.max("first").alias("most")).where("least < most"), "minhash_bands", reliable=True)
    near = connected_components(banded.join(shared, "band").select("first", "least"), "first", "least")

    weight = near.join(sets.select(F.col("first").alias("node"), "n_shingles"), "node")
    blocks = weight.groupBy("component").agg(F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("blocks"))
    members = materialize(near.join(blocks, "component"), "minhash_candidates", reliable=True)

    kind = documents.schema[key].dataType.simpleString()

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.small_batches(batches):
            found = [tx.shingle_set(t).tobytes() for t in tx.byte_column(batch, "text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), batch.column("component"), batch.column("places"), pa.array(found, pa.binary())],
                names=["node", "component", "places", "shingles"],
            )

    texts = documents.select(F.col(key).alias("node"), F.col(text).alias("text"))

    def block_of(node: str, blocks: str) -> Column:
        return F.pmod(F.xxhash64(node), F.col(blocks)).cast("int")

    def confirm(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        found = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
        group = linked_sets(found, similarity_percent)
        linked = np.flatnonzero(group != np.arange(len(group)))
        node = table.column("node").combine_chunks()
        return pa.table({"a": node.take(pa.array(linked)), "b": node.take(pa.array(group[linked]))})

    def compare(dealt: DataFrame) -> DataFrame:
        """Links among the members dealt to one place (component, p, q)."""
        found = texts.join(dealt, "node").mapInArrow(with_sets, f"node {kind}, component {kind}, places array<struct<p: int, q: int>>, shingles binary")
        placed = found.select("component", F.explode("places").alias("place"), "node", "shingles").select("component", "place.*", "node", "shingles")
        return placed.groupBy("component", "p", "q").applyInArrow(confirm, f"a {kind}, b {kind}")

    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    blocks = F.when(F.col("node") == F.col("component"), every).otherwise(F.array(block_of("node", "blocks")))
    places = F.transform(blocks, lambda p: F.struct(p.alias("p"), F.lit(-1).alias("q")))
    links = materialize(compare(members.select("node", "component", places.alias("places"))), "minhash_links", reliable=True)
    groups = connected_components(links)

    split = members.where("blocks > 1")
    grouped = groups.select("node", F.col("component").alias("group"))
    rest = split.join(grouped, "node", "left").where("group IS NULL OR group != component").select("node", "component")
    rest = materialize(rest.join(sets.select(F.col("first").alias("node"), "n_shingles"), "node"), "minhash_rest", reliable=True)
    if not rest.isEmpty():
        parts = rest.groupBy("component").agg(F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("parts"))
        dealt = split.join(parts, "component").join(rest.select("node", F.lit(True).alias("is_rest")), "node", "left")
        dealt = dealt.withColumns({"own": block_of("node", "blocks"), "part": block_of("node", "parts")})
        here = F.expr("transform(sequence(0, parts - 1), x -> struct(own AS p, x AS q))")
        there = F.expr("transform(sequence(0, blocks - 1), x -> struct(x AS p, part AS q))")
        places = F.when(F.col("is_rest"), F.array_union(here, there)).otherwise(here)
        groups = connected_components(links.unionByName(compare(dealt.select("node", "component", places.alias("places")))))
    merged = materialize(
        sets.join(groups, F.col("first") == F.col("node"), "left").select(*digest, F.coalesce("component", "first").alias("component_id")),
        "minhash_groups",
        reliable=True,
    )
    found = signed.select(key, *digest).join(merged, digest, "left")
    component = F.coalesce("component_id", F.col(key))
    return found.select(key, "n_shingles", component.alias("component_id"), (component == F.col(key)).alias("kept"))
