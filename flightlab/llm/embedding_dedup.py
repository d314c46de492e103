"""Near-duplicate vectors with an inverted multi-index.

Vectors are scaled to length one and cut in two halves, each with its own codebook.
A pair of nearest codewords names a cell of a fine grid that costs only two small
codebooks.  A vector visits cells in the order of their least possible distance from it,
up to the distance within which the target recall of vectors at the threshold is reached.
Vectors met in the visited cells are compared exactly.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlab.llm import text as tx
from flightlab.llm.components import connected_components
from flightlab.plans.storage import materialize


def codebook(vectors: np.ndarray, words: int, rounds: int = 10, seed: int = 5) -> np.ndarray:
    """Codewords of a half by k-means."""
    random = np.random.default_rng(seed)
    vectors = np.unique(vectors, axis=0)
    centres = vectors[random.permutation(len(vectors))[:words]]
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centres.T - (centres**2).sum(1) / 2, axis=1)
        count = np.bincount(nearest, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, nearest, vectors)
        centres = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], centres)
    return np.unique(centres, axis=0)


def least_distances(half: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest codeword, and the squared distance to each codeword's region at least."""
    distance = (half**2).sum(1)[:, None] + (centres**2).sum(1)[None, :] - 2 * half @ centres.T
    nearest = distance.argmin(axis=1)
    apart = np.sqrt(np.maximum((centres**2).sum(1)[:, None] + (centres**2).sum(1)[None, :] - 2 * centres @ centres.T, 0))[nearest]
    beyond = distance - distance[np.arange(len(half)), nearest][:, None]
    return nearest, (np.maximum(beyond, 0) / np.maximum(2 * apart, 1e-12)) ** 2


def visit_limit(sample: np.ndarray, books: tuple[np.ndarray, np.ndarray], threshold: float, recall: float, trials: int = 20_000) -> float:
    """Distance within which vectors at the threshold have their cells, but for a share of 1 - ``recall``.

    Each trial turns a sampled vector until its cosine with the old one is ``threshold``; pairs that are closer
    lie in nearer cells.  It turns in a random direction, and towards another sampled vector: where vectors vary
    in few directions, neighbours differ in just these, and that crosses more cells.  The wider limit counts.
    """
    random = np.random.default_rng(11)
    old = sample[random.integers(0, len(sample), trials)]
    other = sample[random.integers(0, len(sample), trials)]
    middle, row, limit = len(books[0][0]), np.arange(trials), 0.0
    for turn in (random.normal(size=old.shape), other):
        turn = turn - (turn * old).sum(axis=1, keepdims=True) * old
        new = threshold * old + np.sqrt(1 - threshold**2) * turn / np.maximum(np.sqrt((turn**2).sum(axis=1, keepdims=True)), 1e-12)
        total = np.zeros(trials)
        for part, book in zip((slice(None, middle), slice(middle, None)), books):
            total += least_distances(old[:, part], book)[1][row, least_distances(new[:, part], book)[0]]
        limit = max(limit, float(np.quantile(total, recall)))
    return min(limit * 1.05, 2 - 2 * threshold) + 1e-9


def cells_within(first: np.ndarray, second: np.ndarray, limit: float) -> list[int]:
    """Cells in the order of the sum of two distances, up to ``limit`` (multi-sequence traversal)."""
    rows, columns = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, out = [(first[rows[0]] + second[columns[0]], 0, 0)], []
    while heap and heap[0][0] <= limit:
        _, r, c = heapq.heappop(heap)
        out.append(int(rows[r] * len(second) + columns[c]))
        if c + 1 < len(columns):
            heapq.heappush(heap, (first[rows[r]] + second[columns[c + 1]], r, c + 1))
        if c == 0 and r + 1 < len(rows):
            heapq.heappush(heap, (first[rows[r + 1]] + second[columns[0]], r + 1, 0))
    return out


def first_of_group(linked: np.ndarray) -> np.ndarray:
    """Smallest member of each node's component in a symmetric matrix of links."""
    group = np.full(len(linked), -1)
    for node in range(len(linked)):
        if group[node] < 0:
            reached = edge = np.arange(len(linked)) == node
            while edge.any():
                edge = linked[edge].any(axis=0) & ~reached
                reached = reached | edge
            group[reached] = node
    return group


def unit(vectors: list) -> np.ndarray:
    v = np.array(vectors, np.float64)
    return v / np.sqrt((v**2).sum(axis=1, keepdims=True))


def embedding_groups(
    embeddings: DataFrame,
    threshold: float = 0.98,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    words: int | None = None,
    recall: float = 0.9999,
    sample_rows: int = 10_000,
    block_rows: int = 2_000,
) -> DataFrame:
    """Links and group of every vector among those of its label.

    ``n_links`` counts the other vectors with a cosine of ``threshold`` or more, ``component_id`` is
    the smallest key reached by links.  A vector that is null, zero or holds a null or non-finite
    component, or has no label, is linked with nothing.  Equal vectors are reduced to one first.  The
    codebooks are fitted on about ``sample_rows`` vectors and have ``words`` codewords each (default: more
    for larger tables); every vector is indexed.  Vectors of another
    length than the rest are compared among themselves.
    """
    kind, label_kind = embeddings.schema[key].dataType.simpleString(), embeddings.schema[label].dataType.simpleString()
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col(label).isNotNull() & finite & F.exists(values, lambda x: x != 0)
    rows = embeddings.select(F.col(key).alias("key"), F.col(label).alias("label"), values.alias("vector"), F.coalesce(usable, F.lit(False)).alias("usable"))
    distinct = rows.where("usable").groupBy("label", "vector").agg(F.min("key").alias("first"), F.count("*").alias("copies"))
    distinct = materialize(distinct.withColumn("size", F.size("vector")), "distinct_vectors", reliable=True)

    found = []
    for size, count in sorted((r[0], r[1]) for r in distinct.groupBy("size").count().collect()):
        same = distinct.where(F.col("size") == size)
        share = F.lit(int(min(1.0, sample_rows / count) * 1_000_000))
        sample = same.where(F.pmod(F.xxhash64("first"), F.lit(1_000_000)) < share).select("vector").collect()
        found.append(_links(same, unit([r[0] for r in sample]) if sample else np.eye(1, size), threshold, recall, words or min(1024, max(4, int((count / 200) ** 0.5))), block_rows, kind, label_kind))
    if not found:
        return embeddings.select(key, F.lit(0).cast("long").alias("n_links"), F.col(key).alias("component_id"), F.lit(True).alias("kept"))
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    links = materialize(links, "vector_links", reliable=True)
    groups = connected_components(links.select("first", "least"), "first", "least")
    counts = links.groupBy("first").agg(F.sum("linked").alias("linked"))
    classes = distinct.join(counts, "first", "left").join(groups, F.col("first") == F.col("node"), "left")
    classes = materialize(
        classes.select("label", "vector", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id")),
        "vector_groups",
        reliable=True,
    )
    alone = rows.where("not usable").select("key", F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"))
    result = rows.where("usable").join(classes, ["label", "vector"]).select("key", "n_links", "component_id").unionByName(alone)
    return result.select(F.col("key").alias(key), "n_links", "component_id", (F.col("key") == F.col("component_id")).alias("kept"))


def _links(distinct: DataFrame, sample: np.ndarray, threshold: float, recall: float, words: int, block_rows: int, kind: str, label_kind: str) -> DataFrame:
    """(first, least, linked): copies of other vectors linked with a vector, and the least vector of its group in one comparison."""
    middle = sample.shape[1] // 2
    books = codebook(sample[:, :middle], words), codebook(sample[:, middle:], words)
    limit = visit_limit(sample, books, threshold, recall)

    def visit(batch):
        v = unit(batch.column("vector").to_pylist()) if batch.num_rows else np.zeros((0, sample.shape[1]))
        (a, near_a), (b, near_b) = (least_distances(half, book) for half, book in zip((v[:, :middle], v[:, middle:]), books))
        return {
            **{name: batch.column(name) for name in ("label", "first", "copies", "vector")},
            "cell": a * len(books[1]) + b,
            "visits": [cells_within(x, y, limit) for x, y in zip(near_a, near_b)],
        }

    schema = f"label {label_kind}, first {kind}, copies long, vector array<double>, cell int, visits array<int>"
    indexed = materialize(tx.map_batches(distinct.select("label", "first", "copies", "vector"), visit, schema), "vector_cells", reliable=True)
    stored = indexed.select("label", "cell", F.lit(True).alias("stored"), "first", "copies", "vector")
    visiting = indexed.select("label", F.explode("visits").alias("cell"), F.lit(False).alias("stored"), "first", "copies", "vector")
    # A crowded cell is dealt into blocks; each block of stored vectors meets each block of visitors.
    crowd = visiting.groupBy("label", "cell").count().select("label", "cell", F.ceil(F.col("count") / block_rows).cast("int").alias("blocks"))
    dealt = (
        stored.unionByName(visiting)
        .join(crowd, ["label", "cell"])
        .withColumn("own", F.pmod(F.xxhash64("first"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("p", F.when(F.col("stored"), F.col("own")).otherwise(F.col("other")))
        .withColumn("q", F.when(F.col("stored"), F.col("other")).otherwise(F.col("own")))
        .drop("blocks", "own", "other")
    )

    def compare(table: pa.Table) -> pa.Table:
        first = np.array(table.column("first").to_pylist(), object)
        is_stored = np.array(table.column("stored").to_pylist(), bool)
        v, copies = unit(table.column("vector").to_pylist()), table.column("copies").to_numpy()
        here, there = np.flatnonzero(~is_stored), np.flatnonzero(is_stored)
        near = (v[here] @ v[there].T >= threshold) & (first[here][:, None] != first[there][None, :])
        # One graph over visitors and stored vectors, in which a vector that is both has a link to itself.
        names, node = np.unique(first, return_inverse=True)
        graph = np.zeros((len(names), len(names)), bool)
        x, y = np.nonzero(near)
        graph[node[here[x]], node[there[y]]] = graph[node[there[y]], node[here[x]]] = True
        group = first_of_group(graph)
        linked = near @ copies[there]
        out = np.flatnonzero(linked > 0)
        least = names[group[node[here[out]]]]
        return pa.table({"first": pa.array(list(first[here[out]]), table.schema.field("first").type), "least": pa.array(list(least), table.schema.field("first").type), "linked": pa.array(linked[out], pa.int64())})

    return dealt.groupBy("label", "cell", "p", "q").applyInArrow(compare, f"first {kind}, least {kind}, linked long")
