"""Regression trees and forests grown from the non-zero entries of sparse vectors.

An encoded flight fills 14 slots of a vector with more than a thousand.  MLlib's own fit
keeps a bin number for every slot of every row; here a row keeps one for each entry that
is not zero, and what falls into a slot's zero is what is left of the node's rows.

Growing takes one pass over the rows per level, for all trees together, also those of several
models: every task sums rows and labels per open node and bin, and the sums are added up and
searched for the best split node by node.  The driver sees the bin edges and one split per
node.  The results are ordinary MLlib models.
"""

from __future__ import annotations

import json
import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlab.plans.storage import materialize, new_output, write_table

# A value's cell: its sign, exponent and first 10 binary digits.  Values in one cell differ by less than a thousandth.
CELL_BITS = 22
ZERO_CELL = 1 << (CELL_BITS - 1)
# Sums that a task holds at once.
MAX_SUMS = 1 << 23
# Counts of cells that a task gathers before it adds up equal ones.
MAX_CELLS = 1 << 20


def cells_of(values: np.ndarray) -> np.ndarray:
    """The cell numbers of doubles, in the order of the values."""
    bits = (values + 0.0).view(np.int64)
    return ((bits ^ ((bits >> 63) & np.iinfo(np.int64).max)) >> (64 - CELL_BITS)) + ZERO_CELL


def upper_edges(cells: np.ndarray) -> np.ndarray:
    """The largest double in each cell."""
    last = ((cells - ZERO_CELL + 1) << (64 - CELL_BITS)) - 1
    return (last ^ ((last >> 63) & np.iinfo(np.int64).max)).view(np.float64)


def entries_of(vectors: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """How many non-zero entries each vector has, and the code (slot, then cell) of each entry."""
    stored = vectors.field("values").value_lengths().to_numpy()
    values = vectors.field("values").flatten().to_numpy()
    slots = np.arange(len(values)) - np.repeat(np.cumsum(stored) - stored, stored)
    sparse = np.repeat(vectors.field("type").to_numpy() == 0, stored)
    slots[sparse] = vectors.field("indices").flatten().to_numpy()
    filled = values != 0
    counts = np.bincount(np.repeat(np.arange(len(stored)), stored)[filled], minlength=len(stored))
    return counts, (slots[filled] << CELL_BITS) + cells_of(values[filled])


@dataclass
class Bins:
    """Bins of all slots that are not always zero, numbered through; ``last`` is the last code in each."""

    last: np.ndarray

    def __post_init__(self):
        slot = self.last >> CELL_BITS
        self.first = np.flatnonzero(np.diff(slot, prepend=-1))
        self.slots = slot[self.first]
        self.slot_of = np.repeat(np.arange(len(self.first)), np.diff(self.first, append=len(slot)))
        self.zero = np.searchsorted(self.last, (self.slots << CELL_BITS) + ZERO_CELL)


def add_equal(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each code once, ascending, with the sum of its counts."""
    order = np.argsort(codes)
    codes, upto = codes[order], np.cumsum(counts[order])
    last = np.flatnonzero(np.diff(codes, append=-1))
    return codes[last], np.diff(upto[last], prepend=0)


def learn_bins(vectors: DataFrame, rows: int, max_bins: int) -> Bins:
    """Cut every slot into at most ``max_bins`` bins of about equally many rows, with zero in a bin of its own."""

    def count_cells(batches):
        waiting, held = [(np.empty(0, np.int64), np.empty(0, np.int64))], 0
        for batch in batches:
            waiting.append(np.unique(entries_of(batch.column(0))[1], return_counts=True))
            held += len(waiting[-1][0])
            if held > MAX_CELLS:
                waiting, held = [add_equal(*map(np.concatenate, zip(*waiting)))], 0
                if len(waiting[0][0]) > MAX_CELLS:
                    yield pa.RecordBatch.from_arrays([pa.array(part) for part in waiting.pop()], ["code", "n"])
        if waiting:
            yield pa.RecordBatch.from_arrays([pa.array(part) for part in add_equal(*map(np.concatenate, zip(*waiting)))], ["code", "n"])

    slot = F.shiftright("code", CELL_BITS)
    filled = vectors.mapInArrow(count_cells, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    filled = materialize(filled.withColumn("slot", slot), "cells", reliable=True)
    zeros = filled.groupBy("slot").agg((F.lit(rows) - F.sum("n")).alias("n")).select(
        (F.shiftleft("slot", CELL_BITS) + ZERO_CELL).alias("code"), "n", "slot"
    )
    in_slot = Window.partitionBy("slot").orderBy("code")
    upto = F.sum("n").over(in_slot)
    share = F.lit(max(max_bins - 2, 1) / rows)
    full = F.floor(upto * share) > F.floor((upto - F.col("n")) * share)
    zero = (F.col("slot") * (1 << CELL_BITS)) + ZERO_CELL
    following = F.lead("code").over(in_slot)
    cut = filled.select("code", "n", "slot").unionByName(zeros).select(
        "code", "slot", following.alias("following"), (full | (F.col("code") == zero) | (following == zero)).alias("full")
    )
    # The last bin of a slot takes all that is larger.
    ends = cut.where(F.col("following").isNull() | F.col("full")).select(
        F.when(F.col("following").isNull(), (F.col("slot") + 1) * (1 << CELL_BITS) - 1).otherwise(F.col("code")).alias("code")
    )
    return Bins(np.sort(np.array([r["code"] for r in ends.collect()], dtype=np.int64)))


@dataclass
class Setting:
    """How one tree of a model is grown: the seed and number that its draws follow, and which splits it may take."""

    seed: int
    number: int
    depth: int
    slots_per_candidate: int
    min_rows: int
    min_gain: float


def settings_of(estimator: DecisionTreeRegressor | RandomForestRegressor) -> list[Setting]:
    forest = isinstance(estimator, RandomForestRegressor)
    limits = estimator.getMaxDepth(), 3 if forest else 1, estimator.getMinInstancesPerNode(), estimator.getMinInfoGain()
    return [Setting(abs(estimator.getSeed()), number, *limits) for number in range(estimator.getNumTrees() if forest else 1)]


def binned_rows(train: DataFrame, features: str, label: str, bins: Bins, draws: list[tuple[int, int, float | None]]) -> DataFrame:
    """The rows in blocks: labels, numbers of entries, the entries' bins and how often each tree draws each row.

    ``draws`` has a model's seed, number of trees and rate; without a rate each tree takes every row once.  The rows of
    a block stand by falling number of entries, and its bins are those of all first entries, then of all second ones and
    so on.  So each of these runs belongs to the first rows of the block.
    """

    def put_in_bins(batches):
        part = TaskContext.get().partitionId()
        for k, batch in enumerate(batches):
            counts, codes = entries_of(batch.column(0))
            nth = np.arange(len(codes)) - np.repeat(np.cumsum(counts) - counts, counts)
            order = np.argsort(-counts, kind="stable")
            place = np.empty_like(order)
            place[order] = np.arange(len(order))
            binned = np.searchsorted(bins.last, codes)[np.lexsort((np.repeat(place, counts), nth))]
            copies = [
                np.ones((trees, len(counts))) if rate is None else np.random.default_rng([seed, part, k]).poisson(rate, (len(counts), trees)).T
                for seed, trees, rate in draws
            ]
            block = batch.column(1).to_numpy()[order], counts[order].astype(np.int32), binned.astype(np.int32), np.concatenate(copies)[:, order].astype(np.int8)
            yield pa.RecordBatch.from_arrays([pa.array([values.tobytes()], pa.binary()) for values in block], ["labels", "counts", "bins", "copies"])

    rows = train.select(features, F.col(label).cast("double").alias("label"))
    # Written, so that every level sees the same draws.
    return materialize(rows.mapInArrow(put_in_bins, "labels binary, counts binary, bins binary, copies binary"), "binned_rows", reliable=True)


def sum_up(rows: DataFrame, bins: Bins, split_slot: np.ndarray, split_bin: np.ndarray, level: int, wanted: np.ndarray, by_bin: bool) -> DataFrame:
    """Each task's sums over the rows in the ``wanted`` (tree, node) pairs of a level: of the whole node and, if asked for, per bin.

    The children of node k are 2k and 2k + 1; rows with bins up to the split's go to the first.
    """
    trees, width = len(split_slot), len(bins.last)
    used = np.unique(split_slot[split_slot >= 0])
    column = np.full(len(bins.slots) + 1, -1)
    column[used] = np.arange(len(used))
    split_column = np.where(split_slot >= 0, column[split_slot], 0)
    # Rows of a leaf go to node 0 and stay there.
    child = np.where(split_slot >= 0, 2 * np.arange(split_slot.shape[1]), 0)
    edge = np.where(split_slot >= 0, split_bin, width)
    place = np.full(split_slot.shape, -1)
    for tree in range(trees):
        mine = wanted[wanted[:, 0] == tree, 1]
        place[tree, mine] = np.arange(len(mine))
    open_nodes = [wanted[wanted[:, 0] == tree, 1] for tree in range(trees)]

    column_of_bin = column[bins.slot_of]

    def add(batches):
        totals = [np.zeros((3, len(nodes))) for nodes in open_nodes]
        sums = [np.zeros((2, len(nodes) * width if by_bin else 0)) for nodes in open_nodes]
        for labels, counts, binned, copies in (block for batch in batches for block in zip(*(c.to_pylist() for c in batch.columns))):
            y, counts = np.frombuffer(labels), np.frombuffer(counts, np.int32)
            binned, copies = np.frombuffer(binned, np.int32).astype(np.int64), np.frombuffer(copies, np.int8).reshape(trees, -1)
            # The first rows that have an n-th entry, for every n.
            having = np.searchsorted(-counts, -np.arange(counts.max(initial=0)), side="left")
            ends = np.cumsum(having)
            runs = list(zip(having, ends - having, ends))
            seen = np.tile(bins.zero[used], (len(y), 1)) if len(used) else np.zeros((len(y), 1), dtype=np.int64)
            at = column_of_bin[binned]
            for rows, start, end in runs:
                split = np.flatnonzero(at[start:end] >= 0)
                seen[split, at[start:end][split]] = binned[start:end][split]
            flat, first = seen.ravel(), np.arange(len(y)) * seen.shape[1]
            keys, weights = np.empty(len(binned), np.int64), np.empty(len(binned))
            for tree, nodes in enumerate(open_nodes):
                if not len(nodes):
                    continue
                node = np.ones(len(y), dtype=np.int64)
                for _ in range(level):
                    right = flat.take(first + split_column[tree].take(node)) > edge[tree].take(node)
                    node = child[tree].take(node) + right
                spot = place[tree].take(node)
                # Rows outside the open nodes count for nothing in the first of them.
                n = np.where(spot >= 0, copies[tree], 0.0)
                spot = np.maximum(spot, 0)
                ny = n * y
                for total, values in zip(totals[tree], (n, ny, ny * y)):
                    total += np.bincount(spot, values, len(nodes))
                if by_bin:
                    spot *= width
                    for rows, start, end in runs:
                        np.add(binned[start:end], spot[:rows], out=keys[start:end])
                    for total, values in zip(sums[tree], (n, ny)):
                        for rows, start, end in runs:
                            weights[start:end] = values[:rows]
                        total += np.bincount(keys, weights, len(total))
        for tree, nodes in enumerate(open_nodes):
            for k, node in enumerate(nodes):
                if totals[tree][0, k]:
                    parts = sums[tree][:, k * width : (k + 1) * width] if by_bin else sums[tree]
                    lists = [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), pa.array(v)) for v in (totals[tree][:, k], *parts)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([tree], pa.int32()), pa.array([node], pa.int32()), *lists], ["tree", "node", "total", "rows", "labels"]
                    )

    return rows.mapInArrow(add, "tree int, node int, total array<double>, rows array<double>, labels array<double>")


def best_splits(partial: DataFrame, bins: Bins, settings: list[Setting]) -> DataFrame:
    """Each node's sums and the split that lowers the squared error most, among the slots drawn for the node."""

    def added(parts, column):
        return parts[column].combine_chunks().flatten().to_numpy().reshape(len(parts), -1).sum(axis=0)

    def search(key, parts):
        tree, node = (k.as_py() for k in key)
        n, s, squares = added(parts, "total")
        found = {"tree": tree, "node": node, "n": n, "s": s, "squares": squares, "slot": -1, "bin": -1, "gain": 0.0}
        rows, labels = added(parts, "rows"), added(parts, "labels")
        setting = settings[tree]
        if len(rows) and node < 1 << setting.depth:
            for per_bin, total in ((rows, n), (labels, s)):
                per_bin[bins.zero] += total - np.add.reduceat(per_bin, bins.first)
                upto = np.cumsum(per_bin)
                per_bin[:] = upto - (upto - per_bin)[bins.first][bins.slot_of]
            drawn = np.zeros(len(bins.slots), dtype=bool)
            candidates = math.ceil(len(drawn) / setting.slots_per_candidate)
            drawn[np.random.default_rng([setting.seed, setting.number, node]).permutation(len(drawn))[:candidates]] = True
            allowed = np.flatnonzero((np.minimum(rows, n - rows) >= setting.min_rows) & drawn[bins.slot_of])
            if len(allowed):
                l, t = rows[allowed], labels[allowed]
                gain = (t * n - s * l) ** 2 / (l * (n - l)) / n**2
                best = np.argmax(gain)
                found |= {"slot": bins.slot_of[allowed[best]], "bin": allowed[best], "gain": gain[best]}
        types = [pa.int32()] * 2 + [pa.float64()] * 3 + [pa.int32()] * 2 + [pa.float64()]
        return pa.table([pa.array([value], kind) for value, kind in zip(found.values(), types)], names=list(found))

    return partial.groupBy("tree", "node").applyInArrow(
        search, "tree int, node int, n double, s double, squares double, slot int, bin int, gain double"
    )


def grow(estimator: DecisionTreeRegressor | RandomForestRegressor, train: DataFrame):
    """The model of an MLlib tree or forest estimator, with its settings, fitted on ``train``."""
    return grow_together([estimator], train)[0]


def grow_together(estimators: list[DecisionTreeRegressor | RandomForestRegressor], train: DataFrame) -> list:
    """The models of MLlib tree and forest estimators, with their settings, fitted on ``train`` together.

    The estimators have the features, the label and the number of bins in common.
    """
    features, label, max_bins = {(e.getFeaturesCol(), e.getLabelCol(), e.getMaxBins()) for e in estimators}.pop()
    of_model = [settings_of(e) for e in estimators]
    settings = [setting for each in of_model for setting in each]
    trees, depth = len(settings), max(setting.depth for setting in settings)
    draws = [
        (each[0].seed, len(each), e.getSubsamplingRate() if isinstance(e, RandomForestRegressor) and e.getBootstrap() else None)
        for e, each in zip(estimators, of_model)
    ]
    vectors = train.select(features)
    bins = learn_bins(vectors, vectors.count(), max_bins)
    rows = binned_rows(train, features, label, bins, draws)

    split_slot = np.full((trees, 2 << depth), -1)
    split_bin = np.full((trees, 2 << depth), -1)
    nodes = {}
    wanted = np.array([(tree, 1) for tree in range(trees)])
    for level in range(depth + 1):
        at_once = max(1, MAX_SUMS // max(len(bins.last), 1))
        found = []
        for start in range(0, len(wanted), at_once):
            sums = sum_up(rows, bins, split_slot, split_bin, level, wanted[start : start + at_once], level < depth and len(bins.last) > 0)
            found += best_splits(sums, bins, settings).collect()
        wanted = []
        for r in found:
            nodes[r["tree"], r["node"]] = r
            # Sums of equal labels leave a trace of rounding.
            if r["gain"] > max(settings[r["tree"]].min_gain, 1e-12 * r["squares"] / r["n"]):
                split_slot[r["tree"], r["node"]], split_bin[r["tree"], r["node"]] = r["slot"], r["bin"]
                wanted += [(r["tree"], 2 * r["node"]), (r["tree"], 2 * r["node"] + 1)]
        if not wanted:
            break
        wanted = np.array(sorted(wanted))
    tables = iter([table_of(tree, nodes, split_slot, bins) for tree in range(trees)])
    of_estimator = [list(islice(tables, len(each))) for each in of_model]
    with ThreadPoolExecutor(max_workers=len(estimators)) as pool:
        return list(pool.map(lambda e, nodes: as_model(e, train, nodes), estimators, of_estimator))


def table_of(tree: int, nodes: dict, split_slot: np.ndarray, bins: Bins) -> list[tuple]:
    """One tree's nodes as MLlib saves them."""
    mine = sorted(node for t, node in nodes if t == tree)
    number = {node: i for i, node in enumerate(mine)}
    out = []
    for node in mine:
        r = nodes[tree, node]
        stats = (number[node], r["s"] / r["n"], max(r["squares"] / r["n"] - (r["s"] / r["n"]) ** 2, 0.0), [r["n"], r["s"], r["squares"]], int(r["n"]))
        if split_slot[tree, node] < 0:
            out.append((*stats, -1.0, -1, -1, (-1, [], -1)))
        else:
            edge = upper_edges(bins.last[[r["bin"]]] & ((1 << CELL_BITS) - 1))[0]
            split = (int(bins.slots[r["slot"]]), [float(edge)], -1)
            out.append((*stats, r["gain"], number[2 * node], number[2 * node + 1], split))
    return out


def as_model(estimator, train: DataFrame, tables: list[list[tuple]]):
    """An MLlib model with the given nodes.

    MLlib saves a model as its settings and a table of nodes.  The settings are those of a model fitted on ten plain rows.
    """
    spark = train.sparkSession
    plain = spark.createDataFrame([(Vectors.dense([float(i)]), float(i)) for i in range(10)], [estimator.getFeaturesCol(), estimator.getLabelCol()])
    few, path = new_output(spark, "tree_settings"), new_output(spark, "tree_model")
    estimator.fit(plain).write().save(few)
    settings = json.loads(spark.read.text(f"{few}/metadata").first()[0])
    settings["numFeatures"] = train.select(estimator.getFeaturesCol()).first()[0].size
    spark.createDataFrame([(json.dumps(settings),)], "value string").coalesce(1).write.text(f"{path}/metadata")
    schema = spark.read.parquet(f"{few}/data").schema
    if isinstance(estimator, DecisionTreeRegressor):
        write_table(spark.createDataFrame(tables[0], schema), f"{path}/data")
        return DecisionTreeRegressionModel.load(path)
    write_table(spark.read.parquet(f"{few}/treesMetadata"), f"{path}/treesMetadata")
    write_table(spark.createDataFrame([(t, node) for t, table in enumerate(tables) for node in table], schema), f"{path}/data")
    return RandomForestRegressionModel.load(path)
