"""Uniform shuffle of a table into shards of equal row counts.

A uniform random order of all rows sends a hypergeometric number of each input
partition's rows to each shard.  These counts are drawn first, one row of a small
matrix per partition.  Each partition then puts its rows in random order and deals
them out by the counts, the rows move once, and each shard is put in random order
again.  Shard sizes are exact and no row is compared with all others.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlab.plans.storage import materialize

NUMPY_ROWS = 1_000_000_000  # numpy draws only from fewer rows than this


def hypergeometric(random: np.random.Generator, wanted: int, others: int, drawn: int) -> int:
    """How many of ``drawn`` rows are among the ``wanted`` ones, for any number of rows.

    Inverts the distribution.  Its terms follow from the likeliest one by exact ratios; those left
    out on both sides are too small to change a sum of doubles.
    """
    total = wanted + others
    least, most = max(0, drawn - others), min(wanted, drawn)
    if least == most:
        return least
    middle = min(max((drawn + 1) * (wanted + 1) // (total + 2), least), most)
    reach = 50 + int(12 * (drawn * (wanted / total) * (others / total)) ** 0.5)
    first, last = max(least, middle - reach), min(most, middle + reach)
    k = np.arange(first, last, dtype=np.float64)
    steps = np.log(wanted - k) + np.log(drawn - k) - np.log(k + 1) - np.log(others - drawn + k + 1)
    log = np.concatenate(([0.0], np.cumsum(steps)))
    sums = np.cumsum(np.exp(log - log.max()))
    return first + int(np.searchsorted(sums, random.random() * sums[-1], side="right"))


def communication_matrix(partition_rows: list[int], shard_rows: list[int], seed: int) -> list[list[int]]:
    """Rows that each partition sends to each shard, as a uniform shuffle would."""
    random = np.random.default_rng(seed)
    free = np.array(shard_rows, np.int64)
    matrix = []
    for rows in partition_rows:
        if free.sum() < NUMPY_ROWS:
            drawn = random.multivariate_hypergeometric(free, rows, method="marginals")
        else:
            drawn, left = np.zeros_like(free), rows
            for shard, room in enumerate(free):
                drawn[shard] = hypergeometric(random, int(room), int(free[shard + 1 :].sum()), left)
                left -= int(drawn[shard])
        free -= drawn
        matrix.append([int(n) for n in drawn])
    return matrix


def shuffle_into_shards(rows: DataFrame, key: str, shards: int = 8, seed: int = 17, rows_per_block: int = 10_000) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, 2, ... within the shard) to every row.

    Shard sizes differ by one row at most.  Rows are put in order by a seeded hash of
    ``key`` (then by the key), so a task that runs again deals its rows out alike; rows that
    repeat a key may trade places, which changes no count.
    """
    spark = rows.sparkSession
    order = [F.xxhash64(F.col(key), F.lit(seed)), F.col(key)]
    place = F.monotonically_increasing_id()
    local = rows.sortWithinPartitions(*order).withColumn("_place", place)
    local = materialize(
        local.withColumn("_partition", F.shiftright("_place", 33)).withColumn("_rank", F.col("_place").bitwiseAND((1 << 33) - 1)).drop("_place"),
        "shard_order",
        reliable=True,
    )
    sizes = sorted((r[0], r[1]) for r in local.groupBy("_partition").count().collect())
    total = sum(n for _, n in sizes)
    shard_rows = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = communication_matrix([n for _, n in sizes], shard_rows, seed)
    ends = [(p, [sum(drawn[: s + 1]) for s in range(shards)]) for (p, _), drawn in zip(sizes, matrix)]
    ends = spark.createDataFrame(ends, "_partition long, _ends array<long>")

    blocks = max(1, total // shards // rows_per_block)
    dealt = (
        local.join(ends, "_partition")
        .withColumn("shard", F.size(F.filter("_ends", lambda end: end <= F.col("_rank"))))
        .withColumn("_block", F.pmod(F.xxhash64(F.col(key), F.lit(seed + 1)), F.lit(blocks)))
        .drop("_ends", "_partition", "_rank")
    )
    counts = dealt.groupBy("shard", "_block").count()
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("shard", "_block").orderBy(F.xxhash64(F.col(key), F.lit(seed + 2)), F.col(key))
    numbered = dealt.withColumn("_row", F.row_number().over(within) - 1).join(starts, ["shard", "_block"])
    return numbered.withColumn("slot", F.col("_start") + F.col("_row")).drop("_block", "_start", "_row")


def document_shards(documents: DataFrame, shards: int = 8) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text.

    Size and checksum are computed in the scan, so that texts do not travel with the rows.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    narrow = documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = shuffle_into_shards(narrow, "doc_id", shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
