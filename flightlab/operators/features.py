"""Feature engineering: category vocabularies, one-hot blocks, assembly and L1 scaling.

Vocabularies are learned with a DataFrame aggregation (partial counts per task,
one small shuffle), ordered by descending frequency with code-point ties.  Only
the ordered labels, bounded by the number of distinct codes, reach the driver,
where they become MLlib ``StringIndexerModel`` stages.  Vectors stay sparse JVM
``VectorUDT`` values inside the pipeline; dense arrays are produced only at the
edge, for tables that publish them.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Normalizer, OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlab.sources.schema import CATEGORICAL_COLUMNS, MODEL_COLUMNS, NUMERIC_FEATURES

# Columns that name a delivered line.
PROVENANCE = ("src_file", "src_line")
# Largest vocabulary accepted per column; each code becomes one vector slot.
MAX_VOCABULARY = 1 << 16
# Widest feature vector the Gaussian GLM (normal-equation solver) accepts.
GLM_MAX_FEATURES = 4096


def _ranked(counts: DataFrame, partition: list[str]) -> DataFrame:
    """Zero-based index by descending rows, ties by ascending code points of the value."""
    w = Window.partitionBy(*partition).orderBy(F.col("rows").desc(), F.col("value").asc())
    return counts.withColumn("idx", (F.row_number().over(w) - 1).cast("int"))


def category_vocabulary(clean: DataFrame, columns=CATEGORICAL_COLUMNS) -> DataFrame:
    """(column, value, rows, idx) for every code of every categorical column, in one pass.

    The three columns are unpivoted into (column, value) pairs and counted by one
    aggregation, so the input is read once for all vocabularies.  The ranking
    window runs over distinct codes only.
    """
    pairs = clean.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns])
        ).alias("p")
    ).select("p.column", "p.value")
    counts = pairs.where(F.col("value").isNotNull()).groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return _ranked(counts, ["column"]).select("column", "value", "rows", "idx")


def column_vocabulary(clean: DataFrame, column: str) -> DataFrame:
    """Vocabulary of a single column: (column, value, rows, idx)."""
    counts = (
        clean.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("column", F.lit(column))
    )
    return _ranked(counts, ["column"]).select("column", "value", "rows", "idx")


@dataclass
class Vocabulary:
    """Ordered labels per categorical column; label position is the index."""

    labels: dict[str, list[str]] = field(default_factory=dict)

    def size(self, column: str) -> int:
        return len(self.labels[column])

    def width(self, numeric=NUMERIC_FEATURES) -> int:
        return sum(len(v) for v in self.labels.values()) + len(numeric)

    def slots(self, numeric=NUMERIC_FEATURES) -> list[tuple[int, str, str]]:
        """(slot, source, name) for every feature position, in assembly order."""
        out: list[tuple[int, str, str]] = []
        for col, labels in self.labels.items():
            base = len(out)
            out += [(base + i, col, f"{col}={code}") for i, code in enumerate(labels)]
        for c in numeric:
            out.append((len(out), c, c))
        return out


def collect_vocabulary(vocab: DataFrame, columns=CATEGORICAL_COLUMNS, limit: int = MAX_VOCABULARY) -> Vocabulary:
    """Bring the ordered labels to the driver, at most ``limit`` per column.

    The labels are model parameters (one vector slot each).  One job fetches
    indexes up to ``limit`` only, so the driver never receives more than
    ``limit + 1`` labels per column; a column that reaches ``limit + 1`` fails.
    """
    rows = vocab.where(F.col("idx") <= limit).select("column", "value", "idx").collect()
    labels: dict[str, dict[int, str]] = {c: {} for c in columns}
    for r in rows:
        if r["column"] in labels:
            labels[r["column"]][r["idx"]] = r["value"]
    for c in columns:
        if len(labels[c]) > limit:
            raise ValueError(f"column {c} has more than {limit} distinct codes")
        if not labels[c]:
            raise ValueError(f"column {c} has no codes: no clean flights to learn from")
    return Vocabulary({c: [labels[c][i] for i in range(len(labels[c]))] for c in columns})


def learn_vocabulary(clean: DataFrame, single_pass: bool = True, columns=CATEGORICAL_COLUMNS) -> Vocabulary:
    """Learn the vocabularies of all categorical columns from the clean flights."""
    if single_pass:
        vocab = category_vocabulary(clean, columns)
    else:
        vocab = None
        for c in columns:
            v = column_vocabulary(clean, c)
            vocab = v if vocab is None else vocab.unionByName(v)
    return collect_vocabulary(vocab, columns)


def indexer_stages(vocab: Vocabulary, handle_invalid: str = "error") -> list:
    """One ``StringIndexerModel`` per categorical column, from the learned labels."""
    return [
        StringIndexerModel.from_labels(
            labels, inputCol=c, outputCol=f"{c}Index", handleInvalid=handle_invalid
        )
        for c, labels in vocab.labels.items()
    ]


def feature_pipeline(vocab: Vocabulary, numeric=NUMERIC_FEATURES) -> Pipeline:
    """Index, one-hot (no level dropped), assemble and L1-normalize, as one MLlib pipeline."""
    cats = list(vocab.labels)
    return Pipeline(
        stages=[
            *indexer_stages(vocab),
            OneHotEncoder(
                inputCols=[f"{c}Index" for c in cats],
                outputCols=[f"{c}Vec" for c in cats],
                dropLast=False,
            ),
            VectorAssembler(inputCols=[f"{c}Vec" for c in cats] + list(numeric), outputCol="features"),
            Normalizer(inputCol="features", outputCol="normFeatures", p=1.0),
        ]
    )


def fit_feature_model(clean: DataFrame, vocab: Vocabulary) -> PipelineModel:
    """Fit the feature pipeline; the indexers are already fitted, so no data is scanned."""
    return feature_pipeline(vocab).fit(clean.limit(0))


def index_categories(clean: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Append ``<col>Index`` (double) for every categorical column."""
    return PipelineModel(stages=indexer_stages(vocab)).transform(clean)


def one_hot_arrays(df: DataFrame, columns=CATEGORICAL_COLUMNS) -> DataFrame:
    """Dense ``array<double>`` copies of the ``<col>Vec`` vectors."""
    return df.withColumns({f"{c}Vec": vector_to_array(F.col(f"{c}Vec")) for c in columns})


def slot_names(spark: SparkSession, vocab: Vocabulary) -> DataFrame:
    """(slot, source, name) for every feature position."""
    return spark.createDataFrame(vocab.slots(), "slot int, source string, name string")


def source_widths(vocabulary: DataFrame, columns=CATEGORICAL_COLUMNS, numeric=NUMERIC_FEATURES) -> dict[str, int]:
    """Slots that each source column adds, in assembly order, counted in a ``category_vocabulary`` table.

    One number per column reaches the driver, however many codes there are.
    """
    codes = dict(vocabulary.groupBy("column").agg(F.count(F.lit(1))).collect())
    return {c: codes.get(c, 0) for c in columns} | dict.fromkeys(numeric, 1)


def slots_of_vocabulary(vocabulary: DataFrame) -> DataFrame:
    """(slot, source, name) for every feature position, from a ``category_vocabulary`` table of any size."""
    widths = source_widths(vocabulary)
    first = dict(zip(widths, accumulate(widths.values(), initial=0)))
    codes = None
    for c in CATEGORICAL_COLUMNS:
        block = vocabulary.where(F.col("column") == c).select(
            (F.col("idx") + first[c]).alias("slot"), F.col("column").alias("source"), F.concat(F.lit(f"{c}="), "value").alias("name")
        )
        codes = block if codes is None else codes.unionByName(block)
    numbers = [(first[c], c, c) for c in NUMERIC_FEATURES]
    return codes.unionByName(vocabulary.sparkSession.createDataFrame(numbers, "slot int, source string, name string"))


def feature_width_check(spark: SparkSession, widths: dict[str, int], limit: int = GLM_MAX_FEATURES) -> DataFrame:
    """Width each source column adds, its first slot, and whether the total fits the GLM solver."""
    total = sum(widths.values())
    rows = [(c, n, first) for (c, n), first in zip(widths.items(), accumulate(widths.values(), initial=0))]
    data = [(s, w, f, total, total <= limit) for s, w, f in rows]
    schema = T.StructType(
        [
            T.StructField("source", T.StringType()),
            T.StructField("width", T.IntegerType()),
            T.StructField("first_slot", T.IntegerType()),
            T.StructField("total_width", T.IntegerType()),
            T.StructField("within_limit", T.BooleanType()),
        ]
    )
    return spark.createDataFrame(data, schema)


def check_width(vocab: Vocabulary, limit: int = GLM_MAX_FEATURES) -> None:
    """Raise, naming the widest column, when the feature vector exceeds the solver limit."""
    if vocab.width() > limit:
        widest = max(vocab.labels, key=lambda c: len(vocab.labels[c]))
        raise ValueError(
            f"feature width {vocab.width()} exceeds {limit}; widest column {widest} "
            f"has {len(vocab.labels[widest])} codes"
        )


def inspect_features(indexed: DataFrame, vocab: Vocabulary, numeric=NUMERIC_FEATURES) -> DataFrame:
    """Raw and normalized value of every non-zero slot, one row per flight and slot.

    A flight's feature vector has a known shape: one 1.0 in each one-hot block
    (at block offset + index) and the numeric values after them.  The non-zero
    slots are therefore built directly from the indexes and numbers, at most
    3 + 11 entries per flight, instead of expanding vectors of the full
    vocabulary width.  The L1 norm is summed in slot order, as the normalizer
    does, so the normalized values are the same numbers.
    """
    cats = list(vocab.labels)
    offsets, pos = {}, 0
    for c in cats:
        offsets[c] = pos
        pos += vocab.size(c)
    entries = [
        F.struct(
            (F.lit(offsets[c]) + F.col(f"{c}Index").cast("int")).alias("slot"),
            F.concat(F.lit(f"{c}="), F.col(c)).alias("name"),
            F.lit(1.0).alias("raw"),
        )
        for c in cats
    ] + [
        F.struct(F.lit(pos + k).alias("slot"), F.lit(c).alias("name"), F.col(c).cast("double").alias("raw"))
        for k, c in enumerate(numeric)
    ]
    norm = F.lit(0.0)
    for _ in cats:
        norm = norm + F.lit(1.0)
    for c in numeric:
        norm = norm + F.abs(F.col(c).cast("double"))
    exploded = indexed.select("src_file", "src_line", norm.alias("norm"), F.explode(F.array(*entries)).alias("e"))
    return exploded.where(F.col("e.raw") != 0).select(
        "src_file",
        "src_line",
        F.col("e.slot").cast("int").alias("slot"),
        F.col("e.name").alias("name"),
        F.col("e.raw").alias("raw"),
        (F.col("e.raw") / F.col("norm")).alias("normalized"),
    )


def split_bucket(seed: int = 42, buckets: int = 10000, columns=PROVENANCE):
    """Bucket in [0, buckets) from the first 32 bits of md5('<seed>:<column>:<column>...').

    A plain function of the row and the seed, computable in any SQL engine with md5, so
    the split can be reproduced outside Spark.
    """
    key = F.concat_ws(":", F.lit(str(seed)), *[F.col(c).cast("string") for c in columns])
    first32 = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long")
    return F.pmod(first32, F.lit(buckets))


def train_test_split(df: DataFrame, seed: int = 42, train_fraction: float = 0.7, buckets: int = 10000) -> DataFrame:
    """Append ``split`` ('train' or 'test') from a seeded hash of the row's file and line.

    The assignment depends only on the row and the seed, not on partitioning, and
    rows that are copies of each other (same file and line) share a side.  Rows read from
    files without line numbers are split by a hash of their modelling columns.
    """
    h = split_bucket(seed, buckets, PROVENANCE if set(PROVENANCE) <= set(df.columns) else MODEL_COLUMNS)
    return df.withColumn(
        "split", F.when(h < int(round(train_fraction * buckets)), F.lit("train")).otherwise(F.lit("test"))
    )
