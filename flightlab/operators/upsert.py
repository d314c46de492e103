"""Keyed tables maintained as delivered files arrive.

Two tables, two layouts, each chosen so that merging one delivered file costs
work proportional to that file, not to the whole table:

* Clean flights keyed by (src_file, src_line) are partitioned by ``src_file``.
  Every key of a file lives in that file's partition, so merging a file is a
  dynamic overwrite of exactly one partition: re-delivered or re-loaded files
  replace their rows, and re-running a file changes nothing.

* Daily delay per (flight_date, carrier, origin) receives late rows that change
  days written months earlier.  Each merged batch writes its per-key partial
  sums (flights, delay sum, late flights) into its own delta partition, keyed by
  the batch; the table is the base plus all deltas summed per key.  ``compact``
  folds the deltas into a new base.  Sums are associative, so the result equals
  the aggregate over all clean flights whatever the batch order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from flightlab.functions.dates import flight_date
from flightlab.plans.storage import materialize
from flightlab.sources.schema import MODEL_COLUMNS

DAILY_KEY = ["flight_date", "UniqueCarrier", "Origin"]


def _read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when no row has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        # A first delivery without clean rows leaves a folder without files.
        if any(reason in str(e) for reason in ("PATH_NOT_FOUND", "Path does not exist", "UNABLE_TO_INFER_SCHEMA")):
            return None
        raise


# ---------------------------------------------------------------- file-keyed table


def merge_file_rows(clean_rows: DataFrame, target: str) -> None:
    """Upsert the clean rows of one or more delivered files into the (src_file, src_line) table.

    ``clean_rows`` carries ``loaded_at``.  For every key the row of the latest load
    wins; keys already in the table and absent from the new rows are kept.  Only
    the partitions of the files in ``clean_rows`` are read and rewritten, and the
    merged rows are written to a staging table before the partition overwrite, so
    the job never reads a partition while replacing it.  Re-running the same files changes nothing.
    """
    spark = clean_rows.sparkSession
    new_rows = clean_rows.select("src_file", "src_line", *MODEL_COLUMNS, "loaded_at")
    merged = new_rows
    current = _read_if_present(spark, target)
    if current is not None:
        files = new_rows.select("src_file").distinct()
        existing = current.join(files, "src_file", "left_semi")
        merged = existing.select(*new_rows.columns).unionByName(new_rows)
    # One row per key: copies of a key come from the loads of one file, a handful at most.
    latest = Window.partitionBy("src_file", "src_line").orderBy(F.col("loaded_at").desc())
    merged = merged.withColumn("_n", F.row_number().over(latest)).where(F.col("_n") == 1).drop("_n")
    (
        materialize(merged, "upsert_staging", reliable=True)
        .hint("rebalance", "src_file")  # few files per partition, however many tasks write
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("src_file")
        .parquet(target)
    )


def read_file_keyed(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select("src_file", "src_line", *MODEL_COLUMNS)


# ---------------------------------------------------------------- daily delay table

DELTA_SCHEMA = T.StructType(
    [
        T.StructField("flight_date", T.DateType()),
        T.StructField("UniqueCarrier", T.StringType()),
        T.StructField("Origin", T.StringType()),
        T.StructField("flights", T.LongType()),
        T.StructField("arr_delay_sum", T.LongType()),
        T.StructField("late_flights", T.LongType()),
    ]
)


def merge_daily_batch(clean_rows: DataFrame, target: str, batch_id: str) -> None:
    """Merge one batch of clean flights into the daily table; re-running a batch is a no-op.

    Flights whose date does not exist are kept under a null date.  The batch's partial sums overwrite the batch's own delta partition only.
    """
    merge_daily_batches(clean_rows.withColumn("batch", F.lit(batch_id)), target)


def merge_daily_batches(clean_rows: DataFrame, target: str) -> None:
    """Merge several batches at once; ``clean_rows`` names each row's batch in ``batch``.

    Each batch still gets its own delta partition (one job writes them all), so
    the table is the same as after merging the batches one at a time.
    """
    partials = (
        clean_rows.withColumn("flight_date", flight_date())
        .groupBy("batch", *DAILY_KEY)
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.sum("ArrDelay").cast("long").alias("arr_delay_sum"),
            F.count_if(F.col("ArrDelay") >= 15).alias("late_flights"),
        )
    )
    (
        partials.hint("rebalance", "batch")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(f"{target}/deltas")
    )


def _summed(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*DAILY_KEY).agg(
        F.sum("flights").alias("flights"),
        F.sum("arr_delay_sum").alias("arr_delay_sum"),
        F.sum("late_flights").alias("late_flights"),
    )


def _folded(spark: SparkSession, target: str) -> DataFrame:
    """Batches that a compaction has already added to the base."""
    folded = _read_if_present(spark, f"{target}/folded")
    return spark.createDataFrame([], "batch string") if folded is None else folded


def _deltas(spark: SparkSession, target: str) -> DataFrame | None:
    """Deltas that the base does not hold yet; a folded batch that runs again is ignored."""
    table = _read_if_present(spark, f"{target}/deltas")
    if table is None:
        return None
    return table.withColumn("batch", F.col("batch").cast("string")).join(_folded(spark, target), "batch", "left_anti")


def _parts(spark: SparkSession, target: str) -> DataFrame:
    parts = spark.createDataFrame([], DELTA_SCHEMA)
    for table in (_read_if_present(spark, f"{target}/base"), _deltas(spark, target)):
        if table is not None:
            parts = parts.unionByName(table.select(*DELTA_SCHEMA.names))
    return parts


def read_daily(spark: SparkSession, target: str) -> DataFrame:
    """The daily delay table: base and deltas summed per key."""
    s = _summed(_parts(spark, target))
    return s.select(
        *DAILY_KEY,
        "flights",
        (F.col("arr_delay_sum") / F.col("flights")).alias("avg_arr_delay"),
        "late_flights",
    )


def compact_daily(spark: SparkSession, target: str, new_target: str) -> None:
    """Fold base and deltas of ``target`` into a single base at ``new_target``, and note the folded batches."""
    folded, deltas = _folded(spark, target), _deltas(spark, target)
    if deltas is not None:
        folded = folded.unionByName(deltas.select("batch").distinct())
    folded.write.mode("errorifexists").parquet(f"{new_target}/folded")
    _summed(_parts(spark, target)).write.mode("errorifexists").parquet(f"{new_target}/base")
