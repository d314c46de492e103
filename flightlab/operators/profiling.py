"""Data-quality profiles of the raw extract and the clean table.

All profiles are single-pass aggregations: each task pre-aggregates its rows
(partial aggregation) before the shuffle, so a hot key such as the hub airport
or one file loaded twice costs one partial row per task, not one row per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlab.functions.integers import is_bad_integer, parse_int
from flightlab.operators.cleaning import cleaning_stage
from flightlab.sources.schema import RAW_COLUMNS


def row_counts(raw: DataFrame) -> DataFrame:
    """Rows before cleaning (header lines and repeats included) and after, in one pass."""
    staged = raw.select(cleaning_stage(raw).alias("stage"))
    return staged.agg(
        F.count(F.lit(1)).alias("allowed_rows"),
        F.count_if(F.col("stage").isNull()).alias("clean_rows"),
    )


def cleaning_funnel(raw: DataFrame) -> DataFrame:
    """Per delivered file: raw, header, positive-duration, not-cancelled and clean row counts."""
    # The stage is computed once per row in a projection, then only compared.
    staged = raw.select("src_file", "Year", cleaning_stage(raw).alias("stage"))
    stage = F.col("stage")
    passed_duration = F.coalesce(stage != "duration", F.lit(True))
    passed_cancel = passed_duration & F.coalesce(stage != "cancelled", F.lit(True))
    return staged.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("Year") == "Year").alias("header_rows"),
        F.count_if(passed_duration).alias("positive_duration_rows"),
        F.count_if(passed_cancel).alias("not_cancelled_rows"),
        F.count_if(stage.isNull()).alias("clean_rows"),
    )


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Every raw row that cleaning removes, with the first rule it fails, raw text kept."""
    return raw.withColumn("reason", cleaning_stage(raw)).where(F.col("reason").isNotNull())


def raw_column_quality(raw: DataFrame, columns=RAW_COLUMNS) -> DataFrame:
    """Per raw field: rows, nulls, the text NA, integer-unparseable, blank-padded, max length.

    The fields are unpivoted into (column, value) pairs inside the scan stage and
    aggregated by column: each task pre-aggregates to one row per field, and the
    expression per aggregate is small enough to stay in generated code.  (One
    wide aggregate with five figures per field was about three times slower.)
    """
    pairs = raw.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("v")) for c in columns])).alias("p")
    ).select("p.column", "p.v")
    v = F.col("v")
    return pairs.groupBy("column").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(v.isNull()).alias("nulls"),
        F.count_if(v == "NA").alias("na_text"),
        F.count_if(is_bad_integer(v)).alias("bad_integer"),
        F.count_if(v != F.trim(v)).alias("blank_padded"),
        F.coalesce(F.max(F.length(v)), F.lit(0)).cast("int").alias("max_length"),
    )


def duplicate_lines(raw: DataFrame) -> DataFrame:
    """Raw lines whose 29 fields occur more than once (null equals null), with counts.

    A first pass counts a 64-bit hash of each line, so that whole lines are grouped only where the hash is repeated.
    """
    lines = raw.where(~F.col("Year").eqNullSafe("Year")).withColumn("line_hash", F.xxhash64(*RAW_COLUMNS))
    repeated = lines.groupBy("line_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return (
        lines.join(repeated, "line_hash", "left_semi")
        .groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("src_file").alias("files"))
        .where(F.col("copies") > 1)
        .select(
            "Year", "Month", "DayOfMonth", "UniqueCarrier", "FlightNum", "Origin", "Dest",
            "CRSDepTime", "copies", "files",
        )
    )


def value_counts(df: DataFrame, col: str, name: str = "rows") -> DataFrame:
    """Rows per distinct value of one column; null is its own value."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(name))


def cancelled_value_counts(raw: DataFrame) -> DataFrame:
    """Raw rows per value of the cancellation flag after the integer cast."""
    return value_counts(raw.select(parse_int("Cancelled").alias("Cancelled")), "Cancelled")


def column_ranges(clean: DataFrame) -> DataFrame:
    """Largest and smallest departure and arrival delay among clean flights."""
    return clean.agg(
        F.max("DepDelay").alias("max_dep_delay"),
        F.min("DepDelay").alias("min_dep_delay"),
        F.max("ArrDelay").alias("max_arr_delay"),
        F.min("ArrDelay").alias("min_arr_delay"),
    )


def delay_histogram(clean: DataFrame, width: int = 15) -> DataFrame:
    """Clean flights per ``width``-minute arrival-delay bucket, with the share of all flights."""
    bucket = (F.floor(F.col("ArrDelay") / F.lit(width)) * width).cast("int")
    counts = clean.groupBy(bucket.alias("bucket_start")).agg(F.count(F.lit(1)).alias("flights"))
    # The window runs over the aggregated buckets only: one row per non-empty
    # 15-minute bucket, bounded by the delay range, never by the row count.
    total = F.sum("flights").over(Window.partitionBy())
    return counts.select("bucket_start", "flights", (F.col("flights") / total).alias("share"))


def late_rows(raw: DataFrame) -> DataFrame:
    """Rows delivered in a later month's file than the month the flight flew."""
    file_year = F.regexp_extract("src_file", r"ontime_(\d{4})_(\d{2})", 1)
    file_month = F.regexp_extract("src_file", r"ontime_(\d{4})_(\d{2})", 2)
    df = raw.select(
        F.when(file_year != "", file_year.cast("int")).alias("file_year"),
        F.when(file_month != "", file_month.cast("int")).alias("file_month"),
        parse_int("Year").alias("flight_year"),
        parse_int("Month").alias("flight_month"),
    )
    months_late = (F.col("file_year") * 12 + F.col("file_month")) - (
        F.col("flight_year") * 12 + F.col("flight_month")
    )
    return (
        df.where(months_late > 0)
        .groupBy("file_year", "file_month", "flight_year", "flight_month")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            "file_year", "file_month", "flight_year", "flight_month",
            months_late.cast("int").alias("months_late"), "rows",
        )
    )


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """A few rows for a quick look; which rows is unspecified."""
    return df.limit(n)
