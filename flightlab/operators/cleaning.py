"""Cleaning of raw flight lines into the modelling table.

Each step is one narrow transformation (projection or filter), so the whole chain
compiles into a single whole-stage-codegen stage over the Parquet scan with no
shuffle.  Only the columns a query needs are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlab.functions.integers import parse_int
from flightlab.sources.schema import (
    ALLOWED_COLUMNS,
    INTEGER_COLUMNS,
    LEAKAGE_COLUMNS,
    MODEL_COLUMNS,
    PROVENANCE_COLUMNS,
    UNUSED_COLUMNS,
)


def _present(df: DataFrame, cols) -> list[str]:
    return [c for c in cols if c in df.columns]


def drop_leakage(df: DataFrame) -> DataFrame:
    """Remove the ten fields only known after the flight ends; 29 -> 19 fields."""
    keep = ALLOWED_COLUMNS + _present(df, PROVENANCE_COLUMNS)
    return df.select(*keep)


def cast_integers(df: DataFrame) -> DataFrame:
    """Convert the 13 numeric text fields to 32-bit integers; bad text becomes null."""
    return df.withColumns({c: parse_int(c) for c in INTEGER_COLUMNS if c in df.columns})


def filter_positive_duration(df: DataFrame) -> DataFrame:
    """Keep rows whose scheduled elapsed time is positive; null fails (header lines too)."""
    return df.where(F.col("CRSElapsedTime") > 0)


def filter_not_cancelled(df: DataFrame) -> DataFrame:
    """Keep rows with ``Cancelled = 0``; a null flag fails."""
    return df.where(F.col("Cancelled") == 0)


def drop_unused(df: DataFrame) -> DataFrame:
    """Remove cancellation fields, actual departure time and tail number."""
    return df.drop(*UNUSED_COLUMNS)


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Remove rows with a null in any modelling column (must follow ``drop_unused``)."""
    return df.dropna(how="any", subset=_present(df, MODEL_COLUMNS + PROVENANCE_COLUMNS))


def clean_flights(raw: DataFrame) -> DataFrame:
    """Raw extract lines -> clean modelling rows (15 columns plus provenance).

    Drops post-flight fields, casts, keeps positive scheduled duration and
    non-cancelled flights, then removes incomplete rows.  Codes stay exact text
    and repeated lines stay as often as they occur.
    """
    steps = drop_incomplete(
        drop_unused(filter_not_cancelled(filter_positive_duration(cast_integers(drop_leakage(raw)))))
    )
    return steps.select(*MODEL_COLUMNS, *_present(steps, PROVENANCE_COLUMNS))


def cleaning_stage(raw: DataFrame) -> Column:
    """The first cleaning rule a raw row fails, or null for a clean row.

    Rules in order: 'duration' (scheduled elapsed time null or not positive),
    'cancelled' (flag not 0, null included), 'incomplete' (a modelling column null).
    """
    ints = {c: parse_int(c) for c in INTEGER_COLUMNS}
    model = [ints.get(c, F.col(c)) for c in MODEL_COLUMNS]
    is_complete = F.lit(True)
    for m in model:
        is_complete = is_complete & m.isNotNull()
    duration = ints["CRSElapsedTime"]
    cancelled = ints["Cancelled"]
    return (
        F.when(F.coalesce(duration > 0, F.lit(False)) == F.lit(False), F.lit("duration"))
        .when(F.coalesce(cancelled == 0, F.lit(False)) == F.lit(False), F.lit("cancelled"))
        .when(~is_complete, F.lit("incomplete"))
    )


__all__ = [
    "LEAKAGE_COLUMNS",
    "clean_flights",
    "cast_integers",
    "drop_leakage",
    "drop_unused",
    "drop_incomplete",
    "filter_positive_duration",
    "filter_not_cancelled",
    "cleaning_stage",
]
