"""Readers for the flight extract and its lookup tables.

Tables live as ``<data_dir>/<name>.parquet``.  Readers return lazy DataFrames so
that Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlab.sources.schema import RAW_COLUMNS, raw_text_schema


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw extract lines: 29 text fields plus ``src_file``, ``src_line``, ``loaded_at``."""
    return read_table(spark, data_dir, "flight_records")


def read_csv_extract(spark: SparkSession, paths: str | Sequence[str], line_sep: str | None = None) -> DataFrame:
    """Read delivered comma-separated extract files with the fixed all-text schema.

    No header option: a header line is read as data, like any other line.  Empty
    fields become null (a quoted empty field is an empty text), the text ``NA`` stays
    text, short lines are null-padded.
    A quote inside a quoted field is doubled.  The file name is kept in ``src_file`` for
    provenance.  Name the line separator in ``line_sep`` if quoted fields hold line breaks;
    such files cannot be split between tasks, so leave it out for extracts without them.
    """
    reader = spark.read if line_sep is None else spark.read.option("multiLine", True).option("lineSep", line_sep)
    df = (
        reader.schema(raw_text_schema())
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .option("escape", '"')
        .option("nullValue", "\0")  # so that a quoted empty field does not count as missing
        .csv(list(paths) if not isinstance(paths, str) else paths)
    )
    return df.withColumn("src_file", F.element_at(F.split(F.input_file_name(), "/"), -1))


def positional_fields(flights: DataFrame) -> DataFrame:
    """The 29 fields renamed ``_c0`` .. ``_c28``, as a headerless CSV reader returns them."""
    cols = [F.col(name).alias(f"_c{i}") for i, name in enumerate(RAW_COLUMNS)]
    return flights.select(*cols, "src_file", "src_line")


def bind_schema(df: DataFrame, names: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Name positional fields ``_c0`` .. ``_c{n-1}`` by a fixed column list.

    Columns other than the positional ones (provenance) are kept after them.
    """
    renames = {f"_c{i}": name for i, name in enumerate(names)}
    missing = [c for c in renames if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks positional fields {missing}")
    return df.withColumnsRenamed(renames)
