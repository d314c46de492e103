"""Fixed column lists of the on-time flight extract and the roles each column plays.

The delivered extract is headerless and positional: field k of every line is the
k-th name of ``RAW_COLUMNS``.  The other lists say which fields are dropped as
post-flight information, which are cast to integers and which feed the models.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 29 positional fields of a delivered extract line, in file order.
RAW_COLUMNS = [
    "Year", "Month", "DayOfMonth", "DayOfWeek", "DepTime", "CRSDepTime", "ArrTime",
    "CRSArrTime", "UniqueCarrier", "FlightNum", "TailNum", "ActualElapsedTime",
    "CRSElapsedTime", "AirTime", "ArrDelay", "DepDelay", "Origin", "Dest", "Distance",
    "TaxiIn", "TaxiOut", "Cancelled", "CancellationCode", "Diverted", "CarrierDelay",
    "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
]

# Fields only known once the flight has ended; they would leak the label.
LEAKAGE_COLUMNS = [
    "ArrTime", "ActualElapsedTime", "AirTime", "TaxiIn", "Diverted", "CarrierDelay",
    "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
]

# The 19 fields left after the leakage columns are removed, in file order.
ALLOWED_COLUMNS = [c for c in RAW_COLUMNS if c not in LEAKAGE_COLUMNS]

# Allowed fields converted from text to 32-bit integers.
INTEGER_COLUMNS = [
    "Year", "Month", "DayOfMonth", "DayOfWeek", "CRSDepTime", "CRSArrTime", "FlightNum",
    "CRSElapsedTime", "ArrDelay", "DepDelay", "Distance", "TaxiOut", "Cancelled",
]

# Fields dropped before the completeness check; an empty CancellationCode is normal.
UNUSED_COLUMNS = ["CancellationCode", "Cancelled", "DepTime", "TailNum"]

# The 15 modelling columns of a clean flight, in file order.
MODEL_COLUMNS = [c for c in ALLOWED_COLUMNS if c not in UNUSED_COLUMNS]

# Provenance columns carried next to the fields of every line.
PROVENANCE_COLUMNS = ["src_file", "src_line"]

CATEGORICAL_COLUMNS = ["UniqueCarrier", "Origin", "Dest"]

# Numeric feature order in the assembled vector (CRSElapsedTime before FlightNum).
NUMERIC_FEATURES = [
    "Year", "Month", "DayOfMonth", "DayOfWeek", "CRSDepTime", "CRSArrTime",
    "CRSElapsedTime", "FlightNum", "DepDelay", "Distance", "TaxiOut",
]

LABEL = "ArrDelay"


def raw_text_schema() -> T.StructType:
    """All-text schema of a headerless extract: 29 nullable strings."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])


def raw_table_schema() -> T.StructType:
    """Schema of the landed raw table: the 29 text fields plus file provenance."""
    return T.StructType(
        raw_text_schema().fields
        + [
            T.StructField("src_file", T.StringType(), True),
            T.StructField("src_line", T.LongType(), True),
            T.StructField("loaded_at", T.TimestampType(), True),
        ]
    )
