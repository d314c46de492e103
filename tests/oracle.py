"""Compare a Spark query with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["flight_records", "takeoff_feed", "airports", "carriers", "planes"]


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return round(float(v), 6) + 0.0
    return v


def multiset(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(df, data_dir: str, sql: str) -> tuple[bool, str]:
    """True when the Spark DataFrame and the SQL give the same columns and rows (as multisets)."""
    cols, expected = duckdb_rows(data_dir, sql)
    got = [tuple(r) for r in df.collect()]
    if [c.lower() for c in df.columns] != [c.lower() for c in cols]:
        return False, f"columns differ: spark {df.columns} vs sql {cols}"
    a, b = multiset(got), multiset(expected)
    if a == b:
        return True, f"{len(got)} rows equal"
    only_spark = list((a - b).items())[:3]
    only_sql = list((b - a).items())[:3]
    return False, f"spark {len(got)} rows, sql {len(expected)}; only spark {only_spark}; only sql {only_sql}"
