"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state exactly.

Each constant computes the same rows as the query of the same name, over the
tables registered as views under their own names (``flight_records``,
``airports``, ``carriers``, ``planes``, ``takeoff_feed``).  They are independent
restatements used to check the Spark jobs, written from the query definitions,
not from the Spark code.  Queries that depend on a random or hashed split, on
fitted models or on approximations have no entry.
"""

from __future__ import annotations

from flightlab.sources.schema import (
    ALLOWED_COLUMNS,
    INTEGER_COLUMNS,
    MODEL_COLUMNS,
    RAW_COLUMNS,
)


def duck_int(x: str) -> str:
    """DuckDB expression: lenient integer value of text column ``x``."""
    digits = rf"regexp_extract({x}, '^ *[+-]?0*([0-9]*)', 1)"
    return (
        f"(CASE WHEN regexp_full_match({x}, ' *[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]*) *') "
        f"AND length({digits}) <= 10 "
        f"THEN TRY_CAST((CASE WHEN regexp_matches({x}, '^ *-') THEN -1 ELSE 1 END) "
        f"* COALESCE(TRY_CAST(NULLIF({digits}, '') AS BIGINT), 0) AS INTEGER) END)"
    )


def _q(c: str) -> str:
    return f'"{c}"'


_CAST_SELECT = ", ".join(
    (f"{duck_int(_q(c))} AS {_q(c)}" if c in INTEGER_COLUMNS else _q(c)) for c in ALLOWED_COLUMNS
)
_MODEL = ", ".join(_q(c) for c in MODEL_COLUMNS)
_NOT_NULL = " AND ".join(f"{_q(c)} IS NOT NULL" for c in MODEL_COLUMNS)

# Shared CTEs: cast allowed fields, then the clean flights.
_CTES = f"""
cast_rows AS (SELECT {_CAST_SELECT}, src_file, src_line FROM flight_records),
positive AS (SELECT * FROM cast_rows WHERE "CRSElapsedTime" > 0),
flown AS (SELECT * FROM positive WHERE "Cancelled" = 0),
clean AS (SELECT {_MODEL}, src_file, src_line FROM flown WHERE {_NOT_NULL})
"""

RAW_FLIGHT_INGEST_SQL = f"SELECT {', '.join(_q(c) for c in RAW_COLUMNS)}, src_file, src_line, loaded_at FROM flight_records"

BIND_FLIGHT_SCHEMA_SQL = f"SELECT {', '.join(_q(c) for c in RAW_COLUMNS)}, src_file, src_line FROM flight_records"

DROP_LEAKAGE_COLUMNS_SQL = f"SELECT {', '.join(_q(c) for c in ALLOWED_COLUMNS)}, src_file, src_line FROM flight_records"

CAST_FLIGHT_INTEGERS_SQL = f"WITH {_CTES} SELECT * FROM cast_rows"

FILTER_POSITIVE_DURATION_SQL = f"WITH {_CTES} SELECT * FROM positive"

FILTER_NOT_CANCELLED_SQL = f"WITH {_CTES} SELECT * FROM flown"

DROP_UNUSED_COLUMNS_SQL = f"WITH {_CTES} SELECT {_MODEL}, src_file, src_line FROM flown"

CLEAN_FLIGHTS_SQL = f"WITH {_CTES} SELECT * FROM clean"

CLEANING_ROW_COUNTS_SQL = f"""WITH {_CTES}
SELECT (SELECT count(*) FROM flight_records) AS allowed_rows, (SELECT count(*) FROM clean) AS clean_rows"""

CLEANING_FUNNEL_SQL = f"""WITH {_CTES},
raw_counts AS (SELECT src_file, count(*) AS raw_rows,
                      count(*) FILTER (WHERE "Year" = 'Year') AS header_rows
               FROM flight_records GROUP BY src_file),
p AS (SELECT src_file, count(*) AS n FROM positive GROUP BY src_file),
f AS (SELECT src_file, count(*) AS n FROM flown GROUP BY src_file),
c AS (SELECT src_file, count(*) AS n FROM clean GROUP BY src_file)
SELECT r.src_file, r.raw_rows, r.header_rows,
       coalesce(p.n, 0) AS positive_duration_rows, coalesce(f.n, 0) AS not_cancelled_rows,
       coalesce(c.n, 0) AS clean_rows
FROM raw_counts r LEFT JOIN p USING (src_file) LEFT JOIN f USING (src_file) LEFT JOIN c USING (src_file)"""

REJECTED_FLIGHT_ROWS_SQL = f"""WITH {_CTES}
SELECT src_file, src_line,
  CASE WHEN coalesce("CRSElapsedTime" > 0, false) = false THEN 'duration'
       WHEN coalesce("Cancelled" = 0, false) = false THEN 'cancelled'
       ELSE 'incomplete' END AS reason
FROM cast_rows
WHERE NOT (coalesce("CRSElapsedTime" > 0, false) AND coalesce("Cancelled" = 0, false) AND {_NOT_NULL})"""

CANCELLED_VALUE_COUNTS_SQL = f"""SELECT {duck_int('"Cancelled"')} AS "Cancelled", count(*) AS rows
FROM flight_records GROUP BY 1"""

DELAY_COLUMN_RANGES_SQL = f"""WITH {_CTES}
SELECT max("DepDelay") AS max_dep_delay, min("DepDelay") AS min_dep_delay,
       max("ArrDelay") AS max_arr_delay, min("ArrDelay") AS min_arr_delay FROM clean"""

ARRIVAL_DELAY_HISTOGRAM_SQL = f"""WITH {_CTES}
SELECT CAST(15 * floor("ArrDelay" / 15.0) AS INTEGER) AS bucket_start, count(*) AS flights,
       count(*) / (SELECT count(*) FROM clean) AS share
FROM clean GROUP BY 1"""

DEDUPE_CLEAN_FLIGHTS_SQL = f"""WITH {_CTES}
SELECT {_MODEL}, count(*) AS copies FROM clean GROUP BY ALL"""

DUPLICATE_FLIGHT_LINES_SQL = f"""SELECT "Year", "Month", "DayOfMonth", "UniqueCarrier", "FlightNum", "Origin",
       "Dest", "CRSDepTime", copies, files
FROM (SELECT {', '.join(_q(c) for c in RAW_COLUMNS)}, count(*) AS copies, count(DISTINCT src_file) AS files
      FROM flight_records WHERE "Year" IS DISTINCT FROM 'Year'
      GROUP BY ALL HAVING count(*) > 1)"""


def _quality_row(c: str) -> str:
    x = _q(c)
    return (
        f"SELECT '{c}' AS \"column\", count(*) AS rows, count(*) FILTER (WHERE {x} IS NULL) AS nulls, "
        f"count(*) FILTER (WHERE {x} = 'NA') AS na_text, "
        f"count(*) FILTER (WHERE {x} IS NOT NULL AND {duck_int(x)} IS NULL) AS bad_integer, "
        f"count(*) FILTER (WHERE {x} <> trim({x})) AS blank_padded, "
        f"CAST(coalesce(max(length({x})), 0) AS INTEGER) AS max_length FROM flight_records"
    )


RAW_COLUMN_QUALITY_SQL = "\nUNION ALL\n".join(_quality_row(c) for c in RAW_COLUMNS)

LATE_FLIGHT_ROWS_SQL = f"""WITH r AS (
  SELECT CAST(regexp_extract(src_file, 'ontime_([0-9]{{4}})_([0-9]{{2}})', 1) AS INTEGER) AS file_year,
         CAST(regexp_extract(src_file, 'ontime_([0-9]{{4}})_([0-9]{{2}})', 2) AS INTEGER) AS file_month,
         {duck_int('"Year"')} AS flight_year, {duck_int('"Month"')} AS flight_month
  FROM flight_records)
SELECT file_year, file_month, flight_year, flight_month,
       CAST((file_year * 12 + file_month) - (flight_year * 12 + flight_month) AS INTEGER) AS months_late,
       count(*) AS rows
FROM r WHERE (file_year * 12 + file_month) > (flight_year * 12 + flight_month)
GROUP BY ALL"""

CARRIER_MONTH_DELAY_SUMMARY_SQL = f"""WITH {_CTES}
SELECT "UniqueCarrier", "Year", "Month", count(*) AS flights, avg("ArrDelay") AS avg_arr_delay,
       avg("DepDelay") AS avg_dep_delay, avg(CASE WHEN "ArrDelay" >= 15 THEN 1.0 ELSE 0.0 END) AS late_share
FROM clean GROUP BY ALL"""

ROUTE_DELAY_PROFILE_SQL = f"""WITH {_CTES}
SELECT "Origin", "Dest", count(*) AS flights, avg("ArrDelay") AS avg_arr_delay, avg("DepDelay") AS avg_dep_delay,
       avg("TaxiOut") AS avg_taxi_out, min("Distance") AS distance, max("ArrDelay") AS max_arr_delay
FROM clean GROUP BY ALL"""

DEPARTURE_HOUR_DELAY_SQL = f"""WITH {_CTES}
SELECT CAST("CRSDepTime" // 100 AS INTEGER) AS hour, count(*) AS flights, avg("DepDelay") AS avg_dep_delay,
       avg("ArrDelay") AS avg_arr_delay, avg(CASE WHEN "ArrDelay" >= 15 THEN 1.0 ELSE 0.0 END) AS late_share
FROM clean GROUP BY 1"""

ORIGIN_STATE_DELAYS_SQL = f"""WITH {_CTES},
st AS (SELECT iata, min(state) AS state FROM airports GROUP BY iata)
SELECT st.state, count(*) AS flights, count(DISTINCT c."Origin") AS airports, avg(c."ArrDelay") AS avg_arr_delay
FROM clean c LEFT JOIN st ON c."Origin" = st.iata GROUP BY st.state"""

CARRIER_NAME_DELAYS_SQL = f"""WITH {_CTES}
SELECT c."UniqueCarrier", k.description, count(*) AS flights, avg(c."ArrDelay") AS avg_arr_delay,
       avg(CASE WHEN c."ArrDelay" >= 15 THEN 1.0 ELSE 0.0 END) AS late_share
FROM clean c LEFT JOIN carriers k ON c."UniqueCarrier" = k.code GROUP BY c."UniqueCarrier", k.description"""

AIRCRAFT_AGE_DELAY_SQL = f"""WITH {_CTES},
p AS (SELECT tailnum, CAST(year AS INTEGER) AS build_year FROM planes
      WHERE regexp_full_match(year, '[0-9]{{4}}') AND year <> '0000')
SELECT p.build_year, count(*) AS flights, avg(f."ArrDelay") AS avg_arr_delay, avg(f."DepDelay") AS avg_dep_delay,
       count(DISTINCT f."TailNum") AS tails
FROM flown f JOIN p ON f."TailNum" = p.tailnum
WHERE f."ArrDelay" IS NOT NULL GROUP BY p.build_year"""

TAIL_ROTATION_DELAY_SQL = f"""WITH {_CTES}
SELECT src_file, src_line, "TailNum", "DepDelay" AS dep_delay,
       lag("ArrDelay") OVER (PARTITION BY "TailNum", "Year", "Month", "DayOfMonth"
                             ORDER BY "CRSDepTime", src_file, src_line) AS prev_arr_delay
FROM flown WHERE "TailNum" IS NOT NULL AND "ArrDelay" IS NOT NULL AND "CRSDepTime" IS NOT NULL"""

UNKNOWN_CATEGORY_CODES_SQL = f"""WITH {_CTES},
codes AS (SELECT 'carrier' AS kind, "UniqueCarrier" AS code FROM clean
          UNION ALL SELECT 'origin', "Origin" FROM clean
          UNION ALL SELECT 'dest', "Dest" FROM clean)
SELECT kind, code, count(*) AS flights FROM codes
WHERE (kind = 'carrier' AND code NOT IN (SELECT code FROM carriers))
   OR (kind <> 'carrier' AND code NOT IN (SELECT iata FROM airports))
GROUP BY ALL"""

CANCELLATION_DIVERSION_RATES_SQL = f"""WITH r AS (
  SELECT "Origin", {duck_int('"Year"')} AS "Year", {duck_int('"Month"')} AS "Month", "Cancelled", "Diverted"
  FROM flight_records)
SELECT "Origin", "Year", "Month", count(*) AS scheduled,
       count(*) FILTER (WHERE "Cancelled" = '1') AS cancelled,
       count(*) FILTER (WHERE "Diverted" = '1') AS diverted,
       count(*) FILTER (WHERE "Cancelled" = '1') / count(*) AS cancel_rate,
       count(*) FILTER (WHERE "Diverted" = '1') / count(*) AS divert_rate
FROM r WHERE "Year" IS NOT NULL AND "Month" IS NOT NULL AND "Origin" IS NOT NULL
  AND "Cancelled" IN ('0', '1') AND "Diverted" IN ('0', '1')
GROUP BY ALL"""

TAKEOFF_MESSAGE_LATENCY_SQL = """WITH m AS (
  SELECT DISTINCT event_id, origin, epoch(received_at) - epoch(event_time) AS latency FROM takeoff_feed),
r AS (SELECT origin, count(*) AS n FROM takeoff_feed GROUP BY origin)
SELECT m.origin, count(*) AS messages, count(*) FILTER (WHERE latency > 3600) AS late_messages,
       CAST(max(latency) AS DOUBLE) AS max_latency_seconds, any_value(r.n) - count(*) AS resends
FROM m JOIN r ON m.origin IS NOT DISTINCT FROM r.origin GROUP BY m.origin"""

CATEGORY_VOCABULARY_SQL = f"""WITH {_CTES},
v AS (SELECT 'UniqueCarrier' AS "column", "UniqueCarrier" AS value FROM clean
      UNION ALL SELECT 'Origin', "Origin" FROM clean
      UNION ALL SELECT 'Dest', "Dest" FROM clean),
c AS (SELECT "column", value, count(*) AS rows FROM v GROUP BY ALL)
SELECT "column", value, rows,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY rows DESC, value COLLATE "C" ASC) - 1 AS INTEGER) AS idx
FROM c"""

INDEX_CATEGORIES_SQL = f"""WITH {_CTES},
v AS (SELECT 'UniqueCarrier' AS "column", "UniqueCarrier" AS value FROM clean
      UNION ALL SELECT 'Origin', "Origin" FROM clean
      UNION ALL SELECT 'Dest', "Dest" FROM clean),
c AS (SELECT "column", value, count(*) AS rows FROM v GROUP BY ALL),
voc AS (SELECT "column", value,
        row_number() OVER (PARTITION BY "column" ORDER BY rows DESC, value COLLATE "C" ASC) - 1 AS idx FROM c)
SELECT clean.src_file, clean.src_line,
       CAST(a.idx AS DOUBLE) AS "UniqueCarrierIndex", CAST(b.idx AS DOUBLE) AS "OriginIndex",
       CAST(d.idx AS DOUBLE) AS "DestIndex"
FROM clean
JOIN voc a ON a."column" = 'UniqueCarrier' AND a.value = clean."UniqueCarrier"
JOIN voc b ON b."column" = 'Origin' AND b.value = clean."Origin"
JOIN voc d ON d."column" = 'Dest' AND d.value = clean."Dest\""""

REGRESSION_RMSE_SQL = f"""WITH {_CTES}
SELECT count(*) AS rows, sqrt(avg(power(CAST("ArrDelay" AS DOUBLE) - "DepDelay", 2))) AS rmse FROM clean
WHERE "ArrDelay" IS NOT NULL AND "DepDelay" IS NOT NULL"""

REGRESSION_R2_SQL = f"""WITH {_CTES},
p AS (SELECT CAST("ArrDelay" AS DOUBLE) AS y, CAST("DepDelay" AS DOUBLE) AS p FROM clean
      WHERE "ArrDelay" IS NOT NULL AND "DepDelay" IS NOT NULL)
SELECT CASE WHEN count(*) > 0 AND var_pop(y) > 0
            THEN 1 - sum(power(y - p, 2)) / (count(*) * var_pop(y)) END AS r2 FROM p"""

TAXI_OUT_DELAY_STUMP_SQL = f"""WITH {_CTES},
v AS (SELECT CAST("TaxiOut" AS DOUBLE) AS v, count(*) AS n, sum(CAST("ArrDelay" AS DOUBLE)) AS s,
             sum(CAST("ArrDelay" AS DOUBLE) * "ArrDelay") AS ss FROM clean GROUP BY 1),
c AS (SELECT v, lead(v) OVER (ORDER BY v) AS next_v,
             sum(n) OVER (ORDER BY v) AS ln, sum(s) OVER (ORDER BY v) AS ls, sum(ss) OVER (ORDER BY v) AS lss,
             sum(n) OVER () AS tn, sum(s) OVER () AS ts, sum(ss) OVER () AS tss FROM v),
k AS (SELECT (v + next_v) / 2 AS threshold, ln AS left_rows, tn - ln AS right_rows,
             ls / ln AS left_mean, (ts - ls) / (tn - ln) AS right_mean,
             (lss - ls * ls / ln) + ((tss - lss) - (ts - ls) * (ts - ls) / (tn - ln)) AS sse
      FROM c WHERE next_v IS NOT NULL)
SELECT threshold, CAST(left_rows AS BIGINT) AS left_rows, CAST(right_rows AS BIGINT) AS right_rows,
       left_mean, right_mean
FROM k ORDER BY round(sse, 6), threshold LIMIT 1"""

DAILY_DELAY_UPSERT_SQL = f"""WITH {_CTES}
SELECT make_date("Year", "Month", "DayOfMonth") AS flight_date, "UniqueCarrier", "Origin", count(*) AS flights,
       avg("ArrDelay") AS avg_arr_delay, count(*) FILTER (WHERE "ArrDelay" >= 15) AS late_flights
FROM clean GROUP BY ALL"""

FLIGHT_FILE_UPSERT_SQL = f"""WITH {_CTES}
SELECT DISTINCT src_file, src_line, {_MODEL} FROM clean"""

ORIGIN_DELAY_STREAM_SQL = f"""WITH {_CTES}
SELECT "Origin", count(*) AS flights, avg("ArrDelay") AS avg_arr_delay FROM clean GROUP BY 1"""

TAKEOFF_HOURLY_COUNTS_STREAM_SQL = """WITH m AS (SELECT DISTINCT event_id, origin, event_time, dep_delay FROM takeoff_feed)
SELECT origin, date_trunc('hour', event_time) AS window_start, count(*) AS takeoffs,
       avg(dep_delay) AS avg_dep_delay
FROM m GROUP BY ALL"""

# Vocabularies, per-flight indexes and block sizes, shared by the feature queries.
_VOCAB_CTES = f"""{_CTES},
v AS (SELECT 'UniqueCarrier' AS "column", "UniqueCarrier" AS value FROM clean
      UNION ALL SELECT 'Origin', "Origin" FROM clean
      UNION ALL SELECT 'Dest', "Dest" FROM clean),
c AS (SELECT "column", value, count(*) AS rows FROM v GROUP BY ALL),
voc AS (SELECT "column", value,
        row_number() OVER (PARTITION BY "column" ORDER BY rows DESC, value COLLATE "C" ASC) - 1 AS idx FROM c),
sizes AS (SELECT count(*) FILTER (WHERE "column" = 'UniqueCarrier') AS nc,
                 count(*) FILTER (WHERE "column" = 'Origin') AS no,
                 count(*) FILTER (WHERE "column" = 'Dest') AS nd FROM voc),
enc AS (SELECT clean.*, a.idx AS ci, b.idx AS oi, d.idx AS di, sizes.*
        FROM clean
        JOIN voc a ON a."column" = 'UniqueCarrier' AND a.value = clean."UniqueCarrier"
        JOIN voc b ON b."column" = 'Origin' AND b.value = clean."Origin"
        JOIN voc d ON d."column" = 'Dest' AND d.value = clean."Dest"
        CROSS JOIN sizes)"""

_NUMERIC = ["Year", "Month", "DayOfMonth", "DayOfWeek", "CRSDepTime", "CRSArrTime",
            "CRSElapsedTime", "FlightNum", "DepDelay", "Distance", "TaxiOut"]


def _one_hot(size: str, idx: str) -> str:
    return f"list_transform(range({size}), lambda i: CASE WHEN i = {idx} THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END)"


_VECS = f"""{_one_hot('nc', 'ci')} AS "UniqueCarrierVec", {_one_hot('no', 'oi')} AS "OriginVec",
{_one_hot('nd', 'di')} AS "DestVec"
"""
_FEATURES = (
    "list_concat(" + _one_hot("nc", "ci") + ", " + _one_hot("no", "oi") + ", " + _one_hot("nd", "di") + ", ["
    + ", ".join(f'CAST("{c}" AS DOUBLE)' for c in _NUMERIC) + "])"
)
# L1 norm summed in slot order: the three one-hot entries, then the numbers.
_NORM = "(1.0::DOUBLE + 1.0 + 1.0 + " + " + ".join(f'abs(CAST("{c}" AS DOUBLE))' for c in _NUMERIC) + ")"

ONE_HOT_ENCODE_SQL = f"""WITH {_VOCAB_CTES}
SELECT src_file, src_line, {_VECS} FROM enc"""

ENCODE_CATEGORICALS_SQL = f"""WITH {_VOCAB_CTES}
SELECT src_file, src_line, CAST(ci AS DOUBLE) AS "UniqueCarrierIndex", CAST(oi AS DOUBLE) AS "OriginIndex",
       CAST(di AS DOUBLE) AS "DestIndex", {_VECS} FROM enc"""

ASSEMBLE_FEATURES_SQL = f"""WITH {_VOCAB_CTES}
SELECT src_file, src_line, "ArrDelay", {_FEATURES} AS features FROM enc"""

NORMALIZE_FEATURES_L1_SQL = f"""WITH {_VOCAB_CTES}
SELECT src_file, src_line, "ArrDelay", list_transform({_FEATURES}, lambda x: x / {_NORM}) AS "normFeatures"
FROM enc"""

FLIGHT_FEATURE_TABLE_SQL = f"""WITH {_VOCAB_CTES}
SELECT src_file, src_line, "ArrDelay", CAST(ci AS DOUBLE) AS "UniqueCarrierIndex",
       CAST(oi AS DOUBLE) AS "OriginIndex", CAST(di AS DOUBLE) AS "DestIndex", {_FEATURES} AS features,
       list_transform({_FEATURES}, lambda x: x / {_NORM}) AS "normFeatures"
FROM enc"""

_SLOTS = f"""slots AS (
  SELECT CAST(idx AS INTEGER) AS slot, 'UniqueCarrier' AS source, 'UniqueCarrier=' || value AS name
  FROM voc WHERE "column" = 'UniqueCarrier'
  UNION ALL SELECT CAST((SELECT nc FROM sizes) + idx AS INTEGER), 'Origin', 'Origin=' || value
  FROM voc WHERE "column" = 'Origin'
  UNION ALL SELECT CAST((SELECT nc + no FROM sizes) + idx AS INTEGER), 'Dest', 'Dest=' || value
  FROM voc WHERE "column" = 'Dest'
  UNION ALL SELECT CAST((SELECT nc + no + nd FROM sizes) + k AS INTEGER), n, n
  FROM (SELECT unnest(range({len(_NUMERIC)})) AS k, unnest({_NUMERIC!r}) AS n))"""

FEATURE_SLOT_NAMES_SQL = f"""WITH {_VOCAB_CTES}, {_SLOTS}
SELECT slot, source, name FROM slots"""

FEATURE_WIDTH_CHECK_SQL = f"""WITH {_VOCAB_CTES}, {_SLOTS},
w AS (SELECT source, CAST(count(*) AS INTEGER) AS width, CAST(min(slot) AS INTEGER) AS first_slot
      FROM slots GROUP BY source)
SELECT source, width, first_slot, CAST((SELECT count(*) FROM slots) AS INTEGER) AS total_width,
       (SELECT count(*) FROM slots) <= 4096 AS within_limit
FROM w"""

INSPECT_FEATURES_SQL = f"""WITH {_VOCAB_CTES}, {_SLOTS},
e AS (SELECT src_file, src_line, unnest(list_concat([ci, nc + oi, nc + no + di],
             range(nc + no + nd, nc + no + nd + {len(_NUMERIC)}))) AS slot,
             unnest(list_concat([1.0::DOUBLE, 1.0, 1.0], [{", ".join(f'CAST("{c}" AS DOUBLE)' for c in _NUMERIC)}])) AS raw,
             {_NORM} AS norm
      FROM enc)
SELECT e.src_file, e.src_line, CAST(e.slot AS INTEGER) AS slot, slots.name, e.raw, e.raw / e.norm AS normalized
FROM e JOIN slots ON slots.slot = e.slot WHERE e.raw <> 0"""

# The 70/30 split: first 32 bits of md5('42:<src_file>:<src_line>'), modulo 10000, below 7000.
_SPLIT_CTES = f"""{_CTES},
split_rows AS (
  SELECT clean.*, CASE WHEN CAST('0x' || substr(md5('42:' || src_file || ':' || CAST(src_line AS VARCHAR)), 1, 8)
                                  AS BIGINT) % 10000 < 7000 THEN 'train' ELSE 'test' END AS split
  FROM clean)"""

TRAIN_TEST_SPLIT_SQL = f"""WITH {_SPLIT_CTES}
SELECT src_file, src_line, split FROM split_rows"""

MEAN_BASELINE_METRICS_SQL = f"""WITH {_SPLIT_CTES},
m AS (SELECT avg(CAST("ArrDelay" AS DOUBLE)) AS train_mean FROM split_rows WHERE split = 'train'),
t AS (SELECT CAST("ArrDelay" AS DOUBLE) AS y FROM split_rows WHERE split = 'test')
SELECT m.train_mean, count(t.y) AS test_rows,
       CASE WHEN count(t.y) > 0 THEN sqrt(avg(power(t.y - m.train_mean, 2))) END AS "RMSE",
       CASE WHEN var_pop(t.y) > 0
            THEN 1 - sum(power(t.y - m.train_mean, 2)) / (count(t.y) * var_pop(t.y)) END AS "R2"
FROM m CROSS JOIN t GROUP BY m.train_mean"""

_CAUSES = ["CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay"]
DELAY_CAUSE_SUMMARY_SQL = f"""WITH r AS (SELECT "UniqueCarrier",
       {', '.join(f'{duck_int(_q(c))} AS {_q(c)}' for c in ['Year', 'Month', 'ArrDelay', *_CAUSES])}
       FROM flight_records)
SELECT "UniqueCarrier", "Year", "Month", count(*) AS flights, sum("CarrierDelay") AS carrier_minutes,
       sum("WeatherDelay") AS weather_minutes, sum("NASDelay") AS nas_minutes, sum("SecurityDelay") AS security_minutes,
       sum("LateAircraftDelay") AS late_aircraft_minutes,
       count(*) FILTER (WHERE {' + '.join(_q(c) for c in _CAUSES)} IS DISTINCT FROM "ArrDelay") AS unbalanced_flights
FROM r WHERE {' AND '.join(f'{_q(c)} IS NOT NULL' for c in _CAUSES)}
GROUP BY ALL"""


def _history(name: str, group: list[str]) -> str:
    """One row per flight date and group with clean flights: flights and mean delay of the 28 days before."""
    keys = ", ".join(f"a.{_q(c)}" for c in group)
    same = " AND ".join(f"a.{_q(c)} = b.{_q(c)}" for c in group)
    return f"""{name} AS (SELECT a.d, {keys}, count(b.d) AS n, avg(b."ArrDelay") AS m
FROM (SELECT DISTINCT d, {', '.join(_q(c) for c in group)} FROM dated) a
LEFT JOIN dated b ON {same} AND b.d BETWEEN a.d - 28 AND a.d - 1 GROUP BY ALL)"""


FLIGHT_HISTORY_FEATURES_SQL = f"""WITH {_CTES},
dated AS (SELECT *, TRY_CAST(printf('%04d-%02d-%02d', "Year", "Month", "DayOfMonth") AS DATE) AS d FROM clean),
{_history("by_carrier", ["UniqueCarrier"])}, {_history("by_origin", ["Origin"])}, {_history("by_route", ["Origin", "Dest"])}
SELECT f.src_file, f.src_line, coalesce(c.n, 0) AS carrier_flights, c.m AS carrier_avg_arr_delay,
       coalesce(o.n, 0) AS origin_flights, o.m AS origin_avg_arr_delay,
       coalesce(r.n, 0) AS route_flights, r.m AS route_avg_arr_delay
FROM dated f
LEFT JOIN by_carrier c ON f.d = c.d AND f."UniqueCarrier" = c."UniqueCarrier"
LEFT JOIN by_origin o ON f.d = o.d AND f."Origin" = o."Origin"
LEFT JOIN by_route r ON f.d = r.d AND f."Origin" = r."Origin" AND f."Dest" = r."Dest" """

_DATE = """TRY_CAST(printf('%04d-%02d-%02d', "Year", "Month", "DayOfMonth") AS DATE)"""
_CLOCK = """CASE WHEN "CRSDepTime" BETWEEN 0 AND 2400 AND "CRSDepTime" % 100 < 60 THEN "CRSDepTime" // 100 * 60 + "CRSDepTime" % 100 END"""
_DEPARTED = f"""({_DATE}::TIMESTAMP + to_minutes({_CLOCK} + "DepDelay"))"""

TAKEOFF_INBOUND_FLIGHT_SQL = f"""WITH numbers AS (
  SELECT {_CAST_SELECT}, "TailNum" AS tail, {duck_int('"ActualElapsedTime"')} AS elapsed, src_file, src_line FROM flight_records),
arrivals AS (
  SELECT tail, ({_DEPARTED} + to_minutes(elapsed)) AT TIME ZONE 'UTC' AS arrived_at, src_file, src_line, "ArrDelay"
  FROM numbers WHERE "Cancelled" = 0 AND tail IS NOT NULL AND "ArrDelay" IS NOT NULL),
takeoffs AS (SELECT DISTINCT event_id, tail_num, event_time::TIMESTAMPTZ AS event_time FROM takeoff_feed),
found AS (
  SELECT event_id, src_file, src_line, arrived_at, "ArrDelay",
         row_number() OVER (PARTITION BY event_id ORDER BY arrived_at DESC NULLS LAST, src_file, src_line) AS place
  FROM takeoffs LEFT JOIN arrivals ON tail = tail_num AND arrived_at < event_time)
SELECT event_id, src_file, src_line, arrived_at, "ArrDelay" AS inbound_arr_delay FROM found WHERE place = 1"""

AIRBORNE_FLIGHTS_BY_MINUTE_SQL = f"""WITH lines AS (SELECT DISTINCT {", ".join(_q(c) for c in RAW_COLUMNS)} FROM flight_records),
numbers AS (SELECT {_CAST_SELECT}, {duck_int('"AirTime"')} AS air FROM lines),
flown AS (SELECT "Origin" AS o, {_DEPARTED} + to_minutes("TaxiOut") AS up, air FROM numbers WHERE "Cancelled" = 0 AND air > 0 AND "Origin" IS NOT NULL),
changes AS (
  SELECT o, moment, sum(change) AS change FROM (
    SELECT o, up AS moment, 1 AS change FROM flown UNION ALL SELECT o, up + to_minutes(air), -1 FROM flown)
  WHERE moment IS NOT NULL GROUP BY o, moment)
SELECT o AS "Origin", moment AT TIME ZONE 'UTC' AS minute, sum(change) OVER (PARTITION BY o ORDER BY moment)::BIGINT AS in_air FROM changes WHERE change != 0"""

TAIL_NUMBER_CORRECTIONS_SQL = """WITH registry AS (SELECT DISTINCT tailnum AS registered FROM planes WHERE tailnum IS NOT NULL),
flown AS (
  SELECT "TailNum" AS flown_as, count(*) AS flights FROM flight_records
  WHERE "TailNum" IS NOT NULL AND "TailNum" NOT IN (SELECT registered FROM registry) GROUP BY 1),
near AS (
  SELECT flown_as, registered, levenshtein(flown_as, registered)::INTEGER AS edits, flights
  FROM flown JOIN registry ON abs(length(flown_as) - length(registered)) <= 2 WHERE levenshtein(flown_as, registered) <= 2)
SELECT flown_as AS "TailNum", registered, edits, flights,
       edits = min(edits) OVER (PARTITION BY flown_as) AND count(*) OVER (PARTITION BY flown_as, edits) = 1 AS nearest FROM near"""

# Query name -> reference SQL.
REFERENCE_SQL = {
    "takeoff_inbound_flight": TAKEOFF_INBOUND_FLIGHT_SQL,
    "airborne_flights_by_minute": AIRBORNE_FLIGHTS_BY_MINUTE_SQL,
    "tail_number_corrections": TAIL_NUMBER_CORRECTIONS_SQL,
    "raw_flight_ingest": RAW_FLIGHT_INGEST_SQL,
    "bind_flight_schema": BIND_FLIGHT_SCHEMA_SQL,
    "drop_leakage_columns": DROP_LEAKAGE_COLUMNS_SQL,
    "cast_flight_integers": CAST_FLIGHT_INTEGERS_SQL,
    "filter_positive_duration": FILTER_POSITIVE_DURATION_SQL,
    "filter_not_cancelled": FILTER_NOT_CANCELLED_SQL,
    "drop_unused_columns": DROP_UNUSED_COLUMNS_SQL,
    "drop_incomplete_flights": CLEAN_FLIGHTS_SQL,
    "clean_flight_table": CLEAN_FLIGHTS_SQL,
    "cleaning_row_counts": CLEANING_ROW_COUNTS_SQL,
    "cleaning_funnel": CLEANING_FUNNEL_SQL,
    "rejected_flight_rows": REJECTED_FLIGHT_ROWS_SQL,
    "cancelled_value_counts": CANCELLED_VALUE_COUNTS_SQL,
    "delay_column_ranges": DELAY_COLUMN_RANGES_SQL,
    "arrival_delay_histogram": ARRIVAL_DELAY_HISTOGRAM_SQL,
    "dedupe_clean_flights": DEDUPE_CLEAN_FLIGHTS_SQL,
    "duplicate_flight_lines": DUPLICATE_FLIGHT_LINES_SQL,
    "raw_column_quality": RAW_COLUMN_QUALITY_SQL,
    "late_flight_rows": LATE_FLIGHT_ROWS_SQL,
    "carrier_month_delay_summary": CARRIER_MONTH_DELAY_SUMMARY_SQL,
    "route_delay_profile": ROUTE_DELAY_PROFILE_SQL,
    "departure_hour_delay": DEPARTURE_HOUR_DELAY_SQL,
    "origin_state_delays": ORIGIN_STATE_DELAYS_SQL,
    "carrier_name_delays": CARRIER_NAME_DELAYS_SQL,
    "aircraft_age_delay": AIRCRAFT_AGE_DELAY_SQL,
    "tail_rotation_delay": TAIL_ROTATION_DELAY_SQL,
    "unknown_category_codes": UNKNOWN_CATEGORY_CODES_SQL,
    "cancellation_diversion_rates": CANCELLATION_DIVERSION_RATES_SQL,
    "delay_cause_summary": DELAY_CAUSE_SUMMARY_SQL,
    "flight_history_features": FLIGHT_HISTORY_FEATURES_SQL,
    "takeoff_message_latency": TAKEOFF_MESSAGE_LATENCY_SQL,
    "category_vocabulary": CATEGORY_VOCABULARY_SQL,
    "index_categories": INDEX_CATEGORIES_SQL,
    "one_hot_encode": ONE_HOT_ENCODE_SQL,
    "encode_categoricals": ENCODE_CATEGORICALS_SQL,
    "encode_categoricals_single_pass": ENCODE_CATEGORICALS_SQL,
    "assemble_features": ASSEMBLE_FEATURES_SQL,
    "normalize_features_l1": NORMALIZE_FEATURES_L1_SQL,
    "flight_feature_table": FLIGHT_FEATURE_TABLE_SQL,
    "feature_slot_names": FEATURE_SLOT_NAMES_SQL,
    "feature_width_check": FEATURE_WIDTH_CHECK_SQL,
    "inspect_features": INSPECT_FEATURES_SQL,
    "train_test_split": TRAIN_TEST_SPLIT_SQL,
    "mean_baseline_metrics": MEAN_BASELINE_METRICS_SQL,
    "regression_rmse": REGRESSION_RMSE_SQL,
    "regression_r2": REGRESSION_R2_SQL,
    "taxi_out_delay_stump": TAXI_OUT_DELAY_STUMP_SQL,
    "daily_delay_upsert": DAILY_DELAY_UPSERT_SQL,
    "flight_file_upsert": FLIGHT_FILE_UPSERT_SQL,
}
