"""Delay analytics over clean flights and the lookup tables.

Joins with lookups follow one pattern: aggregate the flights down to one row per
join key first (partial aggregation absorbs hot keys such as the hub airport or
placeholder tail numbers), then join that small result with the lookup.  The
join input then grows with the number of distinct codes, not with the flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlab.functions.dates import flight_date
from flightlab.functions.integers import parse_int
from flightlab.plans.storage import materialize

# Reported causes of an arrival delay and the name of each one's minutes in the summary.
DELAY_CAUSES = {
    "CarrierDelay": "carrier_minutes",
    "WeatherDelay": "weather_minutes",
    "NASDelay": "nas_minutes",
    "SecurityDelay": "security_minutes",
    "LateAircraftDelay": "late_aircraft_minutes",
}

# Groups whose recent delays describe a flight before it departs.
HISTORY_GROUPS = {"carrier": ["UniqueCarrier"], "origin": ["Origin"], "route": ["Origin", "Dest"]}


def _late(threshold: int = 15):
    return F.col("ArrDelay") >= threshold


def carrier_month_delay_summary(clean: DataFrame) -> DataFrame:
    """Monthly on-time performance per carrier."""
    return clean.groupBy("UniqueCarrier", "Year", "Month").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("ArrDelay").alias("avg_arr_delay"),
        F.avg("DepDelay").alias("avg_dep_delay"),
        F.avg(_late().cast("double")).alias("late_share"),
    )


def route_delay_profile(clean: DataFrame) -> DataFrame:
    """Delay and taxi profile per directed origin-destination route."""
    return clean.groupBy("Origin", "Dest").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("ArrDelay").alias("avg_arr_delay"),
        F.avg("DepDelay").alias("avg_dep_delay"),
        F.avg("TaxiOut").alias("avg_taxi_out"),
        F.min("Distance").alias("distance"),
        F.max("ArrDelay").alias("max_arr_delay"),
    )


def departure_hour_delay(clean: DataFrame) -> DataFrame:
    """Delay by scheduled departure hour (hhmm div 100; 2400 stays 24)."""
    hour = F.expr("CRSDepTime div 100").cast("int")
    return clean.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("DepDelay").alias("avg_dep_delay"),
        F.avg("ArrDelay").alias("avg_arr_delay"),
        F.avg(_late().cast("double")).alias("late_share"),
    )


def airport_states(airports: DataFrame) -> DataFrame:
    """One state per airport code: the smallest non-null state among repeated rows."""
    return airports.groupBy("iata").agg(F.min("state").alias("state"))


def origin_state_delays(clean: DataFrame, airports: DataFrame) -> DataFrame:
    """Arrival delay by the state of the departure airport; unmatched codes go to state null."""
    per_origin = clean.groupBy("Origin").agg(
        F.count(F.lit(1)).alias("n"), F.sum("ArrDelay").alias("arr_sum")
    )
    states = airport_states(airports)
    joined = per_origin.join(states, per_origin["Origin"] == states["iata"], "left")
    return joined.groupBy("state").agg(
        F.sum("n").alias("flights"),
        F.count("Origin").alias("airports"),
        F.try_divide(F.sum("arr_sum"), F.sum("n")).alias("avg_arr_delay"),
    )


def carrier_name_delays(clean: DataFrame, carriers: DataFrame) -> DataFrame:
    """Delay summary per flown carrier with its registered name (null when unknown)."""
    per_carrier = clean.groupBy("UniqueCarrier").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("ArrDelay").alias("avg_arr_delay"),
        F.avg(_late().cast("double")).alias("late_share"),
    )
    names = carriers.select(F.col("code"), F.col("description"))
    return per_carrier.join(names, per_carrier["UniqueCarrier"] == names["code"], "left").select(
        "UniqueCarrier", "description", "flights", "avg_arr_delay", "late_share"
    )


def build_year(year_text):
    """Four-digit build year other than 0000, else null."""
    return F.when(year_text.rlike(r"^[0-9]{4}$") & (year_text != "0000"), year_text.cast("int"))


def aircraft_age_delay(flown: DataFrame, planes: DataFrame) -> DataFrame:
    """Arrival delay by aircraft build year.

    ``flown`` holds cast rows that were not cancelled.  Rows are first reduced to
    one per tail number, then joined to the registry.
    """
    per_tail = (
        flown.where(F.col("ArrDelay").isNotNull() & F.col("TailNum").isNotNull())
        .groupBy("TailNum")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("ArrDelay").alias("arr_sum"),
            F.sum("DepDelay").alias("dep_sum"),
            F.count("DepDelay").alias("dep_n"),
        )
    )
    years = planes.select("tailnum", build_year(F.col("year")).alias("build_year")).where(
        F.col("build_year").isNotNull()
    )
    joined = per_tail.join(years, per_tail["TailNum"] == years["tailnum"], "inner")
    return joined.groupBy("build_year").agg(
        F.sum("n").alias("flights"),
        F.try_divide(F.sum("arr_sum"), F.sum("n")).alias("avg_arr_delay"),
        F.try_divide(F.sum("dep_sum"), F.sum("dep_n")).alias("avg_dep_delay"),
        F.count(F.lit(1)).alias("tails"),
    )


def tail_rotation_delay(flown: DataFrame) -> DataFrame:
    """For each flown flight, the arrival delay of the same aircraft's previous flight that day.

    Flights are ordered within (tail, day) by scheduled departure, file and line.
    A placeholder tail such as '0' can gather a large share of a day's flights, so
    the day is not one window group: rows are windowed per (tail, day, departure
    time), and the first row of each departure time takes the last arrival delay of
    the previous departure time, found on per-(tail, day, departure) aggregates (at
    most one row per scheduled minute of the day).  The slot is one struct key
    (struct equality treats missing date fields as equal, as the window does), so
    the window and the join share one hash partitioning and whole flight rows are
    shuffled once; the per-slot aggregate shuffles one partial row per slot.
    """
    rows = flown.where(
        F.col("TailNum").isNotNull() & F.col("ArrDelay").isNotNull() & F.col("CRSDepTime").isNotNull()
    ).select(
        "src_file",
        "src_line",
        "ArrDelay",
        "DepDelay",
        F.struct("TailNum", "Year", "Month", "DayOfMonth", "CRSDepTime").alias("slot"),
    )
    within = Window.partitionBy("slot").orderBy("src_file", "src_line")
    ranked = rows.withColumn("prev_in_slot", F.lag("ArrDelay").over(within)).withColumn(
        "first_in_slot", F.row_number().over(within) == 1
    )
    # A second, column-pruned read of the flown rows, reduced by partial
    # aggregation to one row per slot before its (small) shuffle.
    last_of_slot = rows.groupBy("slot").agg(
        F.max_by("ArrDelay", F.struct("src_file", "src_line")).alias("slot_last")
    )
    day = F.struct("slot.TailNum", "slot.Year", "slot.Month", "slot.DayOfMonth")
    previous_slot = last_of_slot.select(
        "slot",
        F.lag("slot_last").over(Window.partitionBy(day).orderBy("slot.CRSDepTime")).alias("prev_slot_last"),
    )
    joined = ranked.join(previous_slot, "slot", "left")
    return joined.select(
        "src_file",
        "src_line",
        F.col("slot.TailNum").alias("TailNum"),
        F.col("DepDelay").alias("dep_delay"),
        F.when(F.col("first_in_slot"), F.col("prev_slot_last")).otherwise(F.col("prev_in_slot")).alias(
            "prev_arr_delay"
        ),
    )


def approx_delay_percentiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of arrival delay per carrier.

    ``percentile_approx`` keeps a mergeable sketch per task, so a carrier with a
    quarter of all rows costs one sketch per task, and its result is a value that
    occurs in the data with rank error at most 1/accuracy.
    """
    q = F.percentile_approx("ArrDelay", [0.5, 0.9, 0.99], accuracy)
    return clean.groupBy("UniqueCarrier").agg(
        F.count(F.lit(1)).alias("flights"), q.alias("q")
    ).select(
        "UniqueCarrier",
        "flights",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def approx_distinct_tails(flown: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct tail numbers per carrier and year (HyperLogLog++ sketches)."""
    return (
        flown.where(F.col("TailNum").isNotNull())
        .groupBy("UniqueCarrier", "Year")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.approx_count_distinct("TailNum", rsd).alias("tails"),
        )
    )


def unknown_category_codes(clean: DataFrame, carriers: DataFrame, airports: DataFrame) -> DataFrame:
    """Codes in clean flights that the lookup tables do not know, with their flight counts."""
    per_code = (
        clean.select(
            F.explode(
                F.array(
                    F.struct(F.lit("carrier").alias("kind"), F.col("UniqueCarrier").alias("code")),
                    F.struct(F.lit("origin").alias("kind"), F.col("Origin").alias("code")),
                    F.struct(F.lit("dest").alias("kind"), F.col("Dest").alias("code")),
                )
            ).alias("c")
        )
        .groupBy("c.kind", "c.code")
        .agg(F.count(F.lit(1)).alias("flights"))
    )
    known = carriers.select(F.lit("carrier").alias("kind"), F.col("code")).unionByName(
        airports.select(F.explode(F.array(F.lit("origin"), F.lit("dest"))).alias("kind"), F.col("iata").alias("code"))
    ).distinct()
    return per_code.join(known, ["kind", "code"], "left_anti")


def cancellation_diversion_rates(raw: DataFrame) -> DataFrame:
    """Monthly cancellation and diversion rates per origin airport from raw rows."""
    rows = raw.select(
        "Origin",
        parse_int("Year").alias("Year"),
        parse_int("Month").alias("Month"),
        F.col("Cancelled"),
        F.col("Diverted"),
    ).where(
        F.col("Year").isNotNull()
        & F.col("Month").isNotNull()
        & F.col("Origin").isNotNull()
        & F.col("Cancelled").isin("0", "1")
        & F.col("Diverted").isin("0", "1")
    )
    return (
        rows.groupBy("Origin", "Year", "Month")
        .agg(
            F.count(F.lit(1)).alias("scheduled"),
            F.count_if(F.col("Cancelled") == "1").alias("cancelled"),
            F.count_if(F.col("Diverted") == "1").alias("diverted"),
        )
        .withColumn("cancel_rate", F.col("cancelled") / F.col("scheduled"))
        .withColumn("divert_rate", F.col("diverted") / F.col("scheduled"))
    )


def takeoff_message_latency(feed: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """How late wheels-off messages arrive per origin, one message per event id.

    Resends are identical rows, so grouping by (origin, event_id, latency) both
    removes them and counts them in one shuffle on the message id.
    """
    latency = F.unix_micros("received_at") / 1e6 - F.unix_micros("event_time") / 1e6
    per_message = feed.groupBy("origin", "event_id").agg(
        F.count(F.lit(1)).alias("copies"), F.max(latency).alias("latency")
    )
    return per_message.groupBy("origin").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("latency") > late_after_seconds).alias("late_messages"),
        F.max("latency").cast("double").alias("max_latency_seconds"),
        (F.sum("copies") - F.count(F.lit(1))).alias("resends"),
    )


def delay_cause_summary(raw: DataFrame) -> DataFrame:
    """Delay minutes by reported cause per carrier and month, over all lines that report every cause.

    ``unbalanced_flights`` counts lines whose causes do not add up to the arrival delay;
    a line without an arrival delay is one of them.
    """
    numbers = ["Year", "Month", "ArrDelay", *DELAY_CAUSES]
    rows = raw.select("UniqueCarrier", *[parse_int(c).alias(c) for c in numbers]).dropna(subset=list(DELAY_CAUSES))
    total = sum((F.col(c).cast("long") for c in DELAY_CAUSES), F.lit(0))
    return rows.groupBy("UniqueCarrier", "Year", "Month").agg(
        F.count(F.lit(1)).alias("flights"),
        *[F.sum(c).alias(name) for c, name in DELAY_CAUSES.items()],
        F.count_if(~total.eqNullSafe(F.col("ArrDelay"))).alias("unbalanced_flights"),
    )


def flight_history_features(clean: DataFrame, days: int = 28) -> DataFrame:
    """Flights and mean arrival delay of each flight's carrier, origin and route on the ``days`` days before it.

    Only earlier days count, so nothing of the flight's own day leaks into a model.
    Flights are first summed per day, carrier and route.  The moving windows run over
    daily sums, at most one row per calendar day and group, and the flights are
    shuffled once, to pick up the three histories of their day.  A flight whose date does
    not exist keeps its row, with empty histories.

    The flights and their daily sums are stored, so the lines are parsed and summed once.
    """
    key = ["day", "UniqueCarrier", "Origin", "Dest"]
    dated = clean.withColumn("day", F.unix_date(flight_date()))
    rows = materialize(dated.select("src_file", "src_line", *key, "ArrDelay"), "dated_flights")
    daily = materialize(
        rows.where(F.col("day").isNotNull())
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("n"), F.sum("ArrDelay").alias("delay")),
        "daily_delays",
    )
    known = daily.select(*key)
    for name, group in HISTORY_GROUPS.items():
        before = Window.partitionBy(*group).orderBy("day").rangeBetween(-days, -1)
        history = (
            daily.groupBy("day", *group)
            .agg(F.sum("n").alias("n"), F.sum("delay").alias("delay"))
            .select("day", *group, F.sum("n").over(before).alias("n"), F.sum("delay").over(before).alias("delay"))
            .select(
                "day", *group, F.col("n").alias(f"{name}_flights"), (F.col("delay") / F.col("n")).alias(f"{name}_avg_arr_delay")
            )
        )
        known = known.join(history, ["day", *group])
    measures = [f"{name}_{m}" for name in HISTORY_GROUPS for m in ("flights", "avg_arr_delay")]
    return (
        rows.select("src_file", "src_line", *key)
        .join(known, key, "left")
        .select("src_file", "src_line", *measures)
        .fillna(0, [m for m in measures if m.endswith("_flights")])
    )
