"""What single aircraft did: the flight that brought one in, the fleet in service, misspelt tail numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlab.functions.dates import departure_minute, flight_date
from flightlab.functions.integers import parse_int
from flightlab.operators.cleaning import cast_integers
from flightlab.plans.storage import materialize

DAY_MICROS = 86_400_000_000


def arrivals(raw: DataFrame) -> DataFrame:
    """Completed flights with a tail number: when each arrived (scheduled departure, delay and elapsed time added up)."""
    minute = departure_minute() + F.col("elapsed")
    rows = cast_integers(raw).withColumn("elapsed", parse_int("ActualElapsedTime"))
    return (
        rows.where((F.col("Cancelled") == 0) & F.col("ArrDelay").isNotNull() & F.col("TailNum").isNotNull())
        .select("TailNum", F.timestamp_seconds(minute * 60).alias("arrived_at"), "src_file", "src_line", "ArrDelay")
        .where("arrived_at IS NOT NULL")
    )


def latest_before(
    events: DataFrame, history: DataFrame, key: str, event_time: str, history_time: str, ties: list[str], slice_micros: int = DAY_MICROS
) -> DataFrame:
    """Each event with the latest earlier ``history`` row of its key, as struct column ``latest`` (null if there is none).

    A history row at the time of the event is not earlier; of several at one time the one with the smallest
    ``ties`` counts.  ``key`` is a column of both tables, and null matches nothing.

    Times are cut into slices, so a key with a large share of all rows is still many groups.  Each slice is searched
    by itself, behind a row that carries over the latest one of all slices before it.  Those rows come from one
    aggregate per key and slice.
    """

    def timed(df: DataFrame, time: str, name: str, is_history: int) -> DataFrame:
        at = F.unix_micros(time)
        columns = F.col(key).alias("key"), at.alias("at"), F.floor(at / slice_micros).alias("slice"), F.lit(is_history).alias("is_history")
        return df.select(*columns, F.struct(*df.columns).alias(name))

    known = F.col("key").isNotNull() & F.col("at").isNotNull()
    now, past = timed(events, event_time, "event", 0), timed(history, history_time, "latest", 1).where(known)
    past = past.withColumn("rank", F.struct(-F.col("at"), *(F.col(f"latest.{c}") for c in ties)))  # the smallest is the latest

    searched = now.where(known).select("key", "slice", "is_history").distinct()
    newest = past.groupBy("key", "slice", "is_history").agg(F.min_by("latest", "rank").alias("latest"))
    earlier = Window.partitionBy("key").orderBy("slice", "is_history").rowsBetween(Window.unboundedPreceding, 0)
    carried = newest.unionByName(searched, allowMissingColumns=True).withColumn("latest", F.last("latest", ignorenulls=True).over(earlier))

    rows = now.unionByName(past, allowMissingColumns=True).unionByName(carried.where("is_history = 0"), allowMissingColumns=True)
    order = F.col("at").asc_nulls_first(), F.col("is_history"), F.col("rank").desc()
    so_far = Window.partitionBy("key", "slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    matched = rows.withColumn("latest", F.last("latest", ignorenulls=True).over(so_far)).where("event IS NOT NULL")
    return matched.select("event.*", F.when(known, F.col("latest")).alias("latest"))


def takeoff_inbound_flight(feed: DataFrame, raw: DataFrame) -> DataFrame:
    """For every take-off message the flight that last brought its aircraft in, however long ago."""
    takeoffs = feed.dropDuplicates(["event_id"]).select("event_id", "event_time", F.col("tail_num").alias("TailNum"))
    # Both are read more than once; stored, the lines are parsed and the messages compared once.
    takeoffs, arrived = materialize(takeoffs, "takeoffs"), materialize(arrivals(raw), "arrivals")
    found = latest_before(takeoffs, arrived, "TailNum", "event_time", "arrived_at", ["src_file", "src_line"])
    inbound = F.col("latest")
    return found.select(
        "event_id", *(inbound[c].alias(c) for c in ("src_file", "src_line", "arrived_at")), inbound["ArrDelay"].alias("inbound_arr_delay")
    )


# ------------------------------------------------------------------ fleet in service


def add_fleet_deliveries(flown: DataFrame, table_dir: str, log_registers: int = 14) -> None:
    """Add deliveries to the fleet table: per delivery and day the flights and a sketch of their tail numbers.

    ``flown`` holds flights that were not cancelled, with ``src_file`` and ``loaded_at``, which name a delivery.  Each
    delivery has a partition of its own, computed from its rows alone, and replaces it when it is added again.
    A sketch of 2**14 registers is off by 0.8 % in the usual case.
    """
    delivery = F.concat_ws("@", "src_file", F.unix_micros("loaded_at").cast("string"))
    days = (
        flown.where("TailNum IS NOT NULL")
        .select(delivery.alias("delivery"), flight_date().alias("day"), "TailNum")
        .where("day IS NOT NULL")
        .groupBy("delivery", "day")
        .agg(F.count("*").alias("flights"), F.hll_sketch_agg("TailNum", log_registers).alias("tails"))
    )
    (
        days.hint("rebalance", "delivery")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("delivery").parquet(table_dir)
    )


def active_aircraft(spark: SparkSession, table_dir: str) -> DataFrame:
    """Flights and aircraft in service per day, month, year and overall, from the stored sketches."""
    days = spark.read.schema("day date, flights bigint, tails binary, delivery string").parquet(table_dir)
    levels = F.array(*(F.struct(F.lit(name).alias("level"), start.alias("start")) for name, start in {
        "day": F.col("day"), "month": F.trunc("day", "month"), "year": F.trunc("day", "year"), "all": F.lit(None).cast("date"),
    }.items()))
    # Days first: every later level then merges one sketch a day.
    daily = days.groupBy("day").agg(F.sum("flights").alias("flights"), F.hll_union_agg("tails").alias("tails"))
    periods = daily.select(F.explode(levels).alias("period"), "flights", "tails").groupBy("period.level", "period.start")
    return periods.agg(F.sum("flights").alias("flights"), F.hll_sketch_estimate(F.hll_union_agg("tails")).alias("aircraft"))


# ------------------------------------------------------------------ misspelt tail numbers


def without_characters(text: str, most: int) -> Column:
    """All texts that are left of column ``text`` when up to ``most`` characters are taken out."""
    shorter = "transform(sequence(1, length({0})), i -> concat(substring({0}, 1, i - 1), substring({0}, i + 1)))"
    out = f"array({text})"
    for _ in range(most):
        out = f"array_distinct(concat({out}, flatten(transform(filter({out}, x -> x != ''), x -> {shorter.format('x')}))))"
    return F.expr(out)


def tail_number_corrections(raw: DataFrame, planes: DataFrame, most_edits: int = 2) -> DataFrame:
    """Registered tail numbers within ``most_edits`` edits of each flown one that the registry lacks.

    Two texts that few edits turn into each other have a common rest once as many characters are taken out of
    each.  So both sides are joined on these rests, and the distance is computed for pairs that share one.
    Texts too long to have a partner are left out before their rests are formed.
    """
    registered = planes.select(F.col("tailnum").alias("registered")).where("registered IS NOT NULL").distinct()
    longest = registered.agg(F.max(F.length("registered"))).first()[0] or 0
    flown = raw.where("TailNum IS NOT NULL").groupBy("TailNum").agg(F.count("*").alias("flights"))
    unknown = flown.join(registered, F.col("TailNum") == F.col("registered"), "left_anti").where(F.length("TailNum") <= longest + most_edits)

    rests = unknown.select("TailNum", "flights", F.explode(without_characters("TailNum", most_edits)).alias("rest"))
    other = registered.select("registered", F.explode(without_characters("registered", most_edits)).alias("rest"))
    pairs = rests.join(other, "rest").select("TailNum", "registered", "flights").distinct()
    near = pairs.withColumn("edits", F.levenshtein("TailNum", "registered")).where(F.col("edits") <= most_edits)
    of_tail = Window.partitionBy("TailNum")
    least = F.min("edits").over(of_tail)
    ranked = near.withColumn("least", least).withColumn("nearest_ones", F.count_if(F.col("edits") == F.col("least")).over(of_tail))
    return ranked.select("TailNum", "registered", "edits", "flights", ((F.col("edits") == F.col("least")) & (F.col("nearest_ones") == 1)).alias("nearest"))
