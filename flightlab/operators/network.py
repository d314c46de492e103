"""The airport network: flights in the air, delay passed on between airports, connections by the timetable."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlab.functions.dates import clock_minutes, departure_minute, flight_date
from flightlab.functions.integers import parse_int
from flightlab.operators.cleaning import cast_integers
from flightlab.plans.storage import materialize
from flightlab.sources.schema import RAW_COLUMNS

DAY_MINUTES = 1440


def airborne_flights_by_minute(raw: DataFrame) -> DataFrame:
    """Flights in the air per origin, at every minute in which their number changes.

    Each flight adds one at take-off and takes one away at landing.  The changes are summed per minute, then
    added up within each day, starting from the sum of all days before; so no window holds more than the
    minutes of one day, or one row a day.  Lines that repeat in all 29 fields are one flight.
    """
    line = F.sha2(F.to_json(F.struct(*RAW_COLUMNS)), 256)
    flights = cast_integers(raw.withColumn("line", line).withColumn("air", parse_int("AirTime")))
    takeoff = departure_minute() + F.col("TaxiOut")
    flown = flights.where((F.col("Cancelled") == 0) & (F.col("air") > 0) & F.col("Origin").isNotNull())
    flown = flown.select("line", "Origin", takeoff.alias("up"), "air").where("up IS NOT NULL").dropDuplicates(["line"])

    changes = F.explode(F.array(F.struct(F.col("up").alias("minute"), F.lit(1).alias("change")), F.struct((F.col("up") + F.col("air")).alias("minute"), F.lit(-1).alias("change"))))
    minutes = flown.select("Origin", changes.alias("c")).groupBy("Origin", "c.minute").agg(F.sum("c.change").alias("change"))
    minutes = materialize(minutes.where("change != 0").withColumn("day", F.floor(F.col("minute") / DAY_MINUTES)), "airborne_changes", reliable=True)

    before = Window.partitionBy("Origin").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = minutes.groupBy("Origin", "day").agg(F.sum("change").alias("change")).withColumn("change", F.coalesce(F.sum("change").over(before), F.lit(0)))
    so_far = Window.partitionBy("Origin", "day").orderBy(F.col("minute").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    counted = minutes.unionByName(days, allowMissingColumns=True).withColumn("in_air", F.sum("change").over(so_far))
    return counted.where("minute IS NOT NULL").select("Origin", F.timestamp_seconds(F.col("minute") * 60).alias("minute"), "in_air")


def airport_delay_influence(clean: DataFrame, passed_on: float = 0.85, precision: float = 1e-4, steps: int = 10) -> DataFrame:
    """Share of all late minutes that trace back to each airport over any number of flights.

    An airport hands the share ``passed_on`` of its influence to the airports that its late minutes came from,
    in proportion.  The sum over all chains of flights is built one flight longer per step; ``steps`` of them make a job.
    What is still missing shrinks by ``passed_on`` with every step, so the last change bounds the error: the search ends
    when it is below ``precision`` of the smallest influence.  An airport without late minutes spreads its influence
    evenly, which is the same as scaling the sum to one.  Only sums per pair of airports are shuffled in the steps.
    """
    late = clean.where("ArrDelay > 0").groupBy("Origin", "Dest").agg(F.sum("ArrDelay").alias("minutes"))
    late = materialize(late, "late_minutes", reliable=True)
    into = late.groupBy("Dest").agg(F.sum("minutes").alias("late_minutes_in"))
    out_of = late.groupBy("Origin").agg(F.sum("minutes").alias("late_minutes_out"))
    codes = clean.select(F.explode(F.array("Origin", "Dest")).alias("airport")).distinct()
    airports = (
        codes.join(out_of, F.col("airport") == F.col("Origin"), "left").join(into, F.col("airport") == F.col("Dest"), "left")
        .select("airport", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("late_minutes_out", "late_minutes_in")))
    )
    airports = materialize(airports, "late_airports", reliable=True)
    links = late.join(into, "Dest").select("Origin", "Dest", (passed_on * F.col("minutes") / F.col("late_minutes_in")).alias("share"), F.lit(0.0).alias("kept"))
    # A link to itself carries an airport's sum so far into the next step.
    own = airports.select(F.col("airport").alias("Origin"), F.col("airport").alias("Dest"), F.lit(0.0).alias("share"), F.lit(1.0).alias("kept"))
    links = materialize(links.unionByName(own), "influence_links", reliable=True)

    total = airports.select(F.col("airport").alias("Dest"), F.lit(1.0).alias("total"), F.lit(1.0).alias("latest"))
    missing = float("inf")
    while missing > precision:
        for _ in range(steps):
            handed = F.sum(F.col("latest") * F.col("share"))
            total = total.join(links, "Dest").groupBy("Origin").agg((F.sum(F.col("total") * F.col("kept")) + handed).alias("total"), handed.alias("latest"))
            total = total.withColumnRenamed("Origin", "Dest")
        total = materialize(total, "influence", reliable=True)
        missing = (total.agg(F.sum("latest")).first()[0] or 0.0) * passed_on / (1 - passed_on)
    total = total.withColumnRenamed("Dest", "airport")
    everything = total.agg(F.sum("total")).first()[0]
    return airports.join(total, "airport").select("airport", (F.col("total") / F.lit(everything)).alias("influence"), "late_minutes_out", "late_minutes_in")


UNREACHED = 1 << 30


def same_day_connections(clean: DataFrame, change_minutes: int = 30) -> DataFrame:
    """Earliest scheduled arrival of each airport reached from each other one, per day, and the flights it takes.

    Days are independent: each is a group of its own, in which the timetable is gone through once, from morning to
    night.  Of the flights between two airports only those that no later one overtakes are kept, so a day's group is
    bounded by its routes, however many flights there are.
    """
    legs = (
        clean.select(flight_date().alias("flight_date"), "Origin", "Dest", clock_minutes("CRSDepTime").alias("departs"), clock_minutes("CRSArrTime").alias("arrives"))
        .where("flight_date IS NOT NULL AND arrives > departs")
        .groupBy("flight_date", "Origin", "Dest", "departs").agg(F.min("arrives").alias("arrives"))
    )
    later = Window.partitionBy("flight_date", "Origin", "Dest").orderBy(F.col("departs").desc()).rowsBetween(Window.unboundedPreceding, -1)
    legs = legs.withColumn("overtaken", F.min("arrives").over(later)).where("overtaken IS NULL OR arrives < overtaken").drop("overtaken")

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        day = pa.Table.from_batches(batches)
        airports = pc.unique(pa.chunked_array([*day["Origin"].chunks, *day["Dest"].chunks]))
        origin, dest = (pc.index_in(day[c], airports).to_numpy() for c in ("Origin", "Dest"))
        for start, arrives, flights in earliest_arrivals(origin, dest, day["departs"].to_numpy(), day["arrives"].to_numpy(), change_minutes):
            to, at = np.nonzero(arrives)
            hhmm = arrives[to, at] // 60 * 100 + arrives[to, at] % 60
            columns = [pa.repeat(day["flight_date"][0], len(to)), airports.take(pa.array(at + start)), airports.take(pa.array(to)), hhmm, flights[to, at]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["flight_date", "Origin", "Dest", "arrival", "flights"])

    return legs.groupBy("flight_date").applyInArrow(connect, "flight_date date, Origin string, Dest string, arrival int, flights int")


def earliest_arrivals(
    origin: np.ndarray, dest: np.ndarray, departs: np.ndarray, arrives: np.ndarray, change_minutes: int, block: int = 512
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First arrival (0: none) and its fewest flights by [airport, start], for ``block`` starting airports at a time.

    Airports are numbers from 0.  Every flight is met twice: when it leaves, with the fewest flights that reach it from
    each start, and when its passengers can change, from when on that number holds for the airport.
    """
    n = int(max(origin.max(), dest.max())) + 1
    minutes = np.concatenate([departs, arrives + change_minutes])
    leaves = np.repeat([1, 0], len(departs))  # a change that is just long enough comes first
    events = [divmod(int(e), len(departs)) for e in np.lexsort([leaves, minutes])]
    origin, dest, arrives = origin.tolist(), dest.tolist(), arrives.tolist()
    for start in range(0, n, block):
        size = min(block, n - start)
        changes = np.full((n, size), UNREACHED, np.int32)  # flights taken until one can leave from an airport
        changes[np.arange(start, start + size), np.arange(size)] = 0
        best = np.full((n, size), UNREACHED, np.int32)  # arrival and, in the lower 16 bits, its flights
        on_the_way = {}
        for ready, leg in events:
            if ready:
                np.minimum(changes[dest[leg]], on_the_way.pop(leg), out=changes[dest[leg]])
            else:
                taken = on_the_way[leg] = changes[origin[leg]] + 1
                np.minimum(best[dest[leg]], taken + (arrives[leg] << 16), out=best[dest[leg]])
        best[np.arange(start, start + size), np.arange(size)] = UNREACHED
        best[best >= UNREACHED] = 0
        yield start, best >> 16, best & 0xFFFF
