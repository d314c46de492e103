"""Lasting shifts in a route's daily delay."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flightlab.functions.dates import flight_date

TIE = 1e-9  # costs this close to each other count as equal


def best_cuts(values: np.ndarray, penalty: float = 3.0) -> list[int]:
    """Starts of the runs into which a series is cut at the least cost, then its length.

    A run costs the squared deviations from its mean and ``penalty * ln(n)`` times the variance of the series.  Of
    equally cheap cuttings the one with fewer runs counts, then the one that cuts earlier.  The costs of the
    best cutting from each entry to the end are built from the end.  An entry where the next run can no longer start
    at any profit is dropped for good: a cut there will not pay from any earlier entry either.
    """
    n = len(values)
    if n < 2 or values.min() == values.max():
        return [0, n]
    centred = values - values.mean()
    total, squares = np.concatenate(([0.0], np.cumsum(centred))), np.concatenate(([0.0], np.cumsum(centred**2)))
    price = penalty * np.log(n) * centred.var()
    cost, runs, after = np.zeros(n + 1), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    ends = np.array([n])
    for start in range(n - 1, -1, -1):
        inside = squares[ends] - squares[start] - (total[ends] - total[start]) ** 2 / (ends - start)
        whole = np.maximum(inside, 0) + cost[ends]
        least = whole.min()
        tied = ends[whole <= least + TIE * (least + price)]
        tied = tied[runs[tied] == runs[tied].min()]
        after[start] = tied.min()
        cost[start], runs[start] = least + price, runs[after[start]] + 1
        ends = np.append(ends[whole <= cost[start] * (1 + TIE)], start)
    cuts = [0]
    while cuts[-1] < n:
        cuts.append(int(after[cuts[-1]]))
    return cuts


def route_delay_change_points(clean: DataFrame) -> DataFrame:
    """Runs of days between which a route's mean arrival delay shifted, with each run's mean.

    Flights are reduced to one mean per route and day before a route is gathered, so a group has at most one
    entry for each day of the calendar.
    """
    daily = (
        clean.select("Origin", "Dest", flight_date().alias("day"), "ArrDelay").where("day IS NOT NULL")
        .groupBy("Origin", "Dest", "day").agg(F.avg("ArrDelay").alias("delay"))
    )

    series = daily.groupBy("Origin", "Dest").agg(F.array_sort(F.collect_list(F.struct("day", "delay"))).alias("series"))
    fields = StructType.fromDDL("Origin string, Dest string, first_date date, last_date date, days long, mean_delay double")
    arrow = to_arrow_schema(fields)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries, ends = batch.column("series").values, batch.column("series").offsets.to_numpy()
            delay, route, first, last = entries.field("delay").to_numpy(), [], [], []
            for row, (start, end) in enumerate(zip(ends[:-1], ends[1:])):
                cuts = start + np.array(best_cuts(delay[start:end]))
                route += [row] * (len(cuts) - 1)
                first += cuts[:-1].tolist()
                last += (cuts[1:] - 1).tolist()
            days = entries.field("day")
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c).take(pa.array(route, pa.int64())) for c in ("Origin", "Dest")),
                    *(days.take(pa.array(at, pa.int64())) for at in (first, last)),
                    pa.array([b - a + 1 for a, b in zip(first, last)], pa.int64()),
                    pa.array([delay[a : b + 1].mean() for a, b in zip(first, last)], pa.float64()),
                ],
                schema=arrow,
            )

    return series.mapInArrow(cut, fields)
