"""Ranges around predicted delays that hold the true delay with a chosen frequency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlab.operators.features import split_bucket
from flightlab.sources.schema import LABEL


def ranked_value(rows: DataFrame, group: str, value: str, coverage: tuple[int, int], accuracy: int = 10_000) -> DataFrame:
    """(group, margin): the k-th smallest ``value`` of each group of n rows, k being ``coverage`` * (n + 1) rounded up.

    ``coverage`` is a fraction (numerator, denominator).  A mergeable sketch per group first brackets the rank within
    2 / ``accuracy`` of its rows; only values inside the bracket are then counted one by one, after equal ones have been
    added up.  So no group is ever sorted as a whole, and the result is exact.  It is null if k is more than n.
    """
    of, parts = coverage
    share = of / parts
    around = [max(0.0, share - 2 / accuracy), min(1.0, share + 2 / accuracy)]
    bracket = rows.groupBy(group).agg(F.count(value).alias("n"), F.percentile_approx(value, around, accuracy).alias("b"))
    k = F.floor((of * (F.col("n") + 1) + parts - 1) / parts)
    # With few rows the rank can lie outside the bracket, which then reaches to the ends.
    small = F.col("n") <= accuracy
    low = F.when(small, F.lit(float("-inf"))).otherwise(F.col("b")[0])
    high = F.when(small, F.lit(float("inf"))).otherwise(F.col("b")[1])
    bracket = bracket.select(F.col(group).alias("of"), k.alias("k"), low.alias("low"), high.alias("high"))

    near = rows.where(F.col(value).isNotNull()).join(bracket, F.col(group).eqNullSafe(F.col("of"))).where(F.col(value) <= F.col("high"))
    at = F.when(F.col(value) >= F.col("low"), F.col(value)).otherwise(F.lit(float("-inf")))  # all below the bracket are one entry
    counted = near.groupBy("of", "k", at.alias("at")).agg(F.count("*").alias("rows"))
    so_far = F.sum("rows").over(Window.partitionBy("of").orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
    reached = counted.withColumn("so_far", so_far).where("so_far >= k")
    return reached.groupBy(F.col("of").alias(group)).agg(F.min("at").alias("margin"))


def delay_prediction_intervals(scored: DataFrame, prediction: str, coverage: tuple[int, int] = (9, 10), seed: int = 7) -> DataFrame:
    """Each prediction with a range around it that holds the true delay in 90 % of a carrier's flights.

    Half of the rows, chosen by a seeded hash of file and line, tell how far predictions miss; the other half shows whether
    the ranges hold.  A carrier with too few rows to tell has no range.
    """
    part = F.when(split_bucket(seed, 2) == 0, "calibrate").otherwise("check")
    rows = scored.select("src_file", "src_line", "UniqueCarrier", part.alias("part"), LABEL, F.col(prediction).alias("prediction"))
    missed = rows.where("part = 'calibrate'").select("UniqueCarrier", F.abs(F.col(LABEL) - F.col("prediction")).alias("miss"))
    margins = ranked_value(missed, "UniqueCarrier", "miss", coverage)
    return rows.join(margins, "UniqueCarrier", "left").select(
        "src_file", "src_line", "UniqueCarrier", "part", LABEL, "prediction",
        (F.col("prediction") - F.col("margin")).alias("low"), (F.col("prediction") + F.col("margin")).alias("high"),
    )
