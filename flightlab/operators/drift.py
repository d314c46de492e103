"""How far new model inputs have moved from the flights that the models learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlab.sources.schema import CATEGORICAL_COLUMNS, LABEL, MODEL_COLUMNS

MODEL_INPUTS = [c for c in MODEL_COLUMNS if c != LABEL]


def count_values(rows: DataFrame, columns: list[str], *keys: str) -> DataFrame:
    """(keys, input, value, n): how often each value of each column occurs, as text; a missing value counts too."""
    entries = [F.struct(F.lit(c).alias("input"), F.col(c).cast("string").alias("value")) for c in columns]
    return rows.select(*keys, F.inline(F.array(*entries))).groupBy(*keys, "input", "value").agg(F.count("*").alias("n"))


def input_drift(messages: DataFrame, learned: DataFrame, columns: list[str] = MODEL_INPUTS, codes: list[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """(period, input, messages, missing, drift): each period's messages against all ``learned`` rows.

    For a column of codes, drift is half the sum of the differences between the shares of all codes.  For a column of whole
    numbers it is the greatest difference between the two cumulative distributions.  It is null if either side has no value.

    Both tables are reduced to counts of distinct values before anything is joined or sorted.  The learned distribution is not
    repeated for every period: codes that a period lacks follow from those it has, and between two numbers of a period the greatest
    difference lies at the first or just before the second.
    """
    new = count_values(messages, columns, "period")
    old = count_values(learned, columns).where("value IS NOT NULL")

    number = F.when(~F.col("input").isin(codes), F.col("value").try_cast("long"))
    in_order = Window.partitionBy("input").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    met = old.unionByName(new.where("value IS NOT NULL").select("input", "value", F.lit(0).cast("long").alias("n")))
    reference = (
        met.groupBy("input", "value").agg(F.sum("n").alias("old_n")).withColumn("number", number)
        .withColumns({"old_upto": F.sum("old_n").over(in_order), "old_all": F.sum("old_n").over(Window.partitionBy("input"))})
    )

    of_period = Window.partitionBy("period", "input")
    upto = of_period.orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    counted = F.when(F.col("value").isNotNull(), F.col("n"))
    both = new.join(reference, ["input", "value"], "left").withColumns(
        {"new_upto": F.sum(counted).over(upto), "new_all": F.sum(counted).over(of_period)}
    )

    def apart(new_rows, old_rows):
        return F.abs(F.try_divide(new_rows, F.col("new_all")) - F.try_divide(old_rows, F.col("old_all")))

    n, old_n = F.col("n"), F.col("old_n")
    steps = F.greatest(apart(F.col("new_upto"), F.col("old_upto")), apart(F.col("new_upto") - n, F.col("old_upto") - old_n))
    shared = F.when(F.col("old_all") > 0, F.least(n / F.col("new_all"), old_n / F.col("old_all")))
    codes_apart = F.when(F.sum(shared).isNotNull(), F.greatest(F.lit(0.0), 1 - F.sum(shared)))
    return both.groupBy("period", "input").agg(
        F.coalesce(F.sum(counted), F.lit(0)).alias("messages"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), n)), F.lit(0)).alias("missing"),
        F.when(F.col("input").isin(codes), codes_apart).otherwise(F.max(steps)).alias("drift"),
    )
