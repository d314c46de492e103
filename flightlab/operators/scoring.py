"""Scoring wheels-off messages with a saved linear delay model.

A linear model over L1-normalized features has a closed form per row:

    prediction = b + (sum_k beta_k x_k + beta[carrier] + beta[origin] + beta[dest])
                     / (3 + sum_k |x_k|)

because each one-hot block contributes exactly one entry of 1.0 to the vector
and to its L1 norm.  A code outside the learned vocabulary contributes 1.0 to
the norm with a coefficient of 0.  Scoring is therefore three equi-joins with
per-code coefficient tables (size bounded by the vocabularies, broadcast) and
one native arithmetic expression: no vectors and no Python on the hot path.
It works the same on a batch DataFrame and on a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlab.sources.schema import CATEGORICAL_COLUMNS, NUMERIC_FEATURES


def takeoff_model_columns(feed: DataFrame, *keep: str) -> DataFrame:
    """Map wheels-off message columns onto the modelling columns of a clean flight; ``keep`` names others to carry."""
    d = F.col("flight_date")
    return feed.select(
        "event_id",
        *keep,
        F.year(d).alias("Year"),
        F.month(d).alias("Month"),
        F.dayofmonth(d).alias("DayOfMonth"),
        (F.weekday(d) + 1).alias("DayOfWeek"),
        F.col("crs_dep_time").alias("CRSDepTime"),
        F.col("crs_arr_time").alias("CRSArrTime"),
        F.col("carrier").alias("UniqueCarrier"),
        F.col("flight_num").alias("FlightNum"),
        F.col("crs_elapsed_time").alias("CRSElapsedTime"),
        F.col("dep_delay").alias("DepDelay"),
        F.col("origin").alias("Origin"),
        F.col("dest").alias("Dest"),
        F.col("distance").alias("Distance"),
        F.col("taxi_out").alias("TaxiOut"),
    )


class LinearScorer:
    """Coefficients of a linear model over the flight feature vector, split by role."""

    def __init__(self, labels: dict[str, list[str]], coefficients: list[float], intercept: float):
        width = sum(len(v) for v in labels.values()) + len(NUMERIC_FEATURES)
        if len(coefficients) != width:
            raise ValueError(f"{len(coefficients)} coefficients for a {width}-slot vector")
        self.labels = labels
        self.intercept = float(intercept)
        self.category = {}
        pos = 0
        for c in CATEGORICAL_COLUMNS:
            self.category[c] = [(code, float(coefficients[pos + i])) for i, code in enumerate(labels[c])]
            pos += len(labels[c])
        self.numeric = {c: float(coefficients[pos + i]) for i, c in enumerate(NUMERIC_FEATURES)}

    @classmethod
    def from_models(cls, feature_pipeline, linear_model) -> "LinearScorer":
        """Build from a fitted (or loaded) feature pipeline and linear model."""
        labels = {}
        for stage in feature_pipeline.stages:
            if hasattr(stage, "labelsArray") and stage.getInputCol() in CATEGORICAL_COLUMNS:
                labels[stage.getInputCol()] = list(stage.labelsArray[0])
        return cls(labels, linear_model.coefficients.toArray().tolist(), linear_model.intercept)

    def coefficient_table(self, spark: SparkSession, column: str) -> DataFrame:
        return spark.createDataFrame(self.category[column], f"{column} string, coef_{column} double")

    def score(self, rows: DataFrame, prediction: str = "prediction") -> DataFrame:
        """Append the prediction; null when any mapped input is null."""
        spark = rows.sparkSession
        out = rows
        for c in CATEGORICAL_COLUMNS:
            # One row per learned code: bounded by the vocabulary, so it is broadcast.
            out = out.join(F.broadcast(self.coefficient_table(spark, c)), c, "left")
        linear = F.lit(0.0)
        norm = F.lit(float(len(CATEGORICAL_COLUMNS)))
        for c, beta in self.numeric.items():
            x = F.col(c).cast("double")
            linear = linear + F.lit(beta) * x
            norm = norm + F.abs(x)
        for c in CATEGORICAL_COLUMNS:
            linear = linear + F.coalesce(F.col(f"coef_{c}"), F.lit(0.0))
        inputs_present = F.lit(True)
        for c in NUMERIC_FEATURES + CATEGORICAL_COLUMNS:
            inputs_present = inputs_present & F.col(c).isNotNull()
        value = F.when(inputs_present, F.lit(self.intercept) + linear / norm)
        return out.withColumn(prediction, value).drop(*[f"coef_{c}" for c in CATEGORICAL_COLUMNS])


def score_takeoffs(feed: DataFrame, scorer: LinearScorer) -> DataFrame:
    """(event_id, prediction) for each distinct message id of the feed."""
    distinct = feed.dropDuplicates(["event_id"])
    return scorer.score(takeoff_model_columns(distinct)).select("event_id", "prediction")
