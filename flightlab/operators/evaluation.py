"""Regression metrics and model comparison tables.

Metrics are computed as plain aggregates (count, sum of squared errors,
population variance of the label) so that all models and splits are measured in
one scan: predictions of the four models are columns of the same rows, and the
per-model results are unpivoted only after aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlab.sources.schema import LABEL

# Report names of the four models and the prediction column each writes.
ALGORITHMS = [
    ("LINEAR REGRESSION", "predictionLR"),
    ("GAUSSIAN LINEAR REGRESSION", "predictionGLR"),
    ("DECISION TREE REGRESSION", "predictionDT"),
    ("RANDOM FOREST REGRESSION", "predictionRF"),
]


def _sq_err(label: str, prediction: str) -> Column:
    d = F.col(prediction).cast("double") - F.col(label).cast("double")
    return d * d


def metric_aggs(label: str, prediction: str, prefix: str = "") -> list[Column]:
    """Aggregates from which RMSE and R2 follow: pairs, SSE and label variance."""
    both = F.col(label).isNotNull() & F.col(prediction).isNotNull()
    y = F.when(both, F.col(label).cast("double"))
    return [
        F.count_if(both).alias(f"{prefix}n"),
        F.sum(F.when(both, _sq_err(label, prediction))).alias(f"{prefix}sse"),
        F.var_pop(y).alias(f"{prefix}var"),
        F.sum(F.when(both, F.col(prediction).cast("double") - F.col(label).cast("double"))).alias(
            f"{prefix}err"
        ),
    ]


def rmse_of(prefix: str = "") -> Column:
    n = F.col(f"{prefix}n")
    return F.when(n > 0, F.sqrt(F.col(f"{prefix}sse") / n))


def r2_of(prefix: str = "") -> Column:
    """1 - SSE / SST with SST = n * var_pop(label); null for constant labels or no pairs."""
    n, var = F.col(f"{prefix}n"), F.col(f"{prefix}var")
    return F.when((n > 0) & (var > 0), 1 - F.col(f"{prefix}sse") / (n * var))


def regression_rmse(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: pairs used and root mean squared error (null rows left out)."""
    return df.agg(*metric_aggs(label, prediction)).select(
        F.col("n").alias("rows"), rmse_of().alias("rmse")
    )


def regression_r2(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: coefficient of determination, null when undefined."""
    return df.agg(*metric_aggs(label, prediction)).select(r2_of().alias("r2"))


def _unpivot_metrics(wide: DataFrame, keys: list[str], algorithms=ALGORITHMS, carry=()) -> DataFrame:
    per_model = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("Algorithm"),
                    F.col(f"m{i}_n").alias("rows"),
                    rmse_of(f"m{i}_").alias("RMSE"),
                    r2_of(f"m{i}_").alias("R2"),
                    F.try_divide(F.col(f"m{i}_err"), F.col(f"m{i}_n")).alias("mean_error"),
                )
                for i, (name, _) in enumerate(algorithms)
            ]
        )
    ).alias("m")
    return wide.select(*keys, *carry, per_model).select(*keys, *carry, "m.*")


def metrics_by(
    df: DataFrame, keys: list[str], label: str = LABEL, algorithms=ALGORITHMS, extra: dict | None = None
) -> DataFrame:
    """(keys..., Algorithm, rows, RMSE, R2, mean_error) for every model, from one aggregation.

    ``extra`` maps names to further aggregates computed in the same pass.
    """
    aggs = []
    for i, (_, col) in enumerate(algorithms):
        aggs += metric_aggs(label, col, prefix=f"m{i}_")
    extra = extra or {}
    aggs += [a.alias(n) for n, a in extra.items()]
    wide = df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)
    return _unpivot_metrics(wide, keys, algorithms, carry=list(extra))


def metrics_by_split(predictions: DataFrame) -> DataFrame:
    """RMSE and R2 of all four models on both splits: eight rows."""
    return metrics_by(predictions, ["split"]).select("Algorithm", "split", "rows", "RMSE", "R2")


def model_summary(by_split: DataFrame, measures: Sequence[str] = ("RMSE", "R2")) -> DataFrame:
    """The four-row comparison: the lasso measured on training rows, the others on test rows."""
    chosen = (F.col("Algorithm") == "LINEAR REGRESSION") & (F.col("split") == "train") | (
        (F.col("Algorithm") != "LINEAR REGRESSION") & (F.col("split") == "test")
    )
    return in_summary_order(by_split.where(chosen).select("Algorithm", *measures))


def in_summary_order(summary: DataFrame) -> DataFrame:
    """The summary's rows in the fixed order of the models; a table read back has no order of its own."""
    return summary.orderBy(F.array_position(F.array(*[F.lit(a) for a, _ in ALGORITHMS]), F.col("Algorithm")))


def error_by(predictions: DataFrame, keys: list[str]) -> DataFrame:
    """Test error of every model per group: flights, RMSE, mean error (prediction - label)."""
    return metrics_by(predictions, keys).select(
        "Algorithm", *keys, F.col("rows").alias("flights"), "RMSE", "mean_error"
    )


def monthly_error_drift(predictions: DataFrame) -> DataFrame:
    """Test RMSE and mean label per model and flight month."""
    drift = metrics_by(predictions, ["Year", "Month"], extra={"mean_label": F.avg(LABEL)})
    return drift.select("Algorithm", "Year", "Month", F.col("rows").alias("flights"), "RMSE", "mean_label")


def long_predictions(predictions: DataFrame, keep: list[str], algorithms=ALGORITHMS) -> DataFrame:
    """One row per (row, model): the prediction columns unpivoted into (Algorithm, prediction)."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(n).alias("Algorithm"), F.col(c).alias("prediction")) for n, c in algorithms])
    ).alias("p")
    return predictions.select(*keep, pairs).select(*keep, "p.Algorithm", "p.prediction")


def worst_predictions(predictions: DataFrame, k: int = 20) -> DataFrame:
    """The k test rows each model misses by the most minutes.

    ``row_number() <= k`` lets Spark keep only the local top k per task before the
    shuffle (window group limit), so each model's group shrinks to k rows per task.
    """
    long = long_predictions(predictions, ["src_file", "src_line", LABEL]).withColumn(
        "abs_error", F.abs(F.col("prediction") - F.col(LABEL))
    )
    w = Window.partitionBy("Algorithm").orderBy(
        F.col("abs_error").desc(), F.col("src_file").asc(), F.col("src_line").asc()
    )
    return (
        long.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("Algorithm", F.col("rank").cast("int"), "src_file", "src_line", LABEL, "prediction", "abs_error")
    )


def join_predictions(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Put two separately scored prediction tables side by side, one row per scored row.

    Rows sharing ``keys`` (copies of a line, such as a file loaded twice) are
    numbered within their key on both sides and paired by that number, so k copies
    give k rows, not k squared.  The numbering window holds one key's copies, so
    ``keys`` should identify a line up to its copies.
    """
    w = Window.partitionBy(*keys).orderBy(*keys)
    a = left.withColumn("_copy", F.row_number().over(w))
    b = right.withColumn("_copy", F.row_number().over(w))
    shared = [c for c in right.columns if c in left.columns and c not in keys]
    return a.join(b.drop(*shared), [*keys, "_copy"], "inner").drop("_copy")


# Predicted minutes of delay at which a warning could be given.
WARNING_THRESHOLDS = [0, 5, 10, 15, 20, 30, 45, 60]


def late_warning_curve(predictions: DataFrame, thresholds: Sequence[int] = WARNING_THRESHOLDS, late: int = 15) -> DataFrame:
    """How well each model warns of arrivals ``late`` or more minutes late, per warning threshold.

    Each prediction is first reduced to the number of thresholds it reaches, so the rows are
    counted in one pass into a few cells per model; the curve then adds up those cells.
    """
    reached = sum(((F.col("prediction") >= t).cast("int") for t in thresholds), F.lit(0))
    cells = (
        long_predictions(predictions, [LABEL])
        .groupBy("Algorithm", reached.alias("reached"), (F.col(LABEL) >= late).alias("late"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    curve = cells.select("*", F.posexplode(F.array(*[F.lit(t) for t in sorted(thresholds)])).alias("step", "warn_at"))
    warned = F.col("reached") > F.col("step")

    def flights(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return (
        curve.groupBy("Algorithm", "warn_at")
        .agg(
            flights(warned & F.col("late")).alias("hits"),
            flights(warned & ~F.col("late")).alias("false_alarms"),
            flights(~warned & F.col("late")).alias("misses"),
            flights(~warned & ~F.col("late")).alias("quiet"),
        )
        .withColumn("precision", F.try_divide("hits", F.col("hits") + F.col("false_alarms")))
        .withColumn("recall", F.try_divide("hits", F.col("hits") + F.col("misses")))
    )


RESIDUAL_QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def residual_quantiles(predictions: DataFrame, qs=RESIDUAL_QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of each model's residuals (label - prediction)."""
    long = long_predictions(predictions, [LABEL]).withColumn(
        "residual", F.col(LABEL).cast("double") - F.col("prediction")
    )
    per_model = long.groupBy("Algorithm").agg(F.percentile_approx("residual", qs, accuracy).alias("v"))
    return per_model.select(
        "Algorithm",
        F.posexplode("v").alias("i", "value"),
    ).select("Algorithm", F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"), "value")


def mean_baseline(split_rows: DataFrame, label: str = LABEL) -> DataFrame:
    """Error of predicting the training mean for every test row, from one scan.

    With c the training mean and the test label's mean m and variance v:
    SSE = n (v + (m - c)^2), so RMSE and R2 need no second pass.
    """
    y = F.col(label).cast("double")
    is_train, is_test = F.col("split") == "train", F.col("split") == "test"
    agg = split_rows.agg(
        F.avg(F.when(is_train, y)).alias("train_mean"),
        F.count_if(is_test).alias("test_rows"),
        F.avg(F.when(is_test, y)).alias("m"),
        F.var_pop(F.when(is_test, y)).alias("v"),
    )
    gap2 = (F.col("m") - F.col("train_mean")) * (F.col("m") - F.col("train_mean"))
    return agg.select(
        "train_mean",
        "test_rows",
        F.when(F.col("test_rows") > 0, F.sqrt(F.col("v") + gap2)).alias("RMSE"),
        F.when(F.col("v") > 0, 1 - (F.col("v") + gap2) / F.col("v")).alias("R2"),
    )
