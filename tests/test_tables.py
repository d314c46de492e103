"""Keyed upserts, written tables and the end-to-end model queries on the small tables."""

import pytest
from pyspark.sql import functions as F

from flightlab.operators import upsert
from flightlab.plans import queries
from flightlab.plans.storage import new_output
from flightlab.sources.schema import MODEL_COLUMNS


def _rows(spark, values):
    # Made-up clean rows of two delivered files.
    schema = ", ".join(
        [f"{c} {'string' if c in ('UniqueCarrier', 'Origin', 'Dest') else 'int'}" for c in MODEL_COLUMNS]
        + ["src_file string", "src_line long", "loaded_at timestamp"]
    )
    out = []
    for f, line, delay, loaded in values:
        out.append((2008, 1, 2, 3, 900, 1100, "C1", 7, 120, delay, 5, "AAA", "BBB", 500, 10, f, line, loaded))
    return spark.createDataFrame(out, schema)


def test_file_upsert_replaces_and_is_idempotent(spark):
    import datetime as dt

    t1, t2 = dt.datetime(2008, 2, 1), dt.datetime(2008, 3, 1)
    target = new_output(spark, "test_upsert")
    first = _rows(spark, [("a.csv", 1, 10, t1), ("a.csv", 2, 20, t1), ("b.csv", 1, 30, t1)])
    upsert.merge_file_rows(first, target)
    upsert.merge_file_rows(first, target)
    assert upsert.read_file_keyed(spark, target).count() == 3
    redelivered = _rows(spark, [("a.csv", 1, 11, t2), ("a.csv", 3, 33, t2)])
    upsert.merge_file_rows(redelivered, target)
    got = {(r["src_file"], r["src_line"]): r["ArrDelay"] for r in upsert.read_file_keyed(spark, target).collect()}
    assert got == {("a.csv", 1): 11, ("a.csv", 2): 20, ("a.csv", 3): 33, ("b.csv", 1): 30}


def test_daily_upsert_counts_late_rows_once(spark):
    import datetime as dt

    target = new_output(spark, "test_daily")
    t = dt.datetime(2008, 2, 1)
    jan = _rows(spark, [("jan.csv", 1, 10, t), ("jan.csv", 2, 20, t)])
    late = _rows(spark, [("feb.csv", 9, 40, t)])
    upsert.merge_daily_batch(jan, target, "jan")
    upsert.merge_daily_batch(late, target, "feb")
    upsert.merge_daily_batch(late, target, "feb")
    row = upsert.read_daily(spark, target).first()
    assert (row["flights"], row["avg_arr_delay"], row["late_flights"]) == (3, pytest.approx(70 / 3), 2)
    compacted = new_output(spark, "test_daily_compact")
    upsert.compact_daily(spark, target, compacted)
    assert upsert.read_daily(spark, compacted).first()["flights"] == 3


def test_model_queries_end_to_end(spark, small_dir):
    summary = queries.delay_model_comparison(spark, small_dir).collect()
    assert [r["Algorithm"] for r in summary] == [
        "LINEAR REGRESSION", "GAUSSIAN LINEAR REGRESSION", "DECISION TREE REGRESSION", "RANDOM FOREST REGRESSION",
    ]
    assert all(r["RMSE"] >= 0 and (r["R2"] is None or r["R2"] <= 1) for r in summary)
    assert summary[0]["R2"] >= 0
    split = queries.train_test_split(spark, small_dir)
    test_rows = split.where("split = 'test'").count()
    comparison = queries.prediction_comparison(spark, small_dir)
    assert comparison.count() == test_rows
    train = queries.lasso_training_residuals(spark, small_dir)
    assert train.count() == split.count() - test_rows
    by_split = queries.model_metrics_by_split(spark, small_dir)
    test_metrics = {r["Algorithm"]: r for r in by_split.where("split = 'test'").collect()}
    for r in summary[1:]:
        assert r["RMSE"] == pytest.approx(test_metrics[r["Algorithm"]]["RMSE"])
    baseline = queries.mean_baseline_metrics(spark, small_dir).first()
    forest = test_metrics["RANDOM FOREST REGRESSION"]["RMSE"]
    assert forest < baseline["RMSE"]
    resid = queries.glm_training_residuals(spark, small_dir).agg(F.avg("devianceResiduals")).first()[0]
    assert abs(resid) < 1e-6


def test_coefficients_name_every_slot(spark, small_dir):
    names = queries.feature_slot_names(spark, small_dir)
    coefs = queries.glm_coefficients(spark, small_dir)
    assert coefs.count() == names.count() + 1
    assert coefs.join(names.withColumnRenamed("name", "feature"), "feature", "left_anti").collect()[0]["feature"] == "(intercept)"


def test_carrier_split_metrics_cover_every_row(spark, small_dir):
    per_carrier = queries.model_metrics_by_carrier_split(spark, small_dir)
    totals = {(r["Algorithm"], r["split"]): r["n"] for r in per_carrier.groupBy("Algorithm", "split").agg(F.sum("rows").alias("n")).collect()}
    split_sizes = {r["split"]: r["count"] for r in queries.train_test_split(spark, small_dir).groupBy("split").count().collect()}
    assert len(totals) == 8
    assert all(n == split_sizes[s] for (_, s), n in totals.items())


def test_hub_route_error_splits_the_test_rows(spark, small_dir):
    rows = queries.hub_route_error(spark, small_dir).collect()
    test_rows = queries.train_test_split(spark, small_dir).where("split = 'test'").count()
    by_model = {}
    for r in rows:
        by_model.setdefault(r["Algorithm"], []).append(r)
    assert len(by_model) == 4
    for group in by_model.values():
        assert {r["hub_route"] for r in group} == {True, False}
        assert sum(r["flights"] for r in group) == test_rows
        assert len({r["hub"] for r in group}) == 1
