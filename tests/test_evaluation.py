import pytest
from pyspark.ml.evaluation import RegressionEvaluator

from flightlab.operators import evaluation


def test_rmse_r2_small_case(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 5.0)], "y double, p double")
    assert evaluation.regression_rmse(df, "y", "p").first()["rmse"] == pytest.approx(1.154701, abs=1e-6)
    assert evaluation.regression_r2(df, "y", "p").first()["r2"] == pytest.approx(-1.0)


def test_constant_label_and_empty_input(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 1.0)], "y double, p double")
    assert evaluation.regression_r2(df, "y", "p").first()["r2"] is None
    empty = df.where("y > 5")
    row = evaluation.regression_rmse(empty, "y", "p").first()
    assert (row["rows"], row["rmse"]) == (0, None)


def test_nulls_are_left_out(spark):
    df = spark.createDataFrame([(1.0, None), (None, 2.0), (3.0, 5.0)], "y double, p double")
    row = evaluation.regression_rmse(df, "y", "p").first()
    assert (row["rows"], row["rmse"]) == (1, 2.0)


def test_matches_mllib_evaluator(spark):
    import random

    rnd = random.Random(3)
    rows = [(float(rnd.randint(-20, 90)), rnd.uniform(-20, 90)) for _ in range(500)]
    df = spark.createDataFrame(rows, "y double, p double")
    for metric, fn, col in (("rmse", evaluation.regression_rmse, "rmse"), ("r2", evaluation.regression_r2, "r2")):
        want = RegressionEvaluator(labelCol="y", predictionCol="p", metricName=metric).evaluate(df)
        assert fn(df, "y", "p").first()[col] == pytest.approx(want, rel=1e-12)


def test_metrics_by_split_and_worst(spark):
    # Made-up predictions of four models for five rows in two splits.
    rows = [
        ("f", i, s, y, y + 1.0, y - 2.0, y * 1.0, y + 0.5)
        for i, (s, y) in enumerate([("train", 1), ("train", 4), ("test", 2), ("test", 9), ("test", 9)])
    ]
    df = spark.createDataFrame(
        rows, "src_file string, src_line long, split string, ArrDelay int, predictionLR double, "
        "predictionGLR double, predictionDT double, predictionRF double",
    )
    got = {(r["Algorithm"], r["split"]): r for r in evaluation.metrics_by_split(df).collect()}
    assert len(got) == 8
    assert got[("LINEAR REGRESSION", "test")]["RMSE"] == pytest.approx(1.0)
    assert got[("GAUSSIAN LINEAR REGRESSION", "train")]["RMSE"] == pytest.approx(2.0)
    assert got[("DECISION TREE REGRESSION", "test")]["R2"] == pytest.approx(1.0)
    summary = evaluation.model_summary(evaluation.metrics_by_split(df)).collect()
    assert [r["Algorithm"] for r in summary] == [a for a, _ in evaluation.ALGORITHMS]
    worst = evaluation.worst_predictions(df, 2).where("Algorithm = 'GAUSSIAN LINEAR REGRESSION'").collect()
    assert [(r["rank"], r["src_line"]) for r in worst] == [(1, 0), (2, 1)]


def test_mean_baseline_closed_form(spark):
    rows = [("train", 1), ("train", 3), ("test", 0), ("test", 4), ("test", 8)]
    df = spark.createDataFrame(rows, "split string, ArrDelay int")
    r = evaluation.mean_baseline(df).first()
    assert r["train_mean"] == 2.0 and r["test_rows"] == 3
    sse = (0 - 2) ** 2 + (4 - 2) ** 2 + (8 - 2) ** 2
    assert r["RMSE"] == pytest.approx((sse / 3) ** 0.5)
    sst = (0 - 4) ** 2 + 0 + (8 - 4) ** 2
    assert r["R2"] == pytest.approx(1 - sse / sst)


def test_join_predictions_keeps_one_row_per_copy(spark):
    # Made-up scored rows: seven test rows in duplicate groups of 2, 2 and 3.
    keys = [("a", 1)] * 2 + [("b", 2)] * 2 + [("c", 3)] * 3
    lr = spark.createDataFrame([(f, l, 10, 1.5) for f, l in keys], "src_file string, src_line long, ArrDelay int, predictionLR double")
    glr = spark.createDataFrame([(f, l, 10, 2.5) for f, l in keys], "src_file string, src_line long, ArrDelay int, predictionGLR double")
    joined = evaluation.join_predictions(lr, glr, ["src_file", "src_line"])
    assert joined.count() == 7
    assert joined.columns == ["src_file", "src_line", "ArrDelay", "predictionLR", "predictionGLR"]
    naive = lr.join(glr.drop("ArrDelay"), ["src_file", "src_line"])
    assert naive.count() == 2 * 2 + 2 * 2 + 3 * 3
