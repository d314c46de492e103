"""Laws the model queries promise, checked on the smallest tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightlab.plans import queries


@pytest.fixture(scope="module")
def train_labels(spark, small_dir):
    split = queries._split_rows(spark, small_dir)
    return [r["ArrDelay"] for r in split.where("split = 'train'").select("ArrDelay").collect()]


def test_tree_predictions(spark, small_dir, train_labels):
    rows = queries.decision_tree_predictions(spark, small_dir).collect()
    values = {r["predictionDT"] for r in rows}
    assert len(values) <= 32
    assert all(min(train_labels) <= v <= max(train_labels) for v in values)
    assert len(rows) == queries.train_test_split(spark, small_dir).where("split = 'test'").count()


def test_forest_predictions(spark, small_dir, train_labels):
    df = queries.random_forest_predictions(spark, small_dir)
    rows = df.collect()
    assert all(min(train_labels) <= r["predictionRF"] <= max(train_labels) for r in rows)
    per_vector = df.groupBy(F.col("normFeatures").cast("string")).agg(
        F.countDistinct("predictionRF").alias("k")
    )
    assert per_vector.where("k > 1").count() == 0


def test_linear_residuals_center_on_zero(spark, small_dir, train_labels):
    sd = float(np.std(train_labels))
    lasso = [r["residuals"] for r in queries.lasso_training_residuals(spark, small_dir).collect()]
    glm = [r["devianceResiduals"] for r in queries.glm_training_residuals(spark, small_dir).collect()]
    assert len(lasso) == len(glm) == len(train_labels)
    assert abs(np.mean(lasso)) <= 1e-6 * sd
    assert abs(np.mean(glm)) <= 1e-9 * sd
    metrics = queries.lasso_training_metrics(spark, small_dir).first()
    assert metrics["rmse"] == pytest.approx(float(np.sqrt(np.mean(np.square(lasso)))))
    assert 0 <= metrics["r2"] <= 1


def test_lasso_predictions_are_affine(spark, small_dir):
    df = queries.lasso_test_predictions(spark, small_dir)
    per_vector = df.groupBy(F.col("normFeatures").cast("string")).agg(
        (F.max("predictionLR") - F.min("predictionLR")).alias("spread")
    )
    assert per_vector.where("spread > 1e-9").count() == 0
