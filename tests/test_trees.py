import random

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from flightlab.operators import models, trees


def _step_rows(n=900):
    # Made-up sparse rows: two slots with ten and five values, negative ones among them, and a label that follows both.
    rnd = random.Random(3)
    values = [(rnd.randint(-4, 5), rnd.randint(0, 4)) for _ in range(n)]
    return [(Vectors.sparse(6, [(i, float(v)) for i, v in ((1, a), (4, b)) if v]), 7 * a * a + 3 * b + rnd.randint(0, 2)) for a, b in values]


def test_tree_predicts_as_that_of_mllib(spark):
    df = spark.createDataFrame(_step_rows(), ["normFeatures", "ArrDelay"])
    mine, theirs = trees.grow(models.decision_tree(), df), models.decision_tree().fit(df)
    want = [r["predictionDT"] for r in theirs.transform(df).collect()]
    assert [r["predictionDT"] for r in mine.transform(df).collect()] == pytest.approx(want)
    assert mine.featureImportances.toArray() == pytest.approx(theirs.featureImportances.toArray())


@pytest.mark.parametrize("estimator", [models.decision_tree, models.random_forest])
def test_empty_slots_take_no_room(spark, estimator):
    estimator = estimator()
    # Made-up rows with two entries each in ten million slots.
    width = 10_000_000
    rows = [(Vectors.sparse(width, {i % 7: 1.0, width - 1 - i % 3: 0.5}), 10.0 * (i % 7) + i % 3) for i in range(3000)]
    df = spark.createDataFrame(rows, ["normFeatures", "ArrDelay"])
    scored = models.fit(estimator, df).transform(df).collect()
    labels = np.array([y for _, y in rows])
    errors = np.array([r[estimator.getPredictionCol()] for r in scored]) - labels
    assert np.mean(errors**2) < 0.5 * np.var(labels)


def test_equal_labels_make_a_single_leaf(spark):
    df = spark.createDataFrame([(Vectors.dense([float(i), 0.0]), 0.1) for i in range(50)], ["normFeatures", "ArrDelay"])
    tree = trees.grow(models.decision_tree(), df)
    assert tree.numNodes == 1 and tree.predict(Vectors.dense([1.0, 0.0])) == pytest.approx(0.1)


def test_vectors_without_entries_make_a_single_leaf(spark):
    df = spark.createDataFrame([(Vectors.sparse(3, {}), float(i)) for i in range(5)], ["normFeatures", "ArrDelay"])
    assert trees.grow(models.decision_tree(), df).predict(Vectors.sparse(3, {})) == pytest.approx(2.0)


def test_models_grown_together_equal_those_grown_alone(spark, monkeypatch):
    df = spark.createDataFrame(_step_rows(), ["normFeatures", "ArrDelay"]).coalesce(1)
    estimators = [models.decision_tree(), models.random_forest()]
    alone = [trees.grow(e, df).toDebugString.split("\n", 1)[1] for e in estimators]
    monkeypatch.setattr(models, "MAX_DENSE_BINS", 0)
    passes = []
    monkeypatch.setattr(trees, "sum_up", lambda *a, _sum_up=trees.sum_up: passes.append(a) or _sum_up(*a))
    together = models.fit_trees(estimators, df)
    assert [m.toDebugString.split("\n", 1)[1] for m in together] == alone
    assert len(passes) == 6  # one for each level, whatever the number of models
