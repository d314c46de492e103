"""Coefficient tables of the two linear models against their stated objectives (all clean flights)."""

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array

from flightlab.operators import models
from flightlab.plans import queries


@pytest.fixture(scope="module")
def design(spark, small_dir):
    rows = queries._feature_set(spark, small_dir).rows.select(
        vector_to_array("normFeatures").alias("x"), "ArrDelay"
    ).collect()
    X = np.array([r["x"] for r in rows])
    y = np.array([float(r["ArrDelay"]) for r in rows])
    return X, y


def _coefficients(df, names):
    got = {r["feature"]: r["coefficient"] for r in df.collect()}
    return np.array([got[n] for n in names]), got["(intercept)"]


def test_glm_coefficients_are_the_unique_ridge_minimum(spark, small_dir, design):
    X, y = design
    names = queries._feature_set(spark, small_dir).slot_names
    beta, b = _coefficients(queries.glm_coefficients(spark, small_dir), names)
    s = X.std(0)
    live = s > 0
    xc, yc = X[:, live] - X[:, live].mean(0), y - y.mean()
    C = xc.T @ xc / len(y)
    c = xc.T @ yc / len(y)
    want = np.zeros(X.shape[1])
    want[live] = np.linalg.solve(C + (1.0 / y.std()) * np.diag(s[live] ** 2), c)
    assert np.abs(beta - want).max() <= 1e-6 * max(1.0, np.abs(want).max())
    assert b == pytest.approx(y.mean() - want @ X.mean(0), rel=1e-6, abs=1e-6)


def _lasso_objective(X, y, beta, b):
    r = y - b - X @ beta
    return (r @ r) / (2 * len(y)) + 1.0 * np.sum(X.std(0) * np.abs(beta))


def test_lasso_coefficients_reach_the_minimum_within_a_tenth_percent(spark, small_dir, design):
    X, y = design
    names = queries._feature_set(spark, small_dir).slot_names
    beta, b = _coefficients(queries.lasso_coefficients(spark, small_dir), names)
    converged = models.fit(models.lasso(max_iter=500), queries._split_rows(spark, small_dir))
    best = _lasso_objective(X, y, converged.coefficients.toArray(), converged.intercept)
    got = _lasso_objective(X, y, beta, b)
    assert got <= best * 1.001
    assert np.all(beta[X.std(0) == 0] == 0)
    mean_prediction = (b + X @ beta).mean()
    assert mean_prediction == pytest.approx(y.mean(), rel=1e-3)
