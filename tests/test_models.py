import random

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from flightlab.operators import models
from flightlab.operators.scoring import LinearScorer


def _frame(spark, n=400, seed=7):
    # Made-up regression rows: three features, a noisy linear label.
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        x = [rnd.uniform(0, 1), rnd.uniform(-2, 2), rnd.choice([0.0, 1.0])]
        y = 3 + 2 * x[0] - 1.5 * x[1] + 4 * x[2] + rnd.gauss(0, 0.5)
        rows.append((Vectors.dense(x), float(y)))
    return spark.createDataFrame(rows, ["normFeatures", "ArrDelay"]), rows


def test_glm_matches_ridge_closed_form(spark):
    df, rows = _frame(spark)
    X = np.array([r[0].toArray() for r in rows])
    y = np.array([r[1] for r in rows])
    xc, yc = X - X.mean(0), y - y.mean()
    C = xc.T @ xc / len(y)
    c = xc.T @ yc / len(y)
    lam = 1.0
    beta = np.linalg.solve(C + (lam / y.std()) * np.diag(X.var(0)), c)
    model = models.fit(models.gaussian_glm(), df)
    assert model.coefficients.toArray() == pytest.approx(beta, rel=1e-6, abs=1e-9)
    assert model.intercept == pytest.approx(y.mean() - beta @ X.mean(0), rel=1e-6)


def test_lasso_single_feature_soft_threshold(spark):
    rnd = random.Random(1)
    rows = [(Vectors.dense([x]), 5.0 * x + rnd.gauss(0, 1)) for x in [rnd.uniform(0, 3) for _ in range(300)]]
    df = spark.createDataFrame(rows, ["normFeatures", "ArrDelay"])
    x = np.array([r[0][0] for r in rows])
    y = np.array([r[1] for r in rows])
    cov = ((x - x.mean()) * (y - y.mean())).mean()
    sx = x.std()
    beta = np.sign(cov) * max(abs(cov) - 1.0 * sx, 0) / sx**2
    model = models.fit(models.lasso(max_iter=100), df)
    assert model.coefficients[0] == pytest.approx(beta, rel=1e-6)
    resid = y - (model.intercept + model.coefficients[0] * x)
    assert abs(resid.mean()) < 1e-6 * y.std()


def test_stump_matches_brute_force(spark):
    rnd = random.Random(5)
    data = [(rnd.randint(1, 30), rnd.randint(-20, 60)) for _ in range(300)] + [(None, 3), (4, None)]
    df = spark.createDataFrame(data, "TaxiOut int, ArrDelay int")
    pts = [(x, y) for x, y in data if x is not None and y is not None]
    values = sorted({x for x, _ in pts})
    best = None
    for a, b in zip(values, values[1:]):
        t = (a + b) / 2
        left = [y for x, y in pts if x <= t]
        right = [y for x, y in pts if x > t]
        sse = sum((v - np.mean(left)) ** 2 for v in left) + sum((v - np.mean(right)) ** 2 for v in right)
        if best is None or sse < best[0] - 1e-9:
            best = (sse, t, len(left), len(right), np.mean(left), np.mean(right))
    got = models.best_stump(df, "TaxiOut").first()
    assert (got["threshold"], got["left_rows"], got["right_rows"]) == best[1:4]
    assert got["left_mean"] == pytest.approx(best[4]) and got["right_mean"] == pytest.approx(best[5])


def test_tree_and_forest_properties(spark):
    df, rows = _frame(spark, n=600)
    labels = [r[1] for r in rows]
    tree = models.fit(models.decision_tree(), df)
    forest = models.fit(models.random_forest(), df)
    assert tree.depth <= 5 and forest.getNumTrees == 20
    scored = forest.transform(tree.transform(df)).collect()
    assert len({r["predictionDT"] for r in scored}) <= 32
    assert all(min(labels) <= r["predictionRF"] <= max(labels) for r in scored)
    first = scored[0]
    mean_of_trees = np.mean([t.predict(first["normFeatures"]) for t in forest.trees])
    assert first["predictionRF"] == pytest.approx(mean_of_trees)
    mse_forest = np.mean([(r["predictionRF"] - r["ArrDelay"]) ** 2 for r in scored])
    assert mse_forest < np.var(labels)


def test_scorer_equals_glm_transform(spark):
    # Made-up clean flights with three codes per categorical column.
    from flightlab.operators.features import feature_pipeline, learn_vocabulary
    from flightlab.sources.schema import NUMERIC_FEATURES

    rnd = random.Random(9)
    cols = ["UniqueCarrier", "Origin", "Dest"] + NUMERIC_FEATURES + ["ArrDelay"]
    rows = []
    for _ in range(300):
        nums = [rnd.randint(1, 50) for _ in NUMERIC_FEATURES]
        rows.append((rnd.choice("ABC"), rnd.choice(["X", "Y", "NA"]), rnd.choice(["P", "Q"]), *nums, rnd.randint(-10, 80)))
    df = spark.createDataFrame(rows, ", ".join(f"{c} {'string' if i < 3 else 'int'}" for i, c in enumerate(cols)))
    vocab = learn_vocabulary(df)
    pipe = feature_pipeline(vocab).fit(df.limit(0))
    feats = pipe.transform(df)
    glm = models.fit(models.gaussian_glm(), feats)
    scorer = LinearScorer.from_models(pipe, glm)
    want = [r["predictionGLR"] for r in glm.transform(feats).collect()]
    got = [r["prediction"] for r in scorer.score(df).collect()]
    assert got == pytest.approx(want, rel=1e-9, abs=1e-9)
    unseen = df.limit(1).withColumn("Origin", F.lit("unknown"))
    row = scorer.score(unseen).first()
    x = [row[c] for c in NUMERIC_FEATURES]
    norm = 3 + sum(abs(v) for v in x)
    betas = scorer.numeric
    expected = scorer.intercept + (
        sum(betas[c] * row[c] for c in NUMERIC_FEATURES)
        + dict(scorer.category["UniqueCarrier"])[row["UniqueCarrier"]]
        + dict(scorer.category["Dest"])[row["Dest"]]
    ) / norm
    assert row["prediction"] == pytest.approx(expected)
    nulls = df.limit(1).withColumn("DepDelay", F.lit(None).cast("int"))
    assert scorer.score(nulls).first()["prediction"] is None


@pytest.mark.parametrize("blocks", [1, 3, 256])
def test_stump_block_count_does_not_change_result(spark, blocks):
    rnd = random.Random(11)
    data = [(rnd.choice([1, 2, 2, 5, 9, 40, 41, 300]), rnd.randint(-30, 90)) for _ in range(400)]
    df = spark.createDataFrame(data, "TaxiOut int, ArrDelay int")
    want = tuple(models.best_stump(df, "TaxiOut", blocks=1).first())
    assert tuple(models.best_stump(df, "TaxiOut", blocks=blocks).first()) == want


def test_stump_tells_nearly_equal_splits_apart(spark):
    # Made-up sums near 10^15: both outer splits gain the same, or one minute more on one side.
    big = 10**9
    rows = [(v, y) for v, y in [(1, -big), (2, 0), (3, 0), (4, big)] for _ in range(50)]
    frame = "TaxiOut int, ArrDelay int"
    assert models.best_stump(spark.createDataFrame(rows, frame), "TaxiOut").first()["threshold"] == 1.5
    later = [*rows[:-1], (4, big + 1)]
    assert models.best_stump(spark.createDataFrame(later, frame), "TaxiOut").first()["threshold"] == 3.5


def test_stump_without_gain_takes_the_smallest_threshold(spark):
    df = spark.createDataFrame([(v, 7) for v in (5, 1, 3, 3, 9)], "TaxiOut int, ArrDelay int")
    assert tuple(models.best_stump(df, "TaxiOut").first()) == (2.0, 1, 4, 7.0, 7.0)


def test_stump_needs_two_values(spark):
    df = spark.createDataFrame([(4, 1), (4, 3)], "TaxiOut int, ArrDelay int")
    assert models.best_stump(df, "TaxiOut").count() == 0


def test_importance_by_source_sums_slots(spark):
    # Made-up importances of a five-slot vector.
    imp = spark.createDataFrame([(0, 0.1), (1, 0.2), (2, 0.3), (3, 0.0), (4, 0.4)], "slot int, importance double")
    slots = spark.createDataFrame(
        [(0, "UniqueCarrier", "UniqueCarrier=a"), (1, "UniqueCarrier", "UniqueCarrier=b"), (2, "Origin", "Origin=x"),
         (3, "Dest", "Dest=y"), (4, "TaxiOut", "TaxiOut")],
        "slot int, source string, name string",
    )
    got = {r["source"]: (r["slots"], r["importance"]) for r in models.importance_by_source(imp, slots).collect()}
    assert got == {"UniqueCarrier": (2, pytest.approx(0.3)), "Origin": (1, 0.3), "Dest": (1, 0.0), "TaxiOut": (1, 0.4)}
