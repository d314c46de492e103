"""Arrival-delay regressors and their inspection tables.

The four models are MLlib estimators fitted on ``normFeatures``: a lasso (pure
L1 linear regression), a Gaussian GLM with an L2 penalty (ridge), a regression
tree and a random forest.  MLlib fits the linear ones, and the trees on small tables; on
larger ones ``trees`` grows them.  This module fixes the hyperparameters, seeds and
output column names, and turns fitted models into DataFrames (coefficients, forest
nodes, objective history).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from fractions import Fraction

from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GeneralizedLinearRegression,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlab.operators import trees
from flightlab.plans.storage import materialize
from flightlab.sources.schema import LABEL

FEATURES = "normFeatures"
# Seeds the JVM estimators use when none is set (the hash of their class names),
# passed explicitly so fits from Python match fits from Scala or Java.
TREE_SEED = 926680331
FOREST_SEED = 235498149
# Rows times slots up to which MLlib fits the trees (256 MB of bin numbers).
MAX_DENSE_BINS = 1 << 26
TREE_ESTIMATORS = (DecisionTreeRegressor, RandomForestRegressor)


def _require_rows(df: DataFrame) -> None:
    if df.isEmpty():
        raise ValueError("no training rows: cleaning removed every flight")


def lasso(max_iter: int = 10, reg_param: float = 1.0, label: str = LABEL) -> LinearRegression:
    """Linear regression with a pure L1 penalty on standardized coefficients, with intercept."""
    return LinearRegression(
        featuresCol=FEATURES,
        labelCol=label,
        predictionCol="predictionLR",
        maxIter=max_iter,
        regParam=reg_param,
        elasticNetParam=1.0,
        standardization=True,
        fitIntercept=True,
    )


def gaussian_glm(max_iter: int = 10, reg_param: float = 1.0, label: str = LABEL) -> GeneralizedLinearRegression:
    """Gaussian GLM, identity link, L2 penalty (ridge regression solved by IRLS)."""
    return GeneralizedLinearRegression(
        featuresCol=FEATURES,
        labelCol=label,
        predictionCol="predictionGLR",
        family="gaussian",
        link="identity",
        maxIter=max_iter,
        regParam=reg_param,
        fitIntercept=True,
    )


def decision_tree(seed: int = TREE_SEED, label: str = LABEL) -> DecisionTreeRegressor:
    """Variance-split regression tree: depth 5, 32 bins, at least one row per child."""
    return DecisionTreeRegressor(
        featuresCol=FEATURES,
        labelCol=label,
        predictionCol="predictionDT",
        maxDepth=5,
        maxBins=32,
        minInstancesPerNode=1,
        minInfoGain=0.0,
        impurity="variance",
        cacheNodeIds=True,
        seed=seed,
    )


def random_forest(seed: int = FOREST_SEED, label: str = LABEL) -> RandomForestRegressor:
    """Mean of 20 bootstrapped variance trees, one third of the features per split."""
    return RandomForestRegressor(
        featuresCol=FEATURES,
        labelCol=label,
        predictionCol="predictionRF",
        numTrees=20,
        maxDepth=5,
        maxBins=32,
        minInstancesPerNode=1,
        minInfoGain=0.0,
        impurity="variance",
        bootstrap=True,
        subsamplingRate=1.0,
        featureSubsetStrategy="onethird",
        # Keeps each row's node between passes instead of re-walking the trees;
        # the fitted trees are the same.
        cacheNodeIds=True,
        seed=seed,
    )


def tuning_grid() -> list[tuple]:
    """(estimator, parameter, values to try, ascending) of the four models in report order."""
    penalties, depths = [0.01, 0.1, 1.0], [3, 5, 7]
    return [
        (lasso(), "regParam", penalties),
        (gaussian_glm(), "regParam", penalties),
        (decision_tree(), "maxDepth", depths),
        (random_forest(), "maxDepth", depths),
    ]


def fit(estimator, train: DataFrame):
    if isinstance(estimator, TREE_ESTIMATORS):
        return fit_trees([estimator], train)[0]
    _require_rows(train)
    return estimator.fit(train)


def fit_trees(estimators: list, train: DataFrame) -> list:
    """Fit trees and forests on the same rows; on large tables they are grown together."""
    _require_rows(train)
    # MLlib keeps a bin number for every row and slot; while these are few, its own fit is quicker.
    if train.count() * train.select(estimators[0].getFeaturesCol()).first()[0].size > MAX_DENSE_BINS:
        return trees.grow_together(estimators, train)
    with ThreadPoolExecutor(max_workers=len(estimators)) as pool:
        return list(pool.map(lambda estimator: estimator.fit(train), estimators))


def linear_coefficients(spark: SparkSession, model, names: list[str]) -> DataFrame:
    """(feature, coefficient) per named slot plus one '(intercept)' row."""
    coefs = model.coefficients.toArray().tolist()
    if len(coefs) != len(names):
        raise ValueError(f"{len(coefs)} coefficients for {len(names)} slot names")
    rows = list(zip(names, [float(c) for c in coefs])) + [("(intercept)", float(model.intercept))]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def objective_history(spark: SparkSession, model) -> DataFrame:
    """Objective value after each solver iteration of a linear model (iteration 0 = start)."""
    hist = list(model.summary.objectiveHistory)
    return spark.createDataFrame(
        [(i, float(v)) for i, v in enumerate(hist)], "iteration int, objective double"
    )


def forest_nodes(spark: SparkSession, model_path: str) -> DataFrame:
    """Node table of a saved tree ensemble: one row per node of every tree.

    MLlib saves ensembles as a Parquet node table; reading it back gives the
    split feature, threshold and leaf value of every node as a DataFrame.
    """
    nodes = spark.read.parquet(f"{model_path}/data")
    return nodes.select(
        F.col("treeID").cast("int").alias("tree"),
        F.col("nodeData.id").alias("node"),
        (F.col("nodeData.leftChild") < 0).alias("is_leaf"),
        F.when(F.col("nodeData.leftChild") >= 0, F.col("nodeData.split.featureIndex")).alias("feature_index"),
        F.when(
            F.col("nodeData.leftChild") >= 0, F.col("nodeData.split.leftCategoriesOrThreshold")[0]
        ).alias("threshold"),
        F.col("nodeData.prediction").alias("prediction"),
        F.col("nodeData.gain").alias("gain"),
        F.col("nodeData.rawCount").alias("rows"),
        F.col("nodeData.leftChild").alias("left_child"),
        F.col("nodeData.rightChild").alias("right_child"),
    )


def feature_importances(spark: SparkSession, model, names: list[str]) -> DataFrame:
    """Per-slot importance of a tree ensemble, summing to 1 over slots."""
    imp = model.featureImportances.toArray().tolist()
    return spark.createDataFrame(
        [(i, names[i], float(v)) for i, v in enumerate(imp)], "slot int, name string, importance double"
    )


def importance_by_source(importances: DataFrame, slots: DataFrame) -> DataFrame:
    """Ensemble importance summed per source column of the feature vector.

    ``slots`` is the (slot, source, name) table, one row per vector position, so
    both inputs are bounded by the vector width.
    """
    joined = importances.select("slot", "importance").join(F.broadcast(slots.select("slot", "source")), "slot")
    return joined.groupBy("source").agg(
        F.count(F.lit(1)).alias("slots"),
        F.sum("importance").alias("importance"),
        F.max("importance").alias("max_slot_importance"),
    )


STUMP_SCHEMA = "threshold double, left_rows bigint, right_rows bigint, left_mean double, right_mean double"


def best_stump(df: DataFrame, feature: str, label: str = LABEL, blocks: int = 256) -> DataFrame:
    """Exact depth-one regression tree on one numeric feature, for a label of whole numbers.

    Candidate thresholds are midpoints between consecutive distinct values; the
    chosen one minimizes the total within-leaf squared error (smaller threshold on
    ties).  Rows are first reduced to one (count, sum) row per distinct value by
    partial aggregation.  Running sums over the distinct values are then computed in
    two levels so that no window sees all values: values are cut into ``blocks``
    equal-width value ranges, sums run within each block, and each block adds the
    totals of the blocks before it (a window over at most ``blocks`` rows, broadcast
    back).

    With n rows of sum s, of which l rows of sum t go left, a split lowers the error by
    ``(t n - s l)^2 / (n l (n - l))``.  Sums are whole numbers, so splits that look equal in
    floating point are told apart exactly.  Only those reach the driver, one at a time.
    """
    spark = df.sparkSession
    per_value = materialize(
        df.where(F.col(feature).isNotNull() & F.col(label).isNotNull())
        .groupBy(F.col(feature).cast("double").alias("v"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(label).cast("decimal(19,0)")).cast("decimal(25,0)").alias("s")),
        "sums_by_value",
    )
    lo, hi, tn, ts = per_value.agg(F.min("v"), F.max("v"), F.sum("n"), F.sum("s")).first()
    if lo is None or lo == hi:
        return spark.createDataFrame([], STUMP_SCHEMA)
    width = (hi - lo) / blocks
    block = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)).cast("int"), F.lit(blocks - 1))
    values = per_value.withColumn("block", block)

    in_block = Window.partitionBy("block").orderBy("v")
    upto = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = values.select(
        "block",
        "v",
        F.lead("v").over(in_block).alias("next_in_block"),
        F.sum("n").over(upto).alias("cn"),
        F.sum("s").over(upto).alias("cs"),
    )
    # At most ``blocks`` rows: the ordered window and the broadcast stay bounded.
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    per_block = values.groupBy("block").agg(F.sum("n").alias("bn"), F.sum("s").alias("bs"), F.min("v").alias("first_v"))
    offsets = per_block.select(
        "block",
        F.coalesce(F.sum("bn").over(before), F.lit(0)).alias("on"),
        F.coalesce(F.sum("bs").over(before), F.lit(0)).alias("os"),
        F.lead("first_v").over(Window.orderBy("block")).alias("next_block_first"),
    )
    next_v = F.coalesce("next_in_block", "next_block_first")
    splits = local.join(F.broadcast(offsets), "block").where(next_v.isNotNull()).select(
        ((F.col("v") + next_v) / 2).alias("threshold"),
        (F.col("cn") + F.col("on")).alias("left_rows"),
        (F.col("cs") + F.col("os")).cast("decimal(25,0)").alias("left_sum"),
    )

    left, right = F.col("left_rows"), F.lit(tn) - F.col("left_rows")
    apart = F.abs(F.col("left_sum") * F.lit(tn).cast("decimal(13,0)") - F.lit(ts).cast("decimal(25,0)") * left.cast("decimal(13,0)"))
    gain = F.pow(apart.cast("double"), 2) / (left.cast("double") * right.cast("double"))
    scored = splits.withColumns({"apart": apart, "gain": gain})
    top = scored.agg(F.max("gain")).first()[0]
    # Splits that gain nothing are all equal, whatever their sizes.
    size = F.when(F.col("apart") != 0, F.least(left, right))
    near = scored.where(F.col("gain") >= top * (1 - 1e-12)).groupBy("apart", size.alias("size")).agg(
        F.min(F.struct("threshold", "left_rows", "left_sum")).alias("split")
    )

    def rank(row):
        l = row["split"]["left_rows"]
        return Fraction(int(row["apart"]) ** 2, l * (tn - l)), -row["split"]["threshold"]

    threshold, l, t = max(near.toLocalIterator(), key=rank)["split"]
    return spark.createDataFrame([(threshold, l, tn - l, int(t) / l, int(ts - t) / (tn - l))], STUMP_SCHEMA)
