"""The arrival-delay job: clean, encode, split, fit four models, compare them.

These functions chain the operators with the flight preset (columns, penalties,
tree settings, seeds).  The clean table is the single source of every later step;
the encoded feature rows with their split are materialized once and shared by
all four model fits and all scoring passes.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from statistics import fmean

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlab.operators import cleaning, evaluation, features, models
from flightlab.plans.storage import materialize, new_output, write_table
from flightlab.sources.schema import CATEGORICAL_COLUMNS, LABEL, MODEL_COLUMNS
from flightlab.sources.tables import read_csv_extract, read_flight_records

SPLIT_SEED = 42


@dataclass
class FeatureSet:
    """Learned vocabularies, the fitted feature pipeline and the encoded rows."""

    vocab: features.Vocabulary
    pipeline: PipelineModel
    rows: DataFrame

    @property
    def slot_names(self) -> list[str]:
        return [name for _, _, name in self.vocab.slots()]


@dataclass
class DelayModels:
    """The fitted delay models; those that were not asked for are None."""

    lasso: object = None
    glm: object = None
    tree: object = None
    forest: object = None

    def score(self, df: DataFrame) -> DataFrame:
        """The predictions of all fitted models as columns of the same rows (one projection, no join)."""
        out = df
        for m in (self.lasso, self.glm, self.tree, self.forest):
            out = out if m is None else m.transform(out)
        return out


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean flights of the extract in ``data_dir`` (lazy)."""
    return cleaning.clean_flights(read_flight_records(spark, data_dir))


def build_features(clean: DataFrame, single_pass: bool = True) -> FeatureSet:
    """Learn vocabularies on all clean flights, then index, one-hot, assemble, normalize."""
    vocab = features.learn_vocabulary(clean, single_pass=single_pass)
    pipeline = features.fit_feature_model(clean, vocab)
    return FeatureSet(vocab, pipeline, pipeline.transform(clean))


def split_rows(fs: FeatureSet, seed: int = SPLIT_SEED) -> DataFrame:
    """Encoded rows with their split, materialized once for every model and metric."""
    keep = [*[c for c in features.PROVENANCE if c in fs.rows.columns], *MODEL_COLUMNS, "normFeatures"]
    rows = features.train_test_split(fs.rows.select(*keep), seed=seed)
    return materialize(rows)


def train_of(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("split") == "train")


def test_of(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("split") == "test")


MODEL_NAMES = ("lasso", "glm", "tree", "forest")


def fit_delay_models(train: DataFrame, lasso_iter: int = 10, concurrent: bool = True, names: Sequence[str] = MODEL_NAMES) -> DelayModels:
    """Fit the lasso, Gaussian GLM, regression tree and random forest, or those of them in ``names``, on the same rows.

    The fits are independent, so by default they are submitted from several
    driver threads: Spark schedules their jobs side by side, and the light linear
    fits overlap the trees instead of waiting for them.  Tree and forest share their
    passes over a large table.  Seeds are fixed, so the
    fitted models do not depend on the order in which jobs run.
    """
    estimators = {
        "lasso": models.lasso(max_iter=lasso_iter),
        "glm": models.gaussian_glm(),
        "tree": models.decision_tree(),
        "forest": models.random_forest(),
    }
    estimators = {name: estimators[name] for name in names}
    if not concurrent:
        return DelayModels(**{k: models.fit(e, train) for k, e in estimators.items()})
    trees = [k for k in estimators if k in ("tree", "forest")]
    with ThreadPoolExecutor(max_workers=len(estimators)) as pool:
        futures = {k: pool.submit(models.fit, e, train) for k, e in estimators.items() if k not in trees}
        grown = models.fit_trees([estimators[k] for k in trees], train) if trees else []
        return DelayModels(**dict(zip(trees, grown)), **{k: f.result() for k, f in futures.items()})


def measure_holdouts(rows: DataFrame, key: str, holdouts: Iterable[tuple[int, Column, Column]]) -> DataFrame:
    """Fit the four models on the training rows of each holdout and measure all four on its test rows.

    A holdout is (value of ``key``, condition of its training rows, condition of its test rows).
    """
    spark = rows.sparkSession
    out = spark.createDataFrame([], f"{key} int, Algorithm string, train_rows bigint, test_rows bigint, RMSE double, R2 double")
    for value, is_train, is_test in holdouts:
        train = rows.where(is_train)
        measured = evaluation.metrics_by(fit_delay_models(train).score(rows.where(is_test)), [])
        out = out.unionByName(
            measured.select(
                F.lit(value).alias(key), "Algorithm", F.lit(train.count()).alias("train_rows"),
                F.col("rows").alias("test_rows"), "RMSE", "R2",
            )
        )
    return out


def own_model_errors(fs: FeatureSet, shared, column: str = "UniqueCarrier", concurrent: int = 4) -> DataFrame:
    """One row per code of ``column``: the test error of a GLM fitted on that code's training rows alone, and of ``shared``.

    The rows are written once, with a folder for each code, so that a fit reads only its own.  What reaches the driver is a few
    figures for each code.  An error is null without test rows; that of the own model also without training rows.
    """
    kept = fs.rows.select(*features.PROVENANCE, LABEL, "normFeatures", F.col(f"{column}Index").cast("int").alias("code"))
    target = new_output(kept.sparkSession, "rows_by_code")
    rows = write_table(features.train_test_split(kept, seed=SPLIT_SEED), target, ["code"])
    missed = F.when(F.col("split") == "test", F.pow(F.col("predictionGLR") - F.col(LABEL), 2))
    sides = shared.transform(rows).groupBy("code").agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
        F.sqrt(F.avg(missed)).alias("shared_rmse"),
    ).collect()

    def measure(side):
        own = None
        if side["train_rows"] and side["test_rows"]:
            mine = rows.where(F.col("code") == side["code"])
            model = models.fit(models.gaussian_glm(), train_of(mine))
            own = evaluation.regression_rmse(model.transform(test_of(mine)), LABEL, "predictionGLR").first()["rmse"]
        return fs.vocab.labels[column][side["code"]], side["train_rows"], side["test_rows"], own, side["shared_rmse"]

    with ThreadPoolExecutor(max_workers=concurrent) as pool:
        measured = list(pool.map(measure, sides))
    return kept.sparkSession.createDataFrame(
        measured, f"{column} string, train_rows bigint, test_rows bigint, own_rmse double, shared_rmse double"
    )


def yearly_holdouts(rows: DataFrame) -> DataFrame:
    """For every year but the first: the models fitted on all earlier years, measured on that year."""
    years = sorted(r["Year"] for r in rows.select("Year").distinct().collect())
    year = F.col("Year")
    return measure_holdouts(rows, "Year", [(y, year < y, year == y) for y in years[1:]])


def random_holdouts(rows: DataFrame, runs: int = 5, train_fraction: float = 0.7, seed: int = SPLIT_SEED) -> DataFrame:
    """The models fitted and measured on ``runs`` independent random splits of the rows.

    The draws are written with the rows, so that every fit and measure of a run sees the same
    split, also after an executor is lost.
    """
    draws = {f"train_{run}": F.rand(seed + run) < train_fraction for run in range(1, runs + 1)}
    drawn = materialize(rows.select(LABEL, "normFeatures").withColumns(draws), "random_splits", reliable=True)
    return measure_holdouts(
        drawn, "run", [(run, F.col(f"train_{run}"), ~F.col(f"train_{run}")) for run in range(1, runs + 1)]
    )


def tune_delay_models(rows: DataFrame, folds: int = 3, seed: int = SPLIT_SEED) -> DataFrame:
    """Choose each model's penalty or depth by cross-validation and measure the choice on the test rows.

    All settings share the same folds of the training rows.  The best setting has the smallest
    mean RMSE (ties: the smaller value); it is fitted on all training rows before the test.
    """
    fold = features.split_bucket(seed, folds).cast("int")
    train = materialize(train_of(rows).select(LABEL, "normFeatures", fold.alias("fold")), "folds")
    test = test_of(rows)
    results = []
    for (name, prediction), (estimator, parameter, values) in zip(evaluation.ALGORITHMS, models.tuning_grid()):

        def error_of(value, learn, check):
            model = models.fit(estimator.copy({estimator.getParam(parameter): value}), learn)
            return evaluation.regression_rmse(model.transform(check), LABEL, prediction).first()["rmse"]

        def fold_error(run):
            value, k = run
            return error_of(value, train.where(F.col("fold") != k), train.where(F.col("fold") == k))

        runs = [(v, k) for v in values for k in range(folds)]
        with ThreadPoolExecutor(max_workers=4) as pool:
            errors = dict(zip(runs, pool.map(fold_error, runs)))
        # A fold without rows has no error.
        means = {v: fmean(errors[v, k] for k in range(folds) if errors[v, k] is not None) for v in values}
        best = min(values, key=lambda v: (means[v], v))
        error = error_of(best, train, test)
        results += [(name, parameter, float(v), means[v], v == best, error if v == best else None) for v in values]
    return rows.sparkSession.createDataFrame(
        results, "Algorithm string, parameter string, value double, cv_rmse double, best boolean, test_rmse double"
    )


def csv_model_report(spark: SparkSession, paths: str | Sequence[str], line_sep: str | None = None) -> DataFrame:
    """From comma-separated extract files to the four-model RMSE and R2 table, with the rows measured."""
    clean = materialize(cleaning.clean_flights(read_csv_extract(spark, paths, line_sep)), "clean_flights")
    fs = build_features(clean)
    features.check_width(fs.vocab)
    rows = split_rows(fs)
    scored = fit_delay_models(train_of(rows)).score(rows)
    return evaluation.model_summary(evaluation.metrics_by_split(scored), ["rows", "RMSE", "R2"])


def with_array(df: DataFrame, col: str = "normFeatures") -> DataFrame:
    return df.withColumn(col, vector_to_array(F.col(col)))


def prediction_table(scored: DataFrame, *prediction_cols: str) -> DataFrame:
    return with_array(scored).select("src_file", "src_line", "normFeatures", LABEL, *prediction_cols)


def write_clean_table(spark: SparkSession, data_dir: str, path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Write the clean flights table and, as ``<path>_row_counts``, its rows before and after cleaning.

    Returns both tables read back.  The clean table is written by one
    scan-filter-write stage; both counts then come from Parquet footers (the raw
    table's and the written table's), so counting reads no rows.
    """
    raw = read_flight_records(spark, data_dir)
    out = path or new_output(spark, "clean_flights")
    table = write_table(cleaning.clean_flights(raw), out)
    counts = spark.createDataFrame(
        [(raw.count(), table.count())], "allowed_rows bigint, clean_rows bigint"
    )
    return table, write_table(counts, f"{out}_row_counts")


def write_feature_table(
    spark: SparkSession, data_dir: str, path: str | None = None, fs: FeatureSet | None = None
) -> tuple[DataFrame, str]:
    """Write the encoded feature table and save the fitted feature pipeline beside it.

    Vectors are stored as MLlib sparse vectors (14 non-zero entries per flight
    whatever the vocabulary width); the returned table expands them to dense
    arrays on read.  ``fs`` reuses an already learned feature set.
    """
    fs = fs or build_features(clean_table(spark, data_dir))
    out = path or new_output(spark, "flight_features")
    fs.pipeline.write().save(f"{out}/pipeline")
    table = fs.rows.select(
        "src_file", "src_line", LABEL, *[f"{c}Index" for c in CATEGORICAL_COLUMNS], "features", "normFeatures"
    )
    stored = write_table(table, f"{out}/rows")
    return stored.withColumns(
        {"features": vector_to_array("features"), "normFeatures": vector_to_array("normFeatures")}
    ), out


def save_models(fs: FeatureSet, dm: DelayModels, path: str) -> dict[str, str]:
    """Save the feature pipeline and the four models under ``path`` for later scoring."""
    paths = {
        "features": f"{path}/features",
        "lasso": f"{path}/lasso",
        "glm": f"{path}/glm",
        "tree": f"{path}/tree",
        "forest": f"{path}/forest",
    }
    fs.pipeline.write().save(paths["features"])
    dm.lasso.write().save(paths["lasso"])
    dm.glm.write().save(paths["glm"])
    dm.tree.write().save(paths["tree"])
    dm.forest.write().save(paths["forest"])
    return paths
