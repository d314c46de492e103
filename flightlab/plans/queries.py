"""Named queries over a data folder: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the tables as ``<name>.parquet`` (``flight_records``,
``takeoff_feed``, ``airports``, ``carriers``, ``planes``).  Each function reads the
whole tables it needs and composes operators; nothing is sampled or capped
except where a limit is the point of the query (a preview, a top-k report).

Fitted vocabularies and models are reused within one Spark application while the files
of the flight table stay the same, so a session answering many model queries fits each
model once.
"""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlab.operators import (
    aircraft,
    analytics,
    change_points,
    cleaning,
    drift,
    evaluation,
    features,
    intervals,
    models,
    network,
    profiling,
    upsert,
)
from flightlab.operators.scoring import LinearScorer, score_takeoffs, takeoff_model_columns
from flightlab.plans import flights
from flightlab.plans.storage import materialize, new_output, table_version, write_table
from flightlab.sources.schema import CATEGORICAL_COLUMNS, LABEL, MODEL_COLUMNS, raw_table_schema
from flightlab.sources.tables import bind_schema, positional_fields, read_flight_records, read_table

log = logging.getLogger("flightlab")

_fitted: dict = {}


def _key(spark: SparkSession, data_dir: str, what: str):
    app = spark.conf.get("spark.app.id", None) or str(id(spark))
    return (app, data_dir.rstrip("/"), table_version(spark, f"{data_dir.rstrip('/')}/flight_records.parquet"), what)


def _memo(spark: SparkSession, data_dir: str, what: str, build):
    k = _key(spark, data_dir, what)
    if k not in _fitted:
        _fitted[k] = build()
    return _fitted[k]


def _raw(spark, data_dir):
    return read_flight_records(spark, data_dir)


def _clean(spark, data_dir):
    return flights.clean_table(spark, data_dir)


def _flown(spark, data_dir):
    """Cast rows that were not cancelled (positive scheduled duration, Cancelled = 0)."""
    raw = _raw(spark, data_dir)
    return cleaning.filter_not_cancelled(
        cleaning.filter_positive_duration(cleaning.cast_integers(cleaning.drop_leakage(raw)))
    )


def _model_input(spark, data_dir) -> DataFrame:
    """Clean flights for the model steps, materialized once per data folder.

    Vocabularies, the split and the fits all start from the clean table; writing
    it once means the raw text is parsed once for all of them.
    """
    return _memo(spark, data_dir, "clean", lambda: materialize(_clean(spark, data_dir), "clean_flights"))


def _feature_set(spark, data_dir) -> flights.FeatureSet:
    def build():
        return flights.build_features(_model_input(spark, data_dir))

    fs = _memo(spark, data_dir, "features", build)
    # Rows are rebuilt per call (lazy); only the learned state is reused.
    return flights.FeatureSet(fs.vocab, fs.pipeline, fs.pipeline.transform(_model_input(spark, data_dir)))


def _split_rows(spark, data_dir) -> DataFrame:
    return _memo(spark, data_dir, "split", lambda: flights.split_rows(_feature_set(spark, data_dir)))


def _models(spark, data_dir, *names: str) -> flights.DelayModels:
    """The delay models in ``names`` (default: all four), of which those not yet fitted are fitted side by side."""
    names = names or flights.MODEL_NAMES
    fitted = _memo(spark, data_dir, "models", dict)
    missing = [name for name in names if name not in fitted]
    if "glm" in missing:
        features.check_width(_feature_set(spark, data_dir).vocab)  # its solver's limit; the other models have none
    if missing:
        found = flights.fit_delay_models(flights.train_of(_split_rows(spark, data_dir)), names=missing)
        fitted.update({name: getattr(found, name) for name in missing})
    return flights.DelayModels(**{name: fitted[name] for name in names})


def _test_scored(spark, data_dir, *names: str) -> DataFrame:
    return _models(spark, data_dir, *names).score(flights.test_of(_split_rows(spark, data_dir)))


# ------------------------------------------------------------------ sources and cleaning


def raw_flight_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the extract lines as a raw all-text table with provenance; returns it read back.

    The lines are read with the fixed schema (29 text fields, file, line, load
    time) rather than the schema stored with them, so a delivery whose fields
    were typed differently fails instead of landing silently.
    """
    raw = spark.read.schema(raw_table_schema()).parquet(f"{data_dir.rstrip('/')}/flight_records.parquet")
    return write_table(raw, new_output(spark, "raw_flights"))


def bind_flight_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name the positional fields ``_c0`` .. ``_c28`` of headerless lines by the fixed column list."""
    return bind_schema(positional_fields(_raw(spark, data_dir)))


def drop_leakage_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines without the ten fields only known after landing; 19 text fields plus provenance."""
    return cleaning.drop_leakage(_raw(spark, data_dir))


def cast_flight_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allowed fields with the 13 numeric ones converted to integers by the lenient rule."""
    return cleaning.cast_integers(cleaning.drop_leakage(_raw(spark, data_dir)))


def filter_positive_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast rows whose scheduled elapsed time is a positive number of minutes."""
    return cleaning.filter_positive_duration(cast_flight_integers(spark, data_dir))


def filter_not_cancelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with positive duration that were not cancelled (a missing flag fails)."""
    return cleaning.filter_not_cancelled(filter_positive_duration(spark, data_dir))


def drop_unused_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flown rows without cancellation fields, departure time and tail number."""
    return cleaning.drop_unused(filter_not_cancelled(spark, data_dir))


def drop_incomplete_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flown rows with every modelling column present: the clean flights."""
    return cleaning.drop_incomplete(drop_unused_columns(spark, data_dir))


def clean_flight_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean flights table, with a table of row counts beside it, and return it."""
    table, counts = flights.write_clean_table(spark, data_dir)
    c = counts.first()
    log.info("clean flights: %d rows before cleaning, %d after", c["allowed_rows"], c["clean_rows"])
    return table


def cleaning_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after cleaning, from one pass over the raw lines."""
    return profiling.row_counts(_raw(spark, data_dir))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: raw, header, positive-duration, not-cancelled and clean rows."""
    return profiling.cleaning_funnel(_raw(spark, data_dir))


def rejected_flight_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every rejected raw row (raw text and first failing rule) to a quarantine table."""
    rejected = profiling.rejected_rows(_raw(spark, data_dir))
    table = write_table(rejected, new_output(spark, "rejected_flights"))
    return table.select("src_file", "src_line", "reason")


def clean_flights_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five clean flights for a quick look; which five is unspecified."""
    return profiling.preview(_clean(spark, data_dir), 5)


def delay_column_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest and smallest departure and arrival delay among clean flights."""
    return profiling.column_ranges(_clean(spark, data_dir))


def cancelled_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows per value of the cancellation flag after the integer cast."""
    return profiling.cancelled_value_counts(_raw(spark, data_dir))


def raw_column_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw field: nulls, NA text, values the integer rule rejects, padding, longest value."""
    return profiling.raw_column_quality(_raw(spark, data_dir))


def duplicate_flight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines whose 29 fields occur more than once, with copies and files."""
    return profiling.duplicate_lines(_raw(spark, data_dir))


def late_flight_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows delivered in a later month's file than the month they flew, per file and flight month."""
    return profiling.late_rows(_raw(spark, data_dir))


def arrival_delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean flights per 15-minute arrival-delay bucket, with each bucket's share."""
    return profiling.delay_histogram(_clean(spark, data_dir))


def dedupe_clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct clean flights over the 15 modelling columns, with how many copies each had."""
    return _clean(spark, data_dir).groupBy(*MODEL_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


# ------------------------------------------------------------------ analytics


def carrier_month_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly flights, mean delays and late share per carrier."""
    return analytics.carrier_month_delay_summary(_clean(spark, data_dir))


def route_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, mean delays and taxi-out, shortest distance and worst delay per directed route."""
    return analytics.route_delay_profile(_clean(spark, data_dir))


def departure_hour_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, mean delays and late share per scheduled departure hour."""
    return analytics.departure_hour_delay(_clean(spark, data_dir))


def origin_state_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, airports and mean arrival delay per state of the departure airport."""
    return analytics.origin_state_delays(_clean(spark, data_dir), read_table(spark, data_dir, "airports"))


def carrier_name_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay summary per flown carrier with its registered name, unknown codes kept."""
    return analytics.carrier_name_delays(_clean(spark, data_dir), read_table(spark, data_dir, "carriers"))


def aircraft_age_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, mean delays and aircraft per build year, from flown flights and the registry."""
    return analytics.aircraft_age_delay(_flown(spark, data_dir), read_table(spark, data_dir, "planes"))


def tail_rotation_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flown flight's departure delay next to its aircraft's previous arrival delay that day."""
    return analytics.tail_rotation_delay(_flown(spark, data_dir))


def approx_delay_percentiles_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of arrival delay per carrier."""
    return analytics.approx_delay_percentiles(_clean(spark, data_dir))


def approx_distinct_tails_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights and approximate distinct aircraft per carrier and year."""
    return analytics.approx_distinct_tails(_flown(spark, data_dir))


def unknown_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier and airport codes of clean flights that the lookups do not know."""
    return analytics.unknown_category_codes(
        _clean(spark, data_dir), read_table(spark, data_dir, "carriers"), read_table(spark, data_dir, "airports")
    )


def cancellation_diversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly scheduled, cancelled and diverted flights and their rates per origin."""
    return analytics.cancellation_diversion_rates(_raw(spark, data_dir))


def delay_cause_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay minutes by reported cause per carrier and month, and lines whose causes do not add up."""
    return analytics.delay_cause_summary(_raw(spark, data_dir))


def flight_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean flight's recent carrier, origin and route delays, from the 28 days before it."""
    return analytics.flight_history_features(_clean(spark, data_dir))


def takeoff_message_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct wheels-off messages, late arrivals, worst latency and resends per origin."""
    return analytics.takeoff_message_latency(read_table(spark, data_dir, "takeoff_feed"))


# ------------------------------------------------------------------ aircraft and network


def takeoff_inbound_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every take-off message the flight that last brought its aircraft in, with its delay."""
    return aircraft.takeoff_inbound_flight(read_table(spark, data_dir, "takeoff_feed"), _raw(spark, data_dir))


def active_aircraft_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights and aircraft in service per day, month, year and overall, from sketches stored per delivered file."""
    target = new_output(spark, "fleet_days")
    flown = cleaning.filter_not_cancelled(cleaning.filter_positive_duration(cleaning.cast_integers(_raw(spark, data_dir))))
    aircraft.add_fleet_deliveries(flown, target)
    return aircraft.active_aircraft(spark, target)


def tail_number_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered tail numbers within two edits of each flown one that the registry lacks."""
    return aircraft.tail_number_corrections(_raw(spark, data_dir), read_table(spark, data_dir, "planes"))


def airborne_flights_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights in the air per origin airport, at every minute in which their number changes."""
    return network.airborne_flights_by_minute(_raw(spark, data_dir))


def airport_delay_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all late minutes that trace back to each airport over any number of flights."""
    return network.airport_delay_influence(_clean(spark, data_dir))


def same_day_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest scheduled arrival between any two airports per day, and the flights it takes."""
    return network.same_day_connections(_clean(spark, data_dir))


def route_delay_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of days between which a route's usual arrival delay shifted."""
    return change_points.route_delay_change_points(_clean(spark, data_dir))


# ------------------------------------------------------------------ features


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned index of every carrier, origin and destination code, with its frequency."""
    return features.category_vocabulary(_clean(spark, data_dir))


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean flight's carrier, origin and destination replaced by learned indexes."""
    fs = _feature_set(spark, data_dir)
    return fs.rows.select("src_file", "src_line", *[f"{c}Index" for c in CATEGORICAL_COLUMNS])


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean flight's one-hot arrays for carrier, origin and destination."""
    fs = _feature_set(spark, data_dir)
    return features.one_hot_arrays(fs.rows).select("src_file", "src_line", *[f"{c}Vec" for c in CATEGORICAL_COLUMNS])


def _encoded(spark, data_dir, single_pass: bool) -> DataFrame:
    clean = _model_input(spark, data_dir)
    vocab = features.learn_vocabulary(clean, single_pass=single_pass)
    model = features.fit_feature_model(clean, vocab)
    rows = features.one_hot_arrays(model.transform(clean))
    return rows.select(
        "src_file",
        "src_line",
        *[f"{c}Index" for c in CATEGORICAL_COLUMNS],
        *[f"{c}Vec" for c in CATEGORICAL_COLUMNS],
    )


def encode_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three vocabularies, learned one column at a time, then indexes and one-hot arrays."""
    return _encoded(spark, data_dir, single_pass=False)


def encode_categoricals_single_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same encoding, with all three vocabularies counted in one pass."""
    return _encoded(spark, data_dir, single_pass=True)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean flight's feature array: three one-hot blocks and eleven numbers."""
    fs = _feature_set(spark, data_dir)
    return fs.rows.select("src_file", "src_line", LABEL, vector_to_array("features").alias("features"))


def normalize_features_l1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean flight's feature array scaled to unit L1 norm."""
    fs = _feature_set(spark, data_dir)
    return fs.rows.select("src_file", "src_line", LABEL, vector_to_array("normFeatures").alias("normFeatures"))


def _vocabulary(spark, data_dir) -> DataFrame:
    """The learned codes, counted once however often they are read."""
    return materialize(features.category_vocabulary(_clean(spark, data_dir)), "vocabulary", reliable=True)


def feature_slot_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name and source column of every feature position."""
    return features.slots_of_vocabulary(_vocabulary(spark, data_dir))


def feature_width_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Width each input adds to the feature array and whether it fits the GLM solver."""
    return features.feature_width_check(spark, features.source_widths(_vocabulary(spark, data_dir)))


def inspect_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and normalized value of every non-zero feature slot of every clean flight."""
    fs = _feature_set(spark, data_dir)
    return features.inspect_features(fs.rows, fs.vocab)


def flight_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the normalized feature table, saving the fitted vocabularies beside it."""
    table, _ = flights.write_feature_table(spark, data_dir, fs=_feature_set(spark, data_dir))
    return table


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 70/30 assignment of every clean flight (materialized once for all models)."""
    return _split_rows(spark, data_dir).select("src_file", "src_line", "split")


# ------------------------------------------------------------------ models


def lasso_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso fitted on all clean flights, one coefficient per named slot plus the intercept."""
    model = _memo(
        spark, data_dir, "lasso_all", lambda: models.fit(models.lasso(), _split_rows(spark, data_dir))
    )
    return models.linear_coefficients(spark, model, _feature_set(spark, data_dir).slot_names)


def _glm_all(spark, data_dir):
    return _memo(
        spark, data_dir, "glm_all", lambda: models.fit(models.gaussian_glm(), _split_rows(spark, data_dir))
    )


def glm_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge GLM fitted on all clean flights, one coefficient per named slot plus the intercept."""
    return models.linear_coefficients(spark, _glm_all(spark, data_dir), _feature_set(spark, data_dir).slot_names)


def lasso_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso prediction for every test flight."""
    m = _models(spark, data_dir, "lasso")
    scored = m.lasso.transform(flights.test_of(_split_rows(spark, data_dir)))
    return flights.prediction_table(scored, "predictionLR")


def lasso_training_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso residual (label minus prediction) for every training flight."""
    m = _models(spark, data_dir, "lasso")
    scored = m.lasso.transform(flights.train_of(_split_rows(spark, data_dir)))
    return scored.select("src_file", "src_line", (F.col(LABEL) - F.col("predictionLR")).alias("residuals"))


def lasso_training_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and R2 of the lasso on its own training flights."""
    m = _models(spark, data_dir, "lasso")
    scored = m.lasso.transform(flights.train_of(_split_rows(spark, data_dir)))
    agg = scored.agg(*evaluation.metric_aggs(LABEL, "predictionLR"))
    return agg.select(evaluation.rmse_of().alias("rmse"), evaluation.r2_of().alias("r2"))


def glm_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge GLM prediction for every test flight."""
    m = _models(spark, data_dir, "glm")
    scored = m.glm.transform(flights.test_of(_split_rows(spark, data_dir)))
    return flights.prediction_table(scored, "predictionGLR")


def glm_training_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge GLM deviance residual for every training flight."""
    m = _models(spark, data_dir, "glm")
    scored = m.glm.transform(flights.train_of(_split_rows(spark, data_dir)))
    return scored.select("src_file", "src_line", (F.col(LABEL) - F.col("predictionGLR")).alias("devianceResiduals"))


def decision_tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression-tree prediction for every test flight."""
    m = _models(spark, data_dir, "tree")
    return flights.prediction_table(m.tree.transform(flights.test_of(_split_rows(spark, data_dir))), "predictionDT")


def random_forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-forest prediction for every test flight."""
    m = _models(spark, data_dir, "forest")
    return flights.prediction_table(m.forest.transform(flights.test_of(_split_rows(spark, data_dir))), "predictionRF")


def taxi_out_delay_stump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best single taxi-out threshold for arrival delay over all clean flights."""
    return models.best_stump(_clean(spark, data_dir), "TaxiOut")


def lasso_convergence_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objective after each lasso iteration on the training rows: the 10-iteration fit next to
    a fit allowed to converge (up to 100 iterations)."""
    train = flights.train_of(_split_rows(spark, data_dir))
    capped = models.objective_history(spark, _models(spark, data_dir, "lasso").lasso).withColumn("max_iter", F.lit(10))
    free = models.objective_history(spark, models.fit(models.lasso(max_iter=100), train)).withColumn(
        "max_iter", F.lit(100)
    )
    return capped.unionByName(free).select("max_iter", "iteration", "objective")


def random_forest_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every node of the 20 forest trees (split slot and threshold, or leaf value), with slot
    names and the forest's importance of each split slot."""
    m = _models(spark, data_dir, "forest")
    path = new_output(spark, "forest_model")
    m.forest.write().save(path)
    nodes = models.forest_nodes(spark, path)
    names = _feature_set(spark, data_dir).slot_names
    imp = models.feature_importances(spark, m.forest, names)
    return nodes.join(
        F.broadcast(imp.withColumnRenamed("slot", "feature_index")), "feature_index", "left"
    ).select(
        "tree", "node", "is_leaf", "feature_index", F.col("name").alias("feature"), "threshold",
        "prediction", "gain", "rows", "left_child", "right_child", "importance",
    )


def feature_importance_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest importances summed per source column (carrier, origin, destination, each number)."""
    m = _models(spark, data_dir, "forest")
    fs = _feature_set(spark, data_dir)
    importances = models.feature_importances(spark, m.forest, fs.slot_names)
    return models.importance_by_source(importances, features.slot_names(spark, fs.vocab))


# ------------------------------------------------------------------ evaluation


def regression_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of departure delay used as a naive forecast of arrival delay over clean flights."""
    return evaluation.regression_rmse(_clean(spark, data_dir), LABEL, "DepDelay")


def regression_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """R2 of departure delay used as a naive forecast of arrival delay over clean flights."""
    return evaluation.regression_r2(_clean(spark, data_dir), LABEL, "DepDelay")


def _all_scored(spark, data_dir) -> DataFrame:
    return _models(spark, data_dir).score(_split_rows(spark, data_dir))


def model_metrics_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and R2 of all four models on both the training and the test flights."""
    return evaluation.metrics_by_split(_all_scored(spark, data_dir))


def delay_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: clean, encode, split, fit four models, and the four-row RMSE / R2 table."""
    summary = evaluation.model_summary(evaluation.metrics_by_split(_all_scored(spark, data_dir)))
    return evaluation.in_summary_order(write_table(summary, new_output(spark, "delay_model_summary")))


def prediction_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test flight with the four models' predictions side by side."""
    return flights.prediction_table(
        _test_scored(spark, data_dir), "predictionLR", "predictionGLR", "predictionDT", "predictionRF"
    )


def join_linear_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test flight with its lasso and GLM predictions side by side."""
    return flights.prediction_table(_test_scored(spark, data_dir, "lasso", "glm"), "predictionLR", "predictionGLR")


def join_tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test flight with its tree and forest predictions side by side."""
    return flights.prediction_table(_test_scored(spark, data_dir, "tree", "forest"), "predictionDT", "predictionRF")


def model_metrics_by_carrier_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and R2 of every model per carrier on both splits: fit versus generalization per carrier."""
    return evaluation.metrics_by(_all_scored(spark, data_dir), ["split", "UniqueCarrier"]).select(
        "Algorithm", "split", "UniqueCarrier", "rows", "RMSE", "R2"
    )


def hub_route_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of each model on routes that touch the busiest origin airport versus all others.

    The hub is the origin with the most clean flights (ties by code); it is one
    value from a per-origin count, passed to the scoring rows as a literal.
    """
    per_origin = _model_input(spark, data_dir).groupBy("Origin").agg(F.count(F.lit(1)).alias("n"))
    hub = per_origin.orderBy(F.col("n").desc(), F.col("Origin").asc()).first()["Origin"]
    scored = _test_scored(spark, data_dir).withColumn(
        "hub_route", (F.col("Origin") == F.lit(hub)) | (F.col("Dest") == F.lit(hub))
    )
    return evaluation.metrics_by(scored, ["hub_route"]).select(
        "Algorithm", F.lit(hub).alias("hub"), "hub_route", F.col("rows").alias("flights"), "RMSE", "R2"
    )


def error_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test flights, RMSE and mean error of each model per carrier."""
    return evaluation.error_by(_test_scored(spark, data_dir), ["UniqueCarrier"])


def carrier_own_delay_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error per carrier of a ridge GLM of its own and of the one shared by all carriers."""
    shared = _models(spark, data_dir, "glm").glm
    return flights.own_model_errors(_feature_set(spark, data_dir), shared)


def worst_predictions_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 test flights each model misses by the most minutes."""
    return evaluation.worst_predictions(_test_scored(spark, data_dir), 20)


def residual_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of each model's test residuals."""
    return evaluation.residual_quantiles(_test_scored(spark, data_dir))


def monthly_error_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE and mean label of each model per flight month."""
    return evaluation.monthly_error_drift(_test_scored(spark, data_dir))


def late_warning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits, false alarms and misses of each model's late-arrival warnings, per warning threshold."""
    return evaluation.late_warning_curve(_test_scored(spark, data_dir))


def delay_prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test flight's GLM prediction with a range that holds the true delay nine times in ten, carrier by carrier."""
    return intervals.delay_prediction_intervals(_test_scored(spark, data_dir, "glm"), "predictionGLR")


def yearly_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year's error of models fitted on all earlier years: the drift that a random split hides."""
    features.check_width(_feature_set(spark, data_dir).vocab)
    return flights.yearly_holdouts(_split_rows(spark, data_dir))


def split_stability_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of the four models on five independent random 70/30 splits."""
    features.check_width(_feature_set(spark, data_dir).vocab)
    return flights.random_holdouts(_split_rows(spark, data_dir))


def delay_model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated error per penalty or tree depth, and the test error of each model's best one."""
    features.check_width(_feature_set(spark, data_dir).vocab)
    return flights.tune_delay_models(_split_rows(spark, data_dir))


def mean_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of predicting the training mean for every test flight."""
    return evaluation.mean_baseline(_split_rows(spark, data_dir))


# ------------------------------------------------------------------ saved models and scoring


def flight_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the encoder and the four models on the training split and save them.

    Returns one row per saved artifact with its path and the training row count.
    """
    fs = _feature_set(spark, data_dir)
    m = _models(spark, data_dir)
    out = new_output(spark, "delay_models")
    paths = flights.save_models(fs, m, out)
    train_rows = flights.train_of(_split_rows(spark, data_dir)).count()
    return spark.createDataFrame(
        [(name, path, train_rows) for name, path in paths.items()],
        "artifact string, path string, train_rows bigint",
    )


def save_scoring_model(spark: SparkSession, data_dir: str) -> str:
    """Save the feature pipeline and the GLM fitted on all clean flights; returns the folder."""
    out = new_output(spark, "takeoff_scoring_model")
    _feature_set(spark, data_dir).pipeline.write().save(f"{out}/features")
    _glm_all(spark, data_dir).write().save(f"{out}/glm")
    return out


def load_scorer(path: str) -> LinearScorer:
    """Load a saved feature pipeline and GLM into a closed-form scorer."""
    return LinearScorer.from_models(
        PipelineModel.load(f"{path}/features"), GeneralizedLinearRegressionModel.load(f"{path}/glm")
    )


def takeoff_delay_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict arrival delay at take-off for every distinct message; writes the scored table."""
    scorer = load_scorer(save_scoring_model(spark, data_dir))
    scored = score_takeoffs(read_table(spark, data_dir, "takeoff_feed"), scorer)
    return write_table(scored, new_output(spark, "takeoff_scores"))


def takeoff_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's take-off messages have moved from the clean flights, per model input."""
    feed = read_table(spark, data_dir, "takeoff_feed").dropDuplicates(["event_id"])
    messages = takeoff_model_columns(feed.withColumn("period", F.trunc("flight_date", "month")), "period")
    return drift.input_drift(messages, _clean(spark, data_dir)).withColumnRenamed("period", "month")


# ------------------------------------------------------------------ keyed upserts


def flight_file_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered files into the (src_file, src_line) clean table; a later load of a
    file replaces its rows.  All files are merged by one job, partition by partition."""
    target = new_output(spark, "clean_flights_by_line")
    upsert.merge_file_rows(_clean_with_load(_raw(spark, data_dir)), target)
    return upsert.read_file_keyed(spark, target)


def _clean_with_load(raw: DataFrame) -> DataFrame:
    """Clean rows keeping the load time of their file."""
    kept = cleaning.drop_incomplete(
        cleaning.drop_unused(
            cleaning.filter_not_cancelled(cleaning.filter_positive_duration(cleaning.cast_integers(raw)))
        )
    )
    return kept.select(*MODEL_COLUMNS, "src_file", "src_line", "loaded_at")


def daily_delay_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every delivered file (one batch per file and load) into the daily delay table."""
    target = new_output(spark, "daily_delay")
    rows = _clean_with_load(_raw(spark, data_dir)).withColumn(
        "batch", F.concat_ws("@", "src_file", F.date_format("loaded_at", "yyyyMMddHHmmss"))
    )
    upsert.merge_daily_batches(rows, target)
    return upsert.read_daily(spark, target)
