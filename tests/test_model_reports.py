"""Reports that refit the delay models, and the warning curve, against plain recounts."""

from pyspark.sql import functions as F

from flightlab.operators import evaluation
from flightlab.plans import flights, queries
from flightlab.sources.tables import read_csv_extract


def test_each_year_is_measured_by_models_of_earlier_years(spark, small_dir):
    per_year = dict(flights.clean_table(spark, small_dir).groupBy("Year").count().collect())
    got = queries.yearly_holdout_metrics(spark, small_dir).collect()
    assert {(r["Year"], r["train_rows"], r["test_rows"]) for r in got} == {
        (y, sum(n for e, n in per_year.items() if e < y), per_year[y]) for y in sorted(per_year)[1:]
    }
    # The ridge model of the last year, fitted by hand on the years before it.
    last = max(per_year)
    rows = queries._split_rows(spark, small_dir)
    models = flights.fit_delay_models(rows.where(F.col("Year") < last))
    by_hand = evaluation.regression_rmse(models.glm.transform(rows.where(F.col("Year") == last)), "ArrDelay", "predictionGLR")
    reported = [r["RMSE"] for r in got if r["Year"] == last and r["Algorithm"] == "GAUSSIAN LINEAR REGRESSION"]
    assert abs(reported[0] - by_hand.first()["rmse"]) < 1e-6


def test_random_splits_differ_and_cover_all_flights(spark, small_dir):
    rows = queries._split_rows(spark, small_dir)
    got = flights.random_holdouts(rows, runs=2).collect()
    assert len(got) == 8 and {r["train_rows"] + r["test_rows"] for r in got} == {rows.count()}
    assert len({r["RMSE"] for r in got if r["Algorithm"] == "GAUSSIAN LINEAR REGRESSION"}) == 2


def test_tuning_marks_the_smallest_error(spark, small_dir):
    got = queries.delay_model_tuning(spark, small_dir).collect()
    for name, _ in evaluation.ALGORITHMS:
        mine = [r for r in got if r["Algorithm"] == name]
        best = min(mine, key=lambda r: (r["cv_rmse"], r["value"]))
        assert len(mine) == 3 and [r for r in mine if r["best"]] == [best] == [r for r in mine if r["test_rmse"] is not None]


def test_warning_curve_counts_every_flight(spark):
    # Made-up labels and predictions, some exactly on a threshold.
    cases = [(15, 15.0), (14, 15.0), (60, 4.9), (20, 61.0), (-5, -3.0), (0, 0.0)]
    columns = ", ".join(f"{c} double" for _, c in evaluation.ALGORITHMS)
    df = spark.createDataFrame([(y, p, p, p, p) for y, p in cases], f"ArrDelay int, {columns}")
    got = evaluation.late_warning_curve(df).collect()
    assert len(got) == 4 * len(evaluation.WARNING_THRESHOLDS)
    for r in got:
        hits = sum(y >= 15 and p >= r["warn_at"] for y, p in cases)
        false_alarms = sum(y < 15 and p >= r["warn_at"] for y, p in cases)
        assert (r["hits"], r["false_alarms"], r["misses"], r["quiet"]) == (hits, false_alarms, 3 - hits, 3 - false_alarms)
        assert r["precision"] == (hits / (hits + false_alarms) if hits + false_alarms else None)


def test_csv_fields_with_quotes_and_line_breaks(spark, tmp_path):
    # A made-up line: a doubled quote, a line break, a missing field and an empty text.
    (tmp_path / "extract.csv").write_text('"a ""b""","c\nd",,"", e\n')
    row = read_csv_extract(spark, str(tmp_path), line_sep="\n").first()
    assert tuple(row)[:6] == ('a "b"', "c\nd", None, "", " e", None) and row["src_file"] == "extract.csv"
