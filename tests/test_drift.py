"""Drift of model inputs and models per carrier, against plain recounts."""

import datetime
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightlab.operators.drift import input_drift
from flightlab.plans import flights, queries

MAY, JUNE, JULY = (datetime.date(2024, m, 1) for m in (5, 6, 7))


def plain_drift(new, old, codes):
    new, old = [v for v in new if v is not None], [v for v in old if v is not None]
    if not new or not old:
        return None
    if codes:
        return sum(abs(new.count(c) / len(new) - old.count(c) / len(old)) for c in {*new, *old}) / 2
    return max(abs(sum(v <= x for v in new) / len(new) - sum(v <= x for v in old) / len(old)) for x in {*new, *old})


@pytest.mark.parametrize("seed", range(3))
def test_drift_equals_a_plain_count(spark, seed):
    rnd = random.Random(seed)

    def draw(codes, low, high):
        return rnd.choice([*codes, None]), rnd.choice([rnd.randint(low, high), None])

    # Made-up codes and delays; July has no value at all.
    learned = [draw("ABC1", -9, 9) for _ in range(60)]
    messages = [(MAY, *draw("AB1", -5, 30)) for _ in range(40)] + [(JUNE, *draw("XY", 50, 60)) for _ in range(9)] + [(JULY, None, None)]
    got = input_drift(
        spark.createDataFrame(messages, "period date, Origin string, DepDelay int"),
        spark.createDataFrame(learned, "Origin string, DepDelay int"),
        ["Origin", "DepDelay"], ["Origin"],
    ).collect()
    assert len(got) == 6
    for r in got:
        at = ["Origin", "DepDelay"].index(r["input"])
        mine = [m[at + 1] for m in messages if m[0] == r["period"]]
        assert (r["messages"], r["missing"]) == (len(mine) - mine.count(None), mine.count(None))
        want = plain_drift(mine, [o[at] for o in learned], at == 0)
        assert r["drift"] == (None if want is None else pytest.approx(want, abs=1e-12))


def test_nothing_learned_gives_no_drift(spark):
    messages = spark.createDataFrame([(MAY, "A", 1)], "period date, Origin string, DepDelay int")
    got = input_drift(messages, messages.drop("period").limit(0), ["Origin", "DepDelay"], ["Origin"]).collect()
    assert [(r["messages"], r["drift"]) for r in got] == [(1, None)] * 2


def test_take_off_messages_of_a_month_share_their_input_columns(spark, small_dir):
    got = queries.takeoff_input_drift(spark, small_dir)
    assert got.columns == ["month", "input", "messages", "missing", "drift"]
    months = got.groupBy("month").agg(F.count("*").alias("n"), F.count_distinct(F.col("messages") + F.col("missing")).alias("sizes"))
    assert {(r["n"], r["sizes"]) for r in months.collect()} == {(14, 1)}
    assert got.where("drift IS NULL OR drift < 0 OR drift > 1").count() == 0


def test_each_carrier_is_measured_by_its_own_ridge_model(spark, small_dir):
    got = {r["UniqueCarrier"]: r for r in queries.carrier_own_delay_models(spark, small_dir).collect()}
    rows = queries._split_rows(spark, small_dir)
    assert sum(r["train_rows"] for r in got.values()) == flights.train_of(rows).count()
    shared = queries.error_by_carrier(spark, small_dir).where("Algorithm = 'GAUSSIAN LINEAR REGRESSION'").collect()
    for r in shared:
        assert got[r["UniqueCarrier"]]["test_rows"] == r["flights"]
        assert got[r["UniqueCarrier"]]["shared_rmse"] == pytest.approx(r["RMSE"])

    # The closed form of the ridge model, for the carrier with the most rows.
    code = max(got, key=lambda c: got[c]["train_rows"])
    mine = flights.with_array(rows.where(F.col("UniqueCarrier") == code)).select("split", "normFeatures", "ArrDelay").collect()
    x, y = np.array([r["normFeatures"] for r in mine]), np.array([r["ArrDelay"] for r in mine], float)
    train = np.array([r["split"] == "train" for r in mine])
    used = x[train].std(0) > 0
    xc, yc = x[train][:, used] - x[train][:, used].mean(0), y[train] - y[train].mean()
    beta = np.linalg.solve(xc.T @ xc / len(yc) + np.diag(xc.var(0)) / y[train].std(), xc.T @ yc / len(yc))
    predicted = y[train].mean() + (x[~train][:, used] - x[train][:, used].mean(0)) @ beta
    assert got[code]["own_rmse"] == pytest.approx(np.sqrt(np.mean((predicted - y[~train]) ** 2)), rel=1e-6)
