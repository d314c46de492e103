"""Joined predictions, the preview and error reports hold the values of the tables they come from."""

from collections import Counter, defaultdict

import pytest

from flightlab.plans import queries as q

NAME = ["src_file", "src_line", "ArrDelay"]


def rows(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


@pytest.mark.parametrize(
    "joined, singles",
    [
        (q.join_linear_predictions, {"predictionLR": q.lasso_test_predictions, "predictionGLR": q.glm_test_predictions}),
        (q.join_tree_predictions, {"predictionDT": q.decision_tree_predictions, "predictionRF": q.random_forest_predictions}),
    ],
)
def test_joined_predictions_are_those_of_the_single_models(spark, small_dir, joined, singles):
    both = joined(spark, small_dir)
    for column, single in singles.items():
        assert rows(both, *NAME, column) == rows(single(spark, small_dir), *NAME, column)


def test_preview_shows_clean_flights(spark, small_dir):
    shown, clean = q.clean_flights_preview(spark, small_dir), q.clean_flight_table(spark, small_dir)
    found = rows(shown, *shown.columns)
    assert sum(found.values()) == 5 and found <= rows(clean, *shown.columns)


def test_ranges_hold_nine_in_ten(spark, small_dir):
    by_carrier, widths = defaultdict(list), defaultdict(set)
    found = q.delay_prediction_intervals(spark, small_dir).collect()
    assert len(found) == q.glm_test_predictions(spark, small_dir).count()
    for r in found:
        if r["part"] == "calibrate":
            by_carrier[r["UniqueCarrier"]].append(r)
        widths[r["UniqueCarrier"]].add(None if r["low"] is None else round(r["high"] - r["low"], 6))
    assert all(len(w) == 1 for w in widths.values())
    for held in by_carrier.values():
        if held[0]["low"] is not None:
            assert sum(r["low"] - 1e-9 <= r["ArrDelay"] <= r["high"] + 1e-9 for r in held) >= 0.9 * len(held)
        else:
            assert -(-9 * (len(held) + 1) // 10) > len(held)
