"""Approximate and skew-sensitive queries checked against exact computations."""

import bisect
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from flightlab.operators.analytics import tail_rotation_delay
from flightlab.plans import queries


def _rank_ok(sorted_values, value, q, tolerance=0.01):
    """True when ``value`` occurs and one of its ranks lies within (q +- tolerance) * n.

    The window is widened to the integers around it: for small n it can hold no
    integer rank at all (n = 1, q = 0.5 gives [0.49, 0.51]).
    """
    n = len(sorted_values)
    lo = bisect.bisect_left(sorted_values, value) + 1
    hi = bisect.bisect_right(sorted_values, value)
    if hi < lo:
        return False
    target_lo, target_hi = math.floor((q - tolerance) * n), math.ceil((q + tolerance) * n)
    return hi >= target_lo and lo <= target_hi


def test_delay_percentiles_within_rank_bounds(spark, medium_dir):
    clean = queries._clean(spark, medium_dir).select("UniqueCarrier", "ArrDelay").collect()
    by_carrier = defaultdict(list)
    for r in clean:
        by_carrier[r["UniqueCarrier"]].append(r["ArrDelay"])
    rows = queries.approx_delay_percentiles_by_carrier(spark, medium_dir).collect()
    assert {r["UniqueCarrier"] for r in rows} == set(by_carrier)
    for r in rows:
        values = sorted(by_carrier[r["UniqueCarrier"]])
        assert r["flights"] == len(values)
        assert r["p50"] <= r["p90"] <= r["p99"]
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert _rank_ok(values, v, q), (r["UniqueCarrier"], q, v)


def test_distinct_tails_within_five_percent(spark, medium_dir):
    flown = queries._flown(spark, medium_dir).where(F.col("TailNum").isNotNull())
    exact = {
        (r["UniqueCarrier"], r["Year"]): (r["n"], r["d"])
        for r in flown.groupBy("UniqueCarrier", "Year").agg(
            F.count(F.lit(1)).alias("n"), F.count_distinct("TailNum").alias("d")
        ).collect()
    }
    got = queries.approx_distinct_tails_by_carrier(spark, medium_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        n, d = exact[(r["UniqueCarrier"], r["Year"])]
        assert r["flights"] == n
        assert abs(r["tails"] - d) <= 0.05 * d


def test_residual_quantiles_within_rank_bounds(spark, small_dir):
    preds = queries.prediction_comparison(spark, small_dir).collect()
    columns = {
        "LINEAR REGRESSION": "predictionLR",
        "GAUSSIAN LINEAR REGRESSION": "predictionGLR",
        "DECISION TREE REGRESSION": "predictionDT",
        "RANDOM FOREST REGRESSION": "predictionRF",
    }
    residuals = {a: sorted(r["ArrDelay"] - r[c] for r in preds) for a, c in columns.items()}
    rows = queries.residual_quantiles_approx(spark, small_dir).collect()
    assert len(rows) == 4 * 7
    for algorithm in columns:
        mine = sorted((r["q"], r["value"]) for r in rows if r["Algorithm"] == algorithm)
        assert [v for _, v in mine] == sorted(v for _, v in mine)
        for q, v in mine:
            assert _rank_ok(residuals[algorithm], v, q)


def _brute_force_rotation(rows):
    """Previous arrival delay of the same tail and day, in (departure, file, line) order."""
    groups = defaultdict(list)
    for r in rows:
        groups[(r[2], r[3], r[4], r[5])].append(r)
    out = []
    for members in groups.values():
        members.sort(key=lambda r: (r[6], r[0], r[1]))
        prev = None
        for r in members:
            out.append((r[0], r[1], r[2], r[8], prev))
            prev = r[7]
    return sorted(out, key=lambda t: (t[0], t[1], t[4] is None, t[4] or 0))


def test_tail_rotation_with_a_hot_placeholder_tail(spark):
    # Made-up flown rows: a third of them on placeholder tail '0', several per
    # departure minute, exact copies (same file and line), and missing dates.
    rnd = random.Random(4)
    rows = []
    for i in range(600):
        tail = "0" if i % 3 == 0 else f"N{rnd.randint(1, 15)}"
        day = None if i % 97 == 0 else rnd.randint(1, 3)
        rows.append((f"f{i % 4}.csv", i, tail, 2008, 1, day, rnd.choice([600, 615, 615, 900, 1300]),
                     rnd.randint(-20, 90), rnd.randint(-5, 60)))
    rows += rows[:30]
    df = spark.createDataFrame(
        rows,
        "src_file string, src_line long, TailNum string, Year int, Month int, DayOfMonth int, "
        "CRSDepTime int, ArrDelay int, DepDelay int",
    )
    got = sorted(
        (tuple(r) for r in tail_rotation_delay(df).collect()),
        key=lambda t: (t[0], t[1], t[4] is None, t[4] or 0),
    )
    assert got == _brute_force_rotation(rows)
