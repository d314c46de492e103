"""Plan-wide guarantees of the named queries: no Python on the row path, no pairwise joins."""

import inspect

import pytest

from flightlab.plans import queries

NAMED = sorted(
    name
    for name, fn in inspect.getmembers(queries, inspect.isfunction)
    if fn.__module__ == queries.__name__
    and not name.startswith("_")
    and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]
    and name not in {"save_scoring_model"}
)

FORBIDDEN = {
    "CartesianProduct": "a cross join",
    "BroadcastNestedLoopJoin": "a nested-loop join",
    "BatchEvalPython": "a row-at-a-time Python UDF",
    "ArrowEvalPython": "a Python UDF",
    "FlatMapGroupsInPandas": "a grouped pandas function",
}


def test_every_named_query_is_listed():
    assert len(NAMED) >= 70


@pytest.mark.parametrize("name", NAMED)
def test_plan_has_no_pairwise_join_or_python(spark, small_dir, name):
    df = getattr(queries, name)(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for operator, what in FORBIDDEN.items():
        assert operator not in plan, f"{name} runs {what}"
    # A global sort of flight rows would funnel them through range partitioning
    # on a single ordering; only bounded results (a top-k or a final order of
    # aggregates) may be ordered.
    assert "Sort [" not in plan or "Exchange rangepartitioning" not in plan or name in {"delay_model_comparison"}


@pytest.mark.parametrize("name", ["flight_history_features", "takeoff_inbound_flight"])
def test_flights_used_several_times_are_parsed_once(spark, small_dir, name):
    files = getattr(queries, name)(spark, small_dir).inputFiles()
    assert files and not any("flight_records" in f for f in files)
