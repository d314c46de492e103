"""As-of joins, fleet sketches, delay influence, connections, change points and intervals against plain searches."""

import datetime as dt
import itertools
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightlab.operators import aircraft, change_points, intervals, network
from flightlab.sources.schema import MODEL_COLUMNS

MODEL_SCHEMA = ", ".join(f"{c} {'string' if c in ('UniqueCarrier', 'Origin', 'Dest') else 'int'}" for c in MODEL_COLUMNS)


def made_up_flights(spark, rows):
    """Clean flights from (day of January 2008, origin, destination, departs, arrives, delay)."""
    plain = dict.fromkeys(MODEL_COLUMNS, 1) | {"Year": 2008, "Month": 1, "UniqueCarrier": "C1"}
    flights = [plain | {"DayOfMonth": d, "Origin": o, "Dest": a, "CRSDepTime": s, "CRSArrTime": e, "ArrDelay": late} for d, o, a, s, e, late in rows]
    return spark.createDataFrame([tuple(f[c] for c in MODEL_COLUMNS) for f in flights], MODEL_SCHEMA)


@pytest.mark.parametrize("slice_micros", [aircraft.DAY_MICROS, 7_000_000, 1])
def test_latest_before_finds_the_nearest_earlier_row(spark, slice_micros):
    random.seed(1)
    second = lambda s: dt.datetime(2008, 1, 1) + dt.timedelta(seconds=s)
    keys = ["hot"] * 8 + ["b", None]
    events = [(n, random.choice(keys), random.choice([None, *map(second, range(60))])) for n in range(200)]
    history = [(random.choice(keys), second(random.randrange(60)), random.choice("xyz"), n) for n in range(60)]
    found = aircraft.latest_before(
        spark.createDataFrame(events, "id long, key string, seen timestamp"), spark.createDataFrame(history, "key string, at timestamp, tie string, n long"),
        "key", "seen", "at", ["tie", "n"], slice_micros,
    )
    got = {r["id"]: r["latest"] and r["latest"]["n"] for r in found.collect()}
    wanted = {}
    for id_, key, seen in events:
        before = [h for h in history if key is not None and seen is not None and h[0] == key and h[1] < seen]
        wanted[id_] = min(before, key=lambda h: (second(0) - h[1], h[2], h[3]))[3] if before else None
    assert got == wanted and any(v is None for v in got.values())


def test_fleet_table_grows_by_delivery(spark, tmp_path):
    rows = [(f"N{n % 700}", 2007 + n % 2, 1 + n % 12, 1 + n % 28, f"file{n % 3}", dt.datetime(2008, 1, 1 + n % 3)) for n in range(5_000)]
    flown = spark.createDataFrame(rows, "TailNum string, Year int, Month int, DayOfMonth int, src_file string, loaded_at timestamp")
    odd = spark.createDataFrame([(None, 2007, 1, 1, "file0", rows[0][5]), ("N1", 2007, 2, 31, "file0", rows[0][5])], flown.schema)
    target = f"{tmp_path}/fleet"
    for name in ("file2", "file0", "file1", "file0"):  # one of them twice
        aircraft.add_fleet_deliveries(flown.unionByName(odd).where(F.col("src_file") == name), target)
    found = {(r["level"], r["start"]): (r["flights"], r["aircraft"]) for r in aircraft.active_aircraft(spark, target).collect()}
    tails, flights = defaultdict(set), defaultdict(int)
    for tail, y, m, d, *_ in rows:
        for period in (("day", dt.date(y, m, d)), ("month", dt.date(y, m, 1)), ("year", dt.date(y, 1, 1)), ("all", None)):
            tails[period].add(tail)
            flights[period] += 1
    assert {p: f for p, (f, _) in found.items()} == flights
    assert all(abs(a - len(tails[p])) <= 0.05 * len(tails[p]) for p, (_, a) in found.items())


def test_influence_solves_its_equations(spark):
    random.seed(2)
    codes = ["A", "B", "C", "D", "E", "only-out"]
    rows = [(1, random.choice(codes), random.choice(codes[:5]), 900, 1000, random.randint(-20, 60)) for _ in range(60)]
    rows.append((1, "A", "never-late", 900, 1000, -5))
    late, names = defaultdict(int), sorted({c for r in rows for c in r[1:3]})
    for _, o, d, *_, delay in rows:
        late[o, d] += max(delay, 0)
    n = len(names)
    into = {j: sum(late[i, j] for i in names) for j in names}
    passed = np.array([[late[i, j] / into[j] if into[j] else 1 / n for j in names] for i in names])
    wanted = np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))
    found = {r["airport"]: r for r in network.airport_delay_influence(made_up_flights(spark, rows)).collect()}
    assert [found[c]["influence"] for c in names] == pytest.approx(list(wanted), rel=1e-3)
    assert all(found[c]["late_minutes_in"] == into[c] and found[c]["late_minutes_out"] == sum(late[c, j] for j in names) for c in names)


def test_connections_match_a_search_over_itineraries(spark):
    random.seed(3)
    rows = []
    for _ in range(90):
        start = random.randrange(0, 1300)
        end = random.randrange(start + 1, 1441)
        rows.append((random.choice([1, 2]), *random.sample("ABCDEF", 2), start // 60 * 100 + start % 60, end // 60 * 100 + end % 60, 0))
    rows += [(1, "A", "B", 2200, 100, 0), (1, "A", "B", 1261, 1300, 0), (3, "A", "A", 900, 1000, 0)]
    clock = lambda hhmm: hhmm // 100 * 60 + hhmm % 100
    legs = {(d, o, a, clock(s), clock(e)) for d, o, a, s, e, _ in rows if e > s and s % 100 < 60}
    best: dict = {}

    def fly(day, origin, at, ready, flights):
        for d, o, a, s, e in legs:
            if d == day and o == at and s >= ready and flights < 6:
                if a != origin:
                    best[day, origin, a] = min(best.get((day, origin, a), (9999, 9)), (e, flights + 1))
                fly(day, origin, a, e + 30, flights + 1)

    for day, origin in itertools.product([1, 2, 3], "ABCDEF"):
        fly(day, origin, origin, 0, 0)
    found = network.same_day_connections(made_up_flights(spark, rows + rows[:5])).collect()
    assert {(r["flight_date"].day, r["Origin"], r["Dest"]): (clock(r["arrival"]), r["flights"]) for r in found} == best


def test_busy_day_is_searched_in_blocks_of_airports():
    # A made-up chain of 40 airports: one flight a minute later than the change allows, the last one a minute too early.
    stops = np.arange(40)
    departs = stops * 32 + 1
    departs[-1] -= 3
    found = {}
    for start, arrives, flights in network.earliest_arrivals(stops, stops + 1, departs, departs + 1, change_minutes=30, block=7):
        found |= {(start + o, d): (arrives[d, o], flights[d, o]) for d, o in zip(*np.nonzero(arrives))}
    assert found == {(o, d): (departs[d - 1] + 1, d - o) for d in range(1, 41) for o in range(d) if d < 40 or o == 39}


def test_best_cuts_match_all_cuttings():
    random_ = np.random.default_rng(4)
    for trial in range(60):
        n = int(random_.integers(1, 11))
        values = np.round(random_.normal(size=n) + 8 * (np.arange(n) > n // 2) * (trial % 2), 1)
        price = 3 * np.log(n) * values.var() if n > 1 else 0
        cuttings = [[0, *c, n] for k in range(n) for c in itertools.combinations(range(1, n), k)]
        costs = [sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + price for a, b in itertools.pairwise(c)) for c in cuttings]
        tied = [c for c, cost in zip(cuttings, costs) if cost <= min(costs) * (1 + 1e-9)]
        assert change_points.best_cuts(values) == min(tied, key=lambda c: (len(c), c))
    long = np.repeat([0.0, 20.0, -5.0], [400, 300, 500]) + random_.normal(size=1200)
    assert change_points.best_cuts(long) == [0, 400, 700, 1200] == change_points.best_cuts(long + 1000)
    assert change_points.best_cuts(np.full(9, 0.1)) == [0, 9]


def test_change_points_of_routes(spark):
    rows = [(d, "A", "B", 900, 1000, 0 if d <= 15 else 60) for d in range(1, 31)] + [(4, "B", "A", 900, 1000, x) for x in (1, 2)]
    found = sorted(tuple(r) for r in change_points.route_delay_change_points(made_up_flights(spark, rows)).collect())
    day = lambda d: dt.date(2008, 1, d)
    assert found == [("A", "B", day(1), day(15), 15, 0.0), ("A", "B", day(16), day(30), 15, 60.0), ("B", "A", day(4), day(4), 1, 1.5)]


@pytest.mark.parametrize("accuracy", [10_000, 100])
def test_ranked_value_is_exact(spark, accuracy):
    random.seed(5)
    groups = {"big": 6_000, "mid": 150, "few": 9, "one": 1, "ties": 500}
    rows = [(g, float(random.randint(0, 3)) if g == "ties" else random.random()) for g, n in groups.items() for _ in range(n)]
    found = {r["g"]: r["margin"] for r in intervals.ranked_value(spark.createDataFrame(rows, "g string, v double"), "g", "v", (9, 10), accuracy).collect()}
    for g, n in groups.items():
        k, values = -(-9 * (n + 1) // 10), sorted(v for h, v in rows if h == g)
        assert found.get(g) == (values[k - 1] if k <= n else None)


def test_rests_of_a_text(spark):
    rests = lambda t: set(spark.createDataFrame([(t,)], "t string").select(aircraft.without_characters("t", 2)).first()[0])
    assert rests("abc") == {"abc", "ab", "ac", "bc", "a", "b", "c"} and rests("é") == {"é", ""} and rests("") == {""}
