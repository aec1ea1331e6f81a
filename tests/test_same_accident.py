"""Grouping of incidents that report the same accident, against a comparison of all pairs."""

import math
import random
from datetime import datetime, timedelta

from crashlens.operators import same_accident
from crashlens.operators.same_accident import same_accident_reports

SCHEMA = "id string, start_time timestamp_ntz, lat double, lng double"


def _distance(a, b):
    (la, lo), (lb, lp) = (tuple(map(math.radians, p[2:4])) for p in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * 6378.1 * math.asin(min(1.0, math.sqrt(h)))


def _by_all_pairs(rows):
    group = {r[0]: {r[0]} for r in rows}
    for i, a in enumerate(rows):
        for b in rows[:i]:
            if None in a or None in b:
                continue
            if abs(a[1] - b[1]) <= timedelta(minutes=15) and _distance(a, b) <= 0.5 and group[a[0]] is not group[b[0]]:
                group[a[0]] |= group[b[0]]
                for member in group[a[0]]:
                    group[member] = group[a[0]]
    return sorted((i, min(members), len(members)) for i, members in group.items())


def _groups(spark, rows):
    return sorted(map(tuple, same_accident_reports(spark.createDataFrame(rows, SCHEMA)).collect()))


def test_groups_equal_those_of_all_pairs(spark):
    pick = random.Random(5)
    # Made-up incidents: crowded towns, one across the 180 degree meridian and one far north, around a new year.
    towns = [(34.0, -118.0), (0.0, 10.0), (51.0, 179.9999), (70.0, 25.0)]
    rows = []
    for n in range(480):
        lat, lng = towns[n % 4]
        east = lng + pick.uniform(-0.012, 0.012) / math.cos(math.radians(lat))
        at = datetime(2019, 12, 31, 23) + timedelta(seconds=pick.randrange(2 * 3600), microseconds=pick.randrange(10**6))
        rows.append((f"A-{pick.randrange(10**9)}-{n}", at, lat + pick.uniform(-0.012, 0.012), (east + 180) % 360 - 180))
    expected = _by_all_pairs(rows)
    assert 20 < len({accident for _, accident, _ in expected}) < 460
    assert _groups(spark, rows) == expected


def test_long_chains_copies_and_missing_places(spark):
    start = datetime(2020, 5, 1, 8)
    # Each incident of the chain is linked to the next one only.
    chain = [(f"C{n:02}", start + timedelta(minutes=15 * n), 40.0 + 0.004 * n, -75.0) for n in range(40)]
    copies = [(f"B{n:03}", start, 30.0, -97.0) for n in range(300)]
    apart = [("D1", start, 30.0, -90.0), ("D2", start + timedelta(minutes=15, microseconds=1), 30.0, -90.0)]
    missing = [("E1", start, None, -97.0), ("E2", None, 30.0, -97.0)]
    rows = chain + copies + apart + missing
    random.Random(1).shuffle(rows)
    got = {i: (accident, reports) for i, accident, reports in _groups(spark, rows)}
    assert {got[r[0]] for r in chain} == {("C00", 40)} and {got[r[0]] for r in copies} == {("B000", 300)}
    assert all(got[i] == (i, 1) for i in ("D1", "D2", "E1", "E2"))
    assert _groups(spark, []) == []


def test_only_bare_numbers_travel_to_the_neighbouring_cells(spark, monkeypatch):
    plans, store = [], same_accident.checkpointed

    def stored(df):
        plans.append(df._jdf.queryExecution())
        return store(df)

    monkeypatch.setattr(same_accident, "checkpointed", stored)
    same_accident_reports(spark.createDataFrame([("a", datetime(2022, 1, 1, 8), 30.0, -97.0)], SCHEMA))
    pairs = next(p for p in plans if "from_lat" in p.executedPlan().toString())
    # Every place is repeated for each cell that it reaches, so its rows are kept small and on many machines.
    assert "BroadcastHashJoin" not in pairs.executedPlan().toString()
    join = pairs.optimizedPlan()
    while join.nodeName() != "Join":
        join = join.children().head()
    sides = [side.schema() for side in (join.left(), join.right())]
    assert all(side.length() == 4 and "struct<" not in side.simpleString()[7:] for side in sides)
