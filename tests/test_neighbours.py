"""Nearby places, outbreaks, leading series and forecast ranges against plain
versions of the same rules."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from epicast.operators.components import connected_components
from epicast.operators.intervals import with_ranges
from epicast.operators.leads import best_leaders
from epicast.operators.nearby import places_within
from epicast.plans import early_warning
from epicast.plans.early_warning import outbreaks

PLACES = "location string, lat double, lon double"


def _km(a, b):
    la, lb = math.radians(a[1]), math.radians(b[1])
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2
    return 2 * 6371 * math.asin(min(1.0, math.sqrt(h)))


def _places():
    rng = random.Random(3)
    rows = [(f"p{i:02}", rng.uniform(-9, -7), rng.uniform(-38, -35)) for i in range(60)]
    # both sides of the date line, the pole, the same spot twice
    return rows + [("e", 0.0, 179.9), ("w", 0.0, -179.9), ("n1", 89.9, 0.0), ("n2", 89.9, 180.0), ("s1", 5.0, 5.0), ("s2", 5.0, 5.0)]


def test_places_within_equals_all_pairs(spark):
    rows = _places()
    df = spark.createDataFrame([*rows, ("null", None, 1.0), ("nan", float("nan"), 5.0)], PLACES)
    got = {(r.location, r.other): r.km for r in places_within(df, 30.0).collect()}
    want = {(a[0], b[0]): _km(a, b) for a in rows for b in rows if a[0] != b[0] and _km(a, b) <= 30}
    assert got == pytest.approx(want)
    assert ("e", "w") in got and ("n1", "n2") in got and ("s1", "s2") in got


def test_outbreaks_equal_a_plain_search(spark):
    rng = random.Random(5)
    places = _places()
    weeks = [dt.date(2024, 1, 7) + dt.timedelta(weeks=i) for i in range(12)]
    rows = [(p[0], w, rng.randint(1, 9)) for p in [*places, ("null",)] for w in weeks if rng.random() < 0.3]
    where = {p[0]: p for p in places}

    def linked(a, b):
        if a[0] == b[0]:
            return abs((a[1] - b[1]).days) == 7
        return a[1] == b[1] and a[0] in where and b[0] in where and _km(where[a[0]], where[b[0]]) <= 25

    want, left = [], set(rows)
    while left:
        group, todo = set(), [left.pop()]
        while todo:
            row = todo.pop()
            group.add(row)
            near = {r for r in left if linked(row, r)}
            left -= near
            todo += near
        first = min((w, p) for p, w, _ in group)
        want.append((*first, max(w for _, w, _ in group), len({p for p, _, _ in group}), len(group), sum(c for *_, c in group)))
    locations = spark.createDataFrame([*places, ("null", None, 1.0)], PLACES)
    got = outbreaks(spark.createDataFrame(rows, "location string, week date, cases long"), locations, 25.0)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert outbreaks(spark.createDataFrame([], "location string, week date, cases long"), locations, 25.0).count() == 0


def test_outbreak_job_keeps_every_epidemic_week(spark, small_dir):
    epidemic = early_warning.endemic_channel(spark, small_dir).where("zone = 'epidemic'").collect()
    got = early_warning.outbreak_clusters(spark, small_dir).collect()
    assert sum(r.place_weeks for r in got) == len(epidemic)
    assert sum(r.cases for r in got) == sum(r.cases for r in epidemic)


def test_connected_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(51)}, **{i: 100 for i in range(100, 160)}}


def test_best_leaders_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("epicast.operators.leads.BLOCK_SERIES", 4)
    rng = np.random.default_rng(1)
    base = rng.integers(0, 50, 40)
    series = {f"s{i}": rng.integers(0, 50, 40) for i in range(8)}
    # ahead and behind, a repeated series, one that never varies
    series |= {"ahead": np.roll(base, -3), "base": base, "twin": base * 3, "flat": np.full(40, 2)}
    want = {}
    for own, x in series.items():
        found = []
        for other, y in series.items():
            for lead in range(1, 5):
                a, b = x[lead:], y[: 40 - lead]
                if own != other and a.std() > 0 and b.std() > 0:
                    found.append((-round(np.corrcoef(a, b)[0, 1], 6), lead, other))
        if found:
            want[own] = min(found)
    df = spark.createDataFrame([(k, v.tolist()) for k, v in series.items()], "series string, values array<long>")
    got = {r["series"]: (-r["correlation"], r["lead"], r["leader"]) for r in best_leaders(df, 4).collect()}
    assert set(got) == set(want) and "flat" not in got
    for name, (value, lead, leader) in want.items():
        assert got[name][1:] == (lead, leader) and got[name][0] == pytest.approx(value, abs=1.5e-6)
    assert got["base"][2] == "ahead" and got["twin"][2] == "ahead"


def test_leading_places_job(spark, small_dir):
    rows = early_warning.leading_places(spark, small_dir).collect()
    assert rows and len({r.location for r in rows}) == len(rows)
    assert all(r.leader != r.location and 1 <= r.lead_weeks <= 8 and -1 <= r.correlation <= 1 for r in rows)


def test_ranges_take_the_tenth_from_both_ends(spark):
    origin, later = dt.date(2024, 1, 7), dt.date(2024, 6, 2)
    week = origin + dt.timedelta(weeks=1)
    # repeated misses and one unknown actual
    actuals = [0, 1, 1, 2, 3, 4, 5, 6, 7, 8, 9, 9, 9, 9, 9, 9, 9, 9, 50]
    rows = [("m", origin, week, 1.0, a) for a in actuals] + [("m", origin, week, 1.0, None)]
    rows += [("m", later, later + dt.timedelta(weeks=2), 3.0, 2), ("new", later, later + dt.timedelta(weeks=2), 3.0, 2)]
    df = spark.createDataFrame(rows, "model string, origin_week date, week date, prediction double, actual long")
    got = {(r.model, r.origin_week): r for r in with_ranges(df).collect()}
    found = got["m", later]
    # 19 misses: the second smallest and the second largest
    assert (found.errors, found.lower, found.upper) == (19, 3.0, 19.0)
    assert (got["m", origin].errors, got["m", origin].lower) == (0, None)
    assert (got["new", later].errors, got["new", later].upper) == (0, None)
