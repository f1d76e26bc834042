"""Almanac, spells, neighbours and breaks against plain versions."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from collections import defaultdict

import numpy as np

from skyledger.operators import climate
from skyledger.plans import dashboard, history, quality
from tests.conftest import tables

DAY = dt.timedelta(days=1)


def test_almanac_matches_a_plain_loop(spark):
    held = defaultdict(list)
    for r in history.rebuild_daily_table(spark, tables("sf0.01")).collect():
        if r.temperature is not None:
            held[r.station_id, r.date.month, r.date.day].append((r.temperature, r.date.year))
    expected = {
        (*key, len(t), sum(x for x, _ in t) / len(t), max(t, key=lambda x: (x[0], -x[1])), min(t)) for key, t in held.items()
    }
    found = {
        (r.station_id, r.month, r.day, r.n_years, r.mean_temperature, (r.record_high, r.record_high_year), (r.record_low, r.record_low_year))
        for r in history.weather_almanac(spark, tables("sf0.01")).collect()
    }
    assert found == expected


def test_almanac_ties_and_leap_days(spark):
    rows = [("A", dt.date(y, 2, 29), t) for y, t in ((2000, 5), (2004, 9), (2008, 9), (2012, 5), (2016, None))]
    rows.append(("A", dt.date(2001, 2, 28), 1))
    found = climate.almanac(spark.createDataFrame(rows, "station_id string, date date, temperature int")).orderBy("day")
    assert [tuple(r) for r in found.collect()] == [("A", 2, 28, 1, 1.0, 1, 2001, 1, 2001), ("A", 2, 29, 4, 7.0, 9, 2004, 5, 2000)]


def test_spells_match_a_plain_loop(spark):
    days = {(r.station_id, r.date): r for r in dashboard.daily_all(spark, tables("sf0.01")).collect()}
    counts = {
        "heat": lambda r: r.temperature is not None and r.temperature >= 86,
        "frost": lambda r: r.temperature is not None and r.temperature <= 32,
        "dry": lambda r: r.total_precipitation == 0,
    }
    expected = set()
    for kind, counting in counts.items():
        good = {key for key, r in days.items() if counting(r)}
        for station, first in good:
            if (station, first - DAY) not in good:
                last = first
                while (station, last + DAY) in good:
                    last += DAY
                expected.add((station, kind, first, last, (last - first).days + 1))
    rows = quality.weather_spells(spark, tables("sf0.01")).select("station_id", "kind", "first_day", "last_day", "days").collect()
    assert {tuple(r) for r in rows} == expected and len(rows) == len(expected)


def great_circle(a, b):
    lat1, lon1, lat2, lon2 = map(math.radians, (*a, *b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return round(2 * math.asin(min(1, math.sqrt(h))), 9)


def test_neighbours_match_all_distances(spark):
    draw = np.random.default_rng(4)
    places = {f"S{k:02}": (float(draw.uniform(-80, 80)), float(draw.uniform(-180, 180))) for k in range(12)}
    places["S12"] = places["S03"]
    places["S13"] = (95.0, 0.0)
    days = [dt.date(2024, 1, 1) + k * DAY for k in range(40)]
    series = {(s, d): int(draw.integers(-20, 100)) for s in places for d in days if draw.random() < 0.3}
    usual = defaultdict(list)
    for (s, d), t in series.items():
        usual[s, d.month].append(t)
    departure = {(s, d): t - sum(usual[s, d.month]) / len(usual[s, d.month]) for (s, d), t in series.items()}
    found = climate.compare_neighbours(
        spark.createDataFrame([(s, d, t) for (s, d), t in series.items()], "station_id string, date date, temperature int"),
        spark.createDataFrame([(s, *p) for s, p in places.items()], "station_id string, lat double, lon double"),
    ).collect()
    assert len(found) == sum(s != "S13" for s, _ in series)
    for r in found:
        others = [s for s in places if s not in (r.station_id, "S13") and (s, r.date) in series]
        near = sorted(others, key=lambda s: (great_circle(places[r.station_id], places[s]), s))[:3]
        assert r.neighbours == near
        assert abs(r.departure - departure[r.station_id, r.date]) < 1e-6
        if near:
            gap = departure[r.station_id, r.date] - sum(departure[s, r.date] for s in near) / len(near)
            assert abs(r.difference - gap) < 2e-6 and r.suspect == (abs(r.difference) > 15)
        else:
            assert (r.neighbour_departure, r.difference, r.suspect) == (None, None, None)


def test_best_periods_match_all_ways_to_cut():
    draw = np.random.default_rng(6)
    for n in [1, 2, 3, *range(4, 11)] * 4:
        values = draw.integers(0, 3, n).astype(float) + (np.arange(n) > n // 2) * draw.choice([0, 9])
        noise = np.mean(np.diff(values) ** 2) / 2 if n > 1 else 0
        ways = []
        for count in range(n):
            for cuts in itertools.combinations(range(1, n), count):
                parts = np.split(values, cuts)
                cost = sum(((p - p.mean()) ** 2).sum() for p in parts) + count * 3 * math.log(n) * noise
                ways.append((round(cost, 7), count, cuts))
        assert climate.best_periods(values) == [0, *min(ways)[2]]


def test_a_moved_station_is_found(spark):
    draw = np.random.default_rng(2)
    days = [dt.date(2018, 1, 1) + k * DAY for k in range(365 * 6)]
    rows = [
        (s, d, int(round(50 + 20 * math.sin(d.timetuple().tm_yday / 58) + draw.normal() * 2 + (9 if s == "B" and d.year > 2020 else 0))))
        for s in "AB"
        for d in days
    ]
    found = climate.station_breaks(spark.createDataFrame(rows, "station_id string, date date, temperature int")).collect()
    periods = sorted((r.station_id, r.first_month, r.last_month, r.n_months) for r in found)
    assert periods == [
        ("A", dt.date(2018, 1, 1), dt.date(2023, 12, 1), 72),
        ("B", dt.date(2018, 1, 1), dt.date(2020, 12, 1), 36),
        ("B", dt.date(2021, 1, 1), dt.date(2023, 12, 1), 36),
    ]
    assert [round(r.change) for r in found if r.change is not None] == [9]
