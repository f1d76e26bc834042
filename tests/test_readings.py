"""The sub-daily record and what is told from it, against plain Python over
the same documents."""

from __future__ import annotations

import bisect
import datetime as dt
import json
from collections import defaultdict

import pytest

from skyledger.operators import readings
from skyledger.operators.day_documents import with_validity
from skyledger.plans import history, quality
from skyledger.schemas import HISTORY_READING_FIELDS
from skyledger.sources.tables import day_docs, month_docs, snapshots
from tests.conftest import norm, tables
from tests.test_documents import DAY_COLS, MONTH_COLS

EPOCH = dt.datetime(1970, 1, 1)


def as_day(text):
    try:
        return dt.datetime.strptime(text, "%Y%m%d").date() if len(text) == 8 else None
    except (TypeError, ValueError):
        return None


def parsed(body):
    try:
        found = json.loads(body)["observations"]
    except (ValueError, KeyError, TypeError):
        return None
    return found if isinstance(found, list) else None


def current_documents(spark, folder):
    """The records of each station-day's latest valid landing."""
    current = {}
    for d in day_docs(spark, folder).collect():
        records = parsed(d.body)
        if records and all(isinstance(r, dict) for r in records):
            key = (d.station_id, d.req_date)
            current[key] = max(current.get(key, (EPOCH, 0)), (d.landed_at, d.doc_id, d, records)[:4], key=lambda x: x[:2])
    return [c[2:] for c in current.values()]


def plain_archive(spark, folder):
    found = {}

    def offer(rank, station, record, day):
        time = record.get("valid_time_gmt")
        if isinstance(time, int) and ((station, time) not in found or rank < found[station, time][0]):
            values = []
            for raw, _, kind in HISTORY_READING_FIELDS:
                value, wanted = record.get(raw), str if kind.simpleString() == "string" else (int, float)
                values.append(value if isinstance(value, wanted) and not isinstance(value, bool) else None)
            found[station, time] = (rank, (day, *values))

    for doc, records in current_documents(spark, folder):
        for k, record in enumerate(records):
            offer((0, EPOCH - doc.landed_at, -doc.doc_id, 0, k), doc.station_id, record, as_day(doc.req_date))
    for doc in month_docs(spark, folder).collect():
        for n, day in enumerate(parsed(doc.body) or []):
            for k, record in enumerate(day["observations"]):
                offer((1, EPOCH - doc.landed_at, -doc.doc_id, n, k), doc.station_id, record, as_day(record.get("date")))
    return {(s, EPOCH + dt.timedelta(seconds=t), *(norm(v) for v in row)) for (s, t), (_, row) in found.items()}


@pytest.fixture(scope="module")
def archive(spark):
    return [tuple(norm(v) for v in r) for r in history.reading_archive(spark, tables("sf0.01")).collect()]


def test_archive_holds_every_reading_once(spark, archive):
    assert len(archive) == len(set(archive))
    assert set(archive) == plain_archive(spark, tables("sf0.01"))


def test_archive_prefers_daily_documents_then_late_landings(spark):
    def body(*temps):
        return json.dumps({"observations": [{"valid_time_gmt": 3600, "date": "19700101", "temp": t} for t in temps]})

    late = dt.datetime(2025, 7, 1)
    days = [(1, "A", "19700101", "p", "daily", late, body(1, 2)), (2, "A", "19700102", "p", "daily", EPOCH, body(3))]
    months = [(k, "A", "197001", "p", late, json.dumps({"observations": [json.loads(body(4 + k))]})) for k in (8, 9)]
    months = spark.createDataFrame([*months, (7, "B", "197001", "p", late, months[0][-1])], MONTH_COLS)
    rows = readings.reading_archive(with_validity(spark.createDataFrame(days, DAY_COLS)), months).collect()
    assert sorted((r.station_id, r.temperature) for r in rows) == [("A", 1.0), ("B", 12.0)]


def test_rain_events_follow_a_plain_loop(spark, archive):
    wet, expected = defaultdict(list), []
    for row in sorted(archive, key=lambda r: r[:2]):
        amount = row[3 + [c for _, c, _ in HISTORY_READING_FIELDS].index("total_precipitation")]
        if amount:
            wet[row[0]].append((row[1], amount))
    for station, rows in wet.items():
        event = []
        for time, amount in [*rows, (dt.datetime.max, 0)]:
            if event and time - event[-1][0] > dt.timedelta(hours=6):
                amounts = [a for _, a in event]
                expected.append((station, event[0][0], event[-1][0], len(event), norm(sum(amounts)), max(amounts)))
                event = []
            event.append((time, amount))
    found = [tuple(norm(v) for v in r) for r in history.rain_events(spark, tables("sf0.01")).collect()]
    assert sorted(found) == sorted(expected)


def test_climate_bands_are_within_a_hundredth_in_rank(spark, archive):
    groups = defaultdict(list)
    for station, _, day, temperature, *_ in archive:
        if day and temperature is not None:
            groups[station, day.month].append(temperature)
    rows = history.climate_bands(spark, tables("sf0.01")).collect()
    assert len(rows) == len(groups)
    for r in rows:
        held = sorted(groups[r.station_id, r.month])
        assert (r.n_readings, r.lowest, r.highest) == (len(held), held[0], held[-1])
        for name, share in readings.SHARES.items():
            assert r[name] in held
            assert bisect.bisect_left(held, r[name]) / len(held) <= share + 0.01
            assert bisect.bisect_right(held, r[name]) / len(held) >= share - 0.01


def test_snapshots_meet_the_nearest_of_all_readings(spark):
    folder = tables("sf0.01")
    held = defaultdict(list)
    for doc, records in current_documents(spark, folder):
        for k, r in enumerate(records):
            if isinstance(r.get("valid_time_gmt"), int) and r.get("temp") is not None:
                held[doc.station_id].append((r["valid_time_gmt"], -doc.doc_id, k, float(r["temp"])))
    expected = set()
    for s in snapshots(spark, folder).collect():
        if s.current is None or s.current.dt is None or s.current.temp is None:
            continue
        near = min(((abs(t - s.current.dt), t, d, k, v) for t, d, k, v in held[s.station_id]), default=None)
        time, temp = (near[1], near[4]) if near and near[0] <= 3600 else (None, None)
        gap = None if temp is None else norm(s.current.temp - temp)
        expected.add((s.file_key, s.station_id, s.current.dt, norm(s.current.temp), time, temp, gap))
    rows = quality.snapshot_reading_agreement(spark, folder).collect()
    assert {tuple(norm(v) for v in r) for r in rows} == expected
    assert len(rows) == len(expected)


def test_nearest_reading_ties_and_bounds(spark):
    current = "struct<dt:bigint,temp:double>"
    snaps = [("a", "S", (7200, 50.0)), ("a", "S", (7200, 50.0)), ("b", "S", (20000, 1.0)), ("c", "S", (None, 1.0)), ("d", "S", None)]
    snaps.append(("e", "S", (-1800, 9.0)))
    held = [("S", 7100, 1.0, 5, 0), ("S", 7300, 2.0, 9, 0), ("S", 7100, 3.0, 6, 1), ("S", 7100, 4.0, 6, 0), ("S", 16399, 5.0, 1, 0), ("S", 1800, 6.0, 1, 0)]
    found = readings.nearest_readings(
        spark.createDataFrame(snaps, f"file_key string, station_id string, current {current}"),
        spark.createDataFrame(held, "station_id string, time bigint, temp double, doc_id bigint, obs_seq int"),
    )
    rows = sorted((r.file_key, r.reading_time, r.temp_difference) for r in found.collect())
    assert rows == [("a", 7100, 46.0), ("b", None, None), ("e", 1800, 3.0)]
