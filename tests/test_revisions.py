"""Changed landings, the stored table against its sources, and appends of
landed files."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from collections import Counter, defaultdict

import numpy as np

from skyledger.operators import day_documents as dd
from skyledger.plans import dashboard, history, ingest, quality
from skyledger.schemas import FLOAT_MEASURES, LABEL_MEASURES, MEASURE_NAMES
from skyledger.sources.tables import day_docs
from tests.conftest import tables


def test_revisions_match_a_plain_replay(spark):
    folder = tables("sf0.01")
    landings = defaultdict(list)
    for r in dd.document_pass(day_docs(spark, folder)).collect():
        if r.reason is None:
            landings[r.station_id, r.date].append(r)
    expected = set()
    for (station, day), rows in landings.items():
        rows.sort(key=lambda r: (r.landed_at, r.doc_id))
        for old, new in zip(rows, rows[1:]):
            for m in MEASURE_NAMES:
                if old[m] != new[m]:
                    pair = (None, None, old[m], new[m]) if m in LABEL_MEASURES else (old[m], new[m], None, None)
                    expected.add((station, day, new.doc_id, old.doc_id, new.landed_at, m, *pair))
    found = ingest.day_revisions(spark, folder).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 0
    # The last new value of a measure is the published one.
    rolled = {(r.station_id, r.date): r for r in ingest.daily_rollup(spark, folder).collect()}
    last = {}
    for r in sorted(found, key=lambda r: (r.landed_at, r.doc_id)):
        last[r.station_id, r.date, r.measure] = r.new_label if r.measure in LABEL_MEASURES else r.new_number
    assert all(rolled[s, d][m] == value for (s, d, m), value in last.items())


def test_reconciliation_covers_both_tables(spark):
    folder = tables("sf0.01")
    stored = {(r.station_id, r.date): r for r in dashboard.daily_all(spark, folder).collect()}
    source = {(r.station_id, r.date): r for r in history.rebuild_daily_table(spark, folder).collect()}

    def differing(key):
        kept = {m: source[key][m] for m in MEASURE_NAMES}
        kept |= {m: float(np.float32(kept[m])) for m in FLOAT_MEASURES if kept[m] is not None}
        return tuple(m for m in MEASURE_NAMES if stored[key][m] != kept[m])

    expected = {(*k, "stored_only", None) for k in stored.keys() - source.keys()}
    expected |= {(*k, "source_only", None) for k in source.keys() - stored.keys()}
    expected |= {(*k, "differs" if differing(k) else "same", differing(k)) for k in stored.keys() & source.keys()}
    rows = quality.table_reconciliation(spark, folder).collect()
    assert {(r.station_id, r.date, r.status, r.differing if r.differing is None else tuple(r.differing)) for r in rows} == expected
    assert len(rows) == len(expected)


def test_files_are_appended_and_broken_ones_set_aside(spark, scratch):
    run = os.path.join(scratch, uuid.uuid4().hex)
    bodies = {
        "station=QAAAA/weather_data_20250601.json": {"observations": [{"temp": 70, "rh": 50.125, "valid_time_gmt": 1}]},
        "station=QAAAA/weather_data_20250602.json": {"observations": [{"temp": 71}]},
        "station=QA B+C/weather_data_20250601.json": {"observations": [{"temp": 72, "wx_phrase": "Fair"}]},
        "station=QAAAB/weather_data_20250601.json": {"observations": []},
        "station=QAAAB/weather_data_20251301.json": {"observations": [{"temp": 73}]},
        "elsewhere.json": {"observations": [{"temp": 74}]},
    }
    for name, body in bodies.items():
        path = os.path.join(run, "raw", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as file:
            json.dump(body, file, indent=1)
    with open(os.path.join(run, "raw", "station=QAAAA", "weather_data_20250603.json"), "w") as file:
        file.write('{"observations":[{"temp"')
    table, rejects = os.path.join(run, "daily"), os.path.join(run, "rejects")

    def held(rows):
        return Counter((r.station_id, r.date, r.temperature, r.relative_humidity, r.origin) for r in rows.collect())

    first = ingest.append_raw_folder(spark, os.path.join(run, "raw"), table, rejects)
    new = {
        ("QAAAA", "20250601", 70, np.float32(50.13).item(), "appended"): 1,
        ("QAAAA", "20250602", 71, 0.0, "appended"): 1,
        ("QA B+C", "20250601", 72, 0.0, "appended"): 1,
    }
    assert held(first) == new
    assert held(ingest.append_raw_folder(spark, os.path.join(run, "raw"), table, rejects)) == {k: 2 for k in new}
    reasons = {os.path.basename(r.path): r.reason for r in spark.read.parquet(rejects).collect()}
    assert reasons == {
        "weather_data_20250601.json": "empty_list",
        "weather_data_20251301.json": "unrecognised_path",
        "elsewhere.json": "unrecognised_path",
        "weather_data_20250603.json": "malformed_json",
    }
