"""Routing stored files by the days they hold, on files the test writes."""

from __future__ import annotations

import datetime as dt
import os

from skyledger.plans.maintenance import route_stored_files
from skyledger.schemas import STORED_DAILY_SCHEMA


def stored_row(station, date_text, temp=50):
    values = {f.name: None for f in STORED_DAILY_SCHEMA.fields}
    values.update(file_path="x", written_at=dt.datetime(2025, 7, 1), station_id=station, date=date_text, temperature=temp)
    return tuple(values[f.name] for f in STORED_DAILY_SCHEMA.fields)


def write_file(spark, folder, name, rows):
    df = spark.createDataFrame(rows, STORED_DAILY_SCHEMA).drop("file_path")
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_routes_by_days_and_size(spark, scratch):
    base = os.path.join(scratch, "routing")
    files = os.path.join(base, "stored")
    # Stored rows made up for the test.
    write_file(spark, files, "one_day", [stored_row("QAAAA", "20250601"), stored_row("QAAAB", "2025-06-01"), stored_row("QAAAC", None)])
    write_file(spark, files, "two_days_small", [stored_row("QAAAA", "20250602"), stored_row("QAAAA", "20250603"), stored_row("QAAAB", "None")])
    many = [stored_row(f"Q{i:04d}", f"2025{m:02d}{d:02d}", i) for i in range(40) for m, d in ((1, 1), (2, 2), (3, 3))]
    write_file(spark, files, "many_days_large", many)
    sizes = {
        name: sum(os.path.getsize(os.path.join(files, name, f)) for f in os.listdir(os.path.join(files, name)) if f.endswith(".parquet"))
        for name in ("one_day", "two_days_small", "many_days_large")
    }
    threshold = sizes["many_days_large"]  # the large file is at the threshold, the others below
    assert sizes["two_days_small"] < threshold
    routed = route_stored_files(spark, files, os.path.join(base, "out"), small_bytes=threshold).collect()
    by_file = {}
    for r in routed:
        by_file.setdefault(os.path.basename(os.path.dirname(r.source_path)), set()).add((r.route, r.destination, r.day))
    assert by_file["one_day"] == {("single_day", "day", dt.date(2025, 6, 1))}
    assert by_file["two_days_small"] == {
        ("split", "day", dt.date(2025, 6, 2)),
        ("split", "day", dt.date(2025, 6, 3)),
        ("split", "rejected", None),
    }
    assert {(route, dest) for route, dest, _ in by_file["many_days_large"]} == {("historical", "historical")}
    out = os.path.join(base, "out")
    assert spark.read.parquet(os.path.join(out, "historical")).count() == len(many)
    assert spark.read.parquet(os.path.join(out, "rejected")).count() == 1
    days = spark.read.parquet(os.path.join(out, "by_day"))
    assert days.count() == 5
    assert sorted(os.listdir(os.path.join(out, "by_day", "year=2025"))) == ["month=06"]
