"""The daily table rewrites only the month partitions whose rows change."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from skyledger.schemas import ROLLUP_COLUMNS, ROLLUP_SCHEMA
from skyledger.sinks import daily_table
from tests.conftest import rows_of


def table_rows(spark, days_and_temps):
    # Daily rows made up for the test.
    rows = []
    for station, day, temp in days_and_temps:
        values = {c: None for c in ROLLUP_COLUMNS}
        values.update(station_id=station, date=day, temperature=temp)
        rows.append(tuple(values[c] for c in ROLLUP_COLUMNS))
    return spark.createDataFrame(rows, ROLLUP_SCHEMA).withColumn("origin", F.lit("rollup"))


def files_of(path):
    found = {}
    for month in sorted(os.listdir(path)):
        if month.startswith("month="):
            found[month] = sorted(f for f in os.listdir(os.path.join(path, month)) if f.endswith(".parquet"))
    return found


def test_upsert_rewrites_only_changed_months(spark, scratch):
    path = os.path.join(scratch, "daily_table_upsert")
    base = [("QAAAA", dt.date(2025, 5, 1), 60), ("QAAAA", dt.date(2025, 6, 1), 70), ("QAAAB", dt.date(2025, 6, 2), 71)]
    daily_table.upsert(spark, table_rows(spark, base), path)
    before = files_of(path)
    assert set(before) == {"month=2025-05", "month=2025-06"}

    daily_table.upsert(spark, table_rows(spark, base), path)
    assert files_of(path) == before  # nothing changed, nothing rewritten

    changed = [("QAAAA", dt.date(2025, 5, 1), 60), ("QAAAA", dt.date(2025, 6, 1), 75), ("QAAAB", dt.date(2025, 6, 2), 71)]
    daily_table.upsert(spark, table_rows(spark, changed), path)
    after = files_of(path)
    assert after["month=2025-05"] == before["month=2025-05"]
    assert after["month=2025-06"] != before["month=2025-06"]
    assert rows_of(daily_table.read(spark, path)) == rows_of(table_rows(spark, changed).select(*ROLLUP_COLUMNS, "origin"))
