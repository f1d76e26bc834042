"""Fetching, range backfills, catalog registration and SQL over the daily
view."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from skyledger.plans import cycle
from skyledger.sources import fetch as fetching
from tests.conftest import tables


class MadeUpProvider:
    """A provider made up for the test: even days answer with a small
    document, the 5th fails, other days have nothing."""

    def __call__(self, station_id, date_text):
        day = int(date_text[-2:])
        if day == 5:
            raise TimeoutError("provider did not answer")
        if day % 2:
            return None
        record = {"valid_time_gmt": 1748736000, "temp": day, "wx_phrase": "Fair"}
        return json.dumps({"observations": [record, dict(record, temp=day + 2)]})


def test_fetch_keeps_going_after_errors(spark):
    requests = spark.createDataFrame([("QAAAA", f"202506{d:02d}") for d in range(1, 9)], "station_id string, req_date string")
    rows = {r.req_date: r for r in fetching.fetch_observations(requests.repartition(3), MadeUpProvider()).collect()}
    assert len(rows) == 8
    assert rows["20250605"].error.startswith("TimeoutError")
    assert rows["20250602"].body is not None and rows["20250603"].body is None


def test_range_backfill_lands_non_empty_days(spark, scratch):
    stations = spark.createDataFrame([("QAAAA",), ("QAAAB",)], "station_id string")
    out = os.path.join(scratch, "backfill")
    landed = cycle.backfill_range(spark, stations, dt.date(2025, 6, 1), dt.date(2025, 6, 10), MadeUpProvider(), out, concurrency=4)
    got = sorted((r.station_id, r.date.day, r.n_records) for r in landed.collect())
    assert got == [(s, d, 2) for s in ("QAAAA", "QAAAB") for d in (2, 4, 6, 8, 10)]
    assert spark.read.parquet(os.path.join(out, "errors")).count() == 2
    reversed_range = fetching.range_requests(stations, dt.date(2025, 6, 3), dt.date(2025, 6, 1))
    assert reversed_range.count() == 0


def test_register_tables_is_idempotent(spark, scratch):
    locations = {
        "test_weather_daily": ("parquet", os.path.join(tables("sf0.001"), "daily_files.parquet")),
        "test_weather_forecast": ("csv", os.path.join(scratch, "forecast_table"), "station_id string, ds date, yhat double"),
    }
    first = sorted(r.tableName for r in cycle.register_tables(spark, locations).collect())
    second = sorted(r.tableName for r in cycle.register_tables(spark, locations).collect())
    assert first == second == ["test_weather_daily", "test_weather_forecast"]
    assert spark.table("test_weather_daily").count() > 0


def test_query_table_runs_sql_over_the_daily_view(spark):
    df = cycle.query_table(
        spark, tables("sf0.001"), "SELECT count(*) AS n, count(DISTINCT station_id, date) AS keys FROM daily WHERE date <= :day",
        args={"day": dt.date(2025, 6, 30)},
    )
    row = df.first()
    assert row.n == row.keys and row.n > 0
    assert df.where(F.col("n") > 0).count() == 1
