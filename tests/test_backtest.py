"""Replayed forecast runs against plain refits, and their quality."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skyledger.operators import backtest
from skyledger.operators import forecast as fc
from skyledger.plans import dashboard, forecasting
from tests.conftest import tables

AS_OF = dt.date(2025, 6, 30)


@pytest.fixture(scope="module")
def scored(spark, scratch):
    return forecasting.forecast_backtest(spark, tables("sf0.01"), out_dir=f"{scratch}/backtest").cache()


@pytest.mark.parametrize("weeks", [1, 20, 52])
def test_a_run_equals_a_plain_forecast(spark, scored, weeks):
    run = AS_OF - dt.timedelta(days=7 * weeks)
    series = dashboard.series_all(spark, tables("sf0.01"))
    plain = fc.forecast(series.where(F.col("date") < F.lit(run)), run)
    plain = plain.join(series.withColumnRenamed("date", "ds"), ["station_id", "ds"])
    values = ["station_id", "ds", "temperature", "yhat", "yhat_lower", "yhat_upper"]
    expected = sorted(tuple(r) for r in plain.select(values).collect())
    found = sorted(tuple(r) for r in scored.where(F.col("run_date") == F.lit(run)).select(values).collect())
    assert [r[:3] for r in found] == [r[:3] for r in expected]
    assert all(a == pytest.approx(b, abs=1e-6) for x, y in zip(found, expected) for a, b in zip(x[3:], y[3:]))


def test_runs_do_not_overlap_and_beat_the_mean(spark, scored, scratch):
    rows = scored.collect()
    assert len({(r.station_id, r.ds) for r in rows}) == len(rows) > 0
    history = {}
    for r in dashboard.series_all(spark, tables("sf0.01")).collect():
        history.setdefault(r.station_id, []).append((r.date, r.temperature))
    errors, plain, inside = [], [], []
    for r in rows:
        known = [(d, t) for d, t in history[r.station_id] if d < r.run_date]
        if (known[-1][0] - known[0][0]).days >= 365:
            errors.append(r.abs_error)
            plain.append(abs(sum(t for _, t in known) / len(known) - r.temperature))
            inside.append(r.yhat_lower <= r.temperature <= r.yhat_upper)
    assert sum(errors) < sum(plain)
    assert sum(inside) / len(inside) >= 0.6
    accuracy = spark.read.parquet(f"{scratch}/backtest/accuracy").collect()
    assert sum(r.n_days for r in accuracy) == len(rows)


def test_short_and_stale_histories(spark):
    def days(station, *offsets):
        return [(station, AS_OF - dt.timedelta(days=k), 50) for k in offsets]

    rows = days("one", 8, 7) + days("two", 9, 8, 7) + days("stale", 60, 59, 7)
    series = spark.createDataFrame(rows, "station_id string, date date, temperature int")
    found = backtest.backtest(series, backtest.run_dates(AS_OF, 1)).collect()
    assert [(r.station_id, r.ds) for r in found] == [("two", AS_OF - dt.timedelta(days=7))]
