"""Each job against the DuckDB statement that states what it returns."""

from __future__ import annotations

import os

import pytest

from skyledger.plans import cycle, dashboard, exports, forecasting, history, ingest, maintenance
from skyledger.plans.sql import statement
from tests.conftest import duck, tables

JOBS = {
    "yearly_temperatures": dashboard.yearly_temperatures,
    "yearly_other_metrics": dashboard.yearly_other_metrics,
    "today_raw": dashboard.today_raw,
    "today_summary": dashboard.today_summary,
    "yesterday_summary": dashboard.yesterday_summary,
    "yesterday_humidity_split": dashboard.yesterday_humidity_split,
    "today_humidity_split": dashboard.today_humidity_split,
    "yesterday_temperature_gauge": dashboard.yesterday_temperature_gauge,
    "today_temperature_gauge": dashboard.today_temperature_gauge,
    "today_gauge_vs_record": dashboard.today_gauge_vs_record,
    "yesterday_rain_snow": dashboard.yesterday_rain_snow,
    "today_rain_snow": dashboard.today_rain_snow,
    "classify_conditions": dashboard.classify_conditions,
    "condition_counts_all": dashboard.condition_counts_all,
    "condition_counts_week": dashboard.condition_counts_week,
    "condition_counts_month": dashboard.condition_counts_month,
    "condition_shares": dashboard.condition_shares,
    "humidity_vs_pressure": dashboard.humidity_vs_pressure,
    "temperature_vs_uv": dashboard.temperature_vs_uv,
    "daily_all": dashboard.daily_all,
    "wind_chill_vs_speed": dashboard.wind_chill_vs_speed,
    "daily_today": dashboard.daily_today,
    "series_all": dashboard.series_all,
    "series_past_year": dashboard.series_past_year,
    "series_today": dashboard.series_today,
    "validate_day_documents": ingest.validate_day_documents,
    "land_day_documents": ingest.land_day_documents,
    "flatten_day_observations": ingest.flatten_day_observations,
    "daily_rollup": ingest.daily_rollup,
    "flatten_month_documents": history.flatten_month_documents,
    "daily_condition_modes": history.daily_condition_modes,
    "historical_rollup": history.historical_rollup,
    "rebuild_daily_table": history.rebuild_daily_table,
    "merge_daily_table": maintenance.merge_daily_table,
    "missing_dates": maintenance.missing_dates,
    "station_coverage": maintenance.station_coverage,
    "fill_missing_dates": maintenance.fill_missing_dates,
    "duplicate_day_audit": maintenance.duplicate_day_audit,
    "file_inventory": maintenance.file_inventory,
    "write_date_partitions": maintenance.write_date_partitions,
    "repair_date_type": maintenance.repair_date_type,
    "normalize_export_cells": exports.normalize_export_cells,
    "typed_extract_export": exports.typed_extract_export,
    "coerce_extract_lenient": exports.coerce_extract_lenient,
    "incremental_csv_export": exports.incremental_csv_export,
    "series_cache_export": exports.series_cache_export,
    "snapshot_load": exports.snapshot_load,
    "forecast_future_frame": forecasting.forecast_future_frame,
    "daily_refresh": cycle.daily_refresh,
    "landing_activity": ingest.landing_activity,
    "monthly_temperature_range": dashboard.monthly_temperature_range,
    "snapshot_delivery_audit": exports.snapshot_delivery_audit,
    "station_freshness": maintenance.station_freshness,
}

# The daily cycle's table ends equal to the merge.
SAME_AS = {"daily_refresh": "merge_daily_table"}

# The statements that involve only reads; they also run on the odd tables.
READ_ONLY = [
    n
    for n in JOBS
    if n
    not in {
        "land_day_documents",
        "daily_rollup",
        "historical_rollup",
        "rebuild_daily_table",
        "merge_daily_table",
        "fill_missing_dates",
        "write_date_partitions",
        "typed_extract_export",
        "incremental_csv_export",
        "series_cache_export",
        "snapshot_load",
        "daily_refresh",
        "validate_day_documents",
    }
]


@pytest.fixture(scope="module")
def con_sf():
    return duck(tables("sf0.01"))


@pytest.fixture(scope="module")
def con_odd():
    return duck(tables("odd"))


def test_statement_files_all_have_a_job():
    from skyledger.plans.sql import available

    assert set(available()) <= set(JOBS) | {"rebuild_daily_table"}
    assert os.path.isdir(tables("sf0.01"))
