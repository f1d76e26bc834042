"""Dashboard and export reads of the stored daily table.

Each job reads ``daily_files`` from ``tables_dir``, builds the daily view
(restricted to the days the report needs, so that the Parquet scan skips
the rest) and applies one report operator.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.dates import compact_day, month_bound
from skyledger.operators import reports, series
from skyledger.operators.daily_view import daily_view
from skyledger.settings import resolve_as_of
from skyledger.sources.tables import daily_files

ONE_DAY = _dt.timedelta(days=1)


def _view(spark, tables_dir, **kw) -> DataFrame:
    return daily_view(daily_files(spark, tables_dir), **kw)


def yearly_temperatures(spark: SparkSession, tables_dir: str, min_year: int = 1948) -> DataFrame:
    view = _view(spark, tables_dir, since=_dt.date(min_year + 1, 1, 1))
    return reports.yearly_temperatures(view, min_year)


def yearly_other_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.yearly_other_metrics(_view(spark, tables_dir))


def today_raw(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    day = resolve_as_of(spark, as_of)
    return reports.day_rows(_view(spark, tables_dir, days=[day]), day)


def today_summary(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    day = resolve_as_of(spark, as_of)
    return reports.day_rows(_view(spark, tables_dir, days=[day]), day, labelled=True)


def yesterday_summary(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    day = resolve_as_of(spark, as_of) - ONE_DAY
    return reports.day_rows(_view(spark, tables_dir, days=[day]), day, labelled=True)


def yesterday_humidity_split(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    day = resolve_as_of(spark, as_of) - ONE_DAY
    return reports.humidity_split(_view(spark, tables_dir, days=[day]), day)


def today_humidity_split(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    day = resolve_as_of(spark, as_of)
    view = _view(spark, tables_dir, days=[day, day - ONE_DAY])
    return reports.mixed_humidity_split(view, day)


def yesterday_temperature_gauge(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    day = resolve_as_of(spark, as_of) - ONE_DAY
    return reports.temperature_gauge(_view(spark, tables_dir, days=[day]), day)


def today_temperature_gauge(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    day = resolve_as_of(spark, as_of)
    return reports.temperature_gauge(_view(spark, tables_dir, days=[day]), day)


def today_gauge_vs_record(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    day = resolve_as_of(spark, as_of)
    return reports.gauge_vs_record(_view(spark, tables_dir), day)


def yesterday_rain_snow(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    day = resolve_as_of(spark, as_of) - ONE_DAY
    return reports.rain_snow(_view(spark, tables_dir, days=[day]), day)


def today_rain_snow(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    day = resolve_as_of(spark, as_of)
    return reports.rain_snow(_view(spark, tables_dir, days=[day]), day)


def classify_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.classify_conditions(_view(spark, tables_dir))


def condition_counts_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.condition_counts(_view(spark, tables_dir))


def condition_counts_week(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    since = resolve_as_of(spark, as_of) - _dt.timedelta(days=6)
    return reports.condition_counts(_view(spark, tables_dir, since=since), since)


def condition_counts_month(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    since = month_bound(resolve_as_of(spark, as_of))
    return reports.condition_counts(_view(spark, tables_dir, since=since), since)


def condition_shares(spark: SparkSession, tables_dir: str, threshold: float = 0.01) -> DataFrame:
    return reports.condition_shares(_view(spark, tables_dir), threshold)


def humidity_vs_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.humidity_vs_pressure(_view(spark, tables_dir))


def temperature_vs_uv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.temperature_vs_uv(_view(spark, tables_dir))


def wind_chill_vs_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.wind_chill_vs_speed(_view(spark, tables_dir))


def monthly_temperature_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_temperature_range(_view(spark, tables_dir))


def daily_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole daily view in station and date order, as exports read it."""
    return _view(spark, tables_dir).orderBy("station_id", "date")


def daily_today(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    day = resolve_as_of(spark, as_of)
    return _view(spark, tables_dir, days=[day])


def lookup_by_date(spark: SparkSession, tables_dir: str, requests: DataFrame) -> DataFrame:
    """Bulk date lookup; ``requests`` holds one string column ``date``."""
    return reports.lookup_by_date(_view(spark, tables_dir), requests)


def lookup_dates(spark: SparkSession, tables_dir: str, requested: list[str]) -> DataFrame:
    """Date lookup for a list of request texts held by the caller.  Only the
    requested days are read from the stored table."""
    requests = spark.createDataFrame([(str(r),) for r in requested], "date string")
    days = {day for r in requested if (day := compact_day(str(r)))}
    return reports.lookup_by_date(_view(spark, tables_dir, days=sorted(days)), requests)


def series_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.series_all(_view(spark, tables_dir))


def series_past_year(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    since = resolve_as_of(spark, as_of) - _dt.timedelta(days=365)
    return series.series_since(_view(spark, tables_dir, since=since), since)


def series_today(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return series.series_today(daily_files(spark, tables_dir), resolve_as_of(spark, as_of))
