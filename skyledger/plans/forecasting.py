"""Forecast jobs: the frame, the fitted models and the published run."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import backtest
from skyledger.operators import forecast as fc
from skyledger.operators.daily_view import daily_view
from skyledger.settings import fresh_run_dir, resolve_as_of
from skyledger.sources.tables import daily_files
from skyledger.sinks.tables import balanced

FORECAST_SCHEMA = "station_id string, ds date, yhat double, yhat_lower double, yhat_upper double, run_date date"


def _series(spark, tables_dir) -> DataFrame:
    view = daily_view(daily_files(spark, tables_dir))
    return view.where(F.col("temperature").isNotNull()).select("station_id", "date", "temperature")


def forecast_future_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.future_frame(_series(spark, tables_dir))


def forecast_fit(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit one model per station and keep the models as ``<out>/models``."""
    out = out_dir or fresh_run_dir(spark, "forecast_fit")
    path = os.path.join(out, "models")
    fc.fit_models(_series(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def publish_forecast(spark: SparkSession, rows: DataFrame, out: str) -> DataFrame:
    """Write a run as headered CSV under ``<out>/forecast/date=<run_date>/``;
    a rerun for the same day replaces only that folder."""
    path = os.path.join(out, "forecast")
    (
        rows.withColumn("date", F.col("run_date"))
        .transform(balanced("date"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", "true")
        .partitionBy("date")
        .csv(path)
    )
    return spark.read.option("header", "true").schema(FORECAST_SCHEMA + ", date date").csv(path)


def forecast_temperature(spark: SparkSession, tables_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Forecast a week ahead per station and publish the run."""
    out = out_dir or fresh_run_dir(spark, "forecast_temperature")
    day = resolve_as_of(spark, as_of)
    rows = fc.forecast(_series(spark, tables_dir), day)
    back = publish_forecast(spark, rows, out)
    return back.where(F.col("date") == F.lit(day)).select(*[c.split()[0] for c in FORECAST_SCHEMA.split(", ")])


def forecast_backtest(spark: SparkSession, tables_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Replay a year of weekly forecast runs against what was observed.  Each
    forecast day is kept in ``<out>/scored``, each station's mean error and
    share of days inside the interval in ``<out>/accuracy``."""
    out = out_dir or fresh_run_dir(spark, "forecast_backtest")
    scored = os.path.join(out, "scored")
    runs = backtest.run_dates(resolve_as_of(spark, as_of))
    backtest.backtest(_series(spark, tables_dir), runs).write.mode("overwrite").parquet(scored)
    rows = spark.read.parquet(scored)
    backtest.accuracy(rows).write.mode("overwrite").parquet(os.path.join(out, "accuracy"))
    return rows
