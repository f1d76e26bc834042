"""Jobs over the monthly historical documents and whole-table rebuilds."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import day_documents as dd
from skyledger.operators import climate, history, readings
from skyledger.operators.merge import prefer
from skyledger.schemas import ROLLUP_COLUMNS
from skyledger.settings import checkpoint_root, fresh_run_dir
from skyledger.sinks import daily_table
from skyledger.sinks import tables as sink
from skyledger.sources.tables import day_docs, month_docs


def flatten_month_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.readings(month_docs(spark, tables_dir))


def daily_condition_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.condition_modes(month_docs(spark, tables_dir))


def historical_rollup(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Roll the monthly documents up by the historical formulas and replace
    the daily table (``<out>/daily``) with the result; unparseable
    documents are listed under ``<out>/rejected``."""
    out = out_dir or fresh_run_dir(spark, "historical_rollup")
    checkpoint_root(spark)
    per_day = history.day_summaries(month_docs(spark, tables_dir)).checkpoint(eager=True)
    sink.write_quarantine(
        per_day.where(F.col("reason").isNotNull()).select("doc_id", "station_id", "month", "path", "landed_at", "reason"),
        os.path.join(out, "rejected"),
    )
    rolled = history.latest_days(per_day).withColumn("origin", F.lit("historical"))
    table = os.path.join(out, "daily")
    daily_table.replace(rolled, table)
    return daily_table.read(spark, table, with_origin=False)


def rebuild_daily_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the whole daily table from raw documents: historical days
    from monthly documents, the daily rollup winning where both exist."""
    out = out_dir or fresh_run_dir(spark, "rebuild_daily_table")
    checkpoint_root(spark)
    per_day = history.day_summaries(month_docs(spark, tables_dir)).checkpoint(eager=True)
    sink.write_quarantine(
        per_day.where(F.col("reason").isNotNull()).select("doc_id", "station_id", "month", "path", "landed_at", "reason"),
        os.path.join(out, "rejected_months"),
    )
    checkpoint_root(spark)
    per_doc = dd.document_pass(day_docs(spark, tables_dir)).checkpoint(eager=True)
    sink.write_quarantine(
        per_doc.where(F.col("reason").isNotNull()).select("doc_id", "station_id", "req_date", "path", "reason"),
        os.path.join(out, "rejected_days"),
    )
    daily = dd.pick_current(per_doc)
    combined = prefer(daily, history.latest_days(per_day), "daily", "historical")
    table = os.path.join(out, "daily")
    daily_table.replace(combined, table)
    return daily_table.read(spark, table).select(*ROLLUP_COLUMNS, "origin")


def rebuilt_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows that :func:`rebuild_daily_table` would store, without storing
    them, for jobs that go back to the raw documents."""
    checkpoint_root(spark)
    daily = dd.daily_rollup(day_docs(spark, tables_dir)).checkpoint(eager=True)
    return prefer(daily, history.historical_rollup(month_docs(spark, tables_dir)), "daily", "historical")


def weather_almanac(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usual and record temperatures of each station for every calendar day."""
    return climate.almanac(rebuilt_days(spark, tables_dir))


def reading_archive(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every reading of every station once (``<out>/readings``, by year),
    and list the documents that can't be read (``<out>/rejected``)."""
    out = out_dir or fresh_run_dir(spark, "reading_archive")
    checked, months = dd.with_validity(day_docs(spark, tables_dir)), month_docs(spark, tables_dir)
    keys = ["doc_id", "station_id", "path", "landed_at", "reason"]
    rejected = checked.select(*keys).unionByName(history.parseable(months).select(*keys))
    sink.write_quarantine(rejected.where(F.col("reason").isNotNull()), os.path.join(out, "rejected"))
    archive = readings.reading_archive(checked, months)
    path = os.path.join(out, "readings")
    sink.overwrite(archive.withColumn("year", F.year("observed_at")), path, ["year"])
    return spark.read.schema(archive.schema).parquet(path).select(archive.columns)


def _archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings.reading_archive(dd.with_validity(day_docs(spark, tables_dir)), month_docs(spark, tables_dir))


def rain_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rain or snow event of the sub-daily record."""
    return readings.rain_events(_archive(spark, tables_dir))


def climate_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usual temperature range of each station by calendar month."""
    return readings.climate_bands(_archive(spark, tables_dir))
