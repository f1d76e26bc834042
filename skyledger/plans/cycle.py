"""The daily cycle and catalog access.

``daily_refresh`` lands the day's documents, merges their rolled-up days
into the daily table, refreshes the CSV export and publishes the
week-ahead forecast, each step idempotent so that rerunning the cycle for
the same day changes nothing.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import day_documents as dd
from skyledger.operators import exports as ex
from skyledger.operators import forecast as fc
from skyledger.operators.daily_view import daily_view
from skyledger.operators.merge import prefer, widen
from skyledger.plans.forecasting import publish_forecast
from skyledger.plans.ingest import land
from skyledger.schemas import FLOAT_MEASURES, ROLLUP_COLUMNS
from skyledger.settings import checkpoint_root, fresh_run_dir, resolve_as_of
from skyledger.sinks import csv as csv_sink
from skyledger.sinks import daily_table
from skyledger.sinks import tables as sink
from skyledger.sources import fetch as fetching
from skyledger.sources.tables import daily_files, day_docs, stations


def refresh_export(spark: SparkSession, table: DataFrame, path: str) -> None:
    """Bring the CSV export in line with the table: append the station-days it
    lacks, or write it anew when it is absent or a day it holds was revised."""
    as_float = table.select(
        *[F.col(c).cast("float").alias(c) if c in FLOAT_MEASURES else F.col(c) for c in ROLLUP_COLUMNS]
    )
    cols = ["station_id", *ex.CELL_COLUMNS]
    mode = "overwrite"
    if csv_sink.exists(spark, path):
        held = csv_sink.read_csv(spark, path, ", ".join(f"{c} string" for c in cols))
        held = held.select("station_id", "date", F.xxhash64(*cols).alias("_held"))
        now = ex.export_cells(as_float).select("station_id", "date", F.xxhash64(*cols).alias("_now"))
        same_day = now.join(held, ["station_id", "date"])
        if same_day.where("_now != _held").isEmpty():
            as_float = ex.lacking(as_float, held)
            mode = "append"
    csv_sink.write_lines(ex.export_lines(as_float), path, ",".join(f'"{c}"' for c in cols), mode)


def daily_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of=None) -> DataFrame:
    out = out_dir or fresh_run_dir(spark, "daily_refresh")
    day = resolve_as_of(spark, as_of)
    checkpoint_root(spark)
    per_doc = dd.document_pass(day_docs(spark, tables_dir)).checkpoint(eager=True)
    sink.write_quarantine(
        per_doc.where(F.col("reason").isNotNull()).select("doc_id", "station_id", "req_date", "path", "reason"),
        os.path.join(out, "quarantine"),
    )
    # The landing choice comes from the same per-landing rows; only the kept
    # bodies are read again, to be written.
    land(spark, dd.with_bodies(dd.kept_from_metadata(per_doc), day_docs(spark, tables_dir)), os.path.join(out, "landing"))
    rolled = dd.pick_current(per_doc)
    stored = widen(daily_view(daily_files(spark, tables_dir)))
    table_path = os.path.join(out, "daily")
    daily_table.upsert(spark, prefer(rolled, stored, "rollup", "stored"), table_path)
    table = daily_table.read(spark, table_path)
    refresh_export(spark, table, os.path.join(out, "export"))
    series = table.where(F.col("temperature").isNotNull()).select("station_id", "date", "temperature")
    publish_forecast(spark, fc.forecast(series, day), out)
    return table


def register_tables(spark: SparkSession, locations: dict[str, tuple]) -> DataFrame:
    """Declare tables in the catalog if they do not exist yet.
    ``locations`` maps a table name to ``(format, path)`` or
    ``(format, path, column DDL)``; a declared column list lets a table be
    registered before its first file is written."""
    for name, spec in locations.items():
        fmt, path = spec[0], spec[1]
        columns = f" ({spec[2]})" if len(spec) > 2 and spec[2] else ""
        options = " OPTIONS (header 'true')" if fmt == "csv" else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name}{columns} USING {fmt}{options} LOCATION '{path}'")
    names = list(locations)
    return spark.sql("SHOW TABLES").where(F.col("tableName").isin(names))


def query_table(spark: SparkSession, tables_dir: str, sql_text: str, args: dict | None = None) -> DataFrame:
    """Run ``sql_text`` over the daily view registered as ``daily``."""
    daily_view(daily_files(spark, tables_dir)).createOrReplaceTempView("daily")
    return spark.sql(sql_text, args=args or {})


def backfill_range(
    spark: SparkSession,
    stations_df: DataFrame,
    start: _dt.date,
    end: _dt.date,
    fetch,
    out: str,
    concurrency: int = 10,
) -> DataFrame:
    """Fetch every day of ``[start, end]`` for the given stations with at
    most ``concurrency`` requests in flight, keep each body with its
    requested day, and land the non-empty valid documents."""
    requests = fetching.range_requests(stations_df, start, end).repartition(concurrency)
    checkpoint_root(spark)
    fetched = fetching.fetch_observations(requests, fetch).checkpoint(eager=True)
    sink.write_quarantine(fetched.where(F.col("error").isNotNull()), os.path.join(out, "errors"))
    docs = as_landings(fetched.where(F.col("body").isNotNull())).checkpoint(eager=True)
    return land(spark, dd.with_bodies(dd.kept_from_metadata(dd.with_validity(docs).drop("body")), docs), os.path.join(out, "landing"))


def as_landings(fetched: DataFrame) -> DataFrame:
    """Landing rows for fetched bodies.  The requested day travels with
    the row (``req_date``) and every reading is dated by it when rolled
    up, whatever date its record carries or lacks."""
    return fetched.select(
        F.xxhash64("station_id", "req_date", "body").alias("doc_id"),
        "station_id",
        "req_date",
        F.concat(
            F.lit("raw/station="), F.col("station_id"), F.lit("/weather_data_"), F.col("req_date"), F.lit(".json")
        ).alias("path"),
        F.lit("backfill").alias("source"),
        F.current_timestamp().alias("landed_at"),
        "body",
    )


def station_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations(spark, tables_dir).select("station_id")
