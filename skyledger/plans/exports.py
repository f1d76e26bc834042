"""Export jobs: CSV exports of the daily table and series cache, typed
extracts of exported rows, document-to-CSV conversion and snapshot loads.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import exports as ex
from skyledger.operators.daily_view import daily_view, latest_copy
from skyledger.functions.dates import parse_day_text
from skyledger.settings import checkpoint_root, fresh_run_dir
from skyledger.sinks import csv as csv_sink
from skyledger.sinks import relational
from skyledger.sinks import tables as sink
from skyledger.sinks.documents import write_documents
from skyledger.sources.tables import daily_files, day_docs, extract_rows, snapshots

EXPORT_COLUMNS = ["station_id", *ex.CELL_COLUMNS]


def normalize_export_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.normalize_export_cells(extract_rows(spark, tables_dir))


def coerce_extract_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.lenient_typing(extract_rows(spark, tables_dir))


def typed_extract_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Type exported rows strictly; replace the extract ``<out>/extract``
    (Parquet) with the accepted rows and write the rejected lines with
    their first failing column to ``<out>/rejected``."""
    out = out_dir or fresh_run_dir(spark, "typed_extract_export")
    checkpoint_root(spark)
    typed = ex.strict_typing(extract_rows(spark, tables_dir)).checkpoint(eager=True)
    accepted = typed.where(F.col("failed_column").isNull()).drop("failed_column", "_date_text")
    rejected = typed.where(F.col("failed_column").isNotNull()).select("line_no", "station_id", "failed_column")
    sink.overwrite(accepted, os.path.join(out, "extract"))
    sink.write_quarantine(rejected, os.path.join(out, "rejected"))
    return spark.read.parquet(os.path.join(out, "extract"))


EXPORT_SCHEMA = ", ".join(f"{c} string" for c in EXPORT_COLUMNS)


def incremental_csv_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep a headered CSV export current: write it whole, ordered by date,
    when absent; otherwise append only the station-days it lacks.
    Numeric cells are bare, all others quoted."""
    out = out_dir or fresh_run_dir(spark, "incremental_csv_export")
    path = os.path.join(out, "export")
    rows = daily_view(daily_files(spark, tables_dir))
    mode = "overwrite"
    if csv_sink.exists(spark, path):
        rows = ex.lacking(rows, csv_sink.read_csv(spark, path, EXPORT_SCHEMA))
        mode = "append"
    header = ",".join(f'"{c}"' for c in EXPORT_COLUMNS)
    csv_sink.write_lines(ex.export_lines(rows), path, header, mode)
    return csv_sink.read_csv(spark, path, EXPORT_SCHEMA)


def series_cache_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep the temperature series cache (``station_id, date, temperature``,
    ISO dates) current as headered CSV with minimal quoting."""
    out = out_dir or fresh_run_dir(spark, "series_cache_export")
    path = os.path.join(out, "series")
    stored = daily_files(spark, tables_dir).where(F.col("temperature").isNotNull())
    stored = stored.withColumn("_day", parse_day_text(F.col("date"))).where(F.col("_day").isNotNull())
    points = latest_copy(stored, ["station_id", "_day"]).select(
        "station_id", F.date_format("_day", "yyyy-MM-dd").alias("date"), "temperature"
    )
    mode = "overwrite"
    schema = "station_id string, date string, temperature int"
    if csv_sink.exists(spark, path):
        held = csv_sink.read_csv(spark, path, schema).select("station_id", "date")
        points = points.join(held, ["station_id", "date"], "left_anti")
        mode = "append"
    csv_sink.write_csv(points.orderBy("station_id", "date"), path, mode)
    return csv_sink.read_csv(spark, path, schema)


def json_to_csv_convert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Convert each path's latest valid daily document into one headered CSV
    under ``<out>/csv/station=.../file=...``; invalid documents are listed
    under ``<out>/errors``."""
    out = out_dir or fresh_run_dir(spark, "json_to_csv_convert")
    docs = day_docs(spark, tables_dir)
    checkpoint_root(spark)
    # One validity parse: the errors and the choice of landing both come
    # from these metadata rows.
    checked = ex.checked_landings(docs).checkpoint(eager=True)
    sink.write_quarantine(
        checked.where(F.col("reason").isNotNull()).select(
            "doc_id", "station_id", "req_date", F.lit(False).alias("valid"), "reason"
        ),
        os.path.join(out, "errors"),
    )
    chosen = ex.latest_valid_per_path(checked).select("doc_id")
    rows = ex.csv_rows_of(docs.join(chosen, "doc_id", "left_semi")).checkpoint(eager=True)
    write_document_csvs(rows, os.path.join(out, "csv"))
    return rows


def write_document_csvs(rows: DataFrame, path: str) -> None:
    """One headered CSV per document; a newer landing replaces its file."""
    lines = F.sort_array(F.collect_list(F.struct("line_no", "line"))).getField("line")
    texts = ex.csv_lines(rows).groupBy("csv_path").agg(F.array_join(lines, "\n").alias("value"))
    write_documents(texts.select(*_station_and_file("csv_path"), "value"), path, ["station", "file"])


def _station_and_file(path: str) -> list[Column]:
    return [
        F.regexp_extract(path, r"station=([^/]+)/", 1).alias("station"),
        F.regexp_extract(path, r"([^/]+)$", 1).alias("file"),
    ]


def load_snapshots(spark: SparkSession, snaps: DataFrame, out: str, target) -> None:
    """Archive each delivery as JSON under its ``file_key`` and insert its
    flattened row into the relational target once."""
    deliveries = snaps.dropDuplicates(["file_key"])
    documents = deliveries.select(*_station_and_file("file_key"), F.to_json(F.struct(*snaps.columns)).alias("value"))
    # Thousands of deliveries make less than a megabyte, which adaptive execution
    # leaves to one task.  The time goes into their files, so all cores write.
    documents = documents.repartition(spark.sparkContext.defaultParallelism)
    write_documents(documents, os.path.join(out, "archive"), ["station", "file"])
    relational.insert_new(target, ex.flatten_snapshots(deliveries), "file_key")


def snapshot_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None, target=None) -> DataFrame:
    out = out_dir or fresh_run_dir(spark, "snapshot_load")
    target = target or relational.ParquetTarget(spark, os.path.join(out, "weather_table"))
    load_snapshots(spark, snapshots(spark, tables_dir), out, target)
    return target.read()


def snapshot_delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: hourly deliveries, replays, failed calls and late
    deliveries."""
    from skyledger.operators.audits import snapshot_delivery_audit as audit

    return audit(snapshots(spark, tables_dir))
