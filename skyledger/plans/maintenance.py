"""Jobs that audit, fill, merge and re-lay the stored daily table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.functions.dates import parse_day_text
from skyledger.operators import day_documents as dd
from skyledger.operators import maintenance as mt
from skyledger.operators.daily_view import daily_view
from skyledger.operators.merge import prefer, widen
from skyledger.schemas import ROLLUP_COLUMNS, STORED_DAILY_SCHEMA
from skyledger.settings import checkpoint_root, fresh_run_dir, resolve_as_of, resolve_gap_start
from skyledger.sinks import daily_table
from skyledger.sinks import tables as sink
from skyledger.sinks.storage import table_exists
from skyledger.sources.tables import daily_files, day_docs, stations
from skyledger.sinks.tables import balanced


def merged_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolled-up days of the landed documents over the stored view."""
    checkpoint_root(spark)
    # Several steps of an upsert read the merged rows; the bodies are parsed
    # for the first of them only.
    rolled = dd.daily_rollup(day_docs(spark, tables_dir)).checkpoint(eager=True)
    stored = widen(daily_view(daily_files(spark, tables_dir)))
    return prefer(rolled, stored, "rollup", "stored")


def merge_daily_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert rolled-up days into the daily table at ``<out>/daily``,
    rewriting only the date partitions whose rows change."""
    out = out_dir or fresh_run_dir(spark, "merge_daily_table")
    table = os.path.join(out, "daily")
    daily_table.upsert(spark, merged_daily(spark, tables_dir), table)
    return daily_table.read(spark, table)


def missing_dates(spark: SparkSession, tables_dir: str, start=None, as_of=None) -> DataFrame:
    return mt.missing_dates(
        stations(spark, tables_dir),
        daily_files(spark, tables_dir),
        resolve_gap_start(spark, start),
        resolve_as_of(spark, as_of),
    )


def station_coverage(spark: SparkSession, tables_dir: str, start=None, as_of=None) -> DataFrame:
    return mt.station_coverage(
        stations(spark, tables_dir),
        daily_files(spark, tables_dir),
        resolve_gap_start(spark, start),
        resolve_as_of(spark, as_of),
    )


def fill_missing_dates(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, start=None, as_of=None
) -> DataFrame:
    """Roll up the landed documents of missing station-days and append them
    to the daily table ``<out>/daily``, which starts from the stored rows.
    Days that the table holds are no gaps, so a second run finds nothing.
    Returns the rows this run appended."""
    out = out_dir or fresh_run_dir(spark, "fill_missing_dates")
    start, as_of = resolve_gap_start(spark, start), resolve_as_of(spark, as_of)
    table = os.path.join(out, "daily")
    if not table_exists(spark, table):
        stored = widen(daily_view(daily_files(spark, tables_dir)))
        daily_table.replace(stored.withColumn("origin", F.lit("stored")), table)
    held = daily_table.read(spark, table).select("station_id", F.date_format("date", "yyyyMMdd").alias("date"))
    gaps = mt.missing_dates(stations(spark, tables_dir), held, start, as_of).select(
        "station_id", F.col("date_text").alias("req_date")
    )
    # Only documents of missing station-days are parsed.
    docs = day_docs(spark, tables_dir).join(gaps, ["station_id", "req_date"], "left_semi")
    rows = dd.daily_rollup(docs).select(*ROLLUP_COLUMNS)
    checkpoint_root(spark)
    rows = rows.checkpoint(eager=True)
    daily_table.append_new(spark, rows.withColumn("origin", F.lit("rollup")), table)
    return rows


def duplicate_day_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.duplicate_day_audit(daily_files(spark, tables_dir))


def file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.file_inventory(daily_files(spark, tables_dir))


PARTITIONED_VIEW_DDL = ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in STORED_DAILY_SCHEMA.fields if f.name not in ("file_path", "written_at", "date")
) + ", date date, year string, month string, day string"


def write_date_partitions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the daily view under ``year=YYYY/month=MM/day=DD``; rewriting a
    day replaces only that day's directory.  Returns the table read back
    with the partition columns declared as text."""
    out = out_dir or fresh_run_dir(spark, "write_date_partitions")
    table = os.path.join(out, "daily_by_day")
    view = mt.with_date_parts(daily_view(daily_files(spark, tables_dir)))
    sink.overwrite_partitions(view, table, ["year", "month", "day"])
    back = spark.read.schema(PARTITIONED_VIEW_DDL).parquet(table)
    return back.select(*view.columns)


def repair_date_type(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite the stored rows with one date spelling under the ``repaired``
    prefix; each source file becomes the partition named by its repaired
    relative path, and source files are left in place."""
    out = out_dir or fresh_run_dir(spark, "repair_date_type")
    table = os.path.join(out, "repaired")
    repaired = mt.repair_date_text(daily_files(spark, tables_dir))
    (
        repaired.withColumn("source_file", F.col("file_path"))
        .transform(balanced("source_file"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("source_file")
        .parquet(table)
    )
    schema = T.StructType(STORED_DAILY_SCHEMA.fields + [T.StructField("source_file", T.StringType())])
    back = spark.read.schema(schema).parquet(table)
    return back.select(*[f.name for f in STORED_DAILY_SCHEMA.fields if f.name != "source_file"])


def route_stored_files(spark: SparkSession, files_dir: str, out_dir: str, small_bytes: int = 10 * 1024) -> DataFrame:
    """Route the Parquet files under ``files_dir`` by the days they hold:
    one-day files to ``<out>/by_day/year=/month=/day=``, small multi-day
    files split there by day, larger ones whole to ``<out>/historical``;
    undated rows of split files go to ``<out>/rejected``.  Source files stay
    in place.  Returns one row per routed row with its destination."""
    rows = spark.read.option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true").parquet(files_dir)
    listing = rows.select(
        "*",
        F.col("_metadata.file_path").alias("source_path"),
        F.col("_metadata.file_size").alias("file_size"),
        parse_day_text(F.col("date").cast("string")).alias("route_day"),
    )
    routed = mt.route_files(listing.withColumnRenamed("source_path", "file_path"), small_bytes)
    checkpoint_root(spark)
    routed = routed.checkpoint(eager=True)
    data_cols = [c for c in rows.columns if c != "file_path"]
    by_day = mt.with_date_parts(routed.where(F.col("destination") == "day").withColumn("date", F.col("route_day")))
    sink.overwrite_partitions(by_day.select(*[c for c in data_cols if c != "date"], "date", "year", "month", "day"),
                              os.path.join(out_dir, "by_day"), ["year", "month", "day"])
    routed.where(F.col("destination") == "historical").select(*data_cols).write.mode("overwrite").parquet(
        os.path.join(out_dir, "historical")
    )
    routed.where(F.col("destination") == "rejected").select(*data_cols).write.mode("overwrite").parquet(
        os.path.join(out_dir, "rejected")
    )
    return routed.select(
        F.col("file_path").alias("source_path"), "station_id", F.col("route_day").alias("day"),
        "file_size", "route", "destination"
    )


def station_freshness(spark: SparkSession, tables_dir: str, as_of=None, stale_after_days: int = 2) -> DataFrame:
    """Which tracked stations stopped reporting: last stored day, last
    landing and the lag behind the reporting day."""
    from skyledger.operators.audits import station_freshness as freshness

    # The latest day needs no deduplication: every copy of a day has the
    # same date, so the parsed stored rows serve directly.
    stored_days = daily_files(spark, tables_dir).select(
        "station_id", parse_day_text(F.col("date")).alias("date")
    )
    return freshness(
        stations(spark, tables_dir),
        stored_days,
        day_docs(spark, tables_dir).select("station_id", "landed_at"),
        resolve_as_of(spark, as_of),
        stale_after_days,
    )
