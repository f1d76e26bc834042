"""Ingest jobs for landed daily documents: validate, land, flatten and
roll up into the daily table.

Jobs with outputs take an ``out_dir``; without one they write into a new
folder under the output root (see :mod:`skyledger.settings`).  Written
tables are read back, so the returned rows are what storage now holds.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.dates import compact_text
from skyledger.operators import audits, revisions
from skyledger.operators import day_documents as dd
from skyledger.schemas import FLOAT_MEASURES, MEASURE_NAMES
from skyledger.settings import checkpoint_root, fresh_run_dir
from skyledger.sinks import daily_table
from skyledger.sinks import tables as sink
from skyledger.sinks.documents import write_documents
from skyledger.sinks.storage import table_exists
from skyledger.sources.raw_files import raw_json_files
from skyledger.sources.tables import day_docs

MANIFEST_SCHEMA = "station_id string, date date, doc_id bigint, landed_at timestamp, source string, n_records int, month string"


def _out(spark, out_dir, job):
    return out_dir or fresh_run_dir(spark, job)


def quarantine_rejects(checked: DataFrame, path: str) -> None:
    rejects = checked.where(F.col("reason").isNotNull()).select(
        "doc_id", "station_id", "req_date", "path", "landed_at", "reason", "body"
    )
    sink.write_quarantine(rejects, path)


def validate_day_documents(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every landing; rejected documents go to ``<out>/quarantine``
    with their reason."""
    out = _out(spark, out_dir, "validate_day_documents")
    checked = dd.with_validity(day_docs(spark, tables_dir)).select(
        "doc_id",
        "station_id",
        "req_date",
        "path",
        "landed_at",
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("body")).alias("body"),
    )
    # One parse: the checked rows are small (bodies only for rejects) and
    # feed both the quarantine and the result.
    checkpoint_root(spark)
    checked = checked.checkpoint(eager=True)
    quarantine_rejects(checked, os.path.join(out, "quarantine"))
    return checked.select(
        "doc_id", "station_id", "req_date", F.col("reason").isNull().alias("valid"), "reason"
    )


def land_day_documents(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep the latest valid landing per station-day and write its body
    under ``<out>/raw/date=/station_id=``; a landing never replaces a newer
    one already landed, and a rerun rewrites only the station-days it
    lands.  Returns the manifest of kept landings."""
    out = _out(spark, out_dir, "land_day_documents")
    docs = day_docs(spark, tables_dir)
    # One parse: validity and record count of every landing, with the body
    # kept only for rejects; the choice of landing needs no body.
    checkpoint_root(spark)
    checked = (
        dd.with_validity(docs)
        .select(
            "doc_id", "station_id", "req_date", "path", "source", "landed_at", "reason", "n_records",
            F.when(F.col("reason").isNotNull(), F.col("body")).alias("body"),
        )
        .checkpoint(eager=True)
    )
    quarantine_rejects(checked, os.path.join(out, "quarantine"))
    kept = dd.with_bodies(dd.kept_from_metadata(checked), docs)
    return land(spark, kept, out)


def land(spark: SparkSession, kept: DataFrame, out: str) -> DataFrame:
    """Write kept landings (with bodies) and merge them into the manifest."""
    manifest_path = os.path.join(out, "manifest")
    raw_path = os.path.join(out, "raw")
    keys = ["station_id", "date"]
    if table_exists(spark, manifest_path):
        # Only land what is newer than what storage already holds.  The
        # month is the manifest's partition column, so joining on it lets
        # the scan skip months this run does not touch.
        held = spark.read.schema(MANIFEST_SCHEMA).parquet(manifest_path).select(
            *keys, "month", F.struct("landed_at", "doc_id").alias("_held")
        )
        kept = (
            daily_table.with_month(kept)
            .join(held, [*keys, "month"], "left")
            .where(F.col("_held").isNull() | (F.struct("landed_at", "doc_id") > F.col("_held")))
            .drop("_held", "month")
        )
    # Kept landings feed two writes (bodies and manifest); keep them on the
    # executors rather than parsing the bodies again.  A lost block is
    # recomputed from the deterministic choice above.
    kept = kept.persist(StorageLevel.MEMORY_AND_DISK)
    bodies = kept.select(F.col("req_date").alias("date"), "station_id", F.col("body").alias("value"))
    write_documents(bodies, raw_path, ["date", "station_id"])
    manifest = daily_table.with_month(dd.landing_manifest(kept))
    if table_exists(spark, manifest_path):
        touched = manifest.select("month").distinct()
        held_rows = (
            spark.read.schema(MANIFEST_SCHEMA).parquet(manifest_path)
            .join(touched, "month", "left_semi")
            .join(manifest.select(*keys), keys, "left_anti")
        )
        checkpoint_root(spark)
        merged = held_rows.unionByName(manifest).checkpoint(eager=True)
        sink.overwrite_partitions(merged, manifest_path, ["month"])
    else:
        sink.overwrite_partitions(manifest, manifest_path, ["month"])
    kept.unpersist()
    return spark.read.schema(MANIFEST_SCHEMA).parquet(manifest_path).select(
        "station_id", "date", "doc_id", "landed_at", "source", "n_records"
    )


def flatten_day_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings of each station-day's current landing."""
    return dd.current_readings(dd.with_validity(day_docs(spark, tables_dir)))


def daily_rollup(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Roll every station-day's current landing up into a daily row and
    append the station-days the daily table (``<out>/daily``) lacks;
    invalid documents go to ``<out>/quarantine``.  A rerun adds nothing."""
    out = _out(spark, out_dir, "daily_rollup")
    checkpoint_root(spark)
    per_doc = dd.document_pass(day_docs(spark, tables_dir)).checkpoint(eager=True)
    rejects = per_doc.where(F.col("reason").isNotNull())
    sink.write_quarantine(
        rejects.select("doc_id", "station_id", "req_date", "path", "landed_at", "reason", "body"),
        os.path.join(out, "quarantine"),
    )
    rolled = dd.pick_current(per_doc)
    table = os.path.join(out, "daily")
    daily_table.append_new(spark, rolled, table)
    return daily_table.read(spark, table, with_origin=False)


def landing_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each station-day landed: counts by source, valid landings and
    how late the last one arrived."""
    return audits.landing_activity(dd.with_validity(day_docs(spark, tables_dir)))


def day_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which measures of a day each new landing changed, and how."""
    checkpoint_root(spark)
    # Checked after the aggregation, so that no body is parsed twice.
    per_doc = dd.document_pass(day_docs(spark, tables_dir)).checkpoint(eager=True)
    return revisions.day_revisions(per_doc.where(F.col("reason").isNull()))


def append_raw_folder(spark: SparkSession, raw_dir: str, table: str, rejects: str) -> DataFrame:
    """Roll a folder of landed JSON files up and append the days to ``table``.

    ``table`` holds daily rows with their date as text and an ``origin``; what
    it has stays as it is, and a second run appends the same rows again.
    Files that are no valid document, or whose path names no station and day,
    are written to ``rejects`` with path and reason.  Returns the table."""
    checkpoint_root(spark)
    per_file = dd.document_pass(raw_json_files(spark, raw_dir)).checkpoint(eager=True)
    named = F.col("station_id").isNotNull() & F.col("date").isNotNull()
    reason = F.coalesce("reason", F.when(~named, "unrecognised_path"))
    sink.write_quarantine(per_file.select("path", reason.alias("reason")).where("reason is not null"), rejects)
    measures = [F.col(m).cast("float").alias(m) if m in FLOAT_MEASURES else F.col(m) for m in MEASURE_NAMES]
    rows = per_file.where(F.col("reason").isNull() & named).select(
        "station_id", compact_text(F.col("date")).alias("date"), *measures, F.lit("appended").alias("origin")
    )
    sink.append(rows, table)
    return spark.read.schema(rows.schema).parquet(table)
