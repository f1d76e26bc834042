"""Streaming document-to-CSV conversion.

Each micro-batch keeps, per path, its latest valid landing; a path's CSV
is rewritten only when that landing is newer than the one the CSV came
from (``<out>/rows`` holds the rows of every conversion), so replays and
restarts leave files as they are.  Invalid landings are reported and never
replace a file."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.operators import exports as ex
from skyledger.settings import checkpoint_root
from skyledger.sinks.storage import table_exists
from skyledger.sinks.tables import clustered

ROWS_DDL = "csv_path string, row_no int, doc_id bigint, header array<string>, cells array<string>, landed_at timestamp"


def convert_batch(spark: SparkSession, batch: DataFrame, out: str, batch_id: int) -> None:
    rows_path = os.path.join(out, "rows")
    checkpoint_root(spark)
    checked = ex.checked_landings(batch).checkpoint(eager=True)
    errors = checked.where(F.col("reason").isNotNull()).select(
        "doc_id", "station_id", "req_date", F.lit(False).alias("valid"), "reason"
    )
    errors.write.mode("overwrite").parquet(os.path.join(out, "errors", f"batch={batch_id}"))
    current = ex.latest_valid_per_path(checked).select("path", "landed_at", "doc_id")
    if table_exists(spark, rows_path):
        held = converted(spark, rows_path).groupBy("csv_path").agg(F.max(F.struct("landed_at", "doc_id")).alias("_held"))
        current = (
            current.withColumn("csv_path", ex.csv_path_of(F.col("path")))
            .join(held, "csv_path", "left")
            .where(F.col("_held").isNull() | (F.struct("landed_at", "doc_id") > F.col("_held")))
            .select("path", "landed_at", "doc_id")
        )
    # A batch is often a few files; dealt out, its documents keep all cores busy.
    newer = batch.join(current.select("doc_id"), "doc_id", "left_semi").transform(clustered("doc_id"))
    rows = (
        ex.csv_rows_of(newer)
        .join(newer.select("doc_id", "landed_at"), "doc_id")
        .checkpoint(eager=True)
    )
    from skyledger.plans.exports import write_document_csvs

    write_document_csvs(rows, os.path.join(out, "csv"))
    # One file holds all rows of a document, so a write cut short leaves none
    # that is held in part.
    rows.transform(clustered("doc_id")).write.mode("append").parquet(rows_path)


def converted(spark: SparkSession, rows_path: str) -> DataFrame:
    """The landings that were converted, those since replaced included."""
    first = spark.read.schema(ROWS_DDL).parquet(rows_path).where(F.col("row_no") == 0)
    return first.select("csv_path", "landed_at", "doc_id")


def start(spark: SparkSession, landed: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    writer = landed.writeStream.foreachBatch(lambda df, i: convert_batch(spark, df, out, i)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def rows(spark: SparkSession, out: str) -> DataFrame:
    """The rows of the CSV files: of each path, those of its latest landing."""
    path = os.path.join(out, "rows")
    latest = Window.partitionBy("csv_path").orderBy(F.col("landed_at").desc(), F.col("doc_id").desc())
    replaced = converted(spark, path).withColumn("_rank", F.rank().over(latest)).where("_rank > 1").select("doc_id")
    return spark.read.schema(ROWS_DDL).parquet(path).join(replaced, "doc_id", "left_anti").select(
        "csv_path", "row_no", "doc_id", "header", "cells"
    )
