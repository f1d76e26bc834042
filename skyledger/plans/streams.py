"""Streaming jobs over landing folders.

Each job reads a folder of landed rows (Parquet files, one or more per
delivery) as a stream with a declared schema, processes what is available
and returns the resulting table.  Progress is kept in a checkpoint under
``checkpoint`` (by default below the cluster's ``spark.checkpoint.dir``),
so calling the job again resumes where it stopped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.daily_view import daily_view
from skyledger.operators.merge import widen
from skyledger.schemas import DAY_DOC_SCHEMA, SNAPSHOT_SCHEMA
from skyledger.settings import checkpoint_root
from skyledger.sources.tables import accept_repeated_keys, daily_files
from skyledger.streaming import csv_stream, daily_stream, snapshot_stream


def _checkpoint(spark, checkpoint, job, out):
    if checkpoint:
        return checkpoint
    return os.path.join(checkpoint_root(spark), "streams", job, os.path.basename(out.rstrip("/")))


def landed_stream(spark: SparkSession, landing_dir: str, schema, files_per_batch: int = 1) -> DataFrame:
    accept_repeated_keys(spark)
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)


def stream_daily_rollup(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str | None = None, files_per_batch: int = 1
) -> DataFrame:
    query = daily_stream.start(
        spark,
        landed_stream(spark, landing_dir, DAY_DOC_SCHEMA, files_per_batch),
        out_dir,
        _checkpoint(spark, checkpoint, "stream_daily_rollup", out_dir),
    )
    query.awaitTermination()
    return daily_stream.table(spark, out_dir, with_origin=False)


def stream_late_days(
    spark: SparkSession,
    tables_dir: str,
    landing_dir: str,
    out_dir: str,
    checkpoint: str | None = None,
    files_per_batch: int = 1,
) -> DataFrame:
    """Seed the table with the stored daily view, then revise it from the
    landed documents stream."""
    stored = widen(daily_view(daily_files(spark, tables_dir)))
    query = daily_stream.start(
        spark,
        landed_stream(spark, landing_dir, DAY_DOC_SCHEMA, files_per_batch),
        out_dir,
        _checkpoint(spark, checkpoint, "stream_late_days", out_dir),
        stored=stored,
    )
    query.awaitTermination()
    return daily_stream.table(spark, out_dir, with_origin=True)


def stream_json_to_csv(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str | None = None, files_per_batch: int = 1
) -> DataFrame:
    query = csv_stream.start(
        spark,
        landed_stream(spark, landing_dir, DAY_DOC_SCHEMA, files_per_batch),
        out_dir,
        _checkpoint(spark, checkpoint, "stream_json_to_csv", out_dir),
    )
    query.awaitTermination()
    return csv_stream.rows(spark, out_dir)


def stream_snapshot_fanout(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint: str | None = None,
    files_per_batch: int = 1,
    target=None,
) -> DataFrame:
    from skyledger.sinks import relational

    target = target or relational.ParquetTarget(spark, os.path.join(out_dir, "weather_table"))
    query = snapshot_stream.start(
        spark,
        landed_stream(spark, landing_dir, SNAPSHOT_SCHEMA, files_per_batch),
        out_dir,
        _checkpoint(spark, checkpoint, "stream_snapshot_fanout", out_dir),
        target=target,
    )
    query.awaitTermination()
    return target.read()
