"""Streaming snapshot fan-out: archive, then load into the relational
table, once per delivery.

Every micro-batch first archives its deliveries as JSON (replacing any
earlier copy of the same ``file_key``), then inserts the flattened rows
whose ``file_key`` the table lacks, and finally records the batch in a folder
of its own, ``<out>/batches/batch_id=<id>``.  A batch already recorded is
skipped when it is replayed; to find that out takes no Spark job, however many
batches came before."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.sinks import relational
from skyledger.sinks.storage import write_finished


def fan_out_batch(spark: SparkSession, batch: DataFrame, out: str, batch_id: int, target) -> None:
    record = os.path.join(out, "batches", f"batch_id={batch_id}")
    if write_finished(spark, record):
        return
    from skyledger.plans.exports import load_snapshots

    load_snapshots(spark, batch, out, target)
    done = spark.range(0, 1, 1, 1).select(F.current_timestamp().alias("recorded_at"))
    done.write.mode("append").parquet(record)


def start(spark: SparkSession, snaps: DataFrame, out: str, checkpoint: str, target=None, available_now: bool = True):
    target = target or relational.ParquetTarget(spark, os.path.join(out, "weather_table"))
    writer = snaps.writeStream.foreachBatch(lambda df, i: fan_out_batch(spark, df, out, i, target)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
