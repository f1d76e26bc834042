"""Streaming daily rollup: revise a day whenever a newer landing arrives.

Each micro-batch is summarised per landing (the daily formulas, computed
where the documents are read).  The summaries are merged into a table
partitioned by month that also keeps, per station-day, the
``(landed_at, doc_id)`` of the landing it came from; only the month
partitions a batch touches are rewritten.  Merging keeps the larger
``(landed_at, doc_id)``, so replaying a batch or a restart from the
checkpoint yields the same table.  A batch's merged rows are kept beside the
stream's checkpoint before any partition is replaced; if that is cut short,
the restarted batch writes the same rows again.  Late landings (months after the
day) revise old days: there is no watermark.

An optional starting table (the stored daily rows) seeds the table; a
rolled-up landing always replaces a stored row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import day_documents as dd
from skyledger.schemas import ROLLUP_COLUMNS
from skyledger.settings import checkpoint_root
from skyledger.sinks.daily_table import PARTITION, with_month
from skyledger.sinks.storage import table_exists, write_finished
from skyledger.sinks.tables import balanced

STATE_COLUMNS = ROLLUP_COLUMNS + ["origin", "_rank", "_landed_at", "_doc_id"]
STATE_DDL = (
    "station_id string, temperature int, forecast_desc string, dew_point double, heat_index double, "
    "relative_humidity double, pressure double, visibility double, wind_chill double, wind_direction int, "
    "wind_direction_cardinal string, gust double, wind_speed double, total_precipitation double, "
    "total_snow double, uv string, uv_index double, feels_like int, origin string, _rank int, "
    "_landed_at timestamp, _doc_id bigint, date date, month string"
)


def read_state(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STATE_DDL).parquet(path).select(*STATE_COLUMNS)


def seed(spark: SparkSession, stored: DataFrame, path: str) -> None:
    """Start the table from stored rows (rank 0: any landing beats them)."""
    rows = stored.select(
        *ROLLUP_COLUMNS,
        F.lit("stored").alias("origin"),
        F.lit(0).alias("_rank"),
        F.lit(None).cast("timestamp").alias("_landed_at"),
        F.lit(None).cast("bigint").alias("_doc_id"),
    )
    with_month(rows).transform(balanced(PARTITION)).write.mode("overwrite").partitionBy(PARTITION).parquet(path)


def merge_batch(
    spark: SparkSession, batch: DataFrame, path: str, quarantine: str, batch_id: int, merged_path: str
) -> None:
    """Merge one batch of landings into the table.  ``merged_path`` holds the
    rows of the latest batch."""
    held_batch = None
    if write_finished(spark, merged_path):
        held_batch = spark.read.parquet(merged_path).select("_batch").first()
    if not held_batch or held_batch[0] != batch_id:
        merged = merged_rows(spark, batch, path, quarantine, batch_id)
        merged.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").parquet(merged_path)
    # The first write is of the whole table, which marks it as finished.
    replaced = "dynamic" if table_exists(spark, path) else "static"
    (
        with_month(spark.read.parquet(merged_path).select(*STATE_COLUMNS))
        .transform(balanced(PARTITION))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", replaced)
        .partitionBy(PARTITION)
        .parquet(path)
    )


def merged_rows(spark: SparkSession, batch: DataFrame, path: str, quarantine: str, batch_id: int) -> DataFrame:
    """All rows of the months that the batch touches, revised by it."""
    checkpoint_root(spark)
    per_doc = dd.document_pass(batch).checkpoint(eager=True)
    rejects = per_doc.where(F.col("reason").isNotNull()).select("doc_id", "station_id", "req_date", "path", "reason")
    rejects.write.mode("overwrite").parquet(os.path.join(quarantine, f"batch={batch_id}"))
    summaries = per_doc.where(F.col("reason").isNull())
    candidates = summaries.select(
        *ROLLUP_COLUMNS,
        F.lit("rollup").alias("origin"),
        F.lit(1).alias("_rank"),
        F.col("landed_at").alias("_landed_at"),
        F.col("doc_id").alias("_doc_id"),
    )
    if table_exists(spark, path):
        touched = with_month(candidates).select(PARTITION).distinct()
        held = with_month(read_state(spark, path)).join(touched, PARTITION, "left_semi").drop(PARTITION)
        pool = held.unionByName(candidates)
    else:
        pool = candidates
    best = F.max_by(
        F.struct(*[c for c in STATE_COLUMNS if c not in ("station_id", "date")]),
        F.struct("_rank", "_landed_at", "_doc_id"),
    ).alias("_b")
    return pool.groupBy("station_id", "date").agg(best).select("station_id", "date", "_b.*").select(*STATE_COLUMNS)


def start(
    spark: SparkSession,
    landed: DataFrame,
    out: str,
    checkpoint: str,
    stored: DataFrame | None = None,
    available_now: bool = True,
):
    """Start the stream over ``landed`` (a streaming DataFrame of landed
    daily documents).  The table lives at ``<out>/daily``; rejected
    documents go to ``<out>/quarantine/batch=<id>``."""
    path = os.path.join(out, "daily")
    quarantine = os.path.join(out, "quarantine")
    if stored is not None and not write_finished(spark, path):
        seed(spark, stored, path)
    writer = landed.writeStream.foreachBatch(
        lambda df, batch_id: merge_batch(spark, df, path, quarantine, batch_id, os.path.join(checkpoint, "merged"))
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def table(spark: SparkSession, out: str, with_origin: bool) -> DataFrame:
    df = read_state(spark, os.path.join(out, "daily"))
    return df.select(*ROLLUP_COLUMNS, *(["origin"] if with_origin else []))
