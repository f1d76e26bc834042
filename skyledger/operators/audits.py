"""Operational audits of the landed inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import parse_compact

SOURCES = ["daily", "hourly", "refill", "backfill"]


def landing_activity(checked: DataFrame) -> DataFrame:
    """Per station and requested day: landings by source, valid landings,
    first and last arrival, and the days from the day to the last arrival.
    ``checked`` holds the landings with their rejection ``reason``."""
    day = parse_compact(F.col("req_date"))
    counts = [F.count(F.when(F.col("source") == s, 1)).alias(f"n_{s}") for s in SOURCES]
    return (
        checked.select("station_id", "req_date", day.alias("date"), "source", "landed_at", "reason")
        .groupBy("station_id", "date")
        .agg(
            F.count(F.lit(1)).alias("n_landings"),
            *counts,
            F.count(F.when(F.col("reason").isNull(), 1)).alias("n_valid"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .withColumn("days_to_last", F.datediff(F.to_date("last_landed_at"), F.col("date")))
    )


def snapshot_delivery_audit(snaps: DataFrame) -> DataFrame:
    """Per station: distinct deliveries, replayed copies, failed calls and
    deliveries fetched more than an hour after their reading."""
    reading_time = F.timestamp_seconds(F.col("current.dt"))
    late = F.col("fetched_at") > reading_time + F.expr("INTERVAL 1 HOUR")
    per_key = snaps.groupBy("station_id", "file_key").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.col("current").isNull().cast("int")).alias("failed"),
        F.max(late.cast("int")).alias("late"),
    )
    return per_key.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        (F.sum("copies") - F.count(F.lit(1))).alias("replayed_copies"),
        F.sum("failed").cast("bigint").alias("failed_calls"),
        F.coalesce(F.sum("late"), F.lit(0)).cast("bigint").alias("late_deliveries"),
    )


def station_freshness(stations: DataFrame, view: DataFrame, landings: DataFrame, as_of, stale_after_days: int = 2) -> DataFrame:
    """Per tracked station: the last day with a stored row, the last
    landing of any document, the days from the last stored day to
    ``as_of``, and whether that gap exceeds ``stale_after_days``.  Retired
    stations are reported but never stale."""
    last_day = view.groupBy("station_id").agg(F.max("date").alias("last_stored_day"))
    last_landing = landings.groupBy("station_id").agg(F.max("landed_at").alias("last_landed_at"))
    lag = F.datediff(F.lit(as_of), F.col("last_stored_day"))
    return (
        stations.select("station_id", "retired_on")
        .join(last_day, "station_id", "left")
        .join(last_landing, "station_id", "left")
        .select(
            "station_id",
            "last_stored_day",
            "last_landed_at",
            lag.alias("days_behind"),
            (F.col("retired_on").isNull() & (F.coalesce(lag, F.lit(stale_after_days + 1)) > stale_after_days)).alias("stale"),
        )
    )
