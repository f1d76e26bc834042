"""The sub-daily record: every reading of every station once, and what can be
told from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import parse_compact
from skyledger.functions.documents import HISTORY_RECORD_TYPE, day_records, field_value, text_of
from skyledger.operators.day_documents import current_landings
from skyledger.operators.history import days
from skyledger.schemas import HISTORY_READING_FIELDS, READING_COLUMNS

ARCHIVE_COLUMNS = ["station_id", "observed_at", "date", *READING_COLUMNS]

#: Wet readings further apart than this belong to different events.
DRY_GAP_HOURS = 6

SHARES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

#: Percentiles are off by at most one in this many readings.
PERCENTILE_ACCURACY = 1000


def reading_archive(checked_days: DataFrame, month_docs: DataFrame) -> DataFrame:
    """One row per station and reading time, from the current landing of each
    station-day (``checked_days`` holds the landings with their rejection
    ``reason``) and from the monthly documents.

    Where several records share a time, one is taken whole: from a daily
    document before a monthly one, then from the latest landing, the larger
    ``doc_id`` and the first place in the document."""
    current = current_landings(checked_days).select("doc_id")
    daily = (
        checked_days.where(F.col("reason").isNull())
        .select(
            "station_id",
            "doc_id",
            "landed_at",
            parse_compact(F.col("req_date")).alias("date"),
            F.lit(0).alias("day_seq"),
            F.posexplode(day_records(F.col("body"), HISTORY_RECORD_TYPE)).alias("obs_seq", "_r"),
        )
        .join(current, "doc_id", "left_semi")
        .withColumn("_rank", F.lit(0))
    )
    monthly = days(month_docs).select(
        "station_id", "doc_id", "landed_at", "day_seq", F.posexplode("records").alias("obs_seq", "_r")
    )
    monthly = monthly.withColumns({"date": parse_compact(text_of(F.col("_r.date"))), "_rank": F.lit(1)})
    rows = daily.unionByName(monthly).select(
        "station_id",
        F.col("_r.valid_time_gmt").alias("_time"),
        "date",
        *[field_value(F.col("_r"), raw, t).alias(col) for raw, col, t in HISTORY_READING_FIELDS],
        "_rank",
        "landed_at",
        "doc_id",
        "day_seq",
        "obs_seq",
    )
    best = Window.partitionBy("station_id", "_time").orderBy(
        "_rank", F.desc("landed_at"), F.desc("doc_id"), "day_seq", "obs_seq"
    )
    return (
        rows.where(F.col("_time").isNotNull())
        .withColumn("_copy", F.row_number().over(best))
        .where("_copy = 1")
        .withColumn("observed_at", F.timestamp_seconds("_time"))
        .select(*ARCHIVE_COLUMNS)
    )


def rain_events(archive: DataFrame, dry_gap_hours: int = DRY_GAP_HOURS) -> DataFrame:
    """Runs of wet readings without a dry gap.  A station has at most one
    reading per time, so its wet readings are bounded by its history."""
    wet = archive.where(F.col("total_precipitation") > 0).select("station_id", "observed_at", "total_precipitation")
    order = Window.partitionBy("station_id").orderBy("observed_at")
    since = F.unix_seconds("observed_at") - F.unix_seconds(F.lag("observed_at").over(order))
    starts = wet.withColumn("_new", (since > dry_gap_hours * 3600).cast("int"))
    events = starts.withColumn("_event", F.sum(F.coalesce("_new", F.lit(1))).over(order))
    amount = F.col("total_precipitation")
    return (
        events.groupBy("station_id", "_event")
        .agg(
            F.min("observed_at").alias("started_at"),
            F.max("observed_at").alias("ended_at"),
            F.count(F.lit(1)).alias("n_readings"),
            F.coalesce(F.try_sum(amount.try_cast("decimal(28,12)")).cast("double"), F.sum(amount)).alias("total_precipitation"),
            F.max(amount).alias("peak_precipitation"),
        )
        .drop("_event")
    )


def climate_bands(archive: DataFrame) -> DataFrame:
    """Percentiles of each station's temperatures by calendar month.  The
    sketches behind them merge, so no station's readings meet in one place."""
    t = F.col("temperature")
    bands = F.percentile_approx(t, list(SHARES.values()), PERCENTILE_ACCURACY)
    return (
        archive.where(F.col("date").isNotNull() & t.isNotNull())
        .groupBy("station_id", F.month("date").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_readings"), F.min(t).alias("lowest"), bands.alias("_p"), F.max(t).alias("highest"))
        .select(
            "station_id",
            "month",
            "n_readings",
            "lowest",
            *[F.col("_p")[k].alias(name) for k, name in enumerate(SHARES)],
            "highest",
        )
    )


def nearest_readings(snapshots: DataFrame, readings: DataFrame, within: int = 3600) -> DataFrame:
    """Each snapshot beside the station's reading nearest in time.

    Time is cut into buckets as wide as the greatest distance allowed, so that
    a match can only lie in the snapshot's bucket or next to it.  ``readings``
    holds ``station_id``, ``time``, ``temp``, ``doc_id`` and ``obs_seq``."""
    taken = (
        snapshots.where(F.col("current.dt").isNotNull() & F.col("current.temp").isNotNull())
        .select(
            "file_key",
            "station_id",
            F.col("current.dt").alias("snapshot_time"),
            F.col("current.temp").alias("snapshot_temp"),
        )
        .dropDuplicates(["file_key"])
    )
    bucket = F.floor(F.col("snapshot_time") / within)
    asked = taken.select(
        "file_key", "station_id", "snapshot_time", F.explode(F.sequence(bucket - 1, bucket + 1)).alias("bucket")
    )
    # Of readings at the same time, only the preferred one can match.
    held = readings.groupBy("station_id", "time").agg(
        F.min_by("temp", F.struct(-F.col("doc_id"), F.col("obs_seq"))).alias("temp")
    )
    held = held.withColumn("bucket", F.floor(F.col("time") / within))
    apart = F.abs(F.col("time") - F.col("snapshot_time"))
    matches = (
        asked.join(held, ["station_id", "bucket"])
        .where(apart <= within)
        .groupBy("file_key")
        .agg(F.min(F.struct(apart.alias("apart"), "time", "temp")).alias("_m"))
    )
    return taken.join(matches, "file_key", "left").select(
        "file_key",
        "station_id",
        "snapshot_time",
        "snapshot_temp",
        F.col("_m.time").alias("reading_time"),
        F.col("_m.temp").alias("reading_temp"),
        (F.col("snapshot_temp") - F.col("_m.temp")).alias("temp_difference"),
    )


def current_temperatures(checked_days: DataFrame) -> DataFrame:
    """Timed temperatures in the current landing of each station-day."""
    records = F.from_json("body", "observations array<struct<valid_time_gmt:bigint,temp:double>>").getField("observations")
    rows = checked_days.where(F.col("reason").isNull()).select(
        "station_id", "doc_id", F.posexplode(records).alias("obs_seq", "_r")
    )
    return (
        rows.where(F.col("_r.valid_time_gmt").isNotNull() & F.col("_r.temp").isNotNull())
        .join(current_landings(checked_days).select("doc_id"), "doc_id", "left_semi")
        .select("station_id", "doc_id", "obs_seq", F.col("_r.valid_time_gmt").alias("time"), F.col("_r.temp").alias("temp"))
    )
