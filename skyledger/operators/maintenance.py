"""Audits and repairs of the stored daily table.

The completeness calendar runs per station from the later of the start day
and ``tracked_since`` to the earlier of ``as_of`` and ``retired_on``.  A day
is present when the station has a stored row whose date text is that day
in either spelling; the calendar is generated per station on the
executors (``sequence`` + ``explode``) and compared with an anti join.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import compact_text, date_spine, parse_day_text
from skyledger.schemas import MEASURE_NAMES


def calendar(stations: DataFrame, start: _dt.date, as_of: _dt.date, keep_empty: bool = False) -> DataFrame:
    """(station_id, day) for every day each station is expected to report.
    With ``keep_empty`` a station with no days keeps one row with a NULL day."""
    first = F.greatest(F.lit(start), F.col("tracked_since"))
    last = F.least(F.lit(as_of), F.coalesce(F.col("retired_on"), F.lit(as_of)))
    explode = F.explode_outer if keep_empty else F.explode
    return stations.select("station_id", explode(date_spine(first, last)).alias("day"))


def present_days(stored: DataFrame, start: _dt.date, as_of: _dt.date) -> DataFrame:
    """Distinct (station_id, day) held by the stored table inside the
    window.  The year bound is a text prefilter the Parquet scan applies."""
    rows = stored.where(
        (F.col("date") >= F.lit(f"{start.year:04d}")) & (F.col("date") < F.lit(f"{as_of.year + 1:04d}"))
    )
    day = parse_day_text(F.col("date"))
    return (
        rows.select("station_id", day.alias("day"))
        .where(F.col("day").between(F.lit(start), F.lit(as_of)))
        .distinct()
    )


def missing_dates(stations: DataFrame, stored: DataFrame, start: _dt.date, as_of: _dt.date) -> DataFrame:
    cal = calendar(stations, start, as_of)
    missing = cal.join(present_days(stored, start, as_of), ["station_id", "day"], "left_anti")
    return missing.select(
        "station_id", F.col("day").alias("missing_date"), compact_text(F.col("day")).alias("date_text")
    ).orderBy("station_id", "missing_date")


def station_coverage(stations: DataFrame, stored: DataFrame, start: _dt.date, as_of: _dt.date) -> DataFrame:
    cal = calendar(stations, start, as_of, keep_empty=True)
    held = present_days(stored, start, as_of).withColumn("_held", F.lit(True))
    marked = cal.join(held, ["station_id", "day"], "left")
    is_missing = F.col("day").isNotNull() & F.col("_held").isNull()
    summary = marked.groupBy("station_id").agg(
        F.count("day").cast("int").alias("calendar_days"),
        F.count(F.when(F.col("_held"), 1)).cast("int").alias("present_days"),
        F.min(F.when(is_missing, F.col("day"))).alias("first_missing"),
        F.max(F.when(is_missing, F.col("day"))).alias("last_missing"),
    )
    return summary.select(
        "station_id",
        "calendar_days",
        "present_days",
        (F.col("calendar_days") - F.col("present_days")).alias("missing_days"),
        "first_missing",
        "last_missing",
        F.when(F.col("calendar_days") > 0, F.col("present_days") / F.col("calendar_days")).alias("coverage"),
    )


def duplicate_day_audit(stored: DataFrame) -> DataFrame:
    """Station-days stored more than once and whether all copies agree."""
    day = parse_day_text(F.col("date"))
    rows = stored.select("station_id", day.alias("day"), "file_path", F.struct(*MEASURE_NAMES).alias("_m"))
    return (
        rows.where(F.col("day").isNotNull())
        .groupBy("station_id", F.col("day").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("file_path").alias("n_files"),
            (F.count_distinct("_m") == 1).alias("same_values"),
        )
        .where(F.col("n_rows") > 1)
    )


def file_inventory(stored: DataFrame) -> DataFrame:
    """One row per stored file: rows, distinct days, undated rows, stations
    and the range of days it holds."""
    day = parse_day_text(F.col("date"))
    rows = stored.select("file_path", "written_at", "station_id", day.alias("day"))
    return rows.groupBy("file_path").agg(
        F.max("written_at").alias("written_at"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("day").alias("n_dates"),
        F.count(F.when(F.col("day").isNull(), 1)).alias("n_undated"),
        F.count_distinct("station_id").alias("n_stations"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
    )


def repair_date_text(stored: DataFrame, prefix: str = "repaired") -> DataFrame:
    """Every stored row with ``date`` as ``yyyyMMdd`` text (NULL when it is
    not a day) and its file moved from its first path segment to
    ``prefix``."""
    day = parse_day_text(F.col("date"))
    new_path = F.concat(F.lit(prefix + "/"), F.regexp_replace(F.col("file_path"), r"^[^/]*/", ""))
    moved = F.when(F.col("file_path").contains("/"), new_path).otherwise(F.concat(F.lit(prefix + "/"), F.col("file_path")))
    cols = [
        moved.alias("file_path") if c == "file_path" else compact_text(day).alias("date") if c == "date" else F.col(c)
        for c in stored.columns
    ]
    return stored.select(*cols)


def with_date_parts(view: DataFrame) -> DataFrame:
    """Year, month and day directory values as zero-padded text."""
    return view.select(
        "*",
        F.date_format("date", "yyyy").alias("year"),
        F.date_format("date", "MM").alias("month"),
        F.date_format("date", "dd").alias("day"),
    )


def route_files(files: DataFrame, small_bytes: int = 10 * 1024) -> DataFrame:
    """Destination of every row of a file listing with ``file_path``,
    ``file_size`` and the row's ``route_day``: a file with exactly one day goes to
    that day's partition, with its undated rows; a smaller multi-day file is
    split by day; a larger one goes whole to ``historical``.  Undated rows of split files
    have no day partition and are routed to ``rejected``."""
    per_file = files.groupBy("file_path").agg(
        F.count_distinct("route_day").alias("_n_days"), F.max("file_size").alias("_size"), F.max("route_day").alias("_day")
    )
    joined = files.join(per_file, "file_path")
    route = (
        F.when(F.col("_n_days") == 1, F.lit("single_day"))
        .when(F.col("_size") < F.lit(small_bytes), F.lit("split"))
        .otherwise(F.lit("historical"))
    )
    day = F.when(route == "single_day", F.col("_day")).otherwise(F.col("route_day"))
    dest = F.when(route == "historical", "historical").when(day.isNotNull(), "day").otherwise("rejected")
    return joined.withColumns({"route": route, "destination": dest, "route_day": day}).drop("_n_days", "_size", "_day")
