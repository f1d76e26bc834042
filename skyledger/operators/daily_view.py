"""The deduplicated daily view of the stored daily table.

Stored rows carry their date as text in two spellings (``yyyyMMdd`` and
``yyyy-MM-dd``), sometimes NULL or junk, and reruns stored some
station-days again in later files.  The view keeps rows whose date is a
real day, one per (station_id, day): the copy from the latest
``written_at``, ties going to the greatest ``file_path``.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import day_spellings, parse_day_text
from skyledger.schemas import MEASURE_NAMES

VIEW_COLUMNS = ["station_id", "date", *MEASURE_NAMES]


def day_prefilter(days: Iterable[_dt.date]) -> Column:
    """A text predicate on the stored ``date`` column that Parquet can
    evaluate: either spelling of any of ``days``."""
    texts = sorted({t for d in days for t in day_spellings(d)})
    return F.col("date").isin(texts)


def latest_copy(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep one row per ``keys``: latest ``written_at``, then greatest
    ``file_path``.  ``row_number() == 1`` plans as a window group limit,
    so each task trims its copies before the shuffle."""
    w = Window.partitionBy(*keys).orderBy(F.col("written_at").desc(), F.col("file_path").desc())
    return df.withColumn("_copy", F.row_number().over(w)).where(F.col("_copy") == 1).drop("_copy")


def daily_view(
    stored: DataFrame,
    days: Iterable[_dt.date] | None = None,
    since: _dt.date | None = None,
    keep_source: bool = False,
) -> DataFrame:
    """One row per (station_id, date) of the stored table, date typed.

    ``days`` restricts the view to those days and ``since`` to days on or
    after a bound; both are applied to the stored text first so that the
    scan skips row groups, then again on the parsed day.  A filter on the
    day is safe before deduplication because the day is part of the key.
    """
    df = stored
    if days is not None:
        days = list(days)
        df = df.where(day_prefilter(days))
    if since is not None:
        # Both spellings start with the four-digit year, so a text bound on
        # the year is a valid (wider) prefilter.
        df = df.where(F.col("date") >= F.lit(f"{since.year:04d}"))
    df = df.withColumn("_day", parse_day_text(F.col("date"))).where(F.col("_day").isNotNull())
    if days is not None:
        df = df.where(F.col("_day").isin(days))
    if since is not None:
        df = df.where(F.col("_day") >= F.lit(since))
    df = latest_copy(df, ["station_id", "_day"])
    df = df.drop("date").withColumnRenamed("_day", "date")
    cols = VIEW_COLUMNS + (["file_path", "written_at"] if keep_source else [])
    return df.select(*cols)
