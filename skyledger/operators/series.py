"""Per-station temperature series, the input of the forecast."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.daily_view import latest_copy


def series_all(view: DataFrame) -> DataFrame:
    """Each station's days with a temperature, in station and date order."""
    return (
        view.where(F.col("temperature").isNotNull())
        .select("station_id", "date", "temperature")
        .orderBy("station_id", "date")
    )


def series_since(view: DataFrame, since: _dt.date) -> DataFrame:
    return series_all(view.where(F.col("date") >= F.lit(since)))


def series_today(stored: DataFrame, as_of: _dt.date) -> DataFrame:
    """Today's point per station, matched on the compact date text only
    (an ISO spelling of the same day does not match)."""
    text = as_of.strftime("%Y%m%d")
    rows = stored.where((F.col("date") == F.lit(text)) & F.col("temperature").isNotNull())
    return latest_copy(rows, ["station_id"]).select(
        "station_id", F.lit(as_of).alias("date"), "temperature"
    )
