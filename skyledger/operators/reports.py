"""Dashboard reports over the daily view.

Each function takes the deduplicated daily view (see
:func:`skyledger.operators.daily_view.daily_view`) and returns the rows a
dashboard chart plots, per station.  Day filters are applied by the
callers to the stored text as well, so these operators see few rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.conditions import category, display_label
from skyledger.schemas import MEASURE_NAMES


def on_day(view: DataFrame, day: _dt.date) -> DataFrame:
    return view.where(F.col("date") == F.lit(day))


def _yearly_means(view: DataFrame, measures: list[str]) -> DataFrame:
    return (
        view.groupBy("station_id", F.year("date").cast("bigint").alias("year"))
        .agg(*[F.avg(F.col(m).cast("double")).alias(m) for m in measures])
        .orderBy("station_id", "year")
    )


def yearly_temperatures(view: DataFrame, min_year: int = 1948) -> DataFrame:
    """Yearly means of the temperature-like measures, years after ``min_year``."""
    kept = view.where(F.year("date") > F.lit(min_year))
    return _yearly_means(kept, ["temperature", "heat_index", "wind_chill", "feels_like"])


def yearly_other_metrics(view: DataFrame) -> DataFrame:
    """Yearly means of the other measures; precipitation is averaged."""
    return _yearly_means(
        view,
        [
            "dew_point",
            "relative_humidity",
            "pressure",
            "gust",
            "wind_speed",
            "total_precipitation",
            "total_snow",
            "uv_index",
        ],
    )


def day_rows(view: DataFrame, day: _dt.date, labelled: bool = False) -> DataFrame:
    """A day's stored rows: station and the 17 measures; with ``labelled``
    the description becomes its display label."""
    rows = on_day(view, day)
    cols = [F.col("station_id")] + [
        display_label(F.col(m)).alias(m) if (labelled and m == "forecast_desc") else F.col(m)
        for m in MEASURE_NAMES
    ]
    return rows.select(*cols)


def _two_rows(rows: DataFrame, key: str, pairs) -> DataFrame:
    """Unpivot in one pass: one output row per (label, value) pair."""
    structs = [F.struct(F.lit(label).alias(key), value.cast("double").alias("value")) for label, value in pairs]
    return rows.select("station_id", F.inline(F.array(*structs)))


def humidity_split(view: DataFrame, day: _dt.date) -> DataFrame:
    """Humidity and its remainder to 100 for one day."""
    rh = F.col("relative_humidity").cast("double")
    return _two_rows(on_day(view, day), "label", [("Humidity", rh), ("Remaining", F.lit(100.0) - rh)])


def mixed_humidity_split(view: DataFrame, as_of: _dt.date) -> DataFrame:
    """The dashboard's mix: humidity from the day before ``as_of``, the
    remainder from ``as_of`` itself."""
    rh = F.col("relative_humidity").cast("double")
    days = view.where(F.col("date").isin(as_of, as_of - _dt.timedelta(days=1)))
    return days.select(
        "station_id",
        F.when(F.col("date") == F.lit(as_of), F.lit("Remaining")).otherwise(F.lit("Humidity")).alias("label"),
        F.when(F.col("date") == F.lit(as_of), F.lit(100.0) - rh).otherwise(rh).alias("value"),
    )


def temperature_gauge(view: DataFrame, day: _dt.date) -> DataFrame:
    t = F.col("temperature")
    return on_day(view, day).select(
        "station_id",
        t.alias("current_temp"),
        (F.lit(100) - t).alias("remaining"),
        (t + F.lit(20)).alias("adjusted_temp"),
        F.lit(-20).alias("min_temp"),
    )


def gauge_vs_record(view: DataFrame, day: _dt.date) -> DataFrame:
    """The day's temperature against 120 and the station's record low.

    One aggregation of the history gives both: a station has at most one row
    for the day."""
    on_it = F.col("date") == F.lit(day)
    stations = view.groupBy("station_id").agg(
        F.min("temperature").alias("min_temp"),
        F.max(F.when(on_it, F.col("temperature"))).alias("current_temp"),
        F.bool_or(on_it).alias("_reported"),
    )
    return stations.where("_reported").select(
        "station_id",
        "current_temp",
        (F.lit(120) - F.col("current_temp")).alias("remaining"),
        (F.col("current_temp") - F.col("min_temp")).alias("adjusted_temp"),
        "min_temp",
    )


def rain_snow(view: DataFrame, day: _dt.date) -> DataFrame:
    return _two_rows(
        on_day(view, day),
        "metric",
        [("Rain", F.col("total_precipitation")), ("Snow", F.col("total_snow"))],
    )


def classify_conditions(view: DataFrame) -> DataFrame:
    desc = F.col("forecast_desc")
    return view.select(
        "station_id", "date", desc, category(desc).alias("category"), display_label(desc).alias("display")
    )


def condition_counts(view: DataFrame, since: _dt.date | None = None) -> DataFrame:
    """Days per weather category and station, most frequent first; with
    ``since`` only days on or after it (no upper bound)."""
    if since is not None:
        view = view.where(F.col("date") >= F.lit(since))
    return (
        view.groupBy("station_id", category(F.col("forecast_desc")).alias("forecast"))
        .agg(F.count(F.lit(1)).alias("forecast_count"))
        .orderBy(F.col("forecast_count").desc(), "station_id", "forecast")
    )


def condition_shares(view: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Each category's share of a station's days; categories below
    ``threshold`` (and any category already called Other) fold into Other."""
    counts = view.groupBy("station_id", category(F.col("forecast_desc")).alias("forecast")).agg(
        F.count(F.lit(1)).alias("n")
    )
    total = F.sum("n").over(Window.partitionBy("station_id"))
    shared = counts.withColumn("_total", total)
    folded = shared.withColumn(
        "forecast",
        F.when((F.col("n") / F.col("_total") < F.lit(threshold)) | (F.col("forecast") == "Other"), F.lit("Other")).otherwise(
            F.col("forecast")
        ),
    )
    return (
        folded.groupBy("station_id", "forecast")
        .agg(F.sum("n").alias("forecast_count"), F.first("_total").alias("_total"))
        .select(
            "station_id",
            "forecast",
            F.col("forecast_count").cast("bigint").alias("forecast_count"),
            (F.col("forecast_count") / F.col("_total")).alias("share"),
        )
        .orderBy("station_id", F.col("forecast_count").desc(), "forecast")
    )


def humidity_vs_pressure(view: DataFrame) -> DataFrame:
    return view.where((F.col("relative_humidity") > 0) & (F.col("pressure") > 0)).select(
        "station_id", "date", F.col("relative_humidity").alias("humidity"), "pressure"
    )


def temperature_vs_uv(view: DataFrame) -> DataFrame:
    return view.select("station_id", "date", "temperature", F.col("uv_index").alias("UV"))


def wind_chill_vs_speed(view: DataFrame) -> DataFrame:
    """Wind chill against wind speed on days with wind."""
    return view.where(F.col("wind_speed") > 0).select("station_id", "date", "wind_chill", "wind_speed")


def lookup_by_date(view: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer date lookups.  ``requests`` has one string column ``date``;
    a request matches only when it is exactly eight digits forming a real
    day, and repeated requests count once."""
    from skyledger.functions.dates import parse_compact

    wanted = (
        requests.select(F.col("date").alias("request"))
        .where(parse_compact(F.col("request")).isNotNull())
        .distinct()
        .select("request", parse_compact(F.col("request")).alias("_day"))
    )
    return view.join(wanted, view["date"] == wanted["_day"], "inner").select(
        "station_id",
        F.col("request").alias("date"),
        "temperature",
        F.col("relative_humidity").alias("humidity"),
        "wind_speed",
        F.col("forecast_desc").alias("description"),
    )


def monthly_temperature_range(view: DataFrame) -> DataFrame:
    """Per station and calendar month: lowest, highest and mean temperature
    and the number of days that have one."""
    return (
        view.groupBy("station_id", F.date_format("date", "yyyy-MM").alias("month"))
        .agg(
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
            F.avg("temperature").alias("mean_temperature"),
            F.count("temperature").alias("days_with_temperature"),
        )
        .orderBy("station_id", "month")
    )
