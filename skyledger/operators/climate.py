"""Long-term statistics of the daily table: the almanac, spells of weather,
and stations that stand out from their neighbours or from their own past."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Degrees Fahrenheit from which a day is hot, and up to which it is frosty.
HEAT, FROST = 86, 32

NEIGHBOURS, LIMIT = 3, 15

#: A break must lower the squared error by this many times the noise level and
#: the logarithm of the series' length.
BREAK_PENALTY = 3


def almanac(days: DataFrame) -> DataFrame:
    """Usual and record temperatures for every day of the calendar.  Records
    name the earliest year that held them."""
    t, year = F.col("temperature"), F.year("date")
    high, low = F.max(F.struct(t, -year)), F.min(F.struct(t, year))
    return (
        days.where(t.isNotNull())
        .groupBy("station_id", F.month("date").alias("month"), F.day("date").alias("day"))
        .agg(F.count(F.lit(1)).alias("n_years"), F.avg(t).alias("mean_temperature"), high.alias("_h"), low.alias("_l"))
        .select(
            "station_id",
            "month",
            "day",
            "n_years",
            "mean_temperature",
            F.col("_h.temperature").alias("record_high"),
            (-F.col("_h.col2")).alias("record_high_year"),
            F.col("_l.temperature").alias("record_low"),
            F.col("_l.col2").alias("record_low_year"),
        )
    )


def spells(days: DataFrame, heat: int = HEAT, frost: int = FROST) -> DataFrame:
    """Longest runs of hot, frosty and dry days in a row.  In a run, the date
    and the place among such days grow together."""
    kinds = F.array(
        F.when(F.col("temperature") >= heat, "heat"),
        F.when(F.col("temperature") <= frost, "frost"),
        F.when(F.col("total_precipitation") == 0, "dry"),
    )
    counted = days.select("station_id", "date", F.explode(F.array_compact(kinds)).alias("kind"))
    place = F.row_number().over(Window.partitionBy("station_id", "kind").orderBy("date"))
    return (
        counted.withColumn("_run", F.date_sub("date", place))
        .groupBy("station_id", "kind", "_run")
        .agg(F.min("date").alias("first_day"), F.max("date").alias("last_day"), F.count(F.lit(1)).cast("int").alias("days"))
        .drop("_run")
    )


def _points(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Places on the unit sphere; straight distances rank like those along it."""
    lat, lon = np.radians(lat), np.radians(lon)
    return np.column_stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])


def nearest(points: np.ndarray, k: int, block: int = 256) -> Iterator[np.ndarray]:
    """For each point, the positions of its ``k`` nearest others, or all if
    there are fewer; ties go to the first."""
    k = min(k, len(points) - 1)
    for low in range(0, len(points), block):
        gap = sum((points[low : low + block, axis, None] - points[:, axis]) ** 2 for axis in range(3))
        gap = gap.round(15)
        gap[np.arange(len(gap)), np.arange(low, low + len(gap))] = np.inf
        for row in gap:
            close = np.flatnonzero(row <= np.partition(row, k - 1)[k - 1]) if k else np.empty(0, int)
            yield close[np.argsort(row[close], kind="stable")][:k]


def compare_neighbours(series: DataFrame, stations: DataFrame, k: int = NEIGHBOURS, limit: float = LIMIT) -> DataFrame:
    """Each day's temperature against the nearest stations on the same day.

    ``departure`` is the distance from the station's mean for the calendar
    month.  All stations of one day meet in one task: at most one row each."""
    place = stations.where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))
    usual = F.avg("temperature").over(Window.partitionBy("station_id", F.month("date")))
    days = series.select("station_id", "date", "temperature", (F.col("temperature") - usual).alias("departure"))

    def match(day: pa.Table) -> pa.Table:
        day = day.sort_by("station_id")
        ids, departure = day["station_id"].to_pylist(), day["departure"].to_numpy()
        near = list(nearest(_points(day["lat"].to_numpy(), day["lon"].to_numpy()), k))
        means = [float(departure[n].mean()) if len(n) else None for n in near]
        return pa.table(
            {
                **{c: day[c] for c in ("station_id", "date", "temperature", "departure")},
                "neighbours": pa.array([[ids[i] for i in n] for n in near], pa.list_(pa.string())),
                "neighbour_departure": pa.array(means, pa.float64()),
            }
        )

    found = days.join(place.select("station_id", "lat", "lon"), "station_id").groupBy("date").applyInArrow(
        match,
        "station_id string, date date, temperature int, departure double, neighbours array<string>, neighbour_departure double",
    )
    difference = F.round(F.col("departure") - F.col("neighbour_departure"), 6)
    return found.withColumn("difference", difference).select(
        "station_id",
        "date",
        "temperature",
        F.round("departure", 6).alias("departure"),
        "neighbours",
        F.round("neighbour_departure", 6).alias("neighbour_departure"),
        "difference",
        (F.abs("difference") > limit).alias("suspect"),
    )


def best_periods(values: np.ndarray) -> list[int]:
    """Where the periods of a series start, so that squared distances from the
    periods' means plus the penalty per cut are least.  Ties go to fewer cuts,
    then to earlier ones."""
    n = len(values)
    noise = float(np.mean(np.diff(values) ** 2)) / 2 if n > 1 else 0.0
    penalty = BREAK_PENALTY * math.log(n) * noise
    sums, squares = (np.append(0, np.cumsum(v)) for v in (values, values**2))
    tie = 1e-9 * (squares[-1] + penalty) + 1e-12
    least, cuts, following = np.zeros(n + 1), np.zeros(n + 1, int), np.full(n + 1, n)
    for k in range(n - 1, -1, -1):
        ends = np.arange(k + 1, n + 1)
        error = squares[ends] - squares[k] - (sums[ends] - sums[k]) ** 2 / (ends - k)
        cost = error + least[ends] + np.where(ends < n, penalty, 0)
        number = cuts[ends] + (ends < n)
        good = np.flatnonzero(cost <= cost.min() + tie)
        pick = good[np.argmin(number[good])]
        least[k], cuts[k], following[k] = cost[pick], number[pick], ends[pick]
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def station_breaks(series: DataFrame) -> DataFrame:
    """Periods of steady temperature level of each station.  A station's series
    has one value per month, its distance from what the calendar month usually
    has."""
    months = series.groupBy("station_id", F.trunc("date", "month").alias("month")).agg(F.avg("temperature").alias("mean"))
    usual = F.avg("mean").over(Window.partitionBy("station_id", F.month("month")))
    values = months.select("station_id", "month", (F.col("mean") - usual).alias("value"))

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("month")
        value, month = rows["value"].to_numpy(), rows["month"].to_numpy()
        starts = best_periods(value)
        ends = [*starts[1:], len(value)]
        level = [value[a:b].mean() for a, b in zip(starts, ends)]
        return pd.DataFrame(
            {
                "station_id": rows["station_id"].iloc[0],
                "first_month": month[starts],
                "last_month": month[np.array(ends) - 1],
                "n_months": np.diff([*starts, len(value)]),
                "level": level,
                "change": [None, *np.diff(level)],
            }
        )

    schema = "station_id string, first_month date, last_month date, n_months int, level double, change double"
    found = values.groupBy("station_id").applyInPandas(cut, schema)
    return found.withColumns({c: F.round(c, 6) for c in ("level", "change")})
