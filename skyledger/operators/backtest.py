"""Replaying the weekly forecast runs of the past and scoring them."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators import forecast as fc

RUNS, DAYS_APART = 52, 7

SCORED = (
    "station_id string, run_date date, ds date, temperature int, yhat double, "
    "yhat_lower double, yhat_upper double, abs_error double"
)


def run_dates(as_of: dt.date, runs: int = RUNS) -> list[dt.date]:
    return [as_of - dt.timedelta(days=DAYS_APART * k) for k in range(1, runs + 1)]


def backtest(series: DataFrame, runs: list[dt.date]) -> DataFrame:
    """Each run's forecasts beside the temperatures observed later.

    A run fits the forecast's own model on the days before it.  A station's
    history is read and sorted once; every run sees a longer or shorter start
    of the same arrays."""

    def replay(history: pd.DataFrame) -> pd.DataFrame:
        history = history.sort_values("date", ignore_index=True)
        days = history["date"].to_numpy().astype("datetime64[D]")
        temperature, found = history["temperature"], []
        for run in runs:
            known = int(np.searchsorted(days, np.datetime64(run)))
            end = int(np.searchsorted(days, days[known - 1] + fc.HORIZON_DAYS, "right")) if known else 0
            if known < 2 or end == known:
                continue
            model = fc.fit_one("", history["date"][:known], temperature[:known])
            ahead = (days[known:end] - days[0]).astype(float)
            design = fc.design(ahead, model["span_days"], np.array(model["changepoints"]))
            yhat = design @ np.array(model["coefficients"]) * model["y_scale"] + model["y_mean"]
            found.append(pd.DataFrame({"run_date": run, "ds": days[known:end], "temperature": temperature[known:end], "yhat": yhat, "sigma": model["sigma"]}))
        if not found:
            return pd.DataFrame(columns=[c.split()[0] for c in SCORED.split(", ")])
        rows = pd.concat(found, ignore_index=True)
        half = fc.INTERVAL_Z * rows["sigma"]
        rows["yhat_lower"], rows["yhat_upper"] = rows["yhat"] - half, rows["yhat"] + half
        rows["abs_error"] = (rows["yhat"] - rows["temperature"]).abs()
        rows["station_id"] = history["station_id"].iloc[0]
        return rows.drop(columns="sigma")

    return series.select("station_id", "date", "temperature").groupBy("station_id").applyInPandas(replay, SCORED)


def accuracy(scored: DataFrame) -> DataFrame:
    """Each station's mean error and share of days inside the interval."""
    inside = F.col("temperature").between(F.col("yhat_lower"), F.col("yhat_upper"))
    return scored.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg("abs_error").alias("mean_abs_error"),
        F.avg(inside.cast("double")).alias("share_inside"),
    )
