"""Per-station temperature forecast: an additive model of a piecewise
linear trend plus yearly and weekly Fourier seasonality (the model form of
Taylor & Letham, "Forecasting at Scale", 2018), fitted by ridge regression.

* The fit runs once per station in ``applyInPandas``.  A station's series
  holds at most one row per calendar day, so a group is bounded by the
  length of its history, never by the volume of landed data.
* The fitted parameters are a small table (one row per station).  The
  prediction is a Spark expression: the feature vector of each frame day
  is built with array functions and dotted with the coefficients, so the
  future frame never leaves the JVM.

Features of a day ``d`` (days since the station's first day), with
``t = d / span`` and changepoints ``c_j`` (scaled the same way)::

    [1, t, max(t - c_1, 0) .. max(t - c_k, 0),
     sin(2 pi n d / 365.25), cos(...) for n = 1..10,
     sin(2 pi n d / 7),      cos(...) for n = 1..3]

Every station gets all terms.  The ridge penalty is the same for all, so it
hardly matters against years of data and holds the seasonal terms near zero
where a short history says little about them.
"""

from __future__ import annotations

import datetime as _dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

YEARLY_ORDER = 10
WEEKLY_ORDER = 3
MAX_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
INTERVAL_Z = 1.2815515655446004  # standard normal quantile 0.9: 80% interval
CHANGEPOINT_PENALTY = 100.0
SEASONAL_PENALTY = 5.0
TREND_PENALTY = 0.01
HORIZON_DAYS = 7

MODEL_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("first_ds", T.DateType()),
        T.StructField("last_ds", T.DateType()),
        T.StructField("n_points", T.IntegerType()),
        T.StructField("span_days", T.DoubleType()),
        T.StructField("changepoints", T.ArrayType(T.DoubleType())),
        T.StructField("y_mean", T.DoubleType()),
        T.StructField("y_scale", T.DoubleType()),
        T.StructField("coefficients", T.ArrayType(T.DoubleType())),
        T.StructField("sigma", T.DoubleType()),
    ]
)


def _fourier(d: np.ndarray, period: float, order: int) -> np.ndarray:
    cols = []
    for n in range(1, order + 1):
        angle = 2.0 * math.pi * n * d / period
        cols += [np.sin(angle), np.cos(angle)]
    return np.column_stack(cols)


def design(d: np.ndarray, span: float, cps: np.ndarray) -> np.ndarray:
    t = d / span
    parts = [np.ones_like(t)[:, None], t[:, None]]
    if len(cps):
        parts.append(np.maximum(t[:, None] - cps[None, :], 0.0))
    parts.append(_fourier(d, 365.25, YEARLY_ORDER))
    parts.append(_fourier(d, 7.0, WEEKLY_ORDER))
    return np.hstack(parts)


def fit_one(station_id: str, ds: pd.Series, y: pd.Series) -> dict | None:
    """Fit one station's model; ``None`` below two points."""
    order = np.argsort(ds.values)
    dates = pd.to_datetime(ds.values[order])
    yv = y.values[order].astype(float)
    n = len(yv)
    if n < 2:
        return None
    first = dates[0]
    d = (dates - first).days.values.astype(float)
    span = max(d[-1], 1.0)
    n_cp = min(MAX_CHANGEPOINTS, max(int(math.floor(CHANGEPOINT_RANGE * n)) - 1, 0))
    if n_cp > 0:
        idx = np.linspace(0, math.floor(CHANGEPOINT_RANGE * (n - 1)), n_cp + 1).round().astype(int)[1:]
        cps = d[idx] / span
    else:
        cps = np.array([])
    X = design(d, span, cps)
    y_mean = float(yv.mean())
    y_scale = float(yv.std()) or 1.0
    ys = (yv - y_mean) / y_scale
    k = 2 + len(cps)
    penalty = np.full(X.shape[1], SEASONAL_PENALTY)
    penalty[0] = 0.0
    penalty[1] = TREND_PENALTY
    penalty[2:k] = CHANGEPOINT_PENALTY
    gram = X.T @ X
    shrunk = np.linalg.solve(gram + np.diag(penalty), np.column_stack([X.T @ ys, gram]))
    beta = shrunk[:, 0]
    resid = (ys - X @ beta) * y_scale
    # The trace counts the parameters that the penalty leaves free.
    dof = max(n - float(np.trace(shrunk[:, 1:])), 1.0)
    sigma = float(np.sqrt(np.sum(resid**2) / dof)) if n > 2 else float(np.abs(resid).max())
    return {
        "station_id": station_id,
        "first_ds": first.date(),
        "last_ds": dates[-1].date(),
        "n_points": int(n),
        "span_days": float(span),
        "changepoints": [float(c) for c in cps],
        "y_mean": y_mean,
        "y_scale": y_scale,
        "coefficients": [float(b) for b in beta],
        "sigma": sigma,
    }


def _fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
    model = fit_one(pdf["station_id"].iloc[0], pdf["date"], pdf["temperature"])
    cols = [f.name for f in MODEL_SCHEMA.fields]
    return pd.DataFrame([model] if model else [], columns=cols)


def fit_models(series: DataFrame) -> DataFrame:
    """One fitted model per station with at least two points."""
    return (
        series.select("station_id", "date", F.col("temperature").cast("double").alias("temperature"))
        .groupBy("station_id")
        .applyInPandas(_fit_group, MODEL_SCHEMA)
    )


def future_frame(series: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """History dates (``is_future`` false) plus the ``horizon`` days after
    each station's last history date."""
    history = series.select("station_id", F.col("date").alias("ds"), F.lit(False).alias("is_future"))
    last = series.groupBy("station_id").agg(F.max("date").alias("_last"))
    ahead = last.select(
        "station_id",
        F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", horizon))).alias("ds"),
        F.lit(True).alias("is_future"),
    )
    return history.unionByName(ahead)


def _features(ds: Column) -> Column:
    d = F.datediff(ds, F.col("first_ds")).cast("double")
    t = d / F.col("span_days")
    trend = F.array(F.lit(1.0), t)
    hinge = F.transform(F.col("changepoints"), lambda c: F.greatest(t - c, F.lit(0.0)))
    seasonal = []
    for period, order in ((365.25, YEARLY_ORDER), (7.0, WEEKLY_ORDER)):
        for n in range(1, order + 1):
            angle = F.lit(2.0 * math.pi * n / period) * d
            seasonal += [F.sin(angle), F.cos(angle)]
    return F.concat(trend, hinge, F.array(*seasonal))


def predict(models: DataFrame, frame: DataFrame) -> DataFrame:
    """yhat with an 80% interval for every frame row of a fitted station.
    The models table has one row per station; the join is on
    ``station_id``."""
    return _evaluate(frame.join(models, "station_id"))


def _evaluate(days: DataFrame) -> DataFrame:
    """The prediction for each day ``ds`` that stands beside its model."""
    dot = F.aggregate(
        F.zip_with(F.col("coefficients"), _features(F.col("ds")), lambda a, b: a * b),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    yhat = dot * F.col("y_scale") + F.col("y_mean")
    half = F.lit(INTERVAL_Z) * F.col("sigma")
    return days.select(
        "station_id",
        "ds",
        yhat.alias("yhat"),
        (yhat - half).alias("yhat_lower"),
        (yhat + half).alias("yhat_upper"),
    )


def forecast(series: DataFrame, as_of: _dt.date, models: DataFrame | None = None) -> DataFrame:
    """One row per day from ``as_of`` through each station's last history day
    plus the horizon, whether or not history has the day, stamped with
    ``run_date``.  A model knows its station's last day, so the series is
    read once."""
    models = models if models is not None else fit_models(series)
    end = F.date_add("last_ds", HORIZON_DAYS)
    ahead = F.when(end >= F.lit(as_of), F.sequence(F.lit(as_of), end))
    return _evaluate(models.select("*", F.explode(ahead).alias("ds"))).withColumn("run_date", F.lit(as_of))
