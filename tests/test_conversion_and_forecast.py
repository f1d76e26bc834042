"""Document-to-CSV conversion against plain Python parsing, and the
forecast against a held-out month."""

from __future__ import annotations

import datetime as dt
import json
import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from skyledger.operators import exports as ex
from skyledger.operators import forecast as fc
from skyledger.operators.daily_view import daily_view
from skyledger.operators.series import series_all
from skyledger.sources.tables import daily_files, day_docs
from tests.conftest import norm, tables


def _valid(body):
    try:
        doc = json.loads(body, parse_float=str, parse_int=str, object_pairs_hook=lambda kv: dict(kv))
    except ValueError:
        return None
    obs = doc.get("observations") if isinstance(doc, dict) else None
    if not isinstance(obs, list) or not obs or not all(isinstance(o, dict) for o in obs):
        return None
    return obs


def test_document_csv_rows_match_python_parsing(spark):
    docs = pd.read_parquet(os.path.join(tables("sf0.001"), "day_docs.parquet"))
    docs["obs"] = docs["body"].map(_valid)
    docs = docs[docs["obs"].notna()].sort_values(["landed_at", "doc_id"])
    latest = docs.groupby("path").tail(1)
    expected = set()
    for _, d in latest.iterrows():
        header = list(d["obs"][0].keys())
        csv_path = "csv/" + d["path"][len("raw/"):-len(".json")] + ".csv"
        for i, r in enumerate(d["obs"]):
            cells = tuple("" if r.get(k) is None else str(r.get(k)) for k in header)
            expected.add((csv_path, i, int(d["doc_id"]), tuple(header), cells))
    got = {
        tuple(norm(v) for v in r)
        for r in ex.document_csv_rows(day_docs(spark, tables("sf0.001"))).collect()
    }
    assert got == expected


def test_nested_values_reach_the_csv_as_written(spark):
    body = '{"observations":[{"a":[1.50,"2",{"b":-3e2}],"c":7.0,"d":"4","e":{"f":[]}},{"a":null,"c":"[5]"}]}'
    docs = spark.createDataFrame(
        [(1, "QAAAA", "20250601", "raw/a.json", dt.datetime(2025, 6, 2), body)],
        "doc_id long, station_id string, req_date string, path string, landed_at timestamp, body string",
    )
    cells = [r.cells for r in ex.document_csv_rows(docs).orderBy("row_no").collect()]
    assert cells == [['[1.50,"2",{"b":-3e2}]', "7.0", "4", '{"f":[]}'], ["", "[5]", "", ""]]


def test_forecast_beats_the_mean_on_a_held_out_month(spark):
    series = series_all(daily_view(daily_files(spark, tables("sf0.01"))))
    last = series.groupBy("station_id").agg(F.max("date").alias("_last"))
    cut = F.date_sub(F.col("_last"), 28)
    with_cut = series.join(last, "station_id")
    train = with_cut.where(F.col("date") <= cut).select("station_id", "date", "temperature")
    held = with_cut.where(F.col("date") > cut).select("station_id", F.col("date").alias("ds"), "temperature")
    models = fc.fit_models(train)
    pred = fc.predict(models, held.select("station_id", "ds")).join(held, ["station_id", "ds"])
    means = train.groupBy("station_id").agg(F.avg("temperature").alias("mean"))
    scored = pred.join(means, "station_id").toPandas()
    assert len(scored) > 0
    err = np.abs(scored["yhat"] - scored["temperature"]).mean()
    base = np.abs(scored["mean"] - scored["temperature"]).mean()
    inside = ((scored["temperature"] >= scored["yhat_lower"]) & (scored["temperature"] <= scored["yhat_upper"])).mean()
    assert err < base
    assert inside >= 0.6


def test_forecast_rows_follow_the_end_of_history(spark):
    # Temperature series made up for the test, ending on different days.
    def series(last):
        days = [last - dt.timedelta(days=i) for i in range(60)]
        return [("S", d, 50 + (i % 7)) for i, d in enumerate(days)]

    as_of = dt.date(2025, 6, 30)
    rows = (
        [("A",) + r[1:] for r in series(as_of)]
        + [("B",) + r[1:] for r in series(as_of - dt.timedelta(days=1))]
        + [("C",) + r[1:] for r in series(as_of - dt.timedelta(days=8))]
        + [("D", as_of, 60)]
    )
    df = spark.createDataFrame(rows, "station_id string, date date, temperature int")
    out = fc.forecast(df, as_of).collect()
    counts = {s: sum(1 for r in out if r.station_id == s) for s in "ABCD"}
    assert counts == {"A": 8, "B": 7, "C": 0, "D": 0}
    assert all(r.yhat_lower <= r.yhat <= r.yhat_upper and r.run_date == as_of for r in out)
