"""Column functions: dates, condition labels and export cells."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.functions import cells
from skyledger.functions.conditions import category, display_label
from skyledger.functions.dates import date_spine, month_bound, parse_day_text
from skyledger.operators import exports as ex


def col_values(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_day_text_both_spellings_real_days_only(spark):
    got = col_values(spark, ["20240229", "2024-02-29", "20230229", "junk", None, "None", "2024-2-29"], parse_day_text)
    leap = dt.date(2024, 2, 29)
    assert got == [leap, leap, None, None, None, None, None]


def test_month_bound_adds_a_day_first():
    assert month_bound(dt.date(2024, 3, 30)) == dt.date(2024, 2, 29)
    assert month_bound(dt.date(2025, 6, 30)) == dt.date(2025, 6, 1)
    assert month_bound(dt.date(2025, 1, 15)) == dt.date(2024, 12, 16)


def test_reversed_range_has_no_days(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 3), dt.date(2025, 1, 1))], "a date, b date")
    assert df.select(F.size(date_spine(F.col("a"), F.col("b")))).first()[0] == 0


def test_condition_labels(spark):
    texts = ["Rain / Snow", "Cloudy / Windy", "Mostly Fair", None, "T-Storm", "unknown precip", " Haze", "fair"]
    assert col_values(spark, texts, category) == [
        "Snowy", "Windy", "Mostly Fair", "Fair", "Stormy", "Rainy", " Haze", "fair",
    ]
    shown = col_values(spark, texts, display_label)
    assert shown[2] == "Fair ☀️" and shown[3] == "Fair ☀️"
    assert shown[0] == "Snowy ❄️" and shown[4] == "Stormy ⛈" and shown[6] == " Haze"


@pytest.mark.parametrize(
    "cell, expected",
    [
        ("007", "7"),
        ("20240105", "20240105"),
        ("-6", "-6.0"),
        ("1.50", "1.5"),
        (" 20240105", "20240105.0"),
        ("  NW ", "NW"),
        ("N/A", "N/A"),
        ("", ""),
        ("1e3", "1000.0"),
    ],
)
def test_normalize_cell(spark, cell, expected):
    assert col_values(spark, [cell], cells.normalize_cell) == [expected]


def test_shortest_text_equals_the_one_of_numpy(spark):
    values = [0.0, -0.0, 0.1, -0.05, 1013.25, 1e7, 1.5e22, 123456789.25, 1 / 3, 2e23, 1e-7, float("inf"), -float("inf")]
    values += [k * 1.1 ** (k % 90 - 40) for k in range(-300, 300)]
    rows = spark.createDataFrame([(v,) for v in values], "d double").select("d", F.col("d").cast("float").alias("f"))
    text = lambda v: np.format_float_positional(v, trim="0")
    for r in rows.select("d", "f", cells.shortest_text(F.col("d"), "double"), cells.shortest_text(F.col("f"), "float")).collect():
        assert r[2:] == (text(r.d), text(np.float32(r.f)))
    odd = spark.createDataFrame([(None,), (float("nan"),)], "d double")
    assert [r[0] for r in odd.select(cells.shortest_text(F.col("d"), "double")).collect()] == [None, None]


def test_strict_and_lenient_typing(spark):
    # Export lines made up for the test, with bad cells on purpose.
    cols = ["line_no", "station_id", "date"] + ex.CELL_COLUMNS[1:]
    good = [1, "QAAAA", "20250601", " 007", "Fair", "1.5", "", "", "", "", "", "-3", "NW", "", "", "", "", "Low", "", "5"]
    bad_temp = [2, "QAAAA", "20250601", "12.0"] + good[4:]
    bad_date = [3, "QAAAA", "20251301", "12.0"] + good[4:]
    blank_label = [4, "QAAAA", "", "7", "   "] + good[5:]
    df = spark.createDataFrame([good, bad_temp, bad_date, blank_label], ", ".join(f"{c} {'bigint' if c == 'line_no' else 'string'}" for c in cols))
    strict = {r.line_no: r for r in ex.strict_typing(df).collect()}
    assert strict[1].failed_column is None and strict[1].temperature == 7.0 and strict[1].wind_direction == -3
    assert strict[2].failed_column == "temperature"
    assert strict[3].failed_column == "date"
    assert strict[4].failed_column is None and strict[4].date is None
    lenient = {r.line_no: r for r in ex.lenient_typing(df).collect()}
    assert lenient[2].temperature is None and lenient[1].temperature == 7
    assert lenient[1].date == "2025-06-01" and lenient[3].date is None
    assert lenient[4].forecast_desc == "Unknown" and lenient[1].forecast_desc == "Fair"
