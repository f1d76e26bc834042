"""Landed documents: validation, current landing, readings and both
rollup profiles on small hand-built documents (made up for the test)."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from skyledger.operators import day_documents as dd
from skyledger.operators import history

T0 = dt.datetime(2025, 6, 2, 8, 0, 0)


def rec(i, **fields):
    base = {"valid_time_gmt": 1748736000 + 3600 * i, "date": "20250601"}
    base.update(fields)
    return base


def day_doc(doc_id, body, station="QAAAA", req_date="20250601", landed=T0):
    text = body if isinstance(body, str) else json.dumps(body)
    return (doc_id, station, req_date, f"raw/station={station}/weather_data_{req_date}.json", "daily", landed, text)


DAY_COLS = "doc_id bigint, station_id string, req_date string, path string, source string, landed_at timestamp, body string"
MONTH_COLS = "doc_id bigint, station_id string, month string, path string, landed_at timestamp, body string"


def day_docs(spark, rows):
    return spark.createDataFrame(rows, DAY_COLS)


def month_doc(spark, days, doc_id=1, landed=T0):
    body = json.dumps({"observations": [{"observations": d} for d in days]})
    return spark.createDataFrame([(doc_id, "QAAAA", "202506", "raw/m.json", landed, body)], MONTH_COLS)


def one_row(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def daily_of(spark, records):
    return one_row(dd.daily_rollup(day_docs(spark, [day_doc(1, {"observations": records})])))


def hist_of(spark, records):
    return one_row(history.historical_rollup(month_doc(spark, [records])))


def test_temperature_mean_skips_nulls_daily_but_not_historically(spark):
    recs = [rec(0, temp=10), rec(1, temp=None), rec(2, temp=21)]
    assert daily_of(spark, recs).temperature == 16
    assert hist_of(spark, recs).temperature is None


def test_humidity_zero_filled_daily_strict_historically(spark):
    recs = [rec(0, rh=60), rec(1, rh=None), rec(2, rh=90)]
    assert daily_of(spark, recs).relative_humidity == 50.0
    assert hist_of(spark, recs).relative_humidity == 0.0


def test_gust_max_daily_mean_of_present_historically(spark):
    recs = [rec(0, gust=None), rec(1, gust=20), rec(2, gust=30)]
    assert daily_of(spark, recs).gust == 30.0
    assert hist_of(spark, recs).gust == 25.0


def test_wind_direction_max_daily_mean_historically(spark):
    recs = [rec(0, wdir=350), rec(1, wdir=10)]
    assert daily_of(spark, recs).wind_direction == 350
    assert hist_of(spark, recs).wind_direction == 180


def test_visibility_mean_daily_sum_historically(spark):
    recs = [rec(0, vis=10), rec(1, vis=0.5)]
    assert daily_of(spark, recs).visibility == 5.25
    assert hist_of(spark, recs).visibility == 10.5


def test_uv_label_code_point_max_daily_mode_historically(spark):
    recs = [rec(0, uv_desc="High"), rec(1, uv_desc="High"), rec(2, uv_desc="Low")]
    assert daily_of(spark, recs).uv == "Low"
    assert hist_of(spark, recs).uv == "High"


def test_rounding_half_away_from_zero(spark):
    assert daily_of(spark, [rec(0, temp=-2), rec(1, temp=-3)]).temperature == -3
    # 1.005 is not exact in binary floating point; the rollup must still round up.
    assert daily_of(spark, [rec(0, pressure=1.0), rec(1, pressure=1.01)]).pressure == 1.01


def test_first_labels_follow_reading_time_not_array_order(spark):
    recs = [rec(5, wx_phrase="Late", wdir_cardinal="W"), rec(1, wx_phrase=None, wdir_cardinal="N")]
    row = daily_of(spark, recs)
    assert row.forecast_desc is None and row.wind_direction_cardinal == "N"


def test_day_without_records_gives_no_row(spark):
    assert dd.daily_rollup(day_docs(spark, [day_doc(1, {"observations": []})])).count() == 0
    assert history.historical_rollup(month_doc(spark, [[]])).count() == 0


@pytest.mark.parametrize(
    "body, reason",
    [
        ('{"observations":[{"temp":1}]}', None),
        ('  {"observations": [ {"temp": 1} ] }\n', None),
        ('{"observations":[{"temp":1}', "malformed_json"),
        ('{"observations":[{"temp":1}]} trailing', "malformed_json"),
        ("[1, 2]", "malformed_json"),
        ('{"other": 1}', "missing_observations"),
        ('{"observations": null}', "missing_observations"),
        ('{"observations": {}}', "not_a_list"),
        ('{"observations": []}', "empty_list"),
        ('{"observations": [1]}', "non_object_element"),
        ('{"observations": [{"temp": 1}, "x"]}', "non_object_element"),
    ],
)
def test_validation_reasons(spark, body, reason):
    row = one_row(dd.validate(day_docs(spark, [day_doc(1, body)])))
    assert row.reason == reason
    assert row.valid == (reason is None)


def test_current_landing_latest_valid_then_larger_id(spark):
    later = T0 + dt.timedelta(hours=5)
    rows = [
        day_doc(1, {"observations": [rec(0, temp=10)]}, landed=T0),
        day_doc(2, {"observations": [rec(0, temp=20)]}, landed=later),
        day_doc(3, {"observations": [rec(0, temp=30)]}, landed=later),
        day_doc(4, '{"observations": []}', landed=later + dt.timedelta(days=30)),
    ]
    checked = dd.with_validity(day_docs(spark, rows))
    assert one_row(dd.current_landings(checked)).doc_id == 3
    assert one_row(dd.daily_rollup(day_docs(spark, rows))).temperature == 30


def test_readings_dated_by_request_and_strict_integers(spark):
    body = {"observations": [rec(0, temp=9.5, date="19990101"), {"temp": 7, "vis": 10}]}
    rows = dd.current_readings(dd.with_validity(day_docs(spark, [day_doc(1, body, req_date="20250603")])))
    got = sorted(rows.collect(), key=lambda r: r.obs_seq)
    assert [r.date for r in got] == [dt.date(2025, 6, 3)] * 2
    assert got[0].temperature is None and got[1].temperature == 7
    assert got[1].visibility == 10.0 and got[1].observed_at is None


def test_array_mode_ties(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(["x", None, None, "Fair"],), (["Fog", "Fair"],), (["b", "a", "b", "a"],)], "v array<string>")
    got = [r[0] for r in df.select(history.array_mode(F.col("v"))).collect()]
    assert got == [None, "Fair", "a"]


def test_historical_day_choice_latest_document_then_later_element(spark):
    day_a = [rec(0, temp=1)]
    day_b = [rec(0, temp=2)]
    docs = month_doc(spark, [day_a, day_b])
    assert one_row(history.historical_rollup(docs)).temperature == 2
    old = month_doc(spark, [[rec(0, temp=5)]], doc_id=1, landed=T0)
    new = month_doc(spark, [[rec(0, temp=6)]], doc_id=2, landed=T0 + dt.timedelta(days=1))
    assert one_row(history.historical_rollup(old.unionByName(new))).temperature == 6


def test_profile_options(spark):
    recs = [rec(0, rh=60, vis=10, temp=10), rec(1, rh=None, vis=0.5, temp=None), rec(2, rh=90, vis=2, temp=21)]
    docs = day_docs(spark, [day_doc(1, {"observations": recs})])
    assert one_row(dd.daily_rollup(docs, zero_fill=False)).relative_humidity == 75.0
    months = month_doc(spark, [recs])
    row = one_row(history.historical_rollup(months, skip_nulls=True, integers_only=True))
    assert row.relative_humidity == 75.0 and row.temperature == 16 and row.visibility == 12.0


def test_text_fields_take_strings_only(spark):
    body = {"observations": [rec(0, wx_phrase=7, uv_desc="High"), rec(1, wx_phrase="Fair", uv_desc=3)]}
    rows = dd.current_readings(dd.with_validity(day_docs(spark, [day_doc(1, body)])))
    got = sorted(rows.collect(), key=lambda r: r.obs_seq)
    assert [r.forecast_desc for r in got] == [None, "Fair"]
    assert [r.uv for r in got] == ["High", None]
    assert daily_of(spark, body["observations"]).uv == "High"


def test_month_documents_must_be_one_object(spark):
    good = json.dumps({"observations": [{"observations": [rec(0, temp=5)]}]})
    rows = [
        (1, "QAAAA", "202506", "raw/a.json", T0, good),
        (2, "QAAAB", "202506", "raw/b.json", T0, good + " trailing"),
        (3, "QAAAC", "202506", "raw/c.json", T0, good[:-5]),
        (4, "QAAAD", "202506", "raw/d.json", T0, json.dumps({"observations": {}})),
    ]
    docs = spark.createDataFrame(rows, MONTH_COLS)
    reasons = {r.doc_id: r.reason for r in history.parseable(docs).collect()}
    assert reasons == {1: None, 2: "malformed_json", 3: "malformed_json", 4: "no_observations_array"}
    assert [r.station_id for r in history.historical_rollup(docs).collect()] == ["QAAAA"]


def test_huge_numbers_count_as_missing(spark):
    recs = [rec(0, pressure=9e25, rh=50), rec(1, pressure=9e25, rh=70), rec(2, pressure=30, rh=60)]
    assert (daily_of(spark, recs).pressure, daily_of(spark, recs).relative_humidity) == (10.0, 60.0)
    assert (hist_of(spark, recs).relative_humidity, hist_of(spark, [rec(0, gust=9e25), rec(1, gust=4)]).gust) == (60.0, 4.0)


def test_a_stray_value_in_a_month_loses_nothing_else(spark):
    good, other = [rec(0, temp=5), rec(1, temp=8, wx_phrase=4)], [rec(0, temp=9, date="20250602")]
    regular = {r.date.day: r.temperature for r in history.historical_rollup(month_doc(spark, [good, other])).collect()}
    assert regular == {1: 7, 2: 9}
    stray = month_doc(spark, [[7, good[0], "x", good[1], None], None, other, "x"])
    assert {r.date.day: r.temperature for r in history.historical_rollup(stray).collect()} == regular
    assert sorted(history.readings(stray).select("day_seq", "obs_seq").collect()) == [(0, 0), (0, 1), (2, 0)]


def test_a_wrong_value_leaves_the_rest_of_a_month(spark):
    rows = history.readings(month_doc(spark, [[rec(0, temp="warm", vis=[1], rh=4)], [rec(0, temp=3, rh={"a": 1})]])).collect()
    assert [(r.temperature, r.visibility, r.relative_humidity) for r in rows] == [(None, None, 4.0), (3, None, None)]
