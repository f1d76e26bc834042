"""Documents, cells and days at the edges of what the jobs accept.  All rows
here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from skyledger.functions import documents
from skyledger.operators import day_documents, exports, forecast, history
from skyledger.plans import cycle, dashboard
from skyledger.sinks import csv as csv_sink
from tests.conftest import tables

DAY_DOCS = "doc_id long, station_id string, req_date string, path string, source string, landed_at timestamp, body string"
LANDED = dt.datetime(2025, 6, 2)


def day_docs(spark, bodies):
    rows = [(k, f"S{k}", "20250601", f"raw/station=S{k}/d.json", "daily", LANDED, b) for k, b in enumerate(bodies)]
    return spark.createDataFrame(rows, DAY_DOCS)


def test_only_one_json_object_is_a_document(spark):
    one = '{"observations":[{"temp":1}]}'
    bodies = [one, f" {one}\n", one + '{"a":1}', one + " junk }", one + "],[" + one, one + "," + one, f"[{one}]", "",
              '{"a":1,"a":2,"observations":[{"temp":1}]}']
    found = {r.doc_id: r.reason for r in day_documents.validate(day_docs(spark, bodies)).collect()}
    assert [k for k, reason in sorted(found.items()) if reason is None] == [0, 1, 8]
    assert {found[k] for k in range(2, 8)} == {"malformed_json"}


def test_rollup_takes_fractions_long_and_large_numbers(spark):
    readings = [
        [{"temp": 60.5, "wspd": 0.00499999}, {"temp": 70, "wspd": 0.00500001}],
        [{"temp": 1e30, "pressure": 1e20}, {"temp": 50, "pressure": 1e20}],
    ]
    docs = day_docs(spark, [json.dumps({"observations": r}) for r in readings])
    first, second = day_documents.daily_rollup(docs).orderBy("station_id").collect()
    assert (first.temperature, first.wind_speed) == (65, 0.01)
    assert (second.temperature, second.pressure) == (50, 1e20)


def test_a_bad_element_of_a_month_loses_only_itself(spark):
    day = {"observations": [{"date": "20200102", "temp": 40.5, "wx_phrase": "Fair"}]}
    body = json.dumps({"observations": [7, day, None, {"observations": 5}, "x", day]})
    docs = spark.createDataFrame(
        [(1, "S", "202001", "p", LANDED, body)],
        "doc_id long, station_id string, month string, path string, landed_at timestamp, body string",
    )
    assert sorted((r.day_seq, r.forecast_desc) for r in history.readings(docs).collect()) == [(1, "Fair"), (5, "Fair")]
    assert history.historical_rollup(docs).select("temperature").collect()[0][0] == 41


def test_numbers_reach_the_csv_as_written(spark):
    record = '{"a":1.50,"b":1E3,"c":12345678901234567890.123,"d":"x \\" 2.50, -7","e":-0.0,"f":null,"g":true,"h":"é 3"}'
    rows = exports.document_csv_rows(day_docs(spark, ['{"meta":{"n":1.0},"observations":[%s]}' % record])).collect()
    assert list(rows[0].cells) == ["1.50", "1E3", "12345678901234567890.123", 'x " 2.50, -7', "-0.0", "", "true", "é 3"]


def test_csv_cells_survive_a_round_trip(spark, tmp_path):
    cells = [("a", 'say "hi"'), ("b", "back\\slash"), ("c", "two\nlines"), ("d", "comma, quote\\\""), ("e", "")]
    rows = spark.createDataFrame(cells, "k string, v string")
    csv_sink.write_csv(rows, str(tmp_path / "plain"))
    lines = rows.select(exports.nonnumeric_quoted_line(["k", "v"]).alias("value"))
    csv_sink.write_lines(lines, str(tmp_path / "quoted"), '"k","v"')
    for name in ("plain", "quoted"):
        back = csv_sink.read_csv(spark, str(tmp_path / name), "k string, v string")
        assert sorted((r.k, r.v or "") for r in back.collect()) == cells


def test_cells_with_line_breaks_and_exponents(spark):
    from skyledger.functions.cells import normalize_cell

    rows = spark.createDataFrame([("12\n",), ("1e16",), ("007",), ("1.50",), ("-6",), ("1e-7",)], "c string")
    found = [r[0] for r in rows.select(normalize_cell(F.col("c"))).collect()]
    assert found == ["12.0", "10000000000000000.0", "7", "1.5", "-6.0", "0.0000001"]


def test_a_revised_day_is_revised_in_the_export(spark, tmp_path):
    from skyledger.schemas import ROLLUP_SCHEMA

    def table(*temperatures):
        days = [("S", dt.date(2025, 6, k + 1), t, *[None] * 16) for k, t in enumerate(temperatures)]
        return spark.createDataFrame(days, ROLLUP_SCHEMA)

    path = str(tmp_path / "export")
    columns = ", ".join(f"{c} string" for c in ["station_id", *exports.CELL_COLUMNS])
    for temperatures in ((70, 71), (70, 71, 72), (70, -77, 72)):
        cycle.refresh_export(spark, table(*temperatures), path)
        held = csv_sink.read_csv(spark, path, columns).orderBy("date").collect()
        assert [float(r.temperature) for r in held] == list(temperatures)


def test_the_export_sorts_days_before_it_writes_their_cells(spark, tmp_path, monkeypatch):
    from skyledger.schemas import ROLLUP_SCHEMA

    written = []
    monkeypatch.setattr(csv_sink, "write_lines", lambda lines, *rest: written.append(lines))
    days = [("S", dt.date(2025, 6, k), k - 2, "Fair", 1013.25, *[None] * 14) for k in (3, 1, 2)]
    cycle.refresh_export(spark, spark.createDataFrame(days, ROLLUP_SCHEMA), str(tmp_path / "export"))
    above, below = written[0]._jdf.queryExecution().optimizedPlan().toString().split("Sort [")
    assert "regexp_replace" in above and "regexp_replace" not in below
    starts = [r.value.split(",")[:5] for r in written[0].collect()]
    assert starts == [['"S"', f"2025060{k}", t, '"Fair"', "1013.25"] for k, t in ((1, "-1.0"), (2, "0"), (3, "1"))]


def test_one_parse_finds_what_the_full_check_finds(spark):
    # Texts damaged on purpose for the test.
    good = '{"observations":[{"temp":5},{"temp":"x","wx_phrase":"Fair"}]}'
    bodies = [good, f"{good} ", f"{good},{good}", good + ',{"__mark__":1}', f"{good}]", good[:-1], "[" + good + "]"]
    bodies += ['{"observations":[{"temp":5},7]}', '{"observations":[]}', '{"observations":null}', "null", "", None]
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    records = documents.checked_records(F.col("body"), documents.ROLLUP_RECORD_TYPE)
    found = rows.select(documents.document_check(F.col("body")).alias("full"), records.alias("one")).collect()
    for r in found:
        assert (r.one.reason, r.one.n_records) == (r.full.reason, r.full.n_records)
    assert [r.one.records and [x.temp for x in r.one.records] for r in found] == [[5.0, None]] * 2 + [None] * 11


def test_forecast_has_every_day_from_the_run_date(spark):
    as_of = dt.date(2025, 6, 30)
    days = [("S", as_of + dt.timedelta(k), 60 + k % 3) for k in range(-40, 3) if k not in (0, 1)]
    days += [("old", as_of - dt.timedelta(k), 50) for k in (8, 9, 10)]
    rows = forecast.forecast(spark.createDataFrame(days, "station_id string, date date, temperature int"), as_of)
    assert sorted(r.ds for r in rows.collect()) == [as_of + dt.timedelta(k) for k in range(10)]


def test_a_date_lookup_reads_only_the_requested_days(spark):
    found = dashboard.lookup_dates(spark, tables("sf0.001"), ["20250630", "2025-06-29", "20251301"])
    plan = found._jdf.queryExecution().toString()
    pushed = next(line for line in plan.splitlines() if "PushedFilters" in line)
    assert "20250630" in pushed and "20250629" not in pushed


def test_the_record_gauge_reads_the_table_once(spark):
    found = dashboard.today_gauge_vs_record(spark, tables("sf0.001"))
    assert found._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
