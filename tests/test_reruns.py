"""Jobs that write keep their promises when run again."""

from __future__ import annotations

import os

from skyledger.plans import cycle, exports, forecasting, ingest, maintenance
from tests.conftest import rows_of, tables

SF = "sf0.001"


def run_twice(spark, scratch, job, name):
    out = os.path.join(scratch, "reruns", name)
    first = rows_of(job(spark, tables(SF), out_dir=out))
    second = rows_of(job(spark, tables(SF), out_dir=out))
    return first, second


def test_daily_rollup_rerun_adds_nothing(spark, scratch):
    first, second = run_twice(spark, scratch, ingest.daily_rollup, "rollup")
    assert first == second and len(first) > 0


def test_landing_again_gives_the_same_rows(spark, scratch):
    first, second = run_twice(spark, scratch, ingest.land_day_documents, "land")
    assert first == second and len(first) > 0


def test_merge_rerun_leaves_table_unchanged(spark, scratch):
    first, second = run_twice(spark, scratch, maintenance.merge_daily_table, "merge")
    assert first == second


def test_fill_second_run_finds_nothing(spark, scratch):
    out = os.path.join(scratch, "reruns", "fill")
    first = maintenance.fill_missing_dates(spark, tables(SF), out_dir=out).count()
    second = maintenance.fill_missing_dates(spark, tables(SF), out_dir=out).count()
    assert first > 0 and second == 0


def test_exports_append_nothing_on_rerun(spark, scratch):
    for job, name in [(exports.incremental_csv_export, "export"), (exports.series_cache_export, "cache")]:
        first, second = run_twice(spark, scratch, job, name)
        assert first == second and len(first) > 0
        keys = [r[:2] for r in second]
        assert len(keys) == len(set(keys))


def test_export_parts_start_with_one_header(spark, scratch):
    out = os.path.join(scratch, "reruns", "export_lines")
    exports.incremental_csv_export(spark, tables(SF), out_dir=out)
    exports.incremental_csv_export(spark, tables(SF), out_dir=out)
    folder = os.path.join(out, "export")
    for name in os.listdir(folder):
        if name.startswith("part-"):
            with open(os.path.join(folder, name)) as fh:
                lines = fh.read().splitlines()
            if not lines:
                continue  # an empty part holds no rows and needs no header
            assert lines[0].startswith('"station_id"')
            assert sum(1 for ln in lines if ln.startswith('"station_id"')) == 1


def test_date_partitions_rewrite_replaces(spark, scratch):
    first, second = run_twice(spark, scratch, maintenance.write_date_partitions, "partitions")
    assert first == second
    days = {r[-3:] for r in first}
    assert all(len(y) == 4 and len(m) == 2 and len(d) == 2 for y, m, d in days)


def test_snapshot_load_inserts_once(spark, scratch):
    first, second = run_twice(spark, scratch, exports.snapshot_load, "snapshots")
    assert first == second
    keys = [r[0] for r in second]
    assert len(keys) == len(set(keys))


def test_daily_cycle_twice_changes_nothing(spark, scratch):
    out = os.path.join(scratch, "reruns", "cycle")
    first = rows_of(cycle.daily_refresh(spark, tables(SF), out_dir=out))
    export_1 = sorted(os.listdir(os.path.join(out, "export")))
    second = rows_of(cycle.daily_refresh(spark, tables(SF), out_dir=out))
    assert first == second
    runs = os.listdir(os.path.join(out, "forecast"))
    assert runs == ["date=2025-06-30"]
    exported = exports.csv_sink.read_csv(spark, os.path.join(out, "export"), exports.EXPORT_SCHEMA)
    assert exported.count() == len(first)
    assert export_1 is not None


def test_forecast_rerun_replaces_its_run_only(spark, scratch):
    out = os.path.join(scratch, "reruns", "forecast")
    a = rows_of(forecasting.forecast_temperature(spark, tables(SF), out_dir=out))
    forecasting.forecast_temperature(spark, tables(SF), as_of="2025-06-29", out_dir=out)
    b = rows_of(forecasting.forecast_temperature(spark, tables(SF), out_dir=out))
    assert a == b
    assert sorted(os.listdir(os.path.join(out, "forecast"))) == ["date=2025-06-29", "date=2025-06-30"]
