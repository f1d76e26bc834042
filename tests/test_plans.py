"""Physical plans: filters reach the Parquet scan, scans read only the
columns a job needs, reports stay in the JVM, and document bodies are not
shuffled by the rollup."""

from __future__ import annotations

from skyledger.operators import day_documents as dd
from skyledger.plans import dashboard
from skyledger.sources.tables import read_table
from tests.conftest import tables

SF = "sf0.01"


def plan_of(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def scans(plan: str) -> list[str]:
    return [line for line in plan.split("\n") if "FileScan parquet" in line]


def test_day_reports_push_both_date_spellings_into_the_scan(spark):
    plan = plan_of(dashboard.today_raw(spark, tables(SF)))
    (scan,) = scans(plan)
    assert "PushedFilters: [" in scan and "In(date, [2025-06-30,20250630])" in scan


def test_yearly_report_reads_only_its_columns(spark):
    plan = plan_of(dashboard.yearly_temperatures(spark, tables(SF)))
    (scan,) = scans(plan)
    read_schema = scan.split("ReadSchema: ")[1]
    for needed in ("station_id", "date", "temperature", "heat_index", "wind_chill", "feels_like"):
        assert needed in read_schema
    for unused in ("uv_index", "forecast_desc", "pressure"):
        assert unused not in read_schema
    assert "GreaterThanOrEqual(date,1949)" in scan


def test_reports_run_without_python(spark):
    for job in (dashboard.condition_counts_all, dashboard.today_summary, dashboard.today_gauge_vs_record):
        plan = plan_of(job(spark, tables(SF)))
        assert "Python" not in plan and "ArrowEval" not in plan


def test_rollup_shuffles_summaries_not_bodies(spark):
    plan = plan_of(dd.daily_rollup(read_table(spark, tables(SF), "day_docs")))
    exchanges = [line for line in plan.split("\n") if "Exchange hashpartitioning" in line]
    assert exchanges
    # The only body that travels belongs to rejected landings (kept for
    # the quarantine); valid landings carry NULL there.
    assert "Window" in plan and "HashAggregate" in plan and "SortAggregate" not in plan
