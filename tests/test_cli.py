"""The command line runs a job and saves its rows."""

from __future__ import annotations

import os

from skyledger.__main__ import jobs, main
from tests.conftest import tables


def test_lists_and_runs_jobs(spark, scratch, capsys):
    assert {"daily_rollup", "today_summary", "forecast_temperature", "daily_refresh"} <= set(jobs())
    assert main(["--list"]) == 0
    assert "condition_counts_all" in capsys.readouterr().out
    target = os.path.join(scratch, "cli_today")
    assert main(["today_temperature_gauge", tables("sf0.001"), "--as-of", "2025-06-30", "--save", target]) == 0
    saved = spark.read.parquet(target)
    assert saved.columns == ["station_id", "current_temp", "remaining", "adjusted_temp", "min_temp"]
