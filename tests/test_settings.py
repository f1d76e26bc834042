"""Reporting-day resolution and output folders."""

from __future__ import annotations

import datetime as dt

from skyledger import settings


def test_as_of_argument_then_session_then_default(spark):
    assert settings.resolve_as_of(spark, "20240105") == dt.date(2024, 1, 5)
    assert settings.resolve_as_of(spark, dt.date(2024, 1, 6)) == dt.date(2024, 1, 6)
    spark.conf.set(settings.AS_OF_CONF, "2024-02-03")
    try:
        assert settings.resolve_as_of(spark) == dt.date(2024, 2, 3)
    finally:
        spark.conf.unset(settings.AS_OF_CONF)
    assert settings.resolve_as_of(spark) == dt.date.fromisoformat(settings.DEFAULT_AS_OF)
    assert settings.resolve_gap_start(spark) == dt.date.fromisoformat(settings.DEFAULT_GAP_START)


def test_runs_get_fresh_folders_under_the_output_root(spark):
    a = settings.fresh_run_dir(spark, "job")
    b = settings.fresh_run_dir(spark, "job")
    assert a != b and a.startswith(settings.output_root(spark))
    assert settings.checkpoint_root(spark)
