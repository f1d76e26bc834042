"""Jobs that check the data: feeds against each other, stations against their
neighbours and their past, and the stored table against its sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import climate, readings, revisions
from skyledger.operators import day_documents as dd
from skyledger.operators.daily_view import daily_view
from skyledger.plans.history import rebuilt_days
from skyledger.sources.tables import daily_files, day_docs, snapshots, stations


def _view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_view(daily_files(spark, tables_dir))


def _series(spark: SparkSession, tables_dir: str) -> DataFrame:
    view = _view(spark, tables_dir)
    return view.where(F.col("temperature").isNotNull()).select("station_id", "date", "temperature")


def snapshot_reading_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hourly snapshot's temperature beside the nearest reading of the
    station's daily documents."""
    checked = dd.with_validity(day_docs(spark, tables_dir))
    return readings.nearest_readings(snapshots(spark, tables_dir), readings.current_temperatures(checked))


def table_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which stored days differ from the raw documents, lack them, or are
    missing."""
    return revisions.reconcile(_view(spark, tables_dir), rebuilt_days(spark, tables_dir))


def weather_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every heat, frost and dry spell of each station."""
    return climate.spells(_view(spark, tables_dir))


def neighbour_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a station stands out from its nearest neighbours."""
    return climate.compare_neighbours(_series(spark, tables_dir), stations(spark, tables_dir))


def station_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lasting jumps in the temperature level of each station."""
    return climate.station_breaks(_series(spark, tables_dir))
