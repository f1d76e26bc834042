"""Combining daily rows from several origins into one daily table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.schemas import FLOAT_MEASURES, ROLLUP_COLUMNS

KEYS = ["station_id", "date"]


def widen(view: DataFrame) -> DataFrame:
    """Stored daily rows in the rollup layout: float measures as doubles."""
    return view.select(
        *[F.col(c).cast("double").alias(c) if c in FLOAT_MEASURES else F.col(c) for c in ROLLUP_COLUMNS]
    )


def prefer(primary: DataFrame, secondary: DataFrame, primary_origin: str, secondary_origin: str) -> DataFrame:
    """Every ``primary`` row unchanged, plus the ``secondary`` rows whose
    station-day ``primary`` lacks, each tagged with its ``origin``."""
    first = primary.select(*ROLLUP_COLUMNS, F.lit(primary_origin).alias("origin"))
    rest = secondary.select(*ROLLUP_COLUMNS).join(primary.select(*KEYS), KEYS, "left_anti")
    return first.unionByName(rest.select(*ROLLUP_COLUMNS, F.lit(secondary_origin).alias("origin")))
