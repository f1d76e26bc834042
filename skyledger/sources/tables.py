"""Read the stored tables of a data folder.

Each table is a Parquet dataset named ``<name>.parquet`` inside the folder
given by the caller.  Readers return lazy DataFrames, so column pruning
and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let the session's JSON parser take objects that name a key twice (the
    last value counts), as JSON allows, instead of rejecting the document."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def daily_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored daily table, one row per stored row, date still text."""
    return read_table(spark, tables_dir, "daily_files")


def day_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed daily documents, one row per landing."""
    accept_repeated_keys(spark)
    return read_table(spark, tables_dir, "day_docs")


def month_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed monthly historical documents, one row per document."""
    accept_repeated_keys(spark)
    return read_table(spark, tables_dir, "month_docs")


def stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stations")


def snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "snapshots")


def extract_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "extract_rows")
