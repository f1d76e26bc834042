"""Insert-once loads into a relational table.

A target knows the keys it already holds and appends rows by column
name.  :class:`JdbcTarget` writes through Spark's JDBC writer (one
transaction per partition, batched inserts); :class:`ParquetTarget` keeps
the same contract on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.sinks.storage import table_exists


class ParquetTarget:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def keys(self, key: str) -> DataFrame | None:
        if not table_exists(self.spark, self.path):
            return None
        return self.spark.read.parquet(self.path).select(key)

    def append(self, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path)


class JdbcTarget:
    def __init__(self, spark: SparkSession, url: str, table: str, properties: dict | None = None, batchsize: int = 1000):
        self.spark, self.url, self.table = spark, url, table
        self.properties = dict(properties or {})
        self.batchsize = batchsize

    def keys(self, key: str) -> DataFrame | None:
        try:
            return self.spark.read.jdbc(self.url, f"(SELECT {key} FROM {self.table}) held", properties=self.properties)
        except Exception:
            return None

    def append(self, df: DataFrame) -> None:
        (
            df.write.mode("append")
            .option("batchsize", str(self.batchsize))
            .jdbc(self.url, self.table, properties=self.properties)
        )

    def read(self) -> DataFrame:
        return self.spark.read.jdbc(self.url, self.table, properties=self.properties)


def insert_new(target, rows: DataFrame, key: str) -> DataFrame:
    """Insert the rows whose ``key`` the target lacks; returns them."""
    held = target.keys(key)
    new = rows if held is None else rows.join(held, key, "left_anti")
    target.append(new)
    return new
