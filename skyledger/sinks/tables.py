"""Parquet table writers with the idempotence the jobs promise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def clustered(*cols: str):
    """A transform that brings the rows of each output file together.  For
    keys whose groups are small by nature, such as one document's lines."""
    return lambda df: df.repartition(*cols)


def balanced(*cols: str):
    """A transform that groups rows by the output partition columns.
    Adaptive execution splits a large partition between several tasks and
    merges small ones, so neither makes a slow task or many small files."""
    return lambda df: df.hint("rebalance", *[F.col(c) for c in cols])


def overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the whole table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        df = df.transform(balanced(*partition_by))
        writer = df.write.mode("overwrite").partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df``; others stay."""
    (
        df.transform(balanced(*partition_by))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )

def append(df: DataFrame, path: str) -> None:
    """Add the rows to the table and leave all others in place, whether or not
    it holds them already.  Small results become few files."""
    df.hint("rebalance").write.mode("append").parquet(path)


def write_quarantine(df: DataFrame, path: str) -> None:
    """Rejected inputs with their reason, replacing an earlier run's."""
    df.write.mode("overwrite").parquet(path)
