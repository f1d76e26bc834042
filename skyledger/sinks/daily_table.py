"""The daily table on storage: Parquet partitioned by calendar month
(``month=yyyy-MM``).

A month folder holds every station's rows of that month, which keeps files
large at any station count (a day folder would hold one small file per
day).  Day filters still skip files through the ``date`` statistics of
each row group.  Writers keep the promises of the jobs: a whole-table
replacement, an append that skips station-days already held, and an
upsert that rewrites only the month partitions whose rows change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.schemas import ROLLUP_COLUMNS
from skyledger.settings import checkpoint_root
from skyledger.sinks.storage import table_exists
from skyledger.sinks.tables import balanced

MERGED_DDL = ", ".join(
    [
        "station_id string",
        "temperature int",
        "forecast_desc string",
        "dew_point double",
        "heat_index double",
        "relative_humidity double",
        "pressure double",
        "visibility double",
        "wind_chill double",
        "wind_direction int",
        "wind_direction_cardinal string",
        "gust double",
        "wind_speed double",
        "total_precipitation double",
        "total_snow double",
        "uv string",
        "uv_index double",
        "feels_like int",
        "origin string",
        "date date",
        "month string",
    ]
)

PARTITION = "month"


def with_month(df: DataFrame) -> DataFrame:
    return df.withColumn(PARTITION, F.date_format("date", "yyyy-MM"))


def read(spark: SparkSession, path: str, with_origin: bool = True) -> DataFrame:
    df = spark.read.schema(MERGED_DDL).parquet(path)
    cols = ROLLUP_COLUMNS + (["origin"] if with_origin else [])
    return df.select(*cols)


def replace(df: DataFrame, path: str) -> None:
    (
        with_month(df)
        .transform(balanced(PARTITION))
        .sortWithinPartitions(PARTITION, "date", "station_id")
        .write.mode("overwrite")
        .partitionBy(PARTITION)
        .parquet(path)
    )


def month_digests(df: DataFrame) -> DataFrame:
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)")
    return with_month(df).groupBy(PARTITION).agg(F.struct(F.count(F.lit(1)), F.sum(row_hash)).alias("_d"))


def upsert(spark: SparkSession, merged: DataFrame, path: str) -> None:
    """Make the table equal ``merged`` (a complete table), rewriting only
    the month partitions whose rows differ from what storage holds."""
    if not table_exists(spark, path):
        replace(merged, path)
        return
    held = read(spark, path)
    cols = merged.columns
    # Compare the two tables month by month through order-free digests (row
    # count and the sum of row hashes): one aggregation of each side and a
    # join of one small row per month, instead of a full row comparison.
    changed = (
        month_digests(merged.select(*cols)).withColumnRenamed("_d", "_l")
        .join(month_digests(held.select(*cols)).withColumnRenamed("_d", "_r"), PARTITION, "full_outer")
        .where(~F.col("_l").eqNullSafe(F.col("_r")))
        .select(PARTITION)
    )
    checkpoint_root(spark)
    # Materialise on shared storage before the partitions being read are
    # replaced.
    rows = with_month(merged).join(changed, PARTITION, "left_semi").checkpoint(eager=True)
    (
        rows.transform(balanced(PARTITION))
        .sortWithinPartitions(PARTITION, "date", "station_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION)
        .parquet(path)
    )



def append_new(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Append the station-days the table lacks; a rerun adds nothing."""
    new = df
    if table_exists(spark, path):
        held = spark.read.schema(MERGED_DDL).parquet(path).select("station_id", "date")
        new = df.join(held, ["station_id", "date"], "left_anti")
    (
        with_month(new)
        .transform(balanced(PARTITION))
        .sortWithinPartitions(PARTITION, "date", "station_id")
        .write.mode("append")
        .partitionBy(PARTITION)
        .parquet(path)
    )
