"""Landed JSON documents as files: one per station and day, named by both."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.sources.tables import accept_repeated_keys

#: ``.../station=<station>/weather_data_<yyyyMMdd>.json``
FILE_NAME = r"station=([^/]+)/weather_data_([0-9]{8})\.json$"


def raw_json_files(spark: SparkSession, folder: str) -> DataFrame:
    """The JSON files below ``folder``, in the layout of landed documents.

    Each file is one row with its whole text, so a broken one spoils no other.
    Small files are read several to a task.  ``station_id`` and ``req_date``
    come from the path and are NULL where it has neither; ``landed_at`` is the
    time at which the file was written."""
    accept_repeated_keys(spark)
    files = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.json")
    path = F.url_decode(F.regexp_replace("_metadata.file_path", r"\+", "%2B"))
    station, day = (F.nullif(F.regexp_extract("path", FILE_NAME, k), F.lit("")) for k in (1, 2))
    return files.text(folder, wholetext=True).select(
        path.alias("path"), F.col("_metadata.file_modification_time").alias("landed_at"), F.col("value").alias("body")
    ).select(
        F.xxhash64("path").alias("doc_id"),
        station.alias("station_id"),
        day.alias("req_date"),
        "path",
        F.lit("file").alias("source"),
        "landed_at",
        "body",
    )
