"""How many texts travel between Spark and Python at once."""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Rows in an Arrow batch.  Spark's own default of 10,000 suits narrow rows;
#: as many whole documents can take hundreds of megabytes on either side.
TEXTS_PER_BATCH = 500


def send_texts_in_small_batches(spark: SparkSession) -> None:
    """Set the session's Arrow batch size for rows that hold whole texts.
    Results don't depend on it."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_PER_BATCH))
