"""CSV writers.

An export is a folder of part files.  Each part file starts with the
header line, so any reader that takes the first line of a file as its
header reads every part correctly, and an append adds part files without
ever writing a header inside an existing file.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from skyledger.sinks.storage import table_exists


def _with_header(header: str):
    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = True
        for batch in batches:
            if first and len(batch):
                yield pd.DataFrame({"value": [header]})
                first = False
            if len(batch):
                yield batch[["value"]]

    return emit


def write_lines(lines: DataFrame, path: str, header: str, mode: str = "overwrite") -> None:
    """Write pre-formatted CSV lines (column ``value``) keeping their order
    within each part; every non-empty part file starts with ``header``."""
    lines.select("value").mapInPandas(_with_header(header), "value string").write.mode(mode).text(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Headered CSV with minimal quoting (Spark writes one header per part)."""
    df.write.mode(mode).option("header", "true").option("escape", '"').csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an export back; empty quoted cells stay empty strings, and cells
    may hold quotes, backslashes and line breaks."""
    return (
        spark.read.option("header", "true")
        .option("nullValue", "\u0000")
        .option("escape", '"')
        .option("multiLine", "true")
        .option("lineSep", "\n")
        .schema(schema)
        .csv(path)
    )


def exists(spark: SparkSession, path: str) -> bool:
    return table_exists(spark, path)
