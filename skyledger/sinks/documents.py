"""Writer of one text file per document, each in a partition folder of its
own, such as ``station=QAAAA/file=weather.csv/part-0.txt``."""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.sinks.storage import local_path


def write_documents(df: DataFrame, path: str, by: list[str]) -> None:
    """Write each row's text (column ``value``) into the folder that the
    columns ``by`` name.  It replaces the text that the folder held; all other
    folders stay.

    On a file system mounted on all machines the tasks write the files
    themselves.  Spark's own writer starts several processes for each such
    file and moves the folders into place one after the other, which takes
    hours for millions of documents.  Other storage goes through it."""
    rows = df.select(*[F.col(c).cast("string").alias(c) for c in by], "value")
    root = local_path(df.sparkSession, path)
    if root is None:
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*by)
            .text(path)
        )
    else:
        os.makedirs(root, exist_ok=True)
        rows.foreachPartition(_file_writer(root, by))


def _file_writer(root: str, by: list[str]):
    # The characters that Spark escapes in the names of partition folders.
    special = r"[\x01-\x1f\x7f\"#%'*/:=?\\{\[\]^]"

    def write(rows) -> None:
        for *keys, text in rows:
            names = [re.sub(special, lambda m: f"%{ord(m[0]):02X}", k) if k else "__HIVE_DEFAULT_PARTITION__" for k in keys]
            folder = os.path.join(root, *[f"{c}={name}" for c, name in zip(by, names)])
            os.makedirs(folder, exist_ok=True)
            # Readers skip hidden files, so they see the old text or the new one.
            begun = os.path.join(folder, f".{uuid.uuid4().hex}")
            with open(begun, "wb") as file:
                file.write(f"{text or ''}\n".encode())
            os.replace(begun, os.path.join(folder, "part-0.txt"))

    return write
