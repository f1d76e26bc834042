"""Bounded, repeatable samples of labelled rows, and the held-out third."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def bounded_sample(rows: DataFrame, label: str, per_label: int, key: str = "doc_id") -> DataFrame:
    """About ``per_label`` rows of each label, or all it has, spread evenly.

    A row is in or out by the hash of its ``key``, so a repeated or retried
    read gives the same rows.  Rows without a label are left out.  Labels are
    few: their counts are read on the driver."""
    rows = rows.filter(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    place = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    kept = F.lit(False)
    for value, count in counts.items():
        kept = kept | ((F.col(label) == F.lit(value)) & (place < per_label / count))
    return rows.filter(kept)
