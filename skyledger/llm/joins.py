"""Joining a large table with a smaller one when single keys may be very common."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A table of up to so many narrow rows is sent to all executors.
BROADCAST_ROWS = 1_000_000

#: Beyond that, the rows of one key are spread over so many tasks.
SALTS = 16


def join_spread(rows: DataFrame, other: DataFrame, other_rows: int, key: str, spread_by: str, how: str = "inner") -> DataFrame:
    """``rows`` with the columns of ``other``, which has ``other_rows`` rows
    and each ``key`` once; null keys match each other.

    A small ``other`` is broadcast.  A larger one is repeated once per salt,
    so that the rows of a common key, dealt by ``spread_by``, meet it in
    several tasks."""
    other = other.withColumnRenamed(key, "_key")
    same = F.col(key).eqNullSafe(F.col("_key"))
    if other_rows <= BROADCAST_ROWS:
        return rows.join(F.broadcast(other), same, how).drop("_key")
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(SALTS)).cast("int"))
    copies = other.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return salted.join(copies, same & (F.col("_salt") == F.col("_copy")), how).drop("_key", "_salt", "_copy")
