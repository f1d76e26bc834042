"""Small documents made up for the tests, with the odd rows of real tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars int, "
    "score string, lines_removed string, node string, cluster string, run string"
)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of ``(doc_id, text, lang, source)``; the other columns carry
    names that the operators use themselves."""
    full = [(i, t, lang, site, len(t or ""), "x", "x", "x", "x", "x") for i, t, lang, site in rows]
    return spark.createDataFrame(full, SCHEMA)


def odd_rows(first: int = 9000) -> list[tuple]:
    """Null, empty, blank, repeated and very long texts, and nulls elsewhere."""
    long = " ".join(f"w{k % 977} item{k % 31}" for k in range(60_000))
    return [
        (first, None, "en", "a"),
        (first + 1, "", None, None),
        (first + 2, " \n\t ", "en", "a"),
        (first + 3, "one", None, "b"),
        (first + 3, "one", None, "b"),
        (first + 4, long, "en", "c"),
        (first + 5, "\U0001f600 ünï \x00 çode", "en", "c"),
        (None, "a text without an id", "en", None),
    ]
