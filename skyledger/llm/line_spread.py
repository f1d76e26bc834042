"""Removing boilerplate lines that many sites share.

A HyperLogLog sketch per line counts the sites it appears on.  Sketches
merge in partial aggregation, so a line that occurs everywhere costs one
small row per task.  A sketch can be off by a few sites; lines near the
threshold are therefore counted exactly before anything is removed.

A short line may be on a few sites by chance, a long passage is not.  So a
line of many words is repeated as soon as a second site has it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import settings
from skyledger.llm.joins import join_spread

#: A line on at least this many sites is boilerplate.
MIN_SITES = 5

#: A line of more words than this is a passage: one on two sites is repeated.
PASSAGE_WORDS = 50

#: log2 of the sketch size, and the share by which an estimate may be off:
#: over five standard errors of 1.04 / sqrt(2^10).
SKETCH_LOG2 = 10
MARGIN = 0.17


def line_key(line: Column) -> Column:
    """Equal for lines that differ only in case or spaces around them; null
    for blank lines."""
    plain = F.lower(F.trim(line))
    return F.when(plain != "", F.xxhash64(plain))


def boilerplate_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``line_hash`` of the lines on ``min_sites`` sites or more.

    ``lines`` has ``line_hash`` and ``site``, both not null."""
    spread = lines.groupBy("line_hash").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("site"), F.lit(SKETCH_LOG2))).alias("estimate")
    )
    spread = spread.filter(F.col("estimate") >= min_sites * (1 - MARGIN) - 1).checkpoint()
    wide = spread.filter(F.col("estimate") > min_sites * (1 + MARGIN)).select("line_hash")
    near = spread.filter(F.col("estimate") <= min_sites * (1 + MARGIN)).select("line_hash")
    exact = (
        join_spread(lines, near, near.count(), "line_hash", "site")
        .groupBy("line_hash")
        .agg(F.count_distinct("site").alias("sites"))
        .filter(F.col("sites") >= min_sites)
        .select("line_hash")
    )
    return wide.unionByName(exact)


def repeated_passages(lines: DataFrame) -> DataFrame:
    """``line_hash`` of the lines on two sites or more, exactly."""
    ends = lines.groupBy("line_hash").agg(F.min("site").alias("one"), F.max("site").alias("other"))
    return ends.filter("one != other").select("line_hash")


def drop_boilerplate(
    docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES, lines: bool = True, passages: bool = True
) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and the ``site`` column) without the
    boilerplate in its texts, with ``lines_removed`` added.

    Boilerplate is any line on ``min_sites`` sites, and any of more than
    ``PASSAGE_WORDS`` words on two.  ``lines`` and ``passages`` turn off one of
    these rules.

    A boilerplate line stays where it occurs first, by ``doc_id`` and place in
    the text, so a document that was copied to many sites keeps one whole
    copy.  A text may end up empty.  Null and blank texts stay as they are,
    rows without a site count as one site, rows without a ``doc_id`` count
    but are not changed, and all rows with the same ``doc_id`` lose the same
    lines.  A column that is already called ``lines_removed`` is replaced."""
    settings.checkpoint_root(docs.sparkSession)
    places = docs.select(
        "doc_id", F.coalesce(F.col(site), F.lit("")).alias("site"), F.posexplode(F.split("text", "\n"))
    )
    is_passage = F.regexp_count("col", F.lit(r"\S+")) > PASSAGE_WORDS
    held = (
        places.filter(F.lit(lines) | is_passage)
        .select("doc_id", "site", "pos", line_key(F.col("col")).alias("line_hash"), is_passage.alias("passage"))
        .filter(F.col("line_hash").isNotNull())
        .checkpoint()
    )
    rules = [boilerplate_lines(held, min_sites)] if lines else []
    rules += [repeated_passages(held.filter("passage"))] if passages else []
    # A line found everywhere is one key, but there are few such lines.
    repeated = reduce(DataFrame.union, rules).distinct().checkpoint()
    size = repeated.count()
    found = join_spread(held, repeated, size, "line_hash", "doc_id")
    place = F.struct("doc_id", "pos")
    first = found.filter(F.col("doc_id").isNotNull()).groupBy("line_hash").agg(F.min(place).alias("first"))
    removed = (
        join_spread(found, first, size, "line_hash", "doc_id")
        .filter(place != F.col("first"))
        .groupBy("doc_id")
        .agg(F.collect_set("pos").alias("_removed"))
    )
    kept = F.filter(F.split("text", "\n"), lambda line, k: ~F.array_contains("_removed", k))
    cleaned = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return (
        docs.join(removed, "doc_id", "left")
        .withColumns({"text": cleaned, "lines_removed": F.coalesce(F.size("_removed"), F.lit(0))})
        .select(*[c for c in docs.columns if c != "lines_removed"], "lines_removed")
    )


def corpus_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that many sources share."""
    return drop_boilerplate(spark.read.parquet(f"{tables_dir}/documents.parquet"))
