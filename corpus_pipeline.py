"""From raw documents to packed training sequences.

Each stage takes what the one before kept.  Its result is written as Parquet
and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import settings
from skyledger.llm import language_families, line_spread, shingle_join, swap_packing, template_leaks

#: Near copies share at least this percentage of their runs of so many words.
COPY_PERCENT, COPY_WORDS = 80, 5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the model knows.  Texts that are null or
    have no letter go, and so do those that fit no language."""
    model = language_families.learn_languages(docs)
    found = language_families.identify_languages(docs, model, language_families.MIN_FIT)
    return found.filter(F.col("lang_pred") != language_families.UNDETERMINED).select(docs.columns)


def _without_repeats(docs: DataFrame, **rules: bool) -> DataFrame:
    """Texts without boilerplate.  A document goes if nothing else was in it."""
    found = line_spread.drop_boilerplate(docs, **rules)
    changed = F.col("lines_removed") > 0
    found = found.filter(~changed | (F.trim("text") != ""))
    return found.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars"))).select(
        docs.columns
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the lines that many sites share.  Passages on few sites
    stay for now, so that copies of whole documents are still seen as such."""
    return _without_repeats(docs, passages=False)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the least id.
    Then passages that otherwise different documents share stay in one only."""
    groups = shingle_join.link_documents(docs, percent=COPY_PERCENT, words=COPY_WORDS)
    others = groups.filter("doc_id != component_id").select("doc_id").distinct().checkpoint()
    kept = docs.join(others, "doc_id", "left_anti").select(docs.columns)
    return _without_repeats(kept, lines=False)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, not even with other values."""
    return template_leaks.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's token ids lie in the training sequences."""
    return swap_packing.packed_documents(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_shared_lines),
    ("near-duplicate join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed sequences."""
    folder = settings.fresh_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"stage-{k + 1}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
