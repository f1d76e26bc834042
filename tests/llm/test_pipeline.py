"""The corpus pipeline: every stage's decisions reach the packed sequences."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from skyledger.llm.samples import held_out
from tests.conftest import tables
from tests.llm.rows import documents


def test_stages_keep_their_columns_and_only_drop_rows(spark):
    folder = tables("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns
        assert before / 2 < docs.count() <= before
        before = docs.count()
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    assert packed.groupBy("sequence_id").sum("length").filter("`sum(length)` > 2048").count() == 0


def test_stages_take_odd_tables(spark, scratch):
    folder = tables("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() > 0
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0


def test_copies_with_one_word_in_fifty_changed_go(spark):
    words = [f"w{k}" for k in range(50)]
    rows = [(1, " ".join(words), "en", "a"), (2, " ".join([*words[:25], "other", *words[26:]]), "en", "b")]
    rows += [(3, " ".join([*words[:15], "other", *words[16:30], "more", *words[31:]]), "en", "b")]
    kept = corpus_pipeline.keep_one_of_each_group(spark, documents(spark, rows), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_only_texts_in_unknown_languages_go(spark):
    folder = tables("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    unknown = [
        "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw.",
        "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan.",
        "Все люди рождаются свободными и равными в своем достоинстве и правах.",
    ]
    short = [
        "Hello.",
        "No problem at all.",
        "Buy milk",
        "GPU memory bandwidth matters",
        "Photosynthesis converts light energy.",
        "The quick brown fox jumps over the lazy dog.",
        "Bonjour à tous",
        "Il fait beau.",
    ]
    added = [(-1 - k, t, None, "a", len(t)) for k, t in enumerate([*unknown, *short])]
    kept = corpus_pipeline.keep_known_languages(
        spark, docs.union(spark.createDataFrame(added, docs.schema)), folder
    ).checkpoint()
    assert {r.text for r in kept.filter("doc_id < 0").collect()} == set(short)
    clean = docs.filter(held_out() & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    assert clean.count() > 100 and clean.join(kept, "doc_id", "left_anti").count() == 0


def test_passages_go_after_copies_of_whole_documents(spark):
    passage = " ".join(f"shared{k}" for k in range(60))
    own = [" ".join(f"own{i}x{k}" for k in range(40)) for i in range(2)]
    rows = [(1, f"{own[0]}\n{passage}", "en", "a"), (2, f"{own[0]}\n{passage}", "en", "b"), (3, f"{own[1]}\n{passage}", "en", "c")]
    docs = corpus_pipeline.drop_shared_lines(spark, documents(spark, rows), "")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert {r.doc_id: (r.text, r.n_chars) for r in kept} == {1: (rows[0][1], len(rows[0][1])), 3: (own[1], len(own[1]))}
