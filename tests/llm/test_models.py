"""Language, quality and secret models: held-out accuracy and odd rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from skyledger.llm import language_families, quality_network, secret_forest
from tests.conftest import tables
from tests.llm.rows import documents, odd_rows


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(f"{tables('sf0.01')}/documents.parquet")
    found = language_families.document_languages(spark, tables("sf0.01")).join(docs.select("doc_id", "lang"), "doc_id")
    held = found.filter("held_out and lang is not null and lang_pred != 'und'")
    assert held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.9


def test_languages_of_odd_rows(spark):
    rows = [(k, "the cat and the dog " * 5 if k % 2 else "le chat et la souris " * 5, "en" if k % 2 else "fr", "a") for k in range(60)]
    docs = documents(spark, rows + odd_rows())
    found = language_families.identify_languages(docs, language_families.learn_languages(docs))
    assert found.count() == len(rows) + len(odd_rows())
    by_id = {r.doc_id: r for r in found.collect()}
    assert all(by_id[i].lang_pred == lang for i, _, lang, _ in rows)
    assert [by_id[k].lang_pred for k in (9000, 9001, 9002)] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in by_id.values())
    nothing = language_families.learn_languages(docs.filter("lang = 'xx'"))
    assert nothing is None
    assert {r.lang_pred for r in language_families.identify_languages(docs, None).collect()} == {"und"}


def test_quality_of_held_out_documents(spark):
    labels = spark.read.parquet(f"{tables('sf0.01')}/labels.parquet").select("doc_id", "quality")
    found = quality_network.document_quality(spark, tables("sf0.01")).join(labels, "doc_id")
    rows = found.filter("held_out and quality is not null").collect()
    good = np.array([r.score for r in rows if r.quality == 1])
    bad = np.array([r.score for r in rows if r.quality == 0])
    assert (good[:, None] > bad).mean() + 0.5 * (good[:, None] == bad).mean() > 0.75


def test_quality_of_odd_rows(spark):
    docs = documents(spark, odd_rows())
    none = spark.createDataFrame([], "doc_id long, quality int")
    found = quality_network.score_quality(docs, quality_network.learn_quality(docs, none)).collect()
    assert len(found) == len(odd_rows())
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in found)
    by_id = {r.doc_id: r.score for r in found}
    assert by_id[9000] == by_id[9001]


def test_whole_text_reaches_the_network():
    network = quality_network.QualityNetwork()
    text = "plain words " * 20_000
    one, other = network.score([text, text + "ÿþ!!##" * 40])
    assert one != other
    assert np.allclose(network.score([text, "b", ""]), [network.score([t])[0] for t in (text, "b", "")], atol=1e-6)


def test_gradients_match_differences():
    network = quality_network.QualityNetwork(seed=1)
    network.p = {k: v.astype(np.float64) for k, v in network.p.items()}
    texts, labels, weight = ["some text here", "".join(map(chr, range(33, 120)))], np.array([1.0, 0.0]), np.array([0.5, 0.5])

    def loss():
        p = network.score(texts)
        return -(weight * (labels * np.log(p) + (1 - labels) * np.log(1 - p))).sum()

    found = network._gradients(texts, labels, weight)
    for name in ("out", "hidden", "left", "right", "bytes"):
        at = np.unravel_index(np.abs(found[name]).argmax(), found[name].shape)
        before, step = network.p[name][at], 1e-4
        network.p[name][at] = before + step
        up = loss()
        network.p[name][at] = before - step
        down = loss()
        network.p[name][at] = before
        assert abs((up - down) / (2 * step) - found[name][at]) < 0.02 * abs(found[name][at]) + 1e-5, name


def made_up_secrets(count: int, seed: int):
    """Random values in the place of credentials, and harmless long words;
    all are made up for this test."""
    draw, rows = random.Random(seed), []
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    for k in range(count):
        value = "".join(draw.choice(letters) for _ in range(28)) + "7"
        if k % 2:
            rows.append((k, f"the settings have api_token = {value} in them", "en", "src/app"))
        else:
            rows.append((k, f"see the chapter on settings-and-chapters-{k} in the text", "en", "docs/guide"))
    return rows


def test_forest_keeps_secrets_and_drops_false_alarms(spark):
    learn = documents(spark, made_up_secrets(200, 1))
    labelled = secret_forest.candidates(learn).withColumn("is_secret", (F.col("doc_id") % 2).cast("int"))
    docs = documents(spark, made_up_secrets(100, 2) + odd_rows())
    found = secret_forest.scan_secrets(docs, labelled).filter("doc_id < 9000").collect()
    assert {r.doc_id for r in found} == set(range(100))
    assert all(r.is_secret == bool(r.doc_id % 2) for r in found)
    assert secret_forest.scan_secrets(documents(spark, []), labelled).count() == 0


def test_rules_label_all_forms_of_assignment(spark):
    value = "aB3dE6gH9jK2mN5pQ8sT1v"  # made up
    texts = [f"set api_key={value} now", f'{{ "api_key": "{value}" }}', f"token = '{value}'", f"see {value} there", f"key words {value}"]
    found = secret_forest.candidates(documents(spark, [(k, t, "en", "a") for k, t in enumerate(texts)]))
    labels = {r.doc_id: r.is_secret for r in secret_forest.labelled_by_name(found).collect()}
    assert labels == {0: 1, 1: 1, 2: 1, 3: 0, 4: None}


def test_forest_without_both_labels(spark):
    assert secret_forest.scan_secrets(documents(spark, [])).collect() == []
    (row,) = secret_forest.scan_secrets(documents(spark, [(1, "see word-number-1234567 there", "en", "a")])).collect()
    assert (row.probability, row.is_secret) == (None, None)
