"""Near copies, shared lines, fingerprints and benchmark leaks against plain versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np

from skyledger.llm import components, line_spread, phrase_fingerprints, shingle_join, template_leaks
from tests.llm.rows import documents, odd_rows


def plain_set(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[k : k + size]) for k in range(len(words) - size + 1)}


def plain_components(rows, percent=90, size=3):
    sets = [(i, plain_set(t, size)) for i, t, *_ in rows if i is not None]
    root = {i: i for i, _ in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets:
            for j, b in sets:
                if a and b and root[i] != root[j] and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return {i: (len(s), root[i]) for i, s in sets}


def edited_copies(seed: int, groups: int = 25):
    draw, rows = random.Random(seed), []
    for _ in range(groups):
        words = [f"w{draw.randrange(400)}" for _ in range(draw.choice([1, 2, 3, 12, 60, 250]))]
        for _ in range(draw.randrange(1, 7)):
            copy = list(words)
            for _ in range(draw.randrange(0, max(1, len(copy) // 25) + 1)):
                copy[draw.randrange(len(copy))] = f"new{draw.randrange(50)}"
            rows.append((len(rows), " ".join(copy).title() if draw.random() < 0.3 else "  ".join(copy), "en", "a"))
    return rows


def test_links_are_those_of_all_pairs(spark):
    rows = edited_copies(3) + odd_rows()
    found = shingle_join.link_documents(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    expected = plain_components(rows)
    for r in found:
        if r.doc_id is not None:
            assert (r.n_shingles, r.component_id) == expected[r.doc_id], r


def test_looser_links_of_longer_runs_are_those_of_all_pairs(spark):
    rows = edited_copies(6) + odd_rows()
    found = shingle_join.link_documents(documents(spark, rows), percent=80, words=5).collect()
    expected = plain_components(rows, 80, 5)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == expected
    assert expected != plain_components(rows)


def test_blocks_of_a_large_cluster_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK_SHINGLES", 300)
    monkeypatch.setattr(shingle_join, "BROADCAST_ROWS", 0)
    rows = edited_copies(4, groups=12)
    found = shingle_join.link_documents(documents(spark, rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == plain_components(rows)


def test_components_of_a_long_chain(spark):
    edges = [(k, k + 1) for k in range(60)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    found = components.components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {k: 0 for k in range(1, 61)} | {101: 100}


def test_lines_on_many_sites_go_but_for_the_first(spark):
    rows = [(k, f"own {k}\nSubscribe now \nend {k}", "en", f"site{k}") for k in range(8)]
    rows += [(20 + k, f"own {k}\nfew sites", "en", f"site{k % 4}") for k in range(40)]
    rows += [(80, "Subscribe now", "en", None), (81, "x\n\nsubscribe now\n\ny", "en", "site0")] + odd_rows()
    docs = documents(spark, rows)
    found = line_spread.drop_boilerplate(docs)
    assert found.columns == [c for c in docs.columns if c != "lines_removed"] + ["lines_removed"]
    texts = {r.doc_id: (r.text, r.lines_removed) for r in found.collect()}
    assert found.count() == len(rows)
    assert texts[0] == (rows[0][1], 0)
    for k in range(1, 8):
        assert texts[k] == (f"own {k}\nend {k}", 1)
    assert texts[80] == ("", 1) and texts[81] == ("x\n\n\ny", 1)
    for i, text, *_ in rows[8:48] + odd_rows():
        if i is not None:
            assert texts[i] == (text, 0)


def test_passages_on_two_sites_go_but_for_the_first(spark):
    long, short = (" ".join(f"{name}{k}" for k in range(size)) for name, size in (("long", 51), ("short", 50)))
    rows = [(k, f"own {k}\n{long}\n{short}", "en", site) for k, site in enumerate("aab")]
    rows += [(5 + k, f"{long} one site\nown {k}", "en", "a") for k in range(3)] + odd_rows()
    found = line_spread.drop_boilerplate(documents(spark, rows)).collect()
    texts = {r.doc_id: (r.text, r.lines_removed) for r in found}
    assert len(found) == len(rows)
    assert texts[1] == (f"own 1\n{short}", 1) and texts[2] == (f"own 2\n{short}", 1)
    assert all(texts[i] == (text, 0) for i, text, *_ in rows if i not in (1, 2, None))


def test_site_threshold_is_exact(spark):
    lines = [(h, f"s{k}") for h in range(200) for k in range(h % 12 + 1) for _ in range(3)]
    found = line_spread.boilerplate_lines(spark.createDataFrame(lines, "line_hash long, site string"), 5)
    assert sorted(r.line_hash for r in found.collect()) == [h for h in range(200) if h % 12 + 1 >= 5]


def test_fingerprints_follow_the_documents_in_order(spark):
    draw = random.Random(5)
    rows = [(3 * k, " ".join(f"w{draw.randrange(3000)}" for _ in range(300)), "en", "a") for k in range(60)]
    rows += [(200, rows[-1][1], "en", "a"), (201, None, "en", "a"), (202, "", "en", "a"), (203, "ünï 😀😀", "en", "a")]
    found = phrase_fingerprints.neighbour_fingerprints(documents(spark, rows + [(None, "x", "en", "a")]), block_rows=7)
    found = {r.doc_id: r for r in found.collect()}
    assert len(found) == len(rows)
    for k, (i, text, *_) in enumerate(rows):
        text, following = text or "", rows[(k + 1) % len(rows)][1] or ""
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + following[:quarter]
        r = found[i]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert r.fingerprint == phrase_fingerprints.fingerprint(text).tobytes().hex()
        assert r.edited_fingerprint == phrase_fingerprints.fingerprint(edited).tobytes().hex()
    assert found[177].near_next == 1 and found[201].near_next == 1
    assert np.mean([found[3 * k].near_edited for k in range(58)]) > 0.4
    assert np.mean([found[3 * k].near_next for k in range(58)]) < 0.2


QUESTION = (
    "A train leaves the station of Arles at 60 km per hour and another one follows from Lyon after 3 hours "
    "at 90 km per hour, so when does the second train reach the first one?"
)


def test_questions_are_found_with_other_values(spark):
    changed = QUESTION.replace("Arles", "Turin").replace("60", "45").replace("Lyon", "Milan").replace("90", "75")
    mixed = QUESTION.replace("60", "11")
    plain = " ".join(f"filler{k}" for k in range(40))
    rows = [
        (1, f"{plain} {QUESTION} {plain}", "en", "a"), (2, f"{plain}. {changed}", "en", "a"),
        (3, plain, "en", "a"), (4, mixed, "en", "a"), (4, mixed, "en", "a"),
    ] + odd_rows()
    items = spark.createDataFrame(
        [(7, QUESTION, "x"), (7, QUESTION, "x"), (8, None, "x"), (9, "too short", "x"), (None, QUESTION, "x")],
        "item_id long, text string, doc_id string",
    )
    docs = documents(spark, rows)
    found = {(r.doc_id, r.item_id): r for r in template_leaks.leaked_items(docs, items).collect()}
    assert set(found) == {(1, 7), (2, 7), (4, 7)}
    assert found[1, 7].changed == 0 and found[1, 7].share == 1
    assert found[2, 7].changed == 4 and found[2, 7].slots == found[1, 7].slots
    kept = template_leaks.without_leaks(docs, items)
    assert kept.columns == docs.columns and kept.count() == len(rows) - 4


def test_values_may_have_other_word_counts_and_open_sentences(spark):
    longer = QUESTION.replace("60", "62.5").replace("3 hours", "2.5 hours").replace("Lyon", "San Remo")
    names = "Anna buys 12 pens for the school. Peter buys 7 more of them there. Maria takes 5 pens home, so how many are left?"
    others = names.replace("Anna", "Mary Ann").replace("Peter", "Igor").replace("Maria", "Olga").replace("12", "1,200")
    copy = "one two three " + names.lower().replace(".", "").replace(",", "")
    rows = [(1, longer, "en", "a"), (2, f"Some text. {others}", "en", "a"), (3, copy, "en", "a")]
    rows += [(4, QUESTION.replace("and another", "and then quite soon another"), "en", "a")]
    items = spark.createDataFrame([(1, QUESTION), (2, names)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in template_leaks.leaked_items(documents(spark, rows), items).collect()}
    assert set(found) == {(1, 1), (2, 2), (3, 2), (4, 1)}
    assert found[1, 1].share == found[2, 2].share == found[3, 2].share == 1
    assert (found[1, 1].changed, found[2, 2].changed) == (3, 4)
    assert found[4, 1].share > 0.6


def test_values_must_stand_for_each_other(spark):
    item = "give 5 apples to Anna and then give 5 pears to Anna before you give 5 plums to all the others there"
    same = item.replace("5", "8")
    other = item.replace("5", "8", 1).replace("5", "9", 1)
    docs = documents(spark, [(1, same, "en", "a"), (2, other, "en", "a")])
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert [r.doc_id for r in template_leaks.leaked_items(docs, items).collect()] == [1]


def test_short_items_are_found_word_for_word(spark):
    rng = random.Random(5)
    say = lambda count: " ".join(rng.choice("abcd") for _ in range(count))
    rows = [(k, say(rng.randrange(1, 60)), "en", "a") for k in range(120)]
    items = [(k, say(3 + k % 5)) for k in range(40)]
    table = spark.createDataFrame([(k, text.upper() + "?") for k, text in items], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in template_leaks.leaked_items(documents(spark, rows + odd_rows()), table).collect()}
    expected = {(d, i) for d, text, *_ in rows for i, item in items if len(item.split()) > 3 and f" {item} " in f" {text} "}
    assert found == expected and len(found) > 100


def test_empty_tables_stay_empty(spark):
    none = documents(spark, [])
    items = spark.createDataFrame([], "item_id long, text string")
    assert shingle_join.link_documents(none).count() == 0
    assert line_spread.drop_boilerplate(none).count() == 0
    assert phrase_fingerprints.neighbour_fingerprints(none).count() == 0
    assert template_leaks.leaked_items(none, items).count() == 0
    assert template_leaks.without_leaks(documents(spark, odd_rows()), items).count() == len(odd_rows())
