"""Product codes against a plain version that compares every vector with every entry."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from skyledger.llm import joins, vector_codes
from skyledger.llm.vector_codes import CoverTree, compress, squared_distances

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error string, _key string"


def table(spark, rows):
    return spark.createDataFrame([(i, v, label, "x", "x", "x") for i, v, label in rows], SCHEMA)


def plain(rows):
    """The same codes by exact comparisons in plain Python."""
    kept = [
        (i, [math.floor(1024 * float(np.float32(x))) for x in v], label)
        for i, v, label in rows
        if v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    kept.sort(key=lambda r: r[0])
    width = len(kept[0][1]) // 4
    part = [[r[1][k * width : (k + 1) * width] for r in kept] for k in range(4)]
    books = [[list(p) for p in ps[:256]] for ps in part]

    def nearest(p, book):
        return min((sum((a - b) ** 2 for a, b in zip(p, e)), k) for k, e in enumerate(book))

    for _ in range(4):
        for ps, book in zip(part, books):
            groups = {}
            for p in ps:
                groups.setdefault(nearest(p, book)[1], []).append(p)
            for k, members in groups.items():
                book[k] = [sum(x) // len(members) for x in zip(*members)]
    text = ",".join(str(x) for book in books for e in book for x in e)
    digest = hashlib.sha256(text.encode()).hexdigest()
    found, by_label = [], {}
    for n, (i, _, label) in enumerate(kept):
        best = [nearest(part[k][n], books[k]) for k in range(4)]
        error = sum(d for d, _ in best)
        found.append((i, "".join(f"{k:02x}" for _, k in best), error, label))
        by_label[label] = by_label.get(label, 0) + error
    return [(i, code, error, by_label[label], digest) for i, code, error, label in found]


def odd_vectors():
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(40, 8))
    vectors = centres[draw.integers(0, 40, 700)] + draw.normal(size=(700, 8)) * draw.choice([0, 0.01, 0.5], (700, 1))
    rows = [(3 * k + 5, v.tolist(), int(k % 4) or None) for k, v in enumerate(vectors)]
    return rows + [
        (0, None, 1),
        (1, [None] + [0.5] * 7, 1),
        (2, [float("nan")] + [0.5] * 7, None),
        (3, [float("inf")] + [0.5] * 7, 2),
        (4, [0.0] * 8, None),
        (9000, [-0.0001] * 8, 3),
    ]


@pytest.mark.parametrize("broadcast", [joins.BROADCAST_ROWS, 0])
def test_equals_the_plain_version(spark, monkeypatch, broadcast):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast)
    rows = odd_vectors()
    found = sorted(map(tuple, compress(table(spark, rows).repartition(3)).collect()))
    assert found == plain(rows)


def test_few_repeated_and_no_rows(spark):
    same = [(7, [1.0, 2.0, 3.0, 4.0], None)] * 3 + [(8, [1.0, 2.0, 3.0, 4.5], 1), (9, [1.0] * 8, 1)]
    found = sorted(map(tuple, compress(table(spark, same)).collect()))
    assert [r[:4] for r in found] == [(7, "00000000", 0, 0)] * 3 + [(8, "00000003", 0, 0)]
    assert compress(table(spark, [])).collect() == []
    assert compress(table(spark, [(1, None, 1)])).collect() == []


def test_trees_assign_like_exact_comparisons():
    draw = np.random.default_rng(1)
    points = np.repeat(draw.integers(-900, 900, (300, 4)), 7, axis=0) + draw.integers(-2, 3, (2100, 4))
    entries = points[draw.choice(2100, 50)]
    tree = CoverTree.of(points)
    entry, squared = tree.codes(entries)
    exact = squared_distances(points, entries)
    assert (entry == exact.argmin(1)).all()
    assert (squared == exact.min(1)).all()
    # Whole balls are assigned at once.
    assert len(tree.nearest(entries)[0]) < 1500
    assert vector_codes.LEAF_ROWS < 50
