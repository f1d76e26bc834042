"""Near-duplicate vectors against comparing all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from skyledger.llm import joins, vector_copies
from skyledger.llm.vector_copies import encode, estimates, link_vectors, unit_vectors

SCHEMA = "vec_id long, embedding array<float>, node string, links string, root string, key string"


def table(spark, rows):
    return spark.createDataFrame([(i, v, "x", "x", "x", "x") for i, v in rows], SCHEMA)


def all_pairs(rows, least=0.95):
    """Links and components by comparing every two rows."""
    usable = [k for k, (_, v) in enumerate(rows) if v and None not in v and np.isfinite(v).all() and any(v)]
    x = np.array([rows[k][1] for k in usable], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= least
    np.fill_diagonal(near, False)
    found = {k: (i, 0, i) for k, (i, _) in enumerate(rows)}
    ids = np.array([rows[k][0] for k in usable])
    while True:
        least_ids = np.minimum(ids, np.where(near, ids, ids.max()).min(1))
        if (least_ids == ids).all():
            break
        ids = least_ids
    found |= {k: (rows[k][0], int(near[n].sum()), int(ids[n])) for n, k in enumerate(usable)}
    return sorted((i, n, c, i == c) for i, n, c in found.values())


def groups_of_copies():
    draw = np.random.default_rng(5)
    lone = draw.normal(size=(1500, 64))
    near = np.repeat(draw.normal(size=(12, 64)), 60, axis=0) + draw.normal(size=(720, 64)) * 0.12
    # A chain: each vector is close to the next one only.
    turn = np.linspace(0, 2, 9)
    chain = np.outer(np.cos(turn), np.eye(64)[0]) + np.outer(np.sin(turn), np.eye(64)[1])
    exact = np.repeat(draw.normal(size=(2, 64)), 30, axis=0) * np.repeat([[1.0], [3.0]], 30, axis=0)
    vectors = np.vstack([lone, near, chain, exact, 2 * exact])
    ids = draw.permutation(len(vectors)) + 10
    return [(int(i), v.astype(np.float32).tolist()) for i, v in zip(ids, vectors)]


@pytest.mark.parametrize("tile", [vector_copies.TILE_ROWS, 50])
def test_equals_comparing_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(vector_copies, "TILE_ROWS", tile)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 1_000_000 if tile > 50 else 0)
    monkeypatch.setattr(vector_copies, "BUCKET_ROWS", 256)
    rows = groups_of_copies()
    found = sorted(map(tuple, link_vectors(table(spark, rows).repartition(5)).collect()))
    assert found == all_pairs(rows)


def test_odd_rows(spark):
    one = [1.0, 2.0, 3.0]
    rows = [
        (1, None),
        (2, []),
        (3, [0.0, 0.0, 0.0]),
        (4, [None, 2.0, 3.0]),
        (5, [float("nan"), 2.0, 3.0]),
        (6, [float("inf"), 2.0, 3.0]),
        (7, one),
        (7, one),
        (8, [1e30, 2e30, 3e30]),
        (9, [1.0, 2.0]),
    ]
    found = sorted(map(tuple, link_vectors(table(spark, rows)).collect()))
    assert found == [(i, 0, i, True) for i in range(1, 7)] + [(7, 2, 7, True)] * 2 + [(8, 2, 7, False), (9, 0, 9, True)]
    assert link_vectors(table(spark, [])).collect() == []
    assert link_vectors(table(spark, [(None, one), (None, one)])).collect() == [(None, 0, None, True)] * 2


def test_estimates_are_unbiased_and_within_their_bound():
    draw = np.random.default_rng(2)
    base = draw.normal(size=(1500, 64))
    units = np.vstack([base, 0.95 * base + 0.312 * draw.normal(size=base.shape)])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    signs, levels, factor, step = encode(units, np.arange(3000) * 7919)
    cosine, off = estimates(signs, levels, factor, step, 64)
    true = units @ units.T
    pairs = (np.arange(1500), np.arange(1500, 3000))
    assert abs((cosine - true)[pairs].mean()) < 0.003
    assert (np.abs(cosine - true)[pairs] < off[:1500]).all()


def test_unit_vectors_of_very_large_components():
    import pyarrow as pa

    assert np.allclose(unit_vectors(pa.array([[3e200, 4e200]])), [[0.6, 0.8]])
