"""Hard negatives equal a comparison of every anchor with every row, whatever the tree leaves out."""

from __future__ import annotations

import math
import random

import pytest
from shoplake.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, leaf string, score string, vector string"


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", "x", "x") for r in rows], SCHEMA)


def plain(rows) -> set:
    usable = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows
              if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for anchor, (label, a) in usable.items():
        if anchor % 5:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, b)), i, other == label) for i, (other, b) in usable.items() if i != anchor)
        for p, positive, _ in [s for s in scored if s[2]][:5]:
            window = [s for s in scored if not s[2] and -30 * p <= -100 * s[0] <= -90 * p][:10]
            out |= {(anchor, positive, r, i, -p, -s) for r, (s, i, _) in enumerate(window, 1)}
    return out


def clustered(n: int) -> list:
    pick = random.Random(n)
    centers = [[pick.gauss(0, 1) for _ in range(6)] for _ in range(12)]
    rows = []  # components that a float holds exactly
    for i in range(n):
        center = centers[i % 12]
        rows.append((i, [round(x * 1024 + pick.gauss(0, 100)) / 1024 for x in center] if i % 3 else [round(x * 1024) / 1024 for x in centers[0]], i * i % 4))
    return rows


ODD = [(1000, None, 1), (1005, [0.5] * 6, None), (1010, [0.5, None, 0.0, 0.0, 0.0, 0.0], 1), (1015, [float("nan")] * 6, 1),
       (1020, [float("inf")] * 6, 1), (1025, [0.0] * 6, 1), (1030, [], 2), (1035, [1.0, 2.0], 2), (1040, [40.0] * 6, 3)]


@pytest.mark.parametrize("leaf_rows", [20_000, 20])
def test_equals_comparing_all_pairs(spark, monkeypatch, leaf_rows):
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", leaf_rows)
    monkeypatch.setattr(hard_negatives, "SAMPLE", 150)
    rows = clustered(400) + ODD
    vectors = hard_negatives.whole_vectors(table(spark, rows + rows[:50]))
    found = [tuple(r) for r in hard_negatives.mine(vectors, hard_negatives.F.col("vec_id") % 5 == 0).collect()]
    assert len(found) == len(set(found)) and set(found) == plain(rows)


def test_subtrees_off_the_ring_are_left_out(monkeypatch):
    np = hard_negatives.np
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 30)
    rows = np.array([[math.floor(256 * x) for x in v] for _, v, _ in clustered(600)])
    tree = hard_negatives.fit_tree(rows, float((rows ** 2).sum(axis=1).max()), 1)
    leaf, passed = tree.place(rows)
    tree.near, tree.far = (np.full((len(tree.points), 16, 16), x) for x in (np.inf, -np.inf))
    for node, child, apart in passed:
        for j in np.unique(child):
            tree.near[node, :apart.shape[1], j], tree.far[node, :apart.shape[1], j] = apart[child == j].min(axis=0), apart[child == j].max(axis=0)
    scores = hard_negatives.inner(rows[:100], rows)
    high = scores.max(axis=1)
    low = high * 9 // 10
    visits = {(int(q), leaf) for leaf, searches in tree.leaves(rows[:100], low, high) for q in searches}
    needed = {(int(q), int(leaf[x])) for q, x in zip(*np.nonzero((scores >= low[:, None]) & (scores <= high[:, None])))}
    assert needed <= visits and len(visits) < 0.6 * 100 * len(set(leaf))


def test_nothing_to_mine(spark):
    anchors = hard_negatives.F.col("vec_id") % 5 == 0
    for rows in ([], ODD[:5], [(0, [1.0, 1.0], 1)]):
        assert hard_negatives.mine(hard_negatives.whole_vectors(table(spark, rows)), anchors).collect() == []
