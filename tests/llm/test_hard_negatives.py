"""Hard negatives against a comparison of every pair."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from deedline.llm import hard_negatives as module
from deedline.llm.hard_negatives import Tree, hard_negatives, plant

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def compared(rows, anchors, positives=5, negatives=5, share=80):
    """The same by looking at every pair."""
    known = [(i, label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v, *_ in rows
             if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for a, own, v in known:
        if not anchors(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, label) for i, label, w in known)
        for score, p, _ in [s for s in scored if s[2] == own and s[1] != a][:positives]:
            fit = [s for s in scored if s[2] != own and share * -score <= 100 * -s[0] <= 100 * -score]
            out |= {(a, p, k + 1, i, -score, -s) for k, (s, i, _) in enumerate(fit[:negatives])}
    return out


def vectors(count, size=6, seed=1):
    """Made-up unit vectors: loose, around a few centres, and many copies of one."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(4, size))
    v = np.where(draw.random((count, 1)) < 0.5, centres[draw.integers(0, 4, count)] + 0.2 * draw.normal(size=(count, size)), draw.normal(size=(count, size)))
    v[::3] = v[0]
    return (v / np.linalg.norm(v, axis=1, keepdims=True)).astype(np.float32).tolist()


@pytest.mark.parametrize("rows_at_once", [50_000, 40])
def test_equals_comparison_of_all_pairs(spark, monkeypatch, rows_at_once):
    monkeypatch.setattr(module, "ROWS_AT_ONCE", rows_at_once)
    monkeypatch.setattr(module, "ANCHORS_AT_ONCE", rows_at_once // 4)
    rows = [(i, i * 7 % 4, v, "x") for i, v in enumerate(vectors(400))]
    rows += [(1000, None, rows[0][2], "x"), (1010, 1, None, "x"), (1020, 1, [None] * 6, "x"), (1030, 1, [float("nan")] * 6, "x"), (1040, 2, [float("inf")] * 6, "x")]
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    want = compared(rows, lambda i: i % 10 == 0)
    assert len(got) == len(want) > 100
    assert {tuple(r) for r in got} == want


def test_few_or_no_partners(spark):
    no_rows = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(no_rows, F.lit(True)).count() == 0
    alone = spark.createDataFrame([(0, 1, [1.0, 0.0], "x"), (1, 2, [1.0, 0.0], "x")], SCHEMA)
    assert hard_negatives(alone, F.col("vec_id") == 0).count() == 0
    shorter = [(0, 1, [1.0, 0.0], "x"), (1, 1, [1.0], "x"), (2, 2, [0.9, 0.5], "x"), (3, 2, [-1.0, 0.0], "x")]
    found = hard_negatives(spark.createDataFrame(shorter, SCHEMA), F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 65536, 256 * 230)]


def test_tree_leaves_out_only_what_the_window_misses():
    draw = np.random.default_rng(3)
    centres = 200 * draw.normal(size=(9, 4))
    rows = np.floor(centres[draw.integers(0, 9, 900)] + 5 * draw.normal(size=(900, 4)))
    length = np.sqrt((rows**2).sum(axis=1).max())
    tree = plant(rows[:300], length)
    leaves, tree.ranges = tree.place(rows)
    # ranges of the lower level join those of the upper one
    visited = []
    for anchor in rows[::50]:
        scores = rows @ anchor
        least, most = np.sort(scores)[-20], np.sort(scores)[-5]
        reached = tree.reach(anchor, np.array([least]), np.array([most]))
        assert set(leaves[(scores >= least) & (scores <= most)]) <= set(reached)
        visited.append(len(reached) / len(set(leaves)))
    assert np.mean(visited) < 0.7
    assert isinstance(tree, Tree)
