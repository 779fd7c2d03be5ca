"""Mined negatives against comparing all pairs, on vectors made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfline.llm import hard_negatives as module


def expected(rows, is_anchor, positives=5, negatives=3):
    best, out = {}, []
    for i, label, v in rows:
        if i is None or label is None or not v or any(x is None or not np.isfinite(x) for x in v):
            continue
        best[i] = min(best.get(i, (label, v)), (label, v))
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    for a, (label, v) in best.items():
        if not is_anchor(a):
            continue
        scored = sorted((-score(v, w), i, other) for i, (other, w) in best.items() if i != a)
        for minus, p, _ in [x for x in scored if x[2] == label][:positives]:
            hard = [x for x in scored if x[2] != label and 50 * -minus <= 100 * -x[0] <= 95 * -minus][:negatives]
            out += [(a, p, k, n, -minus, -m) for k, (m, n, _) in enumerate(hard, 1)]
    return sorted(out)


def vectors(clustered):
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(12, 8)) * 40
    rows = np.floor(centres[draw.integers(0, 12, 900)] * draw.uniform(0.5, 1, (900, 1)) + draw.normal(size=(900, 8)) * (3 if clustered else 60))
    rows = [(k, int(draw.integers(0, 4)), v.tolist()) for k, v in enumerate(rows)]
    rows += [(1000 + k, k % 3, rows[0][2]) for k in range(120)]
    return rows + [(2000, None, rows[0][2]), (2001, 1, None), (2002, 1, [1.0, None]), (2003, 1, [float("nan")]), (2004, 1, [float("inf")]), (2005, 9, [50.0, 20.0]), (2010, 1, []),
                   (2006, 1, [0.0] * 8), (20, 0, [9.0] * 8), (None, 1, rows[0][2]), rows[40]]


@pytest.mark.parametrize("clustered,rows_each,leaf", [(True, 50, 8), (False, 200, 8), (True, 1 << 16, 4)])
def test_negatives_equal_all_pairs(spark, monkeypatch, clustered, rows_each, leaf):
    for name, value in (("LEAST_ROWS", rows_each), ("BLOCK_ROWS", rows_each), ("SAMPLE", 60), ("ANCHORS", 7), ("CELLS", 5)):
        monkeypatch.setattr(module, name, value)
    rows = vectors(clustered)
    table = spark.createDataFrame(rows, "vec_id bigint, label int, embedding array<double>").withColumn("id", F.lit("x")).repartition(3)
    assert sorted(map(tuple, module.hard_negatives(table, F.col("vec_id") % 20 == 0).collect())) == expected(rows, lambda i: i % 20 == 0)


@pytest.mark.parametrize("clustered", [True, False])
def test_radii_cover_all_rows_below(monkeypatch, clustered):
    monkeypatch.setattr(module, "LEAF", 8)
    monkeypatch.setattr(module, "WIDEST_LEAF", 64)
    x = np.array([v for _, _, v in vectors(clustered)[:1020]])
    tree = module.CoverTree(np.arange(len(x)), np.zeros(len(x)), x, float((x ** 2).sum(1).max()))

    def below(node):
        _, _, children, rows = tree.nodes[node]
        return rows if rows is not None else np.concatenate([below(c) for c in children])

    assert sorted(below(tree.top[0])) == list(range(len(x)))
    for node, (centre, radius, _, _) in enumerate(tree.nodes):
        assert tree._distances(below(node), centre).max() <= radius + 1e-9
    assert len(tree.nodes) > 20


def test_no_vectors(spark):
    table = spark.createDataFrame([], "vec_id bigint, label int, embedding array<float>")
    assert module.hard_negatives(table, F.col("vec_id") % 2 == 0).count() == 0
