"""Hard negatives against brute force, on vectors in clusters so that the tree leaves branches out."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart.llm import negatives


def plain(rows):
    out = []
    for a, label, v in rows:
        if a % 10:
            continue
        ranked = sorted(((-int(np.dot(v, x)), i, lab) for i, lab, x in rows if i != a and len(x) == len(v)))
        for p, positive, lab in [r for r in ranked if r[2] == label][:5]:
            hard = [r for r in ranked if r[2] != label and 80 * -p <= 100 * -r[0] <= 100 * -p][:5]
            out += [(a, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(hard, 1)]
    return sorted(out)


@pytest.mark.parametrize("leaf_rows", [8, 2048])
def test_equals_brute_force(spark, monkeypatch, leaf_rows):
    monkeypatch.setattr(negatives, "LEAF_ROWS", leaf_rows)
    rng = np.random.default_rng(5)
    centers = rng.integers(-200, 200, (12, 6))
    rows = [(i, int(rng.integers(0, 3)), (centers[i % 12] * (1 + i % 2) + rng.integers(-9, 10, 6)).tolist()) for i in range(600)]
    rows += [(i, i % 2, [50] * 6) for i in range(600, 900)]  # a third are equal
    rows += [(2**60, 1, [0] * 6), (2**60 + 1, 0, [3, 4]), (1000, 1, [1, 2]), (1010, 1, [-5, 1])]
    table = spark.createDataFrame([(i, lab, [float(x) for x in v]) for i, lab, v in rows + rows[:50]], "id long, label int, vector array<double>")
    got = negatives.hard_negatives(table.repartition(5).withColumn("size", F.lit("x")), F.col("id") % 10 == 0)
    assert sorted(tuple(r) for r in got.collect()) == plain(rows)


def test_tree_leaves_out_far_branches():
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.standard_normal((64, 8)) * 100, 30, axis=0) + rng.standard_normal((1920, 8))
    tree = negatives.Tree(float(np.linalg.norm(vectors, axis=1).max()))
    tree.root = tree.grow(tree.extended(vectors), 2)
    leaf = tree.leaf_of(tree.extended(vectors), measure=True)
    anchors = np.column_stack([vectors[::30], np.zeros(64)])
    away = negatives.distances(anchors, tree.extended(vectors))
    inner, outer = np.sort(away, axis=1)[:, [0, 20]].T
    rows, leaves = tree.leaves_between(anchors, inner, outer)
    visited = set(zip(rows.tolist(), leaves.tolist()))
    needed = {(i, int(leaf[j])) for i, j in zip(*np.nonzero((away >= inner[:, None]) & (away <= outer[:, None])))}
    assert needed <= visited and len(visited) < 0.5 * 64 * tree.leaves


def test_no_rows(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], "id long, label int, vector array<double>"), F.col("id") > 0).count() == 0
