"""Silhouettes of points in the plane against sums over all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quillstat.operators.planar_silhouette import DEPTH, cell_tree, planar_silhouette

SCHEMA = "x double, y double, label string"


def all_pairs(rows):
    xy, labels = np.array([r[:2] for r in rows], float), np.array([r[2] for r in rows])
    apart = np.hypot(*(xy[:, None] - xy[None]).transpose(2, 0, 1))
    scores = []
    for i, mine in enumerate(labels):
        if (labels == mine).sum() == 1:
            scores.append(0.0)
            continue
        a = apart[i, labels == mine].sum() / ((labels == mine).sum() - 1)
        b = min(apart[i, labels == other].mean() for other in set(labels) - {mine})
        scores.append((b - a) / max(a, b) if max(a, b) else 0.0)
    return float(np.mean(scores))


def clusters(n, seed=3):
    rng = np.random.default_rng(seed)
    label = rng.integers(0, 5, n)
    xy = rng.normal(size=(n, 2)) * (0.02 + label[:, None]) + 6 * rng.normal(size=(5, 2))[label]
    return [(float(x), float(y), str(k)) for (x, y), k in zip(xy, label)]


def test_few_points_and_odd_rows(spark):
    def score(rows):
        return tuple(planar_silhouette(spark.createDataFrame(rows, SCHEMA), "x", "y", "label").first())

    line = [(0.0, 0.0, "a"), (1.0, 0.0, "a"), (4.0, 0.0, "b"), (5.0, 0.0, "b")]
    odd = [(None, 1.0, "a"), (float("nan"), 1.0, "a"), (1.0, float("-inf"), "b"), (1.0, 1.0, None)]
    assert score(line + odd) == (4, pytest.approx(47 / 63))
    assert score([(1.0, 1.0, "a")] * 2 + [(1.0, 1.0, "b")] * 2) == (4, 0.0)
    assert score(line[:2]) == (2, None) and score(line[1:3]) == (2, None) and score([]) == (0, None)


def test_direct_comparisons_grow_with_the_points(spark):
    rng = np.random.default_rng(1)
    compared = {}
    for n in (4000, 16000):
        cells = (rng.random((n, 2)) * 2 ** DEPTH).astype(np.int64)
        points = spark.createDataFrame([tuple(map(int, c)) for c in cells], "ix bigint, iy bigint")
        leaves = cell_tree(points, 200).where("leaf").agg(F.sum("rows"), F.sum(F.col("rows") * F.col("near"))).first()
        assert leaves[0] == n
        compared[n] = leaves[1]
    assert compared[16000] < 5 * compared[4000] < 5 * 200 * 4000
