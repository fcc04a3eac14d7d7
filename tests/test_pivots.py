"""Nearest-neighbour searches by pivots, against all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlens.operators.neighbors import collapse_duplicates
from postlens.plans import clustering as C


def brute_k_distance(points: np.ndarray, k: int) -> np.ndarray:
    squares = np.zeros((len(points), len(points)))
    for x in points.T:
        squares += (x[:, None] - x[None, :]) ** 2
    return np.sort(np.sqrt(squares), axis=1)[:, k - 1]


def frame(spark, points):
    return spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "id long, value array<double>")


def clumps(seed: int, n: int, dim: int) -> np.ndarray:
    """Dense groups, copies of some points, points on a grid with many equal distances, and far ones."""
    rng = np.random.default_rng(seed)
    near = rng.normal(size=(4, dim))[rng.integers(0, 4, n)] * 5 + rng.normal(size=(n, dim)) * 0.1
    return np.vstack([near, near[:5].repeat(7, axis=0), rng.integers(0, 3, (n // 4, dim)) / 2.0, rng.normal(size=(n // 10, dim)) * 50])


def test_laws_on_the_stored_vectors(spark, sf001):
    found = C.k_distances(spark, sf001).cache()
    core = {r["id"] for r in C.core_points(spark, sf001).collect()}
    assert {r["id"] for r in found.where(F.col("k_distance") <= C.TOPIC_EPSILON).collect()} == core
    points = C.points_from_vectors(spark, sf001).orderBy("id").collect()
    wanted = brute_k_distance(np.array([p["value"] for p in points]), C.TOPIC_MIN_PTS)
    assert [r["k_distance"] for r in found.orderBy("id").collect()] == wanted.tolist()


def manhattan(a, b):
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.abs(x - y)), F.lit(0.0), lambda s, v: s + v)
