"""Scores turned into probabilities by isotonic regression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 1000


@dataclass
class Isotonic:
    """A rising step curve, linear between its points."""

    scores: np.ndarray
    chances: np.ndarray

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.chances)


def pool_adjacent(scores: np.ndarray, weights: np.ndarray, hits: np.ndarray) -> Isotonic:
    """The rising curve with the least squared error (pool adjacent violators); ``scores`` ascend."""
    pools: list[list[float]] = []
    for s, w, h in zip(scores, weights, hits, strict=True):
        pools.append([s, s, w, h])
        while len(pools) > 1 and pools[-2][3] * pools[-1][2] >= pools[-1][3] * pools[-2][2]:
            _, high, w1, h1 = pools.pop()
            pools[-1][1:] = [high, pools[-1][2] + w1, pools[-1][3] + h1]
    at = np.array([x for low, high, _, _ in pools for x in (low, high)])
    # One good and one bad case are added to each pool, so that few cases never give certainty.
    chance = np.array([(h + 0.5) / (w + 1) for _, _, w, h in pools])
    return Isotonic(at, np.maximum.accumulate(np.repeat(chance, 2)))


def fit_isotonic(scored: DataFrame, score: str, label: str) -> Isotonic:
    """Fit over all rows, summed into ``BINS`` equal steps between the lowest and highest score."""
    low, high = scored.agg(F.min(score), F.max(score)).first()
    if low is None:
        return Isotonic(np.zeros(1), np.full(1, 0.5))
    width = max(high - low, 1e-12) / BINS
    step = F.floor((F.col(score) - low) / width)
    rows = scored.groupBy(step.alias("b")).agg(F.avg(score).alias("s"), F.count("*").alias("n"), F.sum(label).alias("y")).orderBy("b").collect()
    return pool_adjacent(*(np.array([float(r[k]) for r in rows]) for k in ("s", "n", "y")))
