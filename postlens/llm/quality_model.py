"""Quality scores from a Gaussian-kernel ridge regression over document statistics.

Random Fourier features (Rahimi and Recht, 2007) turn the statistics into
``FEATURES`` cosines whose products approximate a Gaussian kernel. Each
partition of the labelled documents sums its share of the normal equations,
and adding up those small matrices gives the exact ridge solution over all of them.
A part of the labelled documents is set aside to turn the raw scores into
probabilities with isotonic regression.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.calibration import fit_isotonic
from postlens.llm.statistics import NAMES, with_statistics
from postlens.llm.tables import written

FEATURES = 128
KERNEL_WIDTH = 3.0
RIDGE = 1e-3
SUMS = 64


def inputs(stats: pa.StructArray) -> np.ndarray:
    """The model's inputs, each about 0 to 1: shares of words, lines and characters, and lengths on a log scale."""
    s = {n: stats.field(n).to_numpy().astype(np.float64) for n in NAMES}
    words, chars, lines = (np.maximum(s[n], 1) for n in ("n_words", "word_chars", "n_lines"))
    return np.column_stack(
        [
            np.log1p(s["n_words"]) / 10,
            s["word_chars"] / words / 10,
            np.log1p(s["n_words"] / lines) / 8,
            s["n_dup_lines"] / lines,
            s["n_repeat_words"] / words,
            s["n_distinct_words"] / words,
            *(np.sqrt(s[n] / chars) for n in ("n_symbols", "n_upper", "n_digits", "n_marks")),
        ]
    )


def fourier(x: np.ndarray, seed: int) -> np.ndarray:
    """Random Fourier features of ``x``, and a constant."""
    rng = np.random.default_rng(seed)
    waves = rng.normal(0, KERNEL_WIDTH, (x.shape[1], FEATURES))
    phases = rng.uniform(0, 2 * np.pi, FEATURES)
    return np.column_stack([np.ones(len(x)), np.sqrt(2 / FEATURES) * np.cos(x @ waves + phases)])


def _partial_sums(seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            z = fourier(inputs(batch.column("stats")), seed)
            total += z.T @ np.column_stack([z, batch.column("good").to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    return run


def solve(train: DataFrame, seed: int) -> np.ndarray:
    """Ridge weights from rows with ``stats`` and ``good``; at most ``SUMS`` matrices reach the driver."""
    parts = train.select("stats", F.col("good").cast("double").alias("good")).coalesce(SUMS).mapInArrow(_partial_sums(seed), "sums binary")
    total = sum((np.frombuffer(r["sums"]).reshape(FEATURES + 1, FEATURES + 2) for r in parts.toLocalIterator()), np.zeros((FEATURES + 1, FEATURES + 2)))
    gram, target = total[:, :-1], total[:, -1]
    penalty = RIDGE * max(1.0, gram[0, 0]) * np.eye(len(gram)) / FEATURES + 1e-9 * np.eye(len(gram))
    penalty[0, 0] = 1e-9
    return np.linalg.solve(gram + penalty, target)


def _scores(weights: np.ndarray, seed: int, curve=None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = fourier(inputs(batch.column("stats")), seed) @ weights
            out = np.clip(curve(raw), 0, 1) if curve else raw
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(out)], [*batch.schema.names[:-1], "score"])

    return run


def quality_scores(
    docs: DataFrame, labels: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", seed: int = 7
) -> DataFrame:
    """``(doc_id, held_out, score)`` for every row of ``docs``; a higher score means good quality is likelier.

    Only rows for which ``train`` (a condition on ``doc_id``) holds may lend
    their labels; the others are ``held_out``. Null texts count as empty and
    are scored too. Labels other than 0 and 1 are ignored, and without any
    label every score is 0.5.
    """
    measured = with_statistics(docs, text_col, [id_col]).select(F.col(id_col).cast("long").alias("doc_id"), "stats")
    measured = written(measured, "statistics")
    known = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).cast("long").alias("doc_id")).agg(F.max(label_col).cast("long").alias("good"))
    labelled = written(measured.where(train).join(known, "doc_id"), "labelled")
    calibrates = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    weights = solve(labelled.where(~calibrates), seed)
    raw = labelled.where(calibrates).select("good", "stats").mapInArrow(_scores(weights, seed), "good long, score double")
    curve = fit_isotonic(raw, "score", "good")
    rows = measured.select("doc_id", F.coalesce(~train, F.lit(True)).alias("held_out"), "stats")
    return rows.mapInArrow(_scores(weights, seed, curve), "doc_id long, held_out boolean, score double")
