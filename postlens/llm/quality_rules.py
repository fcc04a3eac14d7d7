"""Quality rules whose cutoffs come with a guarantee against rejecting good documents.

A document fails outright if it has fewer than ``MIN_WORDS`` words or more
than half of them stand in repeated three-word windows. Beyond that, each
rule compares one share (symbols, repeated lines, repeated words, capitals,
too few different words) with a cutoff of its own for each stratum. The cutoffs are
learned from documents labelled good or bad:

* The share of good documents that a cutoff rejects is bounded from above by
  the exact binomial (Clopper-Pearson) test. A cutoff is certified if that
  bound is at most ``risk`` divided by the number of rules.
* Within a stratum and rule, cutoffs are tested from the loosest to the
  strictest and testing stops at the first failure, which needs no correction.
  Across strata and rules the error level is divided by their number. So with
  probability ``1 - level``, no stratum loses more than ``risk`` of its good
  documents to these rules.
* Of the certified cutoffs the one that best separates bad from good is used,
  where losing a good document weighs ``GOOD_WEIGHT`` times as much as keeping a bad one.
  A rule that separates nothing, or has too few labels to certify, is off.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.statistics import with_statistics
from postlens.llm.tables import written

MIN_WORDS = 50
STEPS = 200
GOOD_WEIGHT = 25
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def base_failed() -> Column:
    return (F.col("stats.n_words") < MIN_WORDS) | (100 * F.col("stats.n_repeat_words") > 50 * F.col("stats.n_words"))


def rules() -> dict[str, Column]:
    """Each rule's share of a document, from 0 (nothing wrong) to 1."""

    def share(part: str, whole: str) -> Column:
        return F.least(F.lit(1.0), F.coalesce(F.try_divide(F.col(f"stats.{part}"), F.col(f"stats.{whole}")), F.lit(0.0)))

    return {
        "symbols": share("n_symbols", "word_chars"),
        "dup_lines": share("n_dup_lines", "n_lines"),
        "repeats": share("n_repeat_words", "n_words"),
        "capitals": share("n_upper", "word_chars"),
        "sameness": 1 - F.when(F.col("stats.n_words") > 0, share("n_distinct_words", "n_words")).otherwise(1.0),
    }


def binomial_tail(k: int, n: int, p: float) -> float:
    """The chance of at most ``k`` successes in ``n`` trials of probability ``p``."""
    if k >= n:
        return 1.0
    if k >= n * p:
        return 1.0  # far from certifying anything; the exact value is not needed
    log = math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p)
    term, total = 1.0, 1.0
    while k > 0 and term > 1e-17:
        term *= k / (n - k + 1) * (1 - p) / p
        total += term
        k -= 1
    return math.exp(log) * total


def choose_step(good: np.ndarray, bad: np.ndarray, risk: float, level: float) -> int | None:
    """The certified cutoff that separates best: documents in steps above it are rejected.

    ``good`` and ``bad`` count the labelled documents by step of their share.
    """
    n, best, found = int(good.sum()), 0.0, None
    for step in range(len(good) - 2, -1, -1):
        rejected = int(good[step + 1 :].sum())
        if binomial_tail(rejected, n, risk) > level:
            break
        gain = bad[step + 1 :].sum() / max(1, bad.sum()) - GOOD_WEIGHT * rejected / max(1, n)
        if gain > best + 1e-12:
            best, found = gain, step
    return found


def learn_cutoffs(labelled: DataFrame, risk: float, level: float) -> dict[tuple[str, str], int]:
    """``(stratum, rule) -> step`` from rows with ``stratum``, ``good`` (0 or 1) and ``stats``."""
    names = list(rules())
    steps = F.array(*(F.struct(F.lit(n).alias("rule"), F.floor(s * STEPS).alias("step")) for n, s in rules().items()))
    counts = (
        labelled.where(~base_failed())
        .select("stratum", "good", F.explode(steps).alias("r"))
        .groupBy("stratum", "good", "r.rule", "r.step")
        .count()
        .collect()  # at most strata x rules x steps rows
    )
    strata = sorted({r["stratum"] for r in counts})
    hist = np.zeros((len(strata), len(names), 2, STEPS + 1), np.int64)
    for r in counts:
        hist[strata.index(r["stratum"]), names.index(r["rule"]), int(r["good"]), r["step"]] = r["count"]
    each = level / max(1, len(strata) * len(names))
    found = {
        (s, n): choose_step(hist[i, j, 1], hist[i, j, 0], risk / len(names), each)
        for i, s in enumerate(strata)
        for j, n in enumerate(names)
    }
    return {k: v for k, v in found.items() if v is not None}


def _rejected(cutoffs: dict[tuple[str, str], int]) -> Column:
    out = F.lit(False)
    for (stratum, rule), step in sorted(cutoffs.items()):
        out = out | ((F.col("stratum") == stratum) & (F.floor(rules()[rule] * STEPS) > step))
    return out


def _stratum(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def judged(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    stratum_col: str = "lang",
    label_col: str = "quality",
    risk: float = 0.02,
    level: float = 0.05,
) -> DataFrame:
    """``doc_id``, the base counts, ``base_failed`` and ``kept`` for every row of ``docs``.

    ``labels`` holds ``id_col`` and ``label_col`` (1 good, 0 bad; other values
    and repeated ids with different labels are ignored). Null texts count as
    empty and fail. A null stratum is one of its own. The number of strata
    must be small, as each gets its own cutoffs.
    """
    measured, cutoffs = _learned(docs, labels, id_col, text_col, stratum_col, label_col, risk, level)
    return measured.select(
        "doc_id", *(f"stats.{n}" for n in BASE_COUNTS), base_failed().alias("base_failed"), (~base_failed() & ~_rejected(cutoffs)).alias("kept")
    )


def good_documents(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    stratum_col: str = "lang",
    label_col: str = "quality",
    risk: float = 0.02,
    level: float = 0.05,
) -> DataFrame:
    """The rows of ``docs`` that :func:`judged` keeps, with all their columns.

    Texts are measured again rather than joined to the verdicts, so no text is shuffled.
    """
    _, cutoffs = _learned(docs, labels, id_col, text_col, stratum_col, label_col, risk, level)
    names = {c: f"given_{i}" for i, c in enumerate(docs.columns)}  # so that no column is mistaken for one made here
    given = docs.toDF(*names.values()).withColumn("stratum", _stratum(names[stratum_col]))
    measured = with_statistics(given, names[text_col], given.columns)
    return measured.where(~base_failed() & ~_rejected(cutoffs)).select(*names.values()).toDF(*names)


def _learned(docs, labels, id_col, text_col, stratum_col, label_col, risk, level) -> tuple[DataFrame, dict[tuple[str, str], int]]:
    """``(doc_id, stratum, stats)`` of all rows, and the cutoffs."""
    measured = with_statistics(docs, text_col, [id_col, stratum_col]).select(
        F.col(id_col).alias("doc_id"), _stratum(stratum_col).alias("stratum"), "stats"
    )
    measured = written(measured, "statistics")
    return measured, learn_cutoffs(measured.join(_labels(labels, id_col, label_col), "doc_id"), risk, level)


def _labels(labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    given = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("doc_id"))
    return given.agg(F.min(label_col).alias("good"), F.max(label_col).alias("most")).where("good = most").drop("most")
