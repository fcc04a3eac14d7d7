"""Languages told apart by interpolated Kneser-Ney models over characters.

Texts are read as letters in lower case, with everything else between them as one
gap. All runs of up to ``ORDER`` letters and gaps of the learning documents are counted, so the
models grow with the corpus and every script keeps its own letters.

Spark turns the counts into two numbers: for each run, its discounted share after
its context, and for each context, how much weight it leaves to the shorter one. They are
stored by a hash of the run in sorted arrays, with one value per language. Each file holds a range
of hashes and about ``FILE_VALUES`` values. Tasks read the files that they need and keep
the last ``KEPT_FILES``, so no task and not the driver holds a large model as a whole.

A text's language is the one whose model gives the lowest cross-entropy per
character. A text is rejected as foreign to all languages if that entropy is
higher than that of all but ``REJECTED`` of the learning documents of its language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.letters import code_points, is_letter, without_runs
from postlens.llm.shared_files import read_file, write_file
from postlens.llm.tables import written
from postlens.llm.text_arrays import chunks, mix
from postlens.session import new_work_dir

ORDER = 5
DISCOUNT = 0.75
FILE_VALUES = 1 << 22
KEPT_FILES = 8
REJECTED = 0.001
SURE_AFTER = 50
SLOT_BITS = 22
UNKNOWN = "und"

#: The letters of a run, the last one first.
LETTERS = [f"l{j}" for j in range(ORDER)]
GAP, ABSENT = 0, -1
_BASE = 0x9E3779B97F4A7C15


def letter_runs(column: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """For every letter or gap, itself and the ones before it, and where each text's begin. Before a text there are gaps."""
    codes, starts = code_points(column)
    letters, starts = without_runs(np.where(is_letter()[codes], codes, GAP).astype(np.int32), starts, GAP)
    place = np.arange(len(letters)) - np.repeat(starts[:-1], np.diff(starts))
    return [letters, *(np.where(place >= j, np.roll(letters, j), GAP) for j in range(1, ORDER))], starts


def run_hash(letters: list[np.ndarray], kind: int | np.ndarray = 0) -> np.ndarray:
    """A 64-bit hash of each run; ``kind`` tells runs from contexts and short ones from long ones."""
    with np.errstate(over="ignore"):
        total = np.zeros(len(letters[0]), np.uint64) + np.asarray(kind, np.uint64)
        for j, letter in enumerate(letters, start=1):
            total += (letter + 1).astype(np.uint64) * np.uint64(pow(_BASE, j, 1 << 64))
    return mix(total)


def distinct_runs(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places that hold every hash, most of them once, and for each place the number of the one with its hash. Nothing is sorted."""
    places = np.arange(len(hashes), dtype=np.int32)
    slots = (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int32)
    last = np.zeros(1 << SLOT_BITS, np.int32)
    last[slots] = places
    at = last[slots]
    alone = hashes[at] != hashes  # another hash has the slot
    first = np.flatnonzero((at == places) | alone)
    number = np.zeros(len(hashes), np.int32)
    number[first] = np.arange(len(first))
    return first, number[np.where(alone, places, at)]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch, "text"):
            languages = part.column("lang").dictionary_encode()
            letters, starts = letter_runs(part.column("text"))
            owner = np.repeat(languages.indices.to_numpy(), np.diff(starts))
            first, at = distinct_runs(run_hash([*letters, owner]))
            runs = [pa.array(x[first]) for x in letters]
            names = languages.dictionary.take(pa.array(owner[first]))
            yield pa.RecordBatch.from_arrays([names, *runs, pa.array(np.bincount(at))], ["lang", *LETTERS, "n"])


def model_values(counts: DataFrame) -> DataFrame:
    """``(lang, kind, letters, value)`` of all runs and contexts, from the counts of the longest runs.

    Shorter runs count in how many different contexts they occur. The weight that a
    context leaves is stored less 1, so that a missing context, which leaves everything, is 0.
    """

    def row(kind: int, letters: list[str], value: Column) -> list[Column]:
        return ["lang", F.lit(kind).alias("kind"), *((F.col(c) if c in letters else F.lit(ABSENT)).alias(c) for c in LETTERS), value.alias("value")]

    parts = []
    for size in range(ORDER, 0, -1):
        letters, context = LETTERS[:size], LETTERS[1:size]
        after = F.sum("n").over(Window.partitionBy("lang", *context))  # at most one row for each letter
        parts.append(counts.select(*row(2 * size, letters, (F.col("n") - DISCOUNT) / after)))
        left = counts.groupBy("lang", *context).agg((DISCOUNT * F.count("*") / F.sum("n") - 1).alias("left"))
        parts.append(left.select(*row(2 * size + 1, context, F.col("left"))))
        counts = counts.groupBy("lang", *LETTERS[: size - 1]).agg(F.count("*").alias("n"))
    return reduce(DataFrame.unionAll, parts)


@lru_cache(maxsize=KEPT_FILES)
def _stored(uri: str, n_languages: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted hashes of a file, and their values by language."""
    data = read_file(uri)
    n = len(data) // (8 + 4 * n_languages)
    return data[: 8 * n].view(np.uint64), data[8 * n :].view(np.float32).reshape(n, n_languages)


@dataclass(frozen=True)
class LanguageModels:
    """Where the models of some languages are stored. File ``k`` holds the hashes whose first ``bits`` bits are ``k``."""

    folder: str
    languages: list[str]
    bits: int
    files: frozenset[int]

    def values(self, hashes: np.ndarray) -> np.ndarray:
        """One row per hash and one column per language, 0 where a model has no value."""
        out = np.zeros((len(hashes), len(self.languages)), np.float32)
        file = (hashes >> np.uint64(64 - self.bits)).astype(np.int64) if self.bits else np.zeros(len(hashes), np.int64)
        for k in self.files.intersection(np.unique(file).tolist()):
            rows = np.flatnonzero(file == k)
            known, values = _stored(f"{self.folder}/{k}", len(self.languages))
            at = np.minimum(np.searchsorted(known, hashes[rows]), len(known) - 1)
            found = known[at] == hashes[rows]
            out[rows[found]] = values[at[found]]
        return out

    def log_chance(self, letters: list[np.ndarray]) -> np.ndarray:
        """How likely each run's last letter is after the others, by language."""
        chance = np.full((len(letters[0]), len(self.languages)), 1 / (1 + is_letter().sum()))
        nothing = np.full(len(letters[0]), ABSENT)
        for size in range(1, ORDER + 1):
            left = 1 + self.values(run_hash([nothing, *letters[1:size]], 2 * size + 1))
            chance = self.values(run_hash(letters[:size], 2 * size)) + left * chance
        return np.log(chance)


def learn(docs: DataFrame) -> LanguageModels:
    """A model for every ``lang`` of ``docs`` (columns ``text``, ``lang``)."""
    runs = ", ".join(f"{c} int" for c in LETTERS)
    counts = docs.where("lang is not null and text is not null").select("text", "lang").mapInArrow(_counted, f"lang string, {runs}, n long")
    counts = written(counts.groupBy("lang", *LETTERS).agg(F.sum("n").alias("n")), "letter-runs")
    languages = sorted(r["lang"] for r in counts.select("lang").distinct().collect())
    folder = new_work_dir(docs.sparkSession, "language-models")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = run_hash([batch.column(c).to_numpy() for c in LETTERS], batch.column("kind").to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), batch.column("lang"), batch.column("value")], ["hash", "lang", "value"])

    def store(table: pa.Table) -> pa.Table:
        hashes, at = np.unique(table.column("hash").to_numpy().view(np.uint64), return_inverse=True)
        values = np.zeros((len(hashes), len(languages)), np.float32)
        values[at, np.searchsorted(languages, table.column("lang").to_pylist())] = table.column("value").to_numpy()
        file = table.column("file")[0].as_py()
        write_file(f"{folder}/{file}", [hashes.tobytes(), values.tobytes()])
        return pa.table({"file": [file]})

    values = written(model_values(counts).mapInArrow(hashed, "hash long, lang string, value double"), "language-values")
    bits = max(0, int(np.ceil(np.log2(max(1, values.count() * len(languages)) / FILE_VALUES))))
    file = F.shiftrightunsigned("hash", 64 - bits) if bits else F.lit(0).cast("long")
    files = values.withColumn("file", file).groupBy("file").applyInArrow(store, "file long").collect()
    return LanguageModels(folder, languages, bits, frozenset(r["file"] for r in files))


def _scored(models: LanguageModels):
    """Per document: the best language, its cross-entropy per character, and how sure that is."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*models.languages, UNKNOWN], object)
        for batch in batches:
            for part in chunks(batch, "text"):
                letters, starts = letter_runs(part.column("text"))
                first, at = distinct_runs(run_hash(letters))
                chances, n = models.log_chance([x[first] for x in letters]), np.diff(starts)
                entropy = np.full((len(n), max(1, len(models.languages))), np.inf)
                for k in range(len(models.languages)):
                    entropy[:, k] = -np.add.reduceat(chances[:, k][at], starts[:-1]) / n
                best = entropy.argmin(1)
                lowest = entropy[np.arange(len(n)), best]
                lettered = np.add.reduceat(letters[0] != GAP, starts[:-1], dtype=np.int64) > 0
                known = lettered & np.isfinite(lowest)
                with np.errstate(invalid="ignore"):
                    gaps = (entropy - lowest[:, None]) * np.minimum(n, SURE_AFTER)[:, None]
                    sure = 1 / np.exp(-gaps).sum(1)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        part.column("learned"),
                        part.column("lang"),
                        pa.array(names[np.where(known, best, len(models.languages))], pa.string()),
                        pa.array(np.where(known, lowest, 0.0)),
                        pa.array(np.where(known, sure, 0.0)),
                    ],
                    ["doc_id", "learned", "lang", "lang_pred", "entropy", "score"],
                )

    return run


def predicted_languages(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``(doc_id, held_out, lang_pred, score, rejected)`` for every row of ``docs``.

    Languages are learned from the rows with a text and a language for which ``train``
    (a condition on ``doc_id``) holds. ``lang_pred`` is always one of them, or
    ``und`` with score 0 for null texts and texts without a letter, or if there
    was nothing to learn from. ``rejected`` marks texts that fit none of the languages.
    """
    given = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    given = given.withColumn("learned", F.coalesce(train, F.lit(False)))
    models = learn(given.where("learned"))
    kinds = "doc_id long, learned boolean, lang string, lang_pred string, entropy double, score double"
    scored = written(given.mapInArrow(_scored(models), kinds), "languages")
    usual = scored.where("learned and lang = lang_pred").groupBy("lang").agg(F.percentile_approx("entropy", 1 - REJECTED, 10_000)).collect()
    limits = F.create_map(*(F.lit(x) for row in usual for x in row)) if usual else F.lit(None).cast("map<string,double>")
    rejected = (F.col("lang_pred") == UNKNOWN) | F.coalesce(F.col("entropy") > F.try_element_at(limits, F.col("lang_pred")), F.lit(False))
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "lang_pred", "score", rejected.alias("rejected"))
