"""Toxicity scores from a weighted lexicon that is learned from labelled documents.

Texts are folded first: lower case, letters of other scripts that look Latin
and digits that stand for letters become those letters, and anything else a gap. The
lexicon holds words and beginnings of words. A term's weight is the lower
confidence bound of how much likelier it stands in a toxic document than in a
clean one. An Aho-Corasick automaton finds all terms of a text in one pass; of those
that begin at one place the heaviest counts, and terms inside an exception phrase
don't. The sum is divided by the root of the text's length, and isotonic
regression turns it into a probability.

Terms are learned from a sample of at most about ``SAMPLE`` documents per label,
taken evenly by a hash; of near copies in it only one counts. The probabilities are
fitted on all learning documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.calibration import Isotonic, fit_isotonic
from postlens.llm.letters import code_points, is_letter, without_runs
from postlens.llm.near_dedup import shingle_sets
from postlens.llm.tables import written
from postlens.llm.text_arrays import Texts, chunks

SAMPLE = 10_000
PREFIXES = range(3, 9)
DEVIATIONS = 2.0
LEAST_DOCS = 5
LEAST_WEIGHT = 1.0

#: Letters and signs that are read as the Latin letters below them.
LOOKALIKES = (
    "0134578@$" "авеорсухікмнт" "αβεικνορτυχ",
    "oieastbas" "abeopcyxikmht" "abeikvoptux",
)

#: Harmless phrases around a word that is an insult elsewhere.
EXCEPTIONS = ("trash can", "trash bag", "trash bin", "clown fish", "loser bracket", "pond scum", "soap scum")


@lru_cache(maxsize=1)
def _folds() -> np.ndarray:
    """What every code point is read as."""
    out = np.where(is_letter(), np.arange(0x110000), 0x20).astype("<u4")
    for seen, meant in zip(*LOOKALIKES, strict=True):
        out[ord(seen)] = ord(meant)
    out[0xFF41:0xFF5B] = np.arange(0x61, 0x7B)  # full-width letters
    return out


def folded(column: pa.Array) -> tuple[str, np.ndarray]:
    """All texts in a row with single gaps, and where each begins (with a gap)."""
    codes, starts = code_points(column)
    codes, starts = without_runs(_folds()[codes], starts, 0x20)
    return codes.tobytes().decode("utf-32-le", "surrogatepass") + " ", starts


def _terms(text: str) -> set[str]:
    """The words of a folded text as `` word `` and their beginnings as `` wor``."""
    words = set(text.split())
    return {f" {w} " for w in words} | {f" {w[:k]}" for w in words for k in PREFIXES if len(w) >= k}


def _counted(known: set[str] | None):
    """In how many texts of a task each term stands; only ``known`` ones if given."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for part in chunks(batch, "text"):
                text, starts = folded(part.column("text"))
                for a, b in zip(starts[:-1], starts[1:], strict=True):
                    terms = _terms(text[a:b])
                    counts.update(terms if known is None else terms & known)
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["term", "n"])

    return run


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds each text's smallest shingle hash, which near copies mostly share."""
    for batch in batches:
        for part in chunks(batch, "text"):
            values, first = shingle_sets(Texts.of(part.column("text")), 5)
            lowest = [int(values[a:b].min()) if b > a else 0 for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([part.column("text"), part.column("label"), pa.array(lowest, pa.int64())], ["text", "label", "near"])


def learn_lexicon(docs: DataFrame, known: DataFrame) -> dict[str, float]:
    """Terms and weights from texts (``doc_id``, ``text``) and their labels (``doc_id``, ``label``: 1 toxic, 0 clean)."""
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return {}
    share = F.when(F.col("label") == 1, SAMPLE / sizes[1]).otherwise(SAMPLE / sizes[0])
    sample = known.where(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1_000_000)) < share * 1_000_000)
    # The sample has about 2 * SAMPLE ids at any size of the corpus, so it can go to all texts.
    chosen = docs.join(F.broadcast(sample), "doc_id").select("text", "label")
    chosen = written(chosen.mapInArrow(_signatures, "text string, label int, near long").groupBy("near", "label").agg(F.min("text").alias("text")), "toxicity-sample")
    docs = {r["label"]: r["count"] for r in chosen.groupBy("label").count().collect()}
    if len(docs) < 2:
        return {}

    def counts(label: int, known: set[str] | None, least: int) -> dict[str, int]:
        parts = chosen.where(F.col("label") == label).select("text").mapInArrow(_counted(known), "term string, n long")
        summed = parts.groupBy("term").agg(F.sum("n").alias("n")).where(F.col("n") >= least).toArrow()
        return dict(zip(summed["term"].to_pylist(), summed["n"].to_pylist(), strict=True))

    toxic = counts(1, None, LEAST_DOCS)
    clean = counts(0, set(toxic), 1)
    weights = {t: _weight(n, docs[1], clean.get(t, 0), docs[0]) for t, n in toxic.items()}
    longer: dict[str, float] = {}  # the highest weight of a term that goes on after this one
    for term, weight in weights.items():
        for k in range(2, len(term)):
            longer[term[:k]] = max(weight, longer.get(term[:k], weight))
    # Where a longer term says as much, the shorter one adds only other words.
    return {t: w for t, w in weights.items() if w >= LEAST_WEIGHT and w > longer.get(t, 0.0)}


def _weight(toxic: int, all_toxic: int, clean: int, all_clean: int) -> float:
    odds = math.log((toxic + 0.5) / (all_toxic + 1)) - math.log((clean + 0.5) / (all_clean + 1))
    return odds - DEVIATIONS * math.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5))


def automaton(lexicon: dict[str, float], exceptions: tuple[str, ...]) -> ahocorasick.Automaton:
    """Finds all terms, as ``(length, weight)``, and exception phrases, whose weight is None."""
    out = ahocorasick.Automaton()
    for term, weight in lexicon.items():
        out.add_word(term, (len(term), weight))
    for phrase in exceptions:
        text, _ = folded(pa.array([phrase]))
        out.add_word(text, (len(text), None))
    out.make_automaton()
    return out


def toxic_weights(column: pa.Array, terms: ahocorasick.Automaton) -> np.ndarray:
    """Per text, the summed weights of its different terms over the root of its length in hundreds of letters."""
    text, starts = folded(column)
    heaviest: dict[int, tuple[float, int]] = {}
    excused: list[tuple[int, int]] = []
    for end, (length, weight) in terms.iter(text) if len(terms) else ():
        begin = end + 1 - length
        if weight is None:
            excused.append((begin, end))
        else:
            heaviest[begin] = max((weight, length), heaviest.get(begin, (0.0, 0)))
    for begin, end in excused:
        for at in range(begin, end):
            heaviest.pop(at, None)
    owners = np.searchsorted(starts, np.fromiter(heaviest, np.int64, len(heaviest)), side="right") - 1
    once = {(owner, text[at : at + n]): w for owner, (at, (w, n)) in zip(owners.tolist(), heaviest.items(), strict=True)}
    sums = np.bincount(np.array([o for o, _ in once], np.int64), list(once.values()), minlength=len(starts) - 1)
    return sums / np.sqrt(1 + np.diff(starts) / 100)


def _scored(lexicon: dict[str, float], exceptions: tuple[str, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = automaton(lexicon, exceptions)
        for batch in batches:
            for part in chunks(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(toxic_weights(part.column("text"), terms))], ["doc_id", "weight"])

    return run


def _chances(curve: Isotonic):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(2, "score", pa.array(curve(batch.column("weight").to_numpy())))

    return run


def toxicity_scores(
    docs: DataFrame,
    labels: DataFrame,
    train: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    exceptions: tuple[str, ...] = EXCEPTIONS,
) -> DataFrame:
    """``(doc_id, held_out, score)`` for every row of ``docs``; a higher score means toxic is likelier.

    Only rows for which ``train`` (a condition on ``doc_id``) holds may lend
    their labels; the others are ``held_out``. Null texts count as empty and
    are scored too. Labels other than 0 and 1 are ignored; without toxic and
    clean examples no term is known and all scores are equal.
    """
    given = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    known = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).cast("long").alias("doc_id")).agg(F.max(label_col).cast("int").alias("label"))
    known = known.where(train)
    lexicon = learn_lexicon(given, known)
    weighed = written(given.mapInArrow(_scored(lexicon, exceptions), "doc_id long, weight double"), "toxicity")
    curve = fit_isotonic(weighed.join(known, "doc_id"), "weight", "label")
    rows = weighed.select("doc_id", F.coalesce(~train, F.lit(True)).alias("held_out"), "weight")
    return rows.mapInArrow(_chances(curve), "doc_id long, held_out boolean, score double")
