"""Benchmark items that stand in documents, also with other numbers, names or units.

Texts are read as words (letters and digits; a number keeps its decimal point
or comma) in lower case. In the template form, numbers, capitalised names
inside a sentence, and units after a number become typed placeholders. A
capitalised word that opens a sentence may be a name or not, so there is a second
template form in which it is a placeholder too. Windows of ``WINDOW`` words of the
benchmark are looked up in every document in all forms.

A window found puts an item beside a document: one alignment. There, all words of
the item are compared, and runs of at least ``WINDOW`` words that fit are matched.
Placeholders must be consistent: the same number, name
or unit of the item always became the same one in the document, though two
different ones may have become the same. At least ``SAME_WORDS`` of the matched words
must be the same on both sides, since placeholders alone fit any list of
numbers or names. Otherwise only the plain matches count. An item is reported if the words matched make up
at least ``coverage`` of it, or if ``COPIED_WORDS`` of its words stand in the document
in a row and unchanged, whatever share of a long item that is.

Documents are never shuffled. The benchmark is sent to the tasks in blocks of
at most ``BLOCK_WORDS`` words, so a benchmark of any size works, with one pass
over the documents for each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.tables import written
from postlens.llm.text_arrays import Texts, chunks, mix, windows

WINDOW = 8
SAME_WORDS = 4
COPIED_WORDS = 50
ALIGNED_WORDS = 1 << 21
BLOCK_WORDS = 2_000_000
FOUND = "doc_id long, item_id long, matched double, reworded boolean"

#: Words that count as a unit after a number.
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles g kg gram grams kilogram kilograms ounce ounces pound pounds ton tons "
    "ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month months year years "
    "cent cents dollar dollars euro euros percent degree degrees"
).split()

#: Plurals that don't just add an s.
PLURALS = {"feet": "foot", "inches": "inch"}

PLAIN, NUMBER, NAME, UNIT = range(4)
_MARKS = mix(np.array([0, 101, 102, 103], np.uint64))
_BYTES = np.arange(256)
_DIGIT = (_BYTES >= 0x30) & (_BYTES <= 0x39)
_CAPITAL = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
_SMALL = (_BYTES >= 0x61) & (_BYTES <= 0x7A) | (_BYTES >= 0x80)
_ALNUM = _DIGIT | _CAPITAL | _SMALL
_ENDS_SENTENCE = np.isin(_BYTES, np.frombuffer(b".!?:;\n\"(", np.uint8))


@dataclass
class Canonical:
    """The words of many texts, and where each text's begin.

    ``plain`` has their hashes and ``values`` the same with units in the singular.
    ``kinds`` tells plain words and placeholders apart; in ``named``, capitalised
    words that open a sentence are names too.
    """

    plain: np.ndarray
    values: np.ndarray
    kinds: np.ndarray
    named: np.ndarray
    first: np.ndarray


def _unit_hashes() -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of all units, and those of their singulars."""
    singulars = [PLURALS.get(u, u.removesuffix("s") if u.removesuffix("s") in UNITS else u) for u in UNITS]
    units, singular = (Texts.of(pa.array([" ".join(words)])).words().hashes() for words in (UNITS, singulars))
    order = np.argsort(units)
    return units[order], singular[order]


def canonical(texts: Texts) -> Canonical:
    data = texts.data
    digit = _DIGIT[data]
    solid = _ALNUM[data]
    point = np.zeros(len(data), bool)
    point[1:-1] = np.isin(data[1:-1], (0x2C, 0x2E)) & digit[:-2] & digit[2:]
    words = texts.words(solid | point)
    plain = Texts(texts.lowered().data, texts.starts).hashes(words.starts, words.ends)
    number = digit[words.starts]
    second = np.minimum(words.starts + 1, max(len(data) - 1, 0))
    stops = np.concatenate([[0], np.cumsum(_ENDS_SENTENCE[data])])
    opens = np.ones(len(plain), bool)  # first in its text or sentence, where a capital says nothing
    opens[1:] = stops[words.starts[1:]] > stops[words.ends[:-1]]
    opens[words.first[:-1][words.counts > 0]] = True
    name = _CAPITAL[data[words.starts]] & _SMALL[data[second]] & (second < words.ends)
    units, singular = _unit_hashes()
    nearest = np.minimum(np.searchsorted(units, plain), len(units) - 1)
    unit = units[nearest] == plain
    unit[1:] &= number[:-1]
    unit[words.first[:-1][words.counts > 0]] = False  # the number before it belongs to another text
    kinds, named = (np.select([number, names, unit], [NUMBER, NAME, UNIT], PLAIN) for names in (name & ~opens, name))
    return Canonical(plain, np.where(unit, singular[nearest], plain), kinds, named, words.first)


def _keys(words: Canonical, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows in every form that says something of its own, and their positions."""
    plain, at = windows(words.plain, words.first, size)
    keys, places = [plain], [at]
    before = np.zeros(len(at), np.int64)
    for kinds in (words.kinds, words.named):
        slots = np.concatenate([[0], np.cumsum(kinds != PLAIN)])
        own = slots[at + size] - slots[at]
        use = (own > before) & (own < size)
        filled, _ = windows(np.where(kinds == PLAIN, words.plain, _MARKS[kinds]), words.first, size)
        keys.append(mix(filled[use]))
        places.append(at[use])
        before = own
    return np.concatenate(keys), np.concatenate(places)


@dataclass
class Items:
    """Benchmark items with their windows, sorted by hash. An item shorter than a window is one window."""

    ids: np.ndarray
    words: Canonical
    tables: list[tuple[int, np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, ids: list[int], texts: list[str]) -> Items:
        words = canonical(Texts.of(pa.array(texts, pa.string())))
        counts, tables = np.diff(words.first), []
        for size in sorted({min(WINDOW, int(n)) for n in counts if n}):
            keys, at = _keys(words, size)
            mine = np.minimum(counts[np.searchsorted(words.first, at, side="right") - 1], WINDOW) == size
            order = np.argsort(keys[mine], kind="stable")
            tables.append((size, keys[mine][order], at[mine][order]))
        return cls(np.array(ids, np.int64), words, tables)

    def matches(self, docs: Canonical) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions in the documents and in the items where windows match."""
        for size, known, places in self.tables:
            keys, at = _keys(docs, size)
            seen = np.zeros(1 << 20, bool)
            seen[(known >> np.uint64(44)).astype(np.int64)] = True
            maybe = np.flatnonzero(seen[(keys >> np.uint64(44)).astype(np.int64)])
            low = np.searchsorted(known, keys[maybe], side="left")
            n = np.searchsorted(known, keys[maybe], side="right") - low
            maybe, low, n = maybe[n > 0], low[n > 0], n[n > 0]
            k = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            yield np.repeat(at[maybe], n), places[np.repeat(low, n) + k]


def _runs(marks: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """The length of the run of marks that each place lies in, 0 where there is no mark. A run has one owner."""
    begins = np.ones(len(marks), bool)
    begins[1:] = (marks[1:] != marks[:-1]) | (owners[1:] != owners[:-1])
    run = np.cumsum(begins) - 1
    return np.where(marks, np.bincount(run)[run], 0) if len(run) else run


def _clashing(owners: np.ndarray, ours: np.ndarray, theirs: np.ndarray, n: int) -> np.ndarray:
    """Marks those of ``n`` owners for which one of our values became different ones of theirs."""
    order = np.lexsort((theirs, ours, owners))
    owners, ours, theirs = owners[order], ours[order], theirs[order]
    marks = np.zeros(n, bool)
    marks[owners[1:][(owners[1:] == owners[:-1]) & (ours[1:] == ours[:-1]) & (theirs[1:] != theirs[:-1])]] = True
    return marks


def _matched(docs: Canonical, items: Canonical, doc: np.ndarray, item: np.ndarray, offset: np.ndarray) -> tuple[np.ndarray, ...]:
    """The matched words of alignments.

    For each, the alignment's number, the position in the items, whether the
    document has another word, and whether it is in a long unchanged run.
    """
    low = np.maximum(items.first[item], docs.first[doc] - offset)
    n = np.minimum(items.first[item + 1], docs.first[doc + 1] - offset) - low
    owner = np.repeat(np.arange(len(n)), n)
    place = np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)
    at = place + offset[owner]
    same = items.plain[place] == docs.plain[at]
    least = np.minimum(np.diff(items.first)[item], WINDOW)[owner]
    unchanged = _runs(same, owner)
    matched = unchanged >= least
    for ours, theirs in ((items.kinds[place], docs.kinds[at]), (items.named[place], docs.named[at])):  # the later one matches more
        slot = (ours == theirs) & (ours != PLAIN)
        wider = _runs(same | slot, owner) >= least
        filled = np.flatnonzero(wider & slot)
        fits = ~_clashing(owner[filled], items.values[place[filled]], docs.values[at[filled]], len(n))
        fits &= np.bincount(owner[wider & same], minlength=len(n)) >= SAME_WORDS
        matched = np.where(fits[owner], wider, matched)
    return owner[matched], place[matched], ~same[matched], unchanged[matched] >= COPIED_WORDS


def find_items(docs: Canonical, items: Items, coverage: float) -> list[tuple[int, int, float, bool]]:
    """``(text number, item number, share of the item matched, whether a placeholder differs)``."""
    hits = list(items.matches(docs))
    if not sum(len(at) for at, _ in hits):
        return []
    at, place = (np.concatenate([h[k] for h in hits]) for k in (0, 1))
    found = np.column_stack([np.searchsorted(docs.first, at, side="right") - 1, np.searchsorted(items.words.first, place, side="right") - 1, at - place])
    found = found[np.lexsort(found.T[::-1])]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]).any(1)
    doc, item, offset = found[new].T
    pair = np.concatenate([[0], np.cumsum((np.diff(doc) != 0) | (np.diff(item) != 0))])
    totals = np.diff(items.words.first)
    parts = []
    cuts = np.flatnonzero(np.diff(np.cumsum(totals[item]) // ALIGNED_WORDS)) + 1
    for some in np.split(np.arange(len(doc)), cuts):
        owner, *marks = _matched(docs, items.words, doc[some], item[some], offset[some])
        parts.append((pair[some][owner], *marks))
    owner, place, differs, copied = (np.concatenate([p[k] for p in parts]) for k in range(4))
    words = np.unique(owner * len(items.words.plain) + place) // len(items.words.plain)
    n = np.bincount(words, minlength=pair[-1] + 1)
    reworded = np.bincount(owner[differs], minlength=len(n)) > 0
    long_run = np.bincount(owner[copied], minlength=len(n)) > 0
    heads = np.searchsorted(pair, np.arange(len(n)))
    doc, item = doc[heads], item[heads]
    rows = np.flatnonzero((n > 0) & (n >= coverage * totals[item]) | long_run)
    return [(int(doc[k]), int(item[k]), float(n[k] / totals[item[k]]), bool(reworded[k])) for k in rows]


def _blocks(benchmark: DataFrame) -> Iterator[Items]:
    ids, texts, size = [], [], 0
    for row in benchmark.toLocalIterator():
        ids.append(row["item_id"])
        texts.append(row["text"])
        size += len(row["text"]) // 2
        if size >= BLOCK_WORDS:
            yield Items.of(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield Items.of(ids, texts)


def _found(items, coverage: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                rows = find_items(canonical(Texts.of(part.column("text"))), items.value, coverage)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array([r[0] for r in rows], pa.int64())),
                        pa.array(items.value.ids[[r[1] for r in rows]] if rows else [], pa.int64()),
                        pa.array([float(r[2]) for r in rows], pa.float64()),
                        pa.array([r[3] for r in rows], pa.bool_()),
                    ],
                    ["doc_id", "item_id", "matched", "reworded"],
                )

    return run


def contaminated(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", coverage: float = 0.5
) -> DataFrame:
    """``(doc_id, item_id, matched, reworded)``: every benchmark item that a document holds, or a long part of.

    ``matched`` is the share of the item's words found; ``reworded`` tells that
    some numbers, names or units differ. Null and empty texts and items, and items without an id, match
    nothing. Repeated rows of ``docs`` or ``benchmark`` give one result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    wanted = benchmark.select(F.col(item_col).cast("long").alias("item_id"), F.col(text_col).alias("text")).dropna().distinct()
    parts = [texts.mapInArrow(_found(spark.sparkContext.broadcast(items), coverage), FOUND) for items in _blocks(wanted)]
    if not parts:
        return spark.createDataFrame([], FOUND)
    found = written(reduce(DataFrame.unionAll, parts), "leaks")
    return found.groupBy("doc_id", "item_id").agg(F.max("matched").alias("matched"), F.max("reworded").alias("reworded"))


def clean_documents(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", coverage: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns. Rows without an id stay."""
    leaks = contaminated(docs, benchmark, id_col, text_col, coverage=coverage)
    return docs.join(leaks.select(F.col("doc_id").alias(id_col)).distinct(), id_col, "left_anti").select(docs.columns)
