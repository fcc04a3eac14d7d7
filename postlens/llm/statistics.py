"""Numbers that describe each text: words, symbols, repeated lines and passages, letter case."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.text_arrays import Texts, again, chunks, repeated, windows, within

SYMBOLS = b"#*$%&|<>"
NAMES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper",
    "n_digits",
    "n_marks",
    "n_distinct_words",
)


def _table(marked: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(marked)] = True
    return out


_SYMBOL = _table(SYMBOLS)
_UPPER = _table(bytes(range(0x41, 0x5B)))
_DIGIT = _table(bytes(range(0x30, 0x3A)))
_MARK = _table(b"!?.,;:'\"()-_/\\")


def statistics(texts: Texts) -> dict[str, np.ndarray]:
    """Per text, the counts named in ``NAMES``.

    ``word_chars`` counts code points in words. ``n_dup_lines`` counts the
    ``\\n``-split lines that hold a word and equal an earlier line.
    ``n_repeat_words`` counts the words in three-word windows that occur more
    than once in the text. ``n_lines`` counts lines that hold a word.
    """
    data, words = texts.data, texts.words()
    owners, hashes = words.owners(), words.hashes()
    count = lambda at: np.bincount(at, minlength=len(texts))

    first_bytes = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    sizes = first_bytes[words.ends] - first_bytes[words.starts]
    word_chars = np.diff(np.concatenate([[0], np.cumsum(sizes)])[words.first])

    keys, at = windows(hashes, words.first, 3)
    at = at[repeated(within(keys, owners[at]))]
    covered = np.zeros(len(hashes) + 2, bool)
    for k in range(3):
        covered[at + k] = True

    is_break = np.append(data == 0x0A, False)
    breaks = np.flatnonzero(is_break)
    starts = np.unique(np.concatenate([texts.starts[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    ends = np.minimum(np.append(starts[1:], len(data)), len(data))
    line_owner = np.searchsorted(texts.starts, starts, side="right") - 1
    ends = ends - ((ends > starts) & is_break[ends - 1])
    solid = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends, line_owner = starts[solid], ends[solid], line_owner[solid]
    same = again(within(texts.hashes(starts, ends), line_owner))

    return {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": texts.totals(_SYMBOL[data]),
        "n_dup_lines": count(line_owner[same]),
        "n_repeat_words": count(owners[covered[: len(owners)]]),
        "n_lines": count(line_owner),
        "n_upper": texts.totals(_UPPER[data]),
        "n_digits": texts.totals(_DIGIT[data]),
        "n_marks": texts.totals(_MARK[data]),
        "n_distinct_words": count(owners[~again(within(hashes, owners))]),
    }


def with_statistics(docs: DataFrame, text_col: str, keep: list[str], name: str = "stats") -> DataFrame:
    """The columns ``keep`` of every row, and its text's statistics as the struct ``name``. A null text counts as empty."""
    kept = [F.col(c).alias(f"c{i}") for i, c in enumerate(keep)]
    given = docs.select(F.col(text_col).alias("text"), *kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                found = statistics(Texts.of(part.column("text")))
                stats = pa.StructArray.from_arrays([pa.array(found[n].astype(np.int64)) for n in NAMES], list(NAMES))
                columns = [part.column(f"c{i}") for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays([*columns, stats], [*(f"c{i}" for i in range(len(keep))), "stats"])

    kinds = [f"c{i} {given.schema[f'c{i}'].dataType.simpleString()}" for i in range(len(keep))]
    out = given.mapInArrow(run, ", ".join([*kinds, f"stats struct<{', '.join(f'{n}: bigint' for n in NAMES)}>"]))
    return out.select(*(F.col(f"c{i}").alias(c) for i, c in enumerate(keep)), F.col("stats").alias(name))
