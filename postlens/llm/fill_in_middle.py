"""Fill-in-the-middle training texts, made with a piece table.

Neither a text nor the sentinels are ever copied or changed. A document is a row of
descriptors ``(buffer, start, end)`` over two fixed byte buffers: the table's
texts and the sentinels. Cutting a text splits its descriptor, an arrangement
permutes descriptors, and the inverse permutation restores the text. Bytes are only
read when a document is written or hashed, one descriptor after the other.

A text is cut between tokens: words with the white space before them, and white
space at the end. Both cuts and the form follow from a hash of the seed and the
document's id, so a run can be repeated. Forms:

- ``psm``: prefix, suffix, middle, each behind its sentinel,
- ``spm``: suffix, prefix, middle,
- ``plain``: the text as it is. Empty texts and texts that hold a sentinel stay plain.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.text_arrays import Texts, chunks

TEXT, SENTINEL = 0, 1
#: The order in which each form shows the parts prefix (0), middle (1) and suffix (2).
ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}

Piece = tuple[int, int, int]


@dataclass(frozen=True)
class Sentinels:
    """The strings that stand before the prefix, the middle and the suffix."""

    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"

    @property
    def parts(self) -> tuple[str, str, str]:
        return self.prefix, self.middle, self.suffix


class PieceTable:
    """Documents as descriptors over a buffer of texts and one of sentinels."""

    def __init__(self, texts: bytes | memoryview, sentinels: Sentinels):
        marks = [s.encode() for s in sentinels.parts]
        self.buffers = (memoryview(texts), memoryview(b"".join(marks)))
        ends = np.cumsum([len(m) for m in marks]).tolist()
        self.marks = [(SENTINEL, end - len(m), end) for m, end in zip(marks, ends, strict=True)]

    def arranged(self, text: Piece, first: int, second: int, form: str) -> list[Piece]:
        """The descriptors of ``text``, cut at two places of its buffer and put in the order of ``form``."""
        if form == "plain":
            return [text]
        buffer, start, end = text
        parts = [(buffer, start, first), (buffer, first, second), (buffer, second, end)]
        return [piece for k in ORDERS[form] for piece in (self.marks[k], parts[k])]

    def found(self, output: Piece, form: str) -> list[Piece]:
        """The descriptors that :meth:`arranged` gave, read from a written document by its sentinels."""
        if form == "plain":
            return [output]
        buffer, at, end = output
        data, pieces = bytes(self.buffers[buffer][at:end]), []
        marks = [bytes(self.buffers[SENTINEL][a:b]) for _, a, b in (self.marks[k] for k in ORDERS[form])]
        places = [data.index(mark) for mark in marks]
        for k, mark, place, stop in zip(ORDERS[form], marks, places, [*places[1:], len(data)], strict=True):
            pieces += [self.marks[k], (buffer, at + place + len(mark), at + stop)]
        return pieces

    @staticmethod
    def restored(pieces: list[Piece], form: str) -> list[Piece]:
        """The text's own descriptors in their first order."""
        if form == "plain":
            return pieces
        shown = pieces[1::2]
        return [shown[ORDERS[form].index(part)] for part in range(3)]

    def stream(self, pieces: Iterable[Piece]) -> Iterator[memoryview]:
        for buffer, start, end in pieces:
            yield self.buffers[buffer][start:end]

    def text(self, pieces: Iterable[Piece]) -> str:
        return b"".join(self.stream(pieces)).decode()

    def sha256(self, pieces: Iterable[Piece]) -> str:
        digest = hashlib.sha256()
        for part in self.stream(pieces):
            digest.update(part)
        return digest.hexdigest()


def token_ends(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Where every token ends in the texts' bytes, and the number of each text's first one."""
    words = texts.words()
    bounds = texts.starts
    last = np.concatenate([[0], words.ends])[words.first[1:]]  # end of the last word so far
    tail = np.where(words.counts > 0, last, bounds[:-1]) < bounds[1:]
    ends = np.sort(np.concatenate([words.ends, bounds[1:][tail]]), kind="stable")
    return ends, words.first + np.concatenate([[0], np.cumsum(tail)])


def _choices(seed: int, doc_id: int | None) -> list[int]:
    """Four 32-bit numbers from the hash of the seed and the id; a null id counts as empty."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return np.frombuffer(digest[:16], ">u4").tolist()


def fill_in_middle(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 42,
    rate: int = 50,
    suffix_first: int = 80,
    sentinels: Sentinels | None = None,
    digests: bool = False,
) -> DataFrame:
    """``(doc_id, n_tokens, form, prefix_chars, middle_chars, output)`` for every row of ``docs``.

    ``rate`` percent of the documents are rearranged, ``suffix_first`` percent of
    these as ``spm``. Characters are code points, null for plain documents. A null
    text counts as empty; repeated rows give equal results. With ``digests``, the
    output is not returned itself but as ``output_sha256``, with ``restored_sha256``, the
    hash of the text that :func:`restored` would give.
    """
    marks = sentinels or Sentinels()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in chunks(whole, "text"):
                yield _arranged_batch(batch, seed, rate, suffix_first, marks, digests)

    given = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    out = "output_sha256 string, restored_sha256 string" if digests else "output string"
    return given.mapInArrow(run, f"doc_id long, n_tokens long, form string, prefix_chars long, middle_chars long, {out}")


def _arranged_batch(batch: pa.RecordBatch, seed: int, rate: int, suffix_first: int, marks: Sentinels, digests: bool) -> pa.RecordBatch:
    column = batch.column("text")
    texts = Texts.of(column)
    table = PieceTable(texts.data, marks)
    ends, first = token_ends(texts)
    held = pc.match_substring_regex(pc.fill_null(column, ""), "|".join(map(re.escape, marks.parts))).to_pylist()
    chars = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
    bounds, first = texts.starts.tolist(), first.tolist()
    rows = []
    for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
        start, end, n = bounds[i], bounds[i + 1], first[i + 1] - first[i]
        h1, h2, h3, h4 = _choices(seed, doc_id)
        form = "plain" if start == end or held[i] or h3 % 100 >= rate else "spm" if h4 % 100 < suffix_first else "psm"
        low, high = sorted((h1 % (n + 1), h2 % (n + 1)))
        a, b = (int(ends[first[i] + k - 1]) if k else start for k in (low, high))
        pieces = table.arranged((TEXT, start, end), a, b, form)
        counts = (None, None) if form == "plain" else (int(chars[a] - chars[start]), int(chars[b] - chars[a]))
        if digests:
            written = PieceTable(b"".join(table.stream(pieces)), marks)
            back = written.restored(written.found((TEXT, 0, len(written.buffers[TEXT])), form), form)
            rows.append((n, form, *counts, table.sha256(pieces), written.sha256(back)))
        else:
            rows.append((n, form, *counts, table.text(pieces)))
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), *[pa.string()] * (2 if digests else 1)]
    names = ["n_tokens", "form", "prefix_chars", "middle_chars", *(["output_sha256", "restored_sha256"] if digests else ["output"])]
    columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)]
    return pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *names])


def restored(outputs: DataFrame, sentinels: Sentinels | None = None) -> DataFrame:
    """``outputs`` of :func:`fill_in_middle` with the column ``text``, rebuilt from ``output`` and ``form``."""
    marks = sentinels or Sentinels()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            back = []
            for output, form in zip(batch.column("output").to_pylist(), batch.column("form").to_pylist(), strict=True):
                table = PieceTable(output.encode(), marks)
                back.append(table.text(table.restored(table.found((TEXT, 0, len(table.buffers[TEXT])), form), form)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(back, pa.string())], [*batch.schema.names, "text"])

    kinds = ", ".join(f"`{name}` {kind}" for name, kind in outputs.dtypes)
    return outputs.mapInArrow(run, f"{kinds}, text string")
