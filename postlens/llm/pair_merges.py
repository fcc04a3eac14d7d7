"""Byte-pair encoding by an index of where each pair of symbols occurs, and decoding.

The distinct words of a task are laid out as one row of symbols, linked to their
neighbours. The index maps each mergeable pair to all its positions. The
active pairs are taken in ascending order of rank; each is merged at all its
positions at once, and the pairs that this creates are added to the lists. Entries
that a merge has made stale are recognised when their turn comes. Words
don't influence each other, so the result is what merging each word alone,
best pair first, would give.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.word_tokens import Encoded, TextEncoder, Vocabulary, byte_letters, vocabulary


class PairIndex:
    """Merges the symbols of many words at once."""

    def __init__(self, vocab: Vocabulary):
        ids, end = vocab.ids, vocab.word_end
        self._split = regex.compile(vocab.split)
        self._inner = np.array([ids[c] for c in byte_letters()], np.int64)
        self._final = np.array([ids[c + end] for c in byte_letters()], np.int64)
        self._left = np.array([ids[a] for a, _ in vocab.merges], np.int64)
        self._right = np.array([ids[b] for _, b in vocab.merges], np.int64)
        self._merged = np.array([ids[a + b] for a, b in vocab.merges], np.int64)
        self._width = max(ids.values()) + 1
        keys = self._left * self._width + self._right
        self._ranks = np.argsort(keys, kind="stable")
        self._keys = keys[self._ranks]

    def _rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Ranks of the pairs ``(a, b)``; -1 for one that never merges."""
        keys = a * self._width + b
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._ranks[at], -1)

    def encode(self, words: list[str]) -> Encoded:
        """Ids of all words in a row, and where each word's begin."""
        pieces = [[w] if w.isalpha() else self._split.findall(w) for w in words]
        data = [p.encode() for own in pieces for p in own]
        ends = np.cumsum([len(p) for p in data], dtype=np.int64)
        raw = np.frombuffer(b"".join(data), np.uint8)
        symbols = self._merge(raw, ends)
        first = np.concatenate([[0], np.cumsum([len(own) for own in pieces])])
        starts = np.concatenate([[0], ends])[first]
        alive = symbols >= 0
        return symbols[alive].astype(np.uint32), np.concatenate([[0], np.cumsum(alive)])[starts]

    def _merge(self, raw: np.ndarray, ends: np.ndarray) -> np.ndarray:
        n = len(raw)
        symbols = np.append(self._inner[raw], -1)  # the last place stands for "no neighbour"
        symbols[ends - 1] = self._final[raw[ends - 1]]
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[ends - 1] = n
        before[np.concatenate([[0], ends])[: len(ends)]] = n
        positions: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(at: np.ndarray) -> None:
            ranks = self._rank(symbols[at], symbols[after[at]])
            at, ranks = at[ranks >= 0], ranks[ranks >= 0]
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            cuts = np.flatnonzero(np.diff(ranks)) + 1
            for rank, group in zip(ranks[np.concatenate([[0], cuts])].tolist() if len(ranks) else [], np.split(at, cuts), strict=False):
                if rank not in positions:
                    positions[rank] = []
                    heapq.heappush(active, rank)
                positions[rank].append(group)

        whole = np.arange(n)
        add(whole[after[:n] < n])
        while active:
            rank = heapq.heappop(active)
            found = positions.pop(rank)
            at = found[0] if len(found) == 1 else np.concatenate(found)
            a, b = self._left[rank], self._right[rank]
            at = at[(symbols[at] == a) & (symbols[after[at]] == b)]
            if a == b:
                at = _leftmost(np.unique(at), after)
            if not len(at):
                continue
            gone = after[at]
            symbols[at] = self._merged[rank]
            symbols[gone] = -1
            behind = after[gone]
            after[at] = behind
            before[behind] = at
            ahead = before[at]
            add(np.concatenate([ahead[ahead < n], at[behind < n]]))
        return symbols[:n]


def _leftmost(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of pairs of equal symbols that overlap, every second one, from the left."""
    joined = np.zeros(len(at), bool)
    joined[1:] = after[at[:-1]] == at[1:]
    run = np.arange(len(at)) - np.maximum.accumulate(np.where(joined, 0, np.arange(len(at))))
    return at[run % 2 == 0]


def decode(ids: np.ndarray, names: np.ndarray) -> str:
    """The tokens joined by spaces, special ones included, as vocabularies without a decoder give them."""
    return " ".join(names[ids].tolist())


def encoded(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text", digests: bool = False) -> DataFrame:
    """``(doc_id, ids, decoded)`` for every row of ``docs``; null texts have no ids.

    With ``digests``, the ids and the decoded text are not returned
    themselves but as their number and SHA-256 (of the ids as little-endian
    32-bit integers, and of the text in UTF-8): ``(doc_id, n_tokens,
    ids_sha256, decoded_sha256)``. ``vocabulary_path`` is read in the tasks too.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(vocabulary_path)
        names = np.array(vocab.names(), object)
        for batch, ids in TextEncoder(vocab, PairIndex(vocab).encode).stream(batches):
            texts = (decode(own, names) for own in ids)
            if digests:
                columns = [
                    pa.array([len(own) for own in ids], pa.int64()),
                    pa.array([hashlib.sha256(own.astype("<u4").tobytes()).hexdigest() for own in ids], pa.string()),
                    pa.array([hashlib.sha256(t.encode()).hexdigest() for t in texts], pa.string()),
                ]
            else:
                columns = [pa.array([own.astype(np.int32) for own in ids], pa.list_(pa.int32())), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], schema_names)

    given = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    kinds = "n_tokens long, ids_sha256 string, decoded_sha256 string" if digests else "ids array<int>, decoded string"
    schema_names = ["doc_id", *(k.split()[0] for k in kinds.split(", "))]
    return given.mapInArrow(run, f"doc_id long, {kinds}")
