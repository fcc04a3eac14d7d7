"""Words, lines and their hashes for whole Arrow batches of texts.

The functions work on the UTF-8 bytes of many texts at once, so that no
Python string or loop is needed per word. A word is a maximal run of bytes
other than space and ``\\t \\n \\v \\f \\r``; all of these are ASCII, so cutting
bytes never cuts a character.

Hashes are 64-bit polynomials over bytes, mixed afterwards. Two different
words, lines or shingles of one corpus get the same value with a chance of
about 2**-64 per pair.
"""

from __future__ import annotations

import contextlib
import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = 0xD6E8FEB86659FD93

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    with np.errstate(over="ignore"):
        x = values.astype(np.uint64, copy=True)
        x ^= x >> np.uint64(30)
        x *= np.uint64(0xBF58476D1CE4E5B9)
        x ^= x >> np.uint64(27)
        x *= np.uint64(0x94D049BB133111EB)
        x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(1, np.uint64)
    with np.errstate(over="ignore"):
        while len(out) < n:
            out = np.concatenate([out, out * np.uint64(pow(base, len(out), 1 << 64))])
    return out[:n]


_CACHED: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64, kept between calls."""
    if base not in _CACHED or len(_CACHED[base]) < n:
        _CACHED[base] = _powers(base, max(n, CHUNK_BYTES // 4))
    return _CACHED[base][:n]


def release_memory() -> None:
    """Give freed memory back to the system; Spark keeps Python workers for later stages."""
    pa.default_memory_pool().release_unused()
    with contextlib.suppress(OSError, AttributeError):  # not every C library has it
        ctypes.CDLL(None).malloc_trim(0)


def chunks(batch: pa.RecordBatch, column: str, most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose texts hold about ``most`` bytes together; a longer text is alone in its slice."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(start, stop - start)
        start = stop
    release_memory()


@dataclass
class Texts:
    """The bytes of many texts in a row; text ``i`` is ``data[starts[i]:starts[i + 1]]``. A null counts as empty."""

    data: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        column = pc.fill_null(column.cast(pa.large_string()), "")
        _, offsets, data = column.buffers()
        starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
        whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        return cls(whole[starts[0] : starts[-1]], starts - starts[0])

    def __len__(self) -> int:
        return len(self.starts) - 1

    def lowered(self) -> Texts:
        """With A-Z as a-z; other letters stay."""
        return Texts(_LOWER[self.data], self.starts)

    def totals(self, marks: np.ndarray) -> np.ndarray:
        """Sum of one number per byte over each text."""
        sums = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
        return np.diff(sums[self.starts])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte range."""
        with np.errstate(over="ignore"):
            terms = (self.data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(self.data))
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
            return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(self.data) + 1)[starts])

    def words(self, solid: np.ndarray | None = None) -> Words:
        """All words; ``solid`` marks the bytes that belong to one where that isn't every byte but white space."""
        solid = ~_IS_SPACE[self.data] if solid is None else solid
        edge = np.zeros(len(self.data) + 1, bool)
        edge[1:-1] = solid[1:] != solid[:-1]
        if len(solid):
            edge[0], edge[-1] = solid[0], solid[-1]
        inner = self.starts[1:-1]
        inner = np.unique(inner[(inner > 0) & (inner < len(self.data))])
        touching = inner[solid[inner] & solid[inner - 1]]  # one text's last word meets the next one's first
        edge[touching] = False
        bounds = np.flatnonzero(edge)
        if len(touching):
            bounds = np.sort(np.concatenate([bounds, touching, touching]))
        starts, ends = bounds[0::2], bounds[1::2]
        return Words(self, starts, ends, np.searchsorted(starts, self.starts))


@dataclass
class Words:
    """Byte ranges of all words; those of text ``i`` are numbers ``first[i]`` to ``first[i + 1]``."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.texts)), self.counts)

    def hashes(self) -> np.ndarray:
        return self.texts.hashes(self.starts, self.ends)


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` items within one text, and the position of each run's first item."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = np.zeros(n, np.uint64)
    with np.errstate(over="ignore"):
        for k in range(size):
            out += hashes[k : k + n] * np.uint64(pow(_STEP, k + 1, 1 << 64))
    last = np.repeat(first[1:], np.diff(first))[:n]
    at = np.flatnonzero(np.arange(n) + size <= last)
    return mix(out[at]), at


def repeated(keys: np.ndarray) -> np.ndarray:
    """Marks the keys that occur more than once."""
    marks = np.zeros(len(keys), bool)
    if len(keys) < 2:
        return marks
    bits = np.uint64(64 - max(10, int(len(keys)).bit_length() + 2))
    slots = (keys >> bits).astype(np.int64)
    shared = np.flatnonzero(np.bincount(slots)[slots] > 1)  # few others share a slot by chance
    order = shared[np.argsort(keys[shared], kind="stable")]
    same = keys[order[1:]] == keys[order[:-1]]
    marks[order[1:][same]] = True
    marks[order[:-1][same]] = True
    return marks


def again(keys: np.ndarray) -> np.ndarray:
    """Marks the keys that an earlier place holds too."""
    marks = np.zeros(len(keys), bool)
    at = np.flatnonzero(repeated(keys))
    order = at[np.argsort(keys[at], kind="stable")]
    marks[order[1:][keys[order[1:]] == keys[order[:-1]]]] = True
    return marks


def within(hashes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Hashes that are equal only if both the text and the item are."""
    with np.errstate(over="ignore"):
        return mix(hashes ^ mix((owners.astype(np.uint64) + np.uint64(1)) * np.uint64(_STEP)))
