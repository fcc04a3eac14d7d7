"""A wavelet matrix: token ids in succinct bit-planes that can be searched without decoding.

Plane by plane, from the highest bit on, the ids are split stably into those
with a 0 and those with a 1 (Claude, Navarro and Ordóñez, 2015). With the number
of ones before every 512th bit, ``rank`` on a plane takes constant time, and
each question below takes one step per plane.
"""

from __future__ import annotations

import numpy as np

BLOCK = 512
_WORDS = BLOCK // 64


class Plane:
    """Bits with fast counts of the ones before a place."""

    def __init__(self, words: np.ndarray, before: np.ndarray, zeros: int):
        self.words, self.before, self.zeros = words, before, zeros

    @classmethod
    def of(cls, bits: np.ndarray) -> Plane:
        packed = np.packbits(bits, bitorder="little")
        words = np.zeros((len(bits) // BLOCK + 1) * _WORDS, "<u8")
        words.view(np.uint8)[: len(packed)] = packed
        ones = np.bitwise_count(words).reshape(-1, _WORDS).sum(1, dtype=np.int64)
        return cls(words, np.concatenate([[0], np.cumsum(ones)[:-1]]).astype("<u4"), len(bits) - int(ones.sum()))

    def bits(self, n: int) -> np.ndarray:
        return np.unpackbits(self.words.view(np.uint8), count=n, bitorder="little").view(bool)

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1

    def ones(self, at: np.ndarray) -> np.ndarray:
        """How many ones stand before each place."""
        block = at // BLOCK
        left = (at - block * BLOCK)[..., None] - 64 * np.arange(_WORDS)
        full = np.uint64(0xFFFFFFFFFFFFFFFF)
        masks = np.where(left >= 64, full, np.where(left <= 0, np.uint64(0), full >> (64 - np.clip(left, 1, 64)).astype(np.uint64)))
        words = self.words[block[..., None] * _WORDS + np.arange(_WORDS)]
        return self.before[block].astype(np.int64) + np.bitwise_count(words & masks).sum(-1, dtype=np.int64)

    def find(self, bit: bool, k: int, n: int) -> int:
        """The place of the ``k``-th (from 0) one or zero."""
        low, high = 0, n
        while low < high:
            middle = (low + high) // 2
            ones = int(self.ones(np.array(middle + 1)))
            if (ones if bit else middle + 1 - ones) > k:
                high = middle
            else:
                low = middle + 1
        return low


def _narrow(depth: int) -> type:
    return np.uint16 if depth <= 16 else np.uint32


class WaveletMatrix:
    """``len``, ``get``, ``count``, ``find`` and ``all`` over a row of token ids."""

    def __init__(self, n: int, planes: list[Plane]):
        self._n, self._planes = n, planes

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        depth = max(1, int(ids.max()).bit_length() if len(ids) else 1)
        planes, order = [], ids.astype(_narrow(depth))
        for bit in range(depth - 1, -1, -1):
            ones = (order & order.dtype.type(1 << bit)) != 0
            planes.append(Plane.of(ones))
            order = np.concatenate([order[~ones], order[ones]])
        return cls(len(ids), planes)

    def __len__(self) -> int:
        return self._n

    def get(self, at: np.ndarray) -> np.ndarray:
        """The ids at some places."""
        at, out = np.asarray(at, np.int64), np.zeros(np.shape(at), np.uint32)
        for plane in self._planes:
            one, ones = plane.get(at), plane.ones(at)
            out = out * np.uint32(2) + one
            at = np.where(one, plane.zeros + ones, at - ones)
        return out

    def _path(self, token: int) -> list[tuple[Plane, bool]]:
        top = len(self._planes) - 1
        return [(p, bool(token >> (top - k) & 1)) for k, p in enumerate(self._planes)]

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often a token occurs from ``start`` to before ``end``."""
        if token >> len(self._planes):
            return 0
        at = np.array([start, self._n if end is None else end], np.int64)
        for plane, one in self._path(token):
            ones = plane.ones(at)
            at = plane.zeros + ones if one else at - ones
        return int(at[1] - at[0])

    def find(self, token: int, k: int) -> int:
        """The place of a token's ``k``-th occurrence (from 0); -1 if there are fewer."""
        if k < 0 or k >= self.count(token):
            return -1
        first, path = np.array(0, np.int64), self._path(token)
        for plane, one in path:
            first = plane.zeros + plane.ones(first) if one else first - plane.ones(first)
        at = int(first) + k
        for plane, one in reversed(path):
            at = plane.find(one, at - plane.zeros if one else at, self._n)
        return at

    def all(self) -> np.ndarray:
        """All ids: the splits undone from the last plane to the first."""
        ids = np.zeros(self._n, _narrow(len(self._planes)))
        for bit, plane in enumerate(reversed(self._planes)):
            ones, order = plane.bits(self._n), ids
            ids = np.empty_like(order)
            ids[~ones] = order[: plane.zeros]
            ids[ones] = order[plane.zeros :] | ids.dtype.type(1 << bit)
        return ids.astype(np.uint32)

    def to_bytes(self) -> bytes:
        head = np.array([self._n, len(self._planes), *(p.zeros for p in self._planes)], "<i8")
        return b"".join([head.tobytes(), *(x.tobytes() for p in self._planes for x in (p.words, p.before))])

    @classmethod
    def from_bytes(cls, data: np.ndarray) -> WaveletMatrix:
        n, count = data[:16].view("<i8").tolist()
        zeros, at, planes = data[16 : 16 + 8 * count].view("<i8").tolist(), 16 + 8 * count, []
        blocks = n // BLOCK + 1
        for z in zeros:
            words = data[at : at + 8 * _WORDS * blocks].view("<u8")
            at += words.nbytes
            planes.append(Plane(words, data[at : at + 4 * blocks].view("<u4"), z))
            at += 4 * blocks
        return cls(n, planes)
