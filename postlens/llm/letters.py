"""Characters of many texts as one array of code points."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa


@lru_cache(maxsize=1)
def is_letter() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def code_points(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The lower-cased texts in a row, each after a line break, and where each text's line break stands. Nulls count as empty."""
    texts = [(t or "").lower() for t in column.to_pylist()]
    starts = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)])
    joined = "".join("\n" + t for t in texts)
    return np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4"), starts


def without_runs(codes: np.ndarray, starts: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray]:
    """``codes`` with each run of ``gap`` cut to one, but no text's first place removed."""
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != gap) | (codes[:-1] != gap)
    keep[starts[:-1]] = True
    return codes[keep], np.concatenate([[0], np.cumsum(keep)])[starts]
