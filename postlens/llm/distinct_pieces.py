"""Token ids of many texts by way of their distinct pieces.

Where a vocabulary never merges across certain places, a text can be cut there,
each distinct piece encoded once, and the text's ids put together again.
:data:`PIECES` cuts where white space follows something else. No match of the split
pattern of a byte-level vocabulary crosses such a place.
"""

from __future__ import annotations

import os
import re

import numpy as np

from postlens.llm.word_tokens import byte_letters, gather

PIECES = re.compile(r"\s*\S+|\s+")
MOST_PIECES = 1_000_000


class Lists:
    """Many short integer lists in a row, numbered from 0."""

    def __init__(self, dtype: type = np.int32):
        self.flat, self.starts = np.zeros(0, dtype), np.zeros(1, np.int64)

    def __len__(self) -> int:
        return len(self.starts) - 1

    def extend(self, flat: np.ndarray, lengths: np.ndarray) -> None:
        self.flat = np.concatenate([self.flat, np.asarray(flat, self.flat.dtype)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths, dtype=np.int64)])

    def of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lists with these numbers in a row, and where each ends."""
        return gather(self.flat, self.starts, numbers)


def byte_level_tokenizer(path: str):
    """A byte-level tokenizer of the ``tokenizers`` library that takes special tokens' strings for plain text, and each id's bytes."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    values = {letter: byte for byte, letter in enumerate(byte_letters())}
    names = [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())]
    return tokenizer, [bytes(values[c] for c in name) if set(name) <= values.keys() else name.encode() for name in names]
