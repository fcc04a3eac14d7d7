"""Token ids of many texts at once, for vocabularies that merge pairs within words.

A text's tokens depend only on its words between white space. So each
distinct word of a task is encoded once, and a document's ids are put together from
those of its words with array operations. How the distinct words are encoded is
up to the caller.

The steps before the merges follow the vocabulary file: special tokens are
cut out first; the rest is brought into Unicode normal form C, put in lower case
and split at white space.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

from postlens.llm.text_arrays import chunks

MOST_KNOWN_WORDS = 1_000_000
MOST_NEW_WORDS = 120_000
MOST_WORDS = 20_000_000
_SPACE = re.compile("[\t-\r \x85\xa0  -     　]+")
_NOT_QUITE_SPACE = re.compile("[\x1c-\x1f]")

#: What the normaliser of a supported vocabulary file does.
NORMALIZERS = ["NFC", "Replace", "Lowercase"]

Encoded = tuple[np.ndarray, np.ndarray]
"""Ids of many words in a row, and where each word's begin (one entry more than words)."""


@dataclass(frozen=True)
class Vocabulary:
    """The content of a tokenizer file."""

    ids: dict[str, int]
    merges: list[tuple[str, str]]
    special: dict[str, int]
    split: str
    word_end: str

    def names(self) -> list[str]:
        """Each id's token."""
        known = self.ids | self.special
        out = [""] * (max(known.values()) + 1)
        for token, i in known.items():
            out[i] = token
        return out


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    with open(path, encoding="utf-8") as f:
        given = json.load(f)
    model, normal = given["model"], given["normalizer"] or {}
    if model["type"] != "BPE" or [n["type"] for n in normal.get("normalizers", [])] != NORMALIZERS or given["decoder"]:
        raise ValueError(f"{path}: only lower-case pair-merge vocabularies without a decoder are supported")
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    special = {t["content"]: t["id"] for t in given["added_tokens"]}
    return Vocabulary(model["vocab"], merges, special, given["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"], model["end_of_word_suffix"])


def normal_words(text: str) -> list[str]:
    """The words of a text without special tokens, normalised."""
    if not text.isascii():
        # A capital sigma becomes the same small letter everywhere, also at the end of a word.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
    text = text.lower()
    if _NOT_QUITE_SPACE.search(text):  # str.split cuts at these too, the vocabulary does not
        return [w for w in _SPACE.split(text) if w]
    return text.split()


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a vocabulary: itself if printable, else the next one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def gather(ids: np.ndarray, starts: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the words numbered ``codes`` in a row, and where each word's end."""
    low = starts[codes]
    n = starts[codes + 1] - low
    ends = np.cumsum(n)
    return ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(low - ends + n, n)], ends


class Codes(dict):
    """Numbers words in the order of their first use."""

    def __missing__(self, word: str) -> int:
        self[word] = code = len(self)
        return code


class TextEncoder:
    """Encodes texts in the order given. ``encode_words`` gets distinct normalised words."""

    def __init__(self, vocab: Vocabulary, encode_words: Callable[[list[str]], Encoded]):
        self._special, self._encode = vocab.special, encode_words
        self._cut = re.compile("(" + "|".join(map(re.escape, sorted(vocab.special, key=len, reverse=True))) + ")") if vocab.special else None
        self._reset()

    def _reset(self) -> None:
        self._codes = Codes({s: k for k, s in enumerate(self._special)})
        self._ids = np.array(list(self._special.values()), np.uint32)
        self._starts = np.arange(len(self._special) + 1)

    def _words(self, text: str | None) -> list[str]:
        if not text:
            return []
        if not any(s in text for s in self._special):
            return normal_words(text)
        parts = self._cut.split(text)
        return [w for k, part in enumerate(parts) for w in ([part] if k % 2 else normal_words(part))]

    def _encode_new(self) -> None:
        if fresh := list(self._codes)[len(self._starts) - 1 :]:
            ids, starts = self._encode(fresh)
            self._starts = np.concatenate([self._starts, self._starts[-1] + starts[1:]])
            self._ids = np.concatenate([self._ids, ids.astype(np.uint32)])

    def stream(self, batches: Iterator[pa.RecordBatch], text_col: str = "text") -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
        """Each batch without its texts, and the ids of each of its rows. Null texts have none.

        Words are gathered over many batches before the new ones are encoded
        together, about ``MOST_NEW_WORDS`` distinct and ``MOST_WORDS`` in all.
        """
        held: list[tuple[pa.RecordBatch, list[np.ndarray]]] = []
        words = 0

        def ready() -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
            self._encode_new()
            for batch, codes in held:
                yield batch, [gather(self._ids, self._starts, own)[0] for own in codes]
            held.clear()
            if len(self._codes) > MOST_KNOWN_WORDS:
                self._reset()

        for whole in batches:
            for batch in chunks(whole, text_col):
                texts = map(self._words, batch.column(text_col).to_pylist())
                codes = [np.fromiter(map(self._codes.__getitem__, words_), np.int32, len(words_)) for words_ in texts]
                held.append((batch.drop_columns([text_col]), codes))
                words += sum(map(len, codes))
                if words >= MOST_WORDS or len(self._codes) - len(self._starts) >= MOST_NEW_WORDS:
                    yield from ready()
                    words = 0
        yield from ready()
