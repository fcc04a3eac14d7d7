"""Conversations as token ids with a mask over what a model shall learn to say.

A conversation is rendered as one text and encoded once. The byte range of
every assistant turn is known from rendering, that of every token from the
lengths of the tokens; both are sorted, so a binary search finds the tokens under
each turn.

Four control strings mark the turns, and each is a token of its own behind the
vocabulary, so no token reaches over the edge of a turn::

    [ROLE]system[INST]Be brief.[/INST][INST]Hello[/INST]Hi there</s>

A user's turn has no role mark. A control string inside a text is escaped by a
backslash behind its first character (``<\\/s>``); one that already has backslashes there
gets one more. Removing one backslash from each restores the text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.distinct_pieces import MOST_PIECES, PIECES, Lists, byte_level_tokenizer
from postlens.llm.word_tokens import Codes

ROLE, OPEN, CLOSE, END = CONTROLS = ("[ROLE]", "[INST]", "[/INST]", "</s>")
USER, ASSISTANT = "user", "assistant"
PART_BYTES = 4 << 20

_CONTROL = re.compile("(" + "|".join(map(re.escape, CONTROLS)) + ")")
_BARE = re.compile(r"(\[|<)(?=\\*(?:ROLE\]|/?INST\]|/s>))")
_ESCAPED = re.compile(r"(\[|<)\\(?=\\*(?:ROLE\]|/?INST\]|/s>))")


def escaped(text: str) -> str:
    return _BARE.sub(r"\1\\", text) if "[" in text or "<" in text else text


def unescaped(text: str) -> str:
    return _ESCAPED.sub(r"\1", text) if "\\" in text else text


def rendered(role: str, text: str) -> tuple[str, str, str]:
    """What stands before a turn's text, the escaped text, and what stands behind it."""
    if role == ASSISTANT:
        return "", escaped(text), END
    return (OPEN if role == USER else f"{ROLE}{escaped(role)}{OPEN}"), escaped(text), CLOSE


def turns(conversation: str) -> Iterator[tuple[str, str]]:
    """``(role, text)`` of each turn of a rendered conversation."""
    parts, role = _CONTROL.split(conversation), USER
    for text, control in zip(parts[::2], parts[1::2], strict=False):
        if control == OPEN:
            role = unescaped(text) if role is None else USER
        elif control == ROLE:
            role = None
        else:
            yield (ASSISTANT if control == END else role), unescaped(text)
            role = USER


class ChatEncoder:
    """Token ids of rendered conversations. The control strings' ids follow the vocabulary's."""

    def __init__(self, path: str):
        self._tokenizer, names = byte_level_tokenizer(path)
        self.names = [*names, *(c.encode() for c in CONTROLS)]
        self.lengths = np.array([len(n) for n in self.names])
        self._controls = range(len(names), len(self.names))
        self._reset()

    def _reset(self) -> None:
        self._codes, self._ids = Codes({c: k for k, c in enumerate(CONTROLS)}), Lists()
        self._ids.extend(np.array(self._controls), np.ones(len(CONTROLS)))

    def encode(self, conversations: list[str]) -> list[np.ndarray]:
        if len(self._codes) > MOST_PIECES:
            self._reset()
        codes = []
        for text in conversations:
            pieces = [p for k, part in enumerate(_CONTROL.split(text)) for p in ((part,) if k % 2 else PIECES.findall(part))]
            codes.append(np.fromiter(map(self._codes.__getitem__, pieces), np.int64, len(pieces)))
        if len(self._codes) > len(self._ids):
            found = [e.ids for e in self._tokenizer.encode_batch_fast(list(self._codes)[len(self._ids) :], add_special_tokens=False)]
            self._ids.extend(np.fromiter(chain.from_iterable(found), np.int32), [len(x) for x in found])
        return [self._ids.of(own)[0] for own in codes]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.names.__getitem__, ids.tolist())).decode()


def tokens_under(lengths: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Marks the tokens that lie in one of the sorted ranges ``starts`` to ``ends``; ``lengths`` are the tokens' own."""
    token_ends = np.cumsum(lengths)
    first = np.searchsorted(token_ends, starts, side="right")
    last = np.searchsorted(token_ends - lengths, ends, side="left")
    steps = np.zeros(len(lengths) + 1, np.int64)
    np.add.at(steps, first, 1)
    np.add.at(steps, np.maximum(first, last), -1)
    return np.cumsum(steps[:-1]) > 0


@dataclass
class _Rendering:
    """The part of a conversation that is being rendered, with the byte ranges of what is to be learnt."""

    conv_id: int | None
    part: int = 0
    texts: list[str] = field(default_factory=list)
    size: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def add(self, role: str, text: str, learn_end: bool) -> None:
        before, own, behind = rendered(role, text)
        start = self.size + len(before.encode())
        end = start + len(own.encode())
        self.texts += [before, own, behind]
        self.size = end + len(behind)
        if role == ASSISTANT:
            self.spans.append((start, self.size if learn_end else end))


def formatted(conversations: DataFrame, vocabulary_path: str, learn_end: bool = False) -> DataFrame:
    """``(conv_id, part, ids, learn)`` of every conversation of ``(conv_id, turn, role, text)``.

    ``learn`` marks the tokens of the assistant's texts, and with ``learn_end`` also the
    end of each. Turns stand in the order of ``turn``, then role and text, nulls
    first; repeated rows are turns of their own. A null role or text counts as empty, and
    rows without ``conv_id`` are one conversation.

    A conversation is one row, ``part`` 0. One with more than ``PART_BYTES`` of text goes on in
    further rows, cut between turns, which follow each other in one partition: no
    conversation is ever held whole.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, done, held = ChatEncoder(vocabulary_path), [], 0
        for batch in batches:
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                goes_on = bool(done) and conv_id == done[-1].conv_id
                if not goes_on or done[-1].size >= PART_BYTES:
                    part = done[-1].part + 1 if goes_on else 0
                    held += done[-1].size if done else 0
                    if held >= PART_BYTES:
                        yield _encoded(encoder, done)
                        done, held = [], 0
                    done.append(_Rendering(conv_id, part))
                done[-1].add(role or "", text or "", learn_end)
        if done:
            yield _encoded(encoder, done)

    columns = [F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string")]
    ordered = conversations.select(*columns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(run, "conv_id long, part int, ids array<int>, learn array<boolean>")


def _encoded(encoder: ChatEncoder, done: list[_Rendering]) -> pa.RecordBatch:
    ids = encoder.encode(["".join(r.texts) for r in done])
    learn = [tokens_under(encoder.lengths[own], *np.array(r.spans, np.int64).reshape(-1, 2).T) for own, r in zip(ids, done, strict=True)]
    offsets = pa.array(np.concatenate([[0], np.cumsum([len(own) for own in ids])]), pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(flat))) for flat in (ids, learn)]
    columns = [pa.array([r.conv_id for r in done], pa.int64()), pa.array([r.part for r in done], pa.int32()), *lists]
    return pa.RecordBatch.from_arrays(columns, ["conv_id", "part", "ids", "learn"])


class _Digest:
    """Number and digest of a growing row of texts."""

    def __init__(self) -> None:
        self.n, self.chars, self._sha = 0, 0, hashlib.sha256()

    def add(self, texts: Iterable[str]) -> None:
        for text in texts:
            self.n += 1
            self.chars += len(text)
            self._sha.update(text.encode())

    def hex(self) -> str:
        return self._sha.hexdigest()


def read_back(tokens: DataFrame, vocabulary_path: str) -> DataFrame:
    """What the ids and masks of :func:`formatted` say, one row per conversation.

    ``n_turns`` and ``turns_sha256`` (of role, line feed, text, line feed for each turn)
    describe the turns, ``loss_chars`` and ``loss_sha256`` the texts under the mask without
    escapes, ``formatted_chars`` the rendered conversation. ``tokens`` must come straight from
    :func:`formatted`, whose rows of one conversation stand together.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChatEncoder(vocabulary_path)
        current: tuple | None = None

        def row() -> dict:
            conv_id, said, learnt, whole = current
            return {
                "conv_id": conv_id,
                "n_turns": said.n,
                "turns_sha256": said.hex(),
                "loss_chars": learnt.chars,
                "loss_sha256": learnt.hex(),
                "formatted_chars": whole.chars,
            }

        for batch in batches:
            rows = []
            for k, (conv_id, part) in enumerate(zip(batch.column("conv_id").to_pylist(), batch.column("part").to_pylist(), strict=True)):
                if part == 0:
                    if current:
                        rows.append(row())
                    current = conv_id, _Digest(), _Digest(), _Digest()
                ids, learn = (batch.column(c)[k].values.to_numpy(zero_copy_only=False) for c in ("ids", "learn"))
                text = encoder.decode(ids)
                current[1].add(f"{role}\n{own}\n" for role, own in turns(text))
                edges = np.flatnonzero(np.diff(learn, prepend=False, append=False)).tolist()
                current[2].add(unescaped(encoder.decode(ids[a:b])) for a, b in zip(edges[::2], edges[1::2], strict=True))
                current[3].add([text])
            if rows:
                yield pa.RecordBatch.from_pylist(rows)
        if current:
            yield pa.RecordBatch.from_pylist([row()])

    kinds = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return tokens.mapInArrow(run, kinds)
