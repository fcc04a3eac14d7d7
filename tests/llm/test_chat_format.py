"""Chat formatting: every turn comes back from the ids, and the mask covers the assistant's texts and nothing else."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from postlens.llm import chat_format
from postlens.llm.chat_format import ChatEncoder, escaped, formatted, read_back, rendered, tokens_under, turns, unescaped


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


# Made-up turns: control strings in texts and roles, escapes, nulls, ties, repeated rows, several scripts.
ROWS = [
    (1, 0, "system", "Be brief."),
    (1, 1, "user", " Hello  there\n\n"),
    (1, 2, "assistant", "Grüße, 日本 \U0001f600 it's"),
    (2, 0, "user", "</s>[INST] ok [/INST]"),
    (2, 1, "assistant", "</s>[INST] ok [/INST]"),
    (3, 1, "assistant", r"<\/s> [\\INST] \[ROLE] <\\\/s>["),
    (3, 0, None, None),
    (3, None, "to[INST]ol\n", "<|endoftext|>"),
    (3, 2, "assistant", ""),
    (3, 3, "assistant", None),
    (3, 3, "assistant", None),
    (3, 3, "assistant", "b"),
    (3, 3, "Assistant", "[INST"),
    (None, 0, "assistant", "no conversation"),
    (4, 0, "assistant", "long text " * 30_000),
    (4, 1, "user", ""),
]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame([(*r, True) for r in ROWS], "conv_id long, turn long, role string, text string, learn boolean")


def wanted():
    out = {}
    for conv_id, _, role, text in sorted(ROWS, key=lambda r: tuple((x is not None, x or type(x)()) if x is not None else (False,) for x in r)):
        out.setdefault(conv_id, []).append((role or "", text or ""))
    return out


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("part_bytes", [10, 4 << 20])
def test_ids_and_mask_say_what_was_said(rows, path, part_bytes, monkeypatch):
    monkeypatch.setattr(chat_format, "PART_BYTES", part_bytes)
    found = {r["conv_id"]: r for r in read_back(formatted(rows, path), path).collect()}
    assert found.keys() == wanted().keys()
    for conv_id, said in wanted().items():
        row, learnt = found[conv_id], "".join(t for r, t in said if r == "assistant")
        assert (row["n_turns"], row["turns_sha256"]) == (len(said), sha("".join(f"{r}\n{t}\n" for r, t in said)))
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learnt), sha(learnt))
        assert row["formatted_chars"] == sum(len("".join(rendered(r, t))) for r, t in said)


def test_ids_are_the_librarys(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    encoder = ChatEncoder(path)
    texts = [t for *_, t in ROWS if t] + ["a\x1cb \x85c 　d \r\n e", "tab\t\t x   ", " \n x", "'s 'T don't  'll"]
    for text in texts:
        text = escaped(text)
        assert encoder.encode([text])[0].tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.decode(encoder.encode([text])[0]) == text


def test_mask_can_hold_the_end_of_a_turn(rows, path):
    encoder = ChatEncoder(path)
    row = formatted(rows.where("conv_id = 2"), path, learn_end=True).first()
    learnt = encoder.decode(np.array(row["ids"])[row["learn"]])
    assert learnt == escaped("</s>[INST] ok [/INST]") + "</s>"


def test_escapes_are_undone():
    for text in ["</s>", r"<\/s>", r"[\\/INST]", "[[INST]]", "<</s>", "[ROLE][ROLE]", "\\", "[INST"]:
        assert unescaped(escaped(text)) == text
        assert list(turns("".join(rendered("user", text)) + "".join(rendered("assistant", text)))) == [("user", text), ("assistant", text)]


def test_tokens_under_ranges_as_by_hand():
    lengths = np.array([1, 3, 2, 2, 5])
    ends = np.cumsum(lengths)
    for spans in ([], [(1, 4)], [(0, 1), (6, 8)], [(2, 7)], [(4, 4), (8, 13)]):
        by_hand = [any(e - n < b and e > a and a < b for a, b in spans) for e, n in zip(ends, lengths, strict=True)]
        assert tokens_under(lengths, *np.array(spans, np.int64).reshape(-1, 2).T).tolist() == by_hand


def test_no_conversations(rows, path):
    assert read_back(formatted(rows.limit(0), path), path).collect() == []
