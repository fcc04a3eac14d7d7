"""Token alignment against a plain version that looks at whole texts one by one."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from postlens.llm import alignment
from postlens.llm.alignment import Pair, aligned_documents
from postlens.llm.distinct_pieces import byte_level_tokenizer


@pytest.fixture(scope="module")
def files():
    return Pair(*(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")))


# Made-up texts: runs of white space, several scripts, strings of special tokens, a long text.
TEXTS = [
    "the quick brown fox it's 1234  5",
    "",
    None,
    " ",
    "  two  before and behind  ",
    "line\n next\r\n\ttab \n",
    "Zażółć gęślą jaźń 日本語 \U0001f600 é é",
    "</s> <s> <unk> <0x0A> <|endoftext|>",
    "a ▁ b",
    "unusual antidisestablishmentarianism flibbertigibbet " * 400,
    "x\x00y \x1c z\x85 w　v",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, TEXTS[i % len(TEXTS)]) for i in range(50)] + [(None, "no id"), (0, TEXTS[0]), *((100 + i, "hot text") for i in range(60))]
    return spark.createDataFrame([(*r, 7, "x") for r in rows], "doc_id long, text string, copies long, groups string")


def plain_version(rows, files):
    a, a_bytes = byte_level_tokenizer(files.a)
    b = sentencepiece.SentencePieceProcessor(model_file=files.b)
    whole = Tokenizer.from_file(files.a)
    whole.encode_special_tokens = True

    def spans(ids, names):
        at, out = 0, []
        for i in ids:
            out.append((i, at, at + len(names(i))))
            at = out[-1][2]
        return out

    def piece(i):
        return bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()

    found, documents = {}, Counter()
    for text in {t for _, t in rows}:
        ids_a, ids_b = (whole.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        data = (" " + text).encode() if text else b""
        if not data or b"".join(a_bytes[i] for i in ids_a) != data or b"".join(map(piece, ids_b)) != data:
            continue
        left, right = spans(ids_a, a_bytes.__getitem__), spans(ids_b, piece)
        links, j = [], 0
        for i, start, end in left:
            while right[j][2] <= start:
                j += 1
            k = j
            while k < len(right) and right[k][1] < end:
                links.append((i, right[k][0]))
                k += 1
        cuts = sorted({e for *_, e in left} & {e for *_, e in right})
        sides = [["" for _ in cuts] for _ in range(2)]
        for side, tokens in zip(sides, (left, right), strict=True):
            at = 0
            for i, _, end in tokens:
                while cuts[at] < end:
                    at += 1
                side[at] += f",{i}"
        groups = ";".join(f"{x[1:]}|{y[1:]}" for x, y in zip(*sides, strict=True))
        found[text] = len(left), len(right), len(cuts), links, groups
    for _, text in rows:
        if text in found:
            documents.update(set(found[text][3]))
    highest = defaultdict(int)
    for (i, _), n in documents.items():
        highest[i] = max(highest[i], n)
    out = []
    for doc_id, text in rows:
        n_a, n_b, n_groups, links, groups = found.get(text, (0, 0, 0, [], ""))
        best = sum(documents[p] == highest[p[0]] for p in links)
        out.append((doc_id, n_a, n_b, n_groups, len(links), best, sum(documents[p] for p in links), groups))
    return out


@pytest.mark.parametrize("small", [False, True])
def test_measures_equal_the_plain_version(docs, files, small, monkeypatch):
    if small:
        monkeypatch.setattr(alignment, "BLOCK_PAIRS", 50)
        monkeypatch.setattr(alignment, "MOST_PAIRS", 200)
        monkeypatch.setattr(alignment, "MOST_PIECES", 10)
    wanted = plain_version([(r["doc_id"], r["text"]) for r in docs.collect()], files)
    assert sorted(map(tuple, aligned_documents(docs, files).collect()), key=str) == sorted(wanted, key=str)


def test_digests_and_empty_tables(docs, files):
    one = docs.where("doc_id = 3 or doc_id = 2 or doc_id = 8")
    texts = {r["doc_id"]: r["groups"] for r in aligned_documents(one, files).collect()}
    digests = {r["doc_id"]: r["groups"] for r in aligned_documents(one, files, digests=True).collect()}
    assert texts[2] == texts[8] == digests[2] == digests[8] == ""
    assert digests[3] == hashlib.sha256(texts[3].encode()).hexdigest()
    assert aligned_documents(docs.limit(0), files).collect() == []
    assert aligned_documents(docs.where("text is null"), files).count() == 5
