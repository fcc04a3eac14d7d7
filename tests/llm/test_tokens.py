"""Encoding, token shards and flat files against the tokenizers library and plain scans."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from postlens.llm import pair_merges, token_counts, token_store
from postlens.llm.shared_files import write_file
from postlens.llm.wavelet import WaveletMatrix

TEXTS = [
    "Hello  World's é 123 <|endoftext|> foo's\n\nbar İ ΑΣ ΣΑΣ",
    "",
    None,
    "aaaaaaaa aaaaaaa ababababab zzzzzzzz !!!!!!! ''''s'''t 'S'T it'll",
    "a<|startoftext|>B\x00 c​d \x85 e\x1cf g\x1c h",
    "é ½ ²³ Ⅷ ٣ \U0001f600\U0001f600 ﬁ ǅ 日本 ＡＢ ẞ ŉ",
    "x" * 5000 + " " + "ab" * 3001,
]


@pytest.fixture(scope="module")
def expected(vocabulary_path):
    tokenizer = Tokenizer.from_file(vocabulary_path)
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    return ids, [tokenizer.decode(i, skip_special_tokens=False) for i in ids]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")


def test_encoding_and_decoding_match_the_library(docs, expected, vocabulary_path):
    rows = sorted(pair_merges.encoded(docs, vocabulary_path).collect())
    assert [r["ids"] for r in rows] == expected[0]
    assert [r["decoded"] for r in rows] == expected[1]


def test_shards_hold_all_tokens_in_order(docs, expected, vocabulary_path, monkeypatch):
    monkeypatch.setattr(token_store, "SHARD_TOKENS", 50)
    shards = token_store.new_store(docs, vocabulary_path, end_id=2)
    at, wanted = 0, []
    for k, ids in enumerate(expected[0]):
        wanted.append((k, at, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4").tobytes())))
        at += len(ids) + 1
    assert sorted(tuple(r) for r in token_store.stored_documents(shards).collect()) == wanted


def test_wavelet_matrix_answers_like_an_array():
    ids = np.random.default_rng(1).integers(0, 700, 3000)
    matrix = WaveletMatrix.from_bytes(np.frombuffer(WaveletMatrix.of(ids).to_bytes(), np.uint8))
    assert (matrix.all() == ids).all() and (matrix.get(np.arange(3000)) == ids).all()
    for token in (0, 5, 699, 1023, 5000):
        places = np.flatnonzero(ids == token)
        assert matrix.count(token, 100, 900) == (ids[100:900] == token).sum()
        assert [matrix.find(token, k) for k in range(len(places) + 1)] == [*places, -1]


def test_lengths_from_flat_files(spark, scratch):
    end, rng, wanted = 9, np.random.default_rng(2), []
    for name, lengths in (("a", [3, 0, 25, 1]), ("b", [40]), ("c", [0, 0, 7])):
        docs = [rng.integers(10, 99, n) for n in lengths]
        tokens = np.concatenate([x for d in docs for x in (d, [end])])
        tokens = tokens[:-1] if name == "c" else tokens  # the last document has no end
        write_file(f"file://{scratch}/flat/{name}.bin", tokens.astype("<u2").tobytes())
        starts = np.concatenate([[0], np.cumsum(np.array(lengths) + 1)])
        wanted += [(f"{name}.bin", k, int(s), n) for k, (s, n) in enumerate(zip(starts, lengths, strict=False))]
    write_file(f"file://{scratch}/flat/empty.bin", b"")
    found = token_counts.document_lengths(spark, f"{scratch}/flat", end, width=2, block_tokens=7)
    assert sorted(tuple(r) for r in found.collect()) == wanted
