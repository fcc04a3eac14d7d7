from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows: nulls, empty and blank texts, a very long text, repeated rows and ids, and columns with clashing names."""
    long = " ".join(f"word{i % 997}" for i in range(60_000))
    rows = [
        (1, "the quick brown fox jumps over the lazy dog", "en", "a"),
        (1, "the quick brown fox jumps over the lazy dog", "en", "a"),
        (2, None, "en", None),
        (3, "", None, "b"),
        (4, " \t\n ", "de", "b"),
        (5, long, "en", "a"),
        (None, "no id here but some words all the same", None, "c"),
        (6, "Zażółć gęślą jaźń 日本語 \U0001f600 ### $$$ 'tis", "pl", "c"),
        (7, "x" * 50_000, "en", "c"),
        (7, "same id, another text", "en", "c"),
    ]
    kinds = "doc_id long, text string, lang string, source string"
    extra = "score double, kept boolean, spans string, node long, value string, stats string, stratum string, c0 long"
    return spark.createDataFrame([(*r, 0.5, True, "s", 1, "v", "t", "u", 2) for r in rows], f"{kinds}, {extra}")


@pytest.fixture(scope="session")
def few_labels(spark):
    return spark.createDataFrame([(1, 1, 0), (1, 1, 0), (4, 0, 1), (5, None, None), (99, 1, 1)], "doc_id long, quality int, toxic int")
