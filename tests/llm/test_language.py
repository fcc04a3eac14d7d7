"""Language models against a plain recursive computation, and on scripts with many letters."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from postlens.llm import language


def plain_entropy(learned: list[str], text: str) -> float:
    """Interpolated Kneser-Ney by its definition, over dictionaries."""

    def runs(t: str) -> list[tuple]:
        kept = [0]
        for c in t.lower():
            letter = ord(c) if c.isalpha() else 0
            if letter or kept[-1]:
                kept.append(letter)
        padded = [0] * (language.ORDER - 1) + kept
        return [tuple(padded[i : i + language.ORDER]) for i in range(len(kept))]

    counts = {language.ORDER: Counter(r for t in learned for r in runs(t))}
    for size in range(language.ORDER - 1, 0, -1):
        counts[size] = Counter(r[1:] for r in counts[size + 1])

    def chance(run: tuple) -> float:
        if not run:
            return 1 / (1 + sum(chr(c).isalpha() for c in range(0x110000)))
        after = {r: n for r, n in counts[len(run)].items() if r[:-1] == run[:-1]}
        if not after:
            return chance(run[1:])
        own = max(after.get(run, 0) - language.DISCOUNT, 0)
        return (own + language.DISCOUNT * len(after) * chance(run[1:])) / sum(after.values())

    found = [math.log(chance(r)) for r in runs(text)]
    return -sum(found) / len(found)


@pytest.mark.parametrize("file_values", [1 << 22, 40])
def test_entropy_equals_the_definition(spark, monkeypatch, file_values):
    monkeypatch.setattr(language, "FILE_VALUES", file_values)
    learned = {"one": ["The cat sat on the mat.", "A cat!"], "two": ["Zażółć gęślą jaźń", "日本語 日本"]}
    docs = spark.createDataFrame([(t, name) for name, texts in learned.items() for t in texts], "text string, lang string")
    models = language.learn(docs)
    assert models.languages == ["one", "two"] and (len(models.files) > 1) == (file_values < 100)
    for text in ("the cat", "9 jaźń, 日本語", "", "ß unseen \U00020000"):
        letters, starts = language.letter_runs(pa.array(["before", text]))
        found = -models.log_chance(letters)[starts[1] :].mean(0)
        assert np.allclose(found, [plain_entropy(t, text) for t in learned.values()], rtol=1e-5)


def test_scripts_with_thousands_of_letters(spark):
    """Two made-up languages over the same 3,000 letters, which differ in what follows what."""
    letters = [chr(0x4E00 + k) for k in range(3000)]
    rng = random.Random(4)

    def text(step: int) -> str:
        return "".join(letters[(a + k * step) % 3000] for a in (rng.randrange(3000) for _ in range(60)) for k in range(5))

    rows = [(k, text(1 + k % 2 * 101), "ab"[k % 2]) for k in range(400)]
    found = language.predicted_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.col("doc_id") < 300)
    wrong = [r for r in found.where("held_out").collect() if r["lang_pred"] != "ab"[r["doc_id"] % 2]]
    assert not wrong
