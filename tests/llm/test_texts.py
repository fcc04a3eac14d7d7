"""Word arrays, statistics and quality rules against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import comb

import numpy as np
import pyarrow as pa

from postlens.llm.calibration import pool_adjacent
from postlens.llm.quality_rules import binomial_tail, choose_step
from postlens.llm.statistics import statistics
from postlens.llm.text_arrays import Texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts(n: int) -> list[str | None]:
    rng = random.Random(5)
    parts = ["a", "bb", "é", "日本", "#", "$x", " ", "  ", "\n", "\n\n", "\t", "\r\n", "A1", "x y\n", "\x85"]
    return [None, "", *("".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(n))]


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words, seen, same = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        same += bool(WORD.search(line)) and line in seen
        seen.add(line)
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    often = Counter(windows)
    covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), same, len(covered)


def test_statistics_match_plain_python():
    texts = made_up_texts(400)
    found = statistics(Texts.of(pa.array(texts, pa.string())))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert [tuple(int(found[n][k]) for n in names) for k in range(len(texts))] == [plain_counts(t) for t in texts]


def test_words_of_a_sliced_array():
    column = pa.array(["skip", "one two", None, "three"]).slice(1)
    texts = Texts.of(column)
    words = texts.words()
    assert [texts.data[a:b].tobytes() for a, b in zip(words.starts, words.ends, strict=True)] == [b"one", b"two", b"three"]
    assert words.counts.tolist() == [2, 0, 1]


def test_binomial_tail():
    for k, n, p in ((0, 40, 0.1), (3, 100, 0.2), (7, 50, 0.3)):
        assert np.isclose(binomial_tail(k, n, p), sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)))


def test_cutoff_needs_enough_labels():
    good, bad = np.zeros(11, int), np.zeros(11, int)
    bad[8] = 50
    good[1] = 20
    assert choose_step(good, bad, risk=0.02, level=0.05) is None
    good[1] = 2000
    assert choose_step(good, bad, risk=0.02, level=0.05) == 7


def test_isotonic_curve_rises():
    curve = pool_adjacent(np.arange(4.0), np.full(4, 100.0), np.array([10.0, 5.0, 80.0, 90.0]))
    chances = curve(np.array([-1.0, 0.0, 1.0, 2.0, 3.0, 9.0]))
    assert (np.diff(chances) >= 0).all() and chances[1] == chances[2] and chances[-1] > 0.85
