"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np

from postlens.llm import near_dedup


def made_up_corpus() -> list[tuple[int, str]]:
    """Copies edited more and more, a passage that many texts share, and short texts."""
    rng = random.Random(3)
    word = lambda: f"w{rng.randrange(4000)}"
    texts, passage = [], [word() for _ in range(60)]
    for size in (30, 120, 400):
        base = [word() for _ in range(size)]
        for edits in range(25):
            copy = list(base)
            for _ in range(edits // 2):
                copy[rng.randrange(size)] = word()
            texts.append(copy)
    texts += [[word() for _ in range(rng.randrange(10, 90))] + passage for _ in range(60)]
    texts += [["One", "two"], ["one", "TWO"], ["one"], [], ["a", "b", "c", "d", "e"]]
    rng.shuffle(texts)
    return [(k * 3, " ".join(t)) for k, t in enumerate(texts)]


def all_pairs(rows: list[tuple[int, str]]) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_groups_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_NODES", 20)  # so that groups are cut into blocks
    rows = made_up_corpus()
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == all_pairs(rows)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_rows_of_one_id_are_judged_by_their_own_text(spark):
    copied, own = " ".join(f"a{k}" for k in range(40)), " ".join(f"b{k}" for k in range(40))
    docs = spark.createDataFrame([(1, copied), (2, f"{copied} more"), (2, own)], "doc_id long, text string")
    assert {tuple(r) for r in near_dedup.one_of_each(docs).collect()} == {(1, copied), (2, own)}


def test_links_connect_but_do_not_list_all_pairs():
    sets = [np.arange(100)] * 50
    links = near_dedup.link_group(np.arange(50), np.concatenate(sets), np.arange(51) * 100, 0, 0.75)
    assert len(links) == 49
