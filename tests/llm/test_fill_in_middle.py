"""Fill-in-the-middle texts against a plain string version, and back to the texts."""

from __future__ import annotations

import hashlib
import re

import pytest

from postlens.llm.fill_in_middle import Sentinels, fill_in_middle, restored

TOKEN = re.compile("[\x20\x09-\x0d]*[^\x20\x09-\x0d]+|[\x20\x09-\x0d]+")


def plain_version(doc_id, text, seed=42, rate=50, suffix_first=80):
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    tokens = TOKEN.findall(text)
    a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(tokens[i:j]) for i, j in ((0, a), (a, b), (b, None)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return doc_id, len(tokens), "plain", None, None, text
    if h[3] % 100 < suffix_first:
        return doc_id, len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def docs(spark):
    # Made-up texts, among them ones that hold sentinels or parts of them.
    odd = ["", None, " ", "\n\n", "a", " a ", "été 日本 \U0001f600  x\t", "x <P> y", "<P", "P> <", "<M><M>", "a\x0b\x0cb\r\n", "w " * 40_000, "\x1f \x85 z"]
    rows = [(i, odd[i % len(odd)]) for i in range(300)] + [(None, "no id, two  words "), (5, " a "), (5, " a ")]
    return spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, form string")


def key(row):
    return str(row)


def test_every_output_equals_the_plain_version(docs):
    given = docs.collect()
    found = fill_in_middle(docs).collect()
    assert sorted(map(tuple, found), key=key) == sorted((plain_version(r["doc_id"], r["text"]) for r in given), key=key)
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}


def test_texts_come_back(docs):
    back = restored(fill_in_middle(docs, rate=100, suffix_first=50)).collect()
    assert sorted((str(r["doc_id"]), r["text"]) for r in back) == sorted((str(r["doc_id"]), r["text"] or "") for r in docs.collect())


def test_digests_are_those_of_the_texts(docs):
    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    wanted = []
    for r in docs.collect():
        row = plain_version(r["doc_id"], r["text"])
        wanted.append((*row[:5], sha(row[5]), sha(r["text"] or "")))
    assert sorted(map(tuple, fill_in_middle(docs, digests=True).collect()), key=key) == sorted(wanted, key=key)


def test_own_sentinels_and_empty_table(docs):
    marks = Sentinels("[pre]", "[mid]", "[suf]")
    out = fill_in_middle(docs, rate=100, suffix_first=0, sentinels=marks)
    assert {r["form"] for r in out.where("output like '%<P>%'").collect()} == {"psm"}
    assert restored(out, marks).where("text = 'x <P> y'").count() > 0
    assert fill_in_middle(docs.limit(0)).collect() == [] and restored(out.limit(0), marks).collect() == []
