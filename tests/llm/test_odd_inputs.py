"""Every operator on odd rows and on empty tables: one defined result per row, no crash."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from postlens.llm import credentials, decontamination, language, near_dedup, pair_merges, quality_model, quality_rules, token_store, toxicity


def operators(labels, benchmark, path):
    return {
        "encoding": lambda d: pair_merges.encoded(d, path),
        "languages": lambda d: language.predicted_languages(d, F.lit(True)),
        "toxicity": lambda d: toxicity.toxicity_scores(d, labels, F.lit(True)),
        "tokens": lambda d: token_store.stored_documents(token_store.new_store(d, path, 2)),
        "quality": lambda d: quality_model.quality_scores(d, labels, F.lit(True)),
        "rules": lambda d: quality_rules.judged(d, labels),
        "credentials": credentials.found_credentials,
        "near": near_dedup.near_duplicates,
        "redacted": credentials.without_credentials,
    }


NAMES = list(operators(None, None, ""))


@pytest.mark.parametrize("name", NAMES)
def test_one_row_per_row(name, odd_docs, few_labels, vocabulary_path):
    run = operators(few_labels, None, vocabulary_path)[name]
    ids = sorted((r["doc_id"] for r in run(odd_docs).collect()), key=lambda i: (i is None, i))
    assert ids == [1, 1, 2, 3, 4, 5, 6, 7, 7, None]


@pytest.mark.parametrize("name", NAMES)
def test_empty_tables(name, odd_docs, few_labels, vocabulary_path):
    run = operators(few_labels.limit(0), None, vocabulary_path)[name]
    assert run(odd_docs.limit(0)).collect() == []


@pytest.mark.parametrize("name", ["toxicity", "quality", "rules"])
def test_no_labels(name, odd_docs, few_labels, vocabulary_path):
    assert operators(few_labels.limit(0), None, vocabulary_path)[name](odd_docs).count() == 10


def test_benchmark_with_odd_rows(spark, odd_docs):
    items = spark.createDataFrame([(1, None), (2, ""), (3, "fox jumps over the lazy"), (3, "fox jumps over the lazy"), (None, "?!")], "item_id long, text string")
    found = decontamination.contaminated(odd_docs, items).collect()
    assert [(r["doc_id"], r["item_id"], r["matched"], r["reworded"]) for r in found] == [(1, 3, 1.0, False)]
    assert decontamination.contaminated(odd_docs, items.limit(0)).count() == 0
    assert decontamination.contaminated(odd_docs.limit(0), items).count() == 0
    assert decontamination.clean_documents(odd_docs, items).count() == 8


def test_cleaning_keeps_columns(odd_docs, few_labels):
    assert near_dedup.one_of_each(odd_docs).columns == odd_docs.columns
    assert near_dedup.one_of_each(odd_docs).count() == 9
    assert quality_rules.good_documents(odd_docs, few_labels).columns == odd_docs.columns
