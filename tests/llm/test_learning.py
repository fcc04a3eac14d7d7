"""Models on the documents of the test data: accuracy on rows held out from learning."""

from __future__ import annotations

import pytest

from postlens.llm import queries


def joined(found, spark, folder, table):
    return found.where("held_out").join(spark.read.parquet(f"{folder}/{table}.parquet"), "doc_id").collect()


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.1"


def test_languages(spark, folder):
    rows = joined(queries.document_languages(spark, folder), spark, folder, "documents")
    assert sum(r["lang_pred"] == r["lang"] for r in rows) > 0.97 * len(rows)


def test_quality(spark, folder):
    rows = joined(queries.quality_scores(spark, folder), spark, folder, "labels")
    assert sum(r["predicted"] == r["quality"] for r in rows) > 0.97 * len(rows)


def test_toxicity(spark, folder):
    rows = joined(queries.toxicity_scores(spark, folder), spark, folder, "labels")
    toxic = [r for r in rows if r["toxic"]]
    assert sum(r["predicted"] for r in toxic) > 0.85 * len(toxic)
    assert sum(r["predicted"] for r in rows if not r["toxic"]) < 0.02 * len(rows)


def test_rules_keep_good_documents(spark, folder):
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = queries.quality_verdicts(spark, folder).join(labels, "doc_id").where("quality = 1 and not base_failed").collect()
    assert sum(not r["kept"] for r in rows) <= 0.02 * len(rows)
