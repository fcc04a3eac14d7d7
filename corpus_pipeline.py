"""From raw documents to token ids for training, in five stages.

Each stage reads what the one before it wrote. ``run`` applies them all to the
``documents`` table of a data folder:

1. drop documents that fail the quality rules,
2. keep one document of each group of near duplicates,
3. drop documents that hold benchmark items,
4. replace credentials,
5. encode the texts (``$TOKENIZER_DIR/word_bpe_49k.json``) and decode them for inspection.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import credentials, decontamination, near_dedup, pair_merges, quality_rules
from postlens.llm.tables import written
from postlens.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality_rules.good_documents(docs, read_table(spark, folder, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_dedup.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return decontamination.clean_documents(docs, read_table(spark, folder, "benchmark"))


def replace_credentials(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return credentials.without_credentials(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return pair_merges.encoded(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality_rules", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("credentials", replace_credentials),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, ids, decoded)`` of every document that passes all stages."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
