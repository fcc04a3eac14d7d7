"""Corpus jobs over a data folder.

Each reads the whole of ``<folder>/documents.parquet`` (and ``labels.parquet``
or ``benchmark.parquet`` where it learns from labels or looks for benchmark
items) and returns one row per document unless it says otherwise.

Jobs that learn from labels leave out a fixed part of the documents, chosen by
the CRC-32 of the id, so that their accuracy can be measured on the rest.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import alignment, credentials, decontamination, fill_in_middle, language, near_dedup, pair_merges, quality_model, quality_rules, token_store, toxicity
from postlens.sources.tables import read_table

LIKELY = 0.3


def _fold(parts: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % parts


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, and the one document of each group to keep."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    return quality_rules.judged(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is of good quality; a fifth of the labels is held out."""
    scores = quality_model.quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), _fold(5) != 0)
    return scores.withColumn("predicted", (F.col("score") >= LIKELY).cast("int"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that stands in a document, also with other numbers or names: one row per document and item."""
    return decontamination.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def credential_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The credentials in every document: counts by kind, a digest of the certain ones, and all spans."""
    spans = F.col("spans")
    base = F.filter(spans, lambda s: s["rank"] < len(credentials.BASE))
    ranks = F.transform(base, lambda s: s["rank"])
    counts = [(F.size(ranks) - F.size(F.array_remove(ranks, rank))).cast("long").alias(f"n_{kind.name}") for rank, kind in enumerate(credentials.BASE)]
    copied = F.size(F.filter(base, lambda s: s["owners"] >= credentials.WIDELY)).cast("long")
    return credentials.found_credentials(read_table(spark, folder, "documents")).select(
        "doc_id", *counts, F.sha2(credentials.as_text(base), 256).alias("base_sha256"), credentials.as_text(spans).alias("spans"), copied.alias("n_widely_copied")
    )


def _vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded by pair merges and decoded again, as the number of tokens and digests of both."""
    return pair_merges.encoded(read_table(spark, folder, "documents"), _vocabulary(), digests=True)


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, length and checksum, read from newly written token shards that end documents with id 2."""
    return token_store.stored_documents(token_store.new_store(read_table(spark, folder, "documents"), _vocabulary(), end_id=2))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document by its text; a third of the documents is held out from learning."""
    return language.predicted_languages(read_table(spark, folder, "documents"), _fold(3) != 1)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic; a quarter of the labels is held out."""
    scores = toxicity.toxicity_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), _fold(4) != 2)
    return scores.withColumn("predicted", (F.col("score") >= LIKELY).cast("int"))


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged to learn filling gaps and restored again, as its form, the lengths of its parts and digests of both texts."""
    return fill_in_middle.fill_in_middle(read_table(spark, folder, "documents"), digests=True).withColumnRenamed("n_tokens", "n")


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in every document, and how common its links are in the corpus."""
    files = alignment.Pair(*(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")))
    return alignment.aligned_documents(read_table(spark, folder, "documents"), files, digests=True).withColumnRenamed("groups", "groups_sha256")
