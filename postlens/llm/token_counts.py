"""Lengths of the documents in flat token files that have no index.

A flat file holds token ids of a fixed width, each document followed by an
end id. Files are cut into blocks that are searched for the end id
independently. A document that begins in an earlier block is completed by a
prefix scan over the blocks: the last end before a block is where its first
document starts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.llm.shared_files import read_file
from postlens.llm.tables import written

BLOCK_TOKENS = 4_000_000


def _ends(end_id: int, width: int):
    """Per block: the positions in its file of all end ids. A last document without one ends with the file."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tokens = read_file(row["path"], row["first"] * width, row["n"] * width).view(f"<u{width}")
                ends = np.flatnonzero(tokens == end_id) + row["first"]
                if row["last"] and tokens[-1] != end_id:
                    ends = np.append(ends, row["first"] + row["n"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["path"]]), pa.array([row["first"]]), pa.array([ends], pa.list_(pa.int64()))], ["path", "first", "ends"]
                )

    return run


def document_lengths(spark: SparkSession, folder: str, end_id: int, width: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``(file, document, start, n_tokens)`` for every document in the flat files of ``folder``.

    ``document`` numbers a file's documents from 0, ``start`` is the position of its
    first token, and ``n_tokens`` leaves out the end id. ``width`` is the number
    of bytes per id. Empty files hold no document; bytes after the last whole
    id are ignored.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path", F.floor(F.col("length") / width).alias("total"))
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("total") - 1, F.lit(block_tokens).cast("long")))
    blocks = files.where("total > 0").select("path", "total", starts.alias("first"))
    n = F.least(F.lit(block_tokens), F.col("total") - F.col("first")).cast("long")
    blocks = blocks.select("path", "first", n.alias("n"), (F.col("first") + n == F.col("total")).alias("last"))
    dealt = blocks.repartition(spark.sparkContext.defaultParallelism * 4, "path", "first")
    found = written(dealt.mapInArrow(_ends(end_id, width), "path string, first long, ends array<long>"), "ends")

    earlier = Window.partitionBy("path").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    sums = found.select("path", "first", F.size("ends").alias("n"), F.get("ends", F.size("ends") - 1).alias("end"))
    sums = sums.select(
        "path",
        "first",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.coalesce(F.max("end").over(earlier) + 1, F.lit(0)).alias("open"),
    )
    # Each document starts right after the end before it.
    begins = F.concat(F.array("open"), F.transform("ends", lambda e: e + 1))
    rows = found.join(sums, ["path", "first"]).select("path", "before", begins.alias("begins"), F.posexplode("ends").alias("k", "end"))
    start = F.get("begins", F.col("k"))
    return rows.select(
        F.element_at(F.split("path", "/"), -1).alias("file"), (F.col("before") + F.col("k")).alias("document"), start.alias("start"), (F.col("end") - start).alias("n_tokens")
    )
