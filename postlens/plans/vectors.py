"""Exporting 256-element sentence vectors of the daily dumps for clustering."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.dates import as_date, vector_set_name
from postlens.operators.dumps import export_rows
from postlens.operators.encoder import HashedSentenceEncoder
from postlens.session import new_work_dir
from postlens.sources.sinks import embeddings_sink
from postlens.sources.tables import DUMP_ROWS, read_table

log = logging.getLogger("postlens")

MODEL = "hashed256"
DIM = 256


def dump_vectors(rows: DataFrame, dim: int = DIM) -> DataFrame:
    """``(tweet_id, embeddings)`` for the rows of one dump: unit-length hashed counts."""
    one = export_rows(rows)
    enc = HashedSentenceEncoder(inputCol="text", outputCol="embeddings", dim=dim)
    return enc.transform(one).select("tweet_id", "embeddings")


def _one_dump(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, DUMP_ROWS).where(F.col("dump_name") == F.lit(name))


def embedding_export(
    spark: SparkSession, root: str, dump: str = "tweet_dump_2022-05-21.csv", out: str | None = None, model: str = MODEL
) -> DataFrame:
    """Encode one dump and write its vectors as ``<out>/<model>_embeddings_<day>``.

    Replaces an earlier export of the same dump; the clustering job finds the
    dataset by the same naming rule (:func:`postlens.functions.dates.vector_set_name`).
    """
    out = out or new_work_dir(spark, "vectors")
    day = _day_of(dump)
    path = f"{out}/{vector_set_name(model, day)}"
    embeddings_sink(dump_vectors(_one_dump(spark, root, dump)), path)
    return spark.read.parquet(path).select("tweet_id", "embeddings")


def _day_of(dump: str):
    import re

    m = re.fullmatch(r"tweet_dump_(\d{4}-\d{2}-\d{2})\.csv", dump)
    if not m:
        raise ValueError(f"not a dump name: {dump!r}")
    return as_date(m.group(1))


def embedding_backfill(
    spark: SparkSession, root: str, out: str | None = None, model: str = MODEL
) -> DataFrame:
    """Export vectors for every dump, one dataset per dump, skipping dumps already done.

    A dataset counts as done when its ``_SUCCESS`` marker exists, so a stopped
    run resumes with the next unfinished dump. Returns the union of all
    exported datasets with their dump day.
    """
    out = out or new_work_dir(spark, "vectors")
    rows = read_table(spark, root, DUMP_ROWS)
    # One name per dump file: a short list that grows with the days covered.
    names = sorted(r.dump_name for r in rows.select("dump_name").distinct().collect() if _is_dump(r.dump_name))
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()

    def exported(name: str) -> bool:
        marker = jvm.org.apache.hadoop.fs.Path(f"{out}/{vector_set_name(model, _day_of(name))}/_SUCCESS")
        return bool(marker.getFileSystem(conf).exists(marker))

    todo = [n for n in names if not exported(n)]
    if todo:
        # One scan of the dump rows for all dumps still to do, kept by dump
        # name in this run's own staging folder; each export then reads only
        # its dump's partition.
        stage = f"{out}/_rows_{uuid.uuid4().hex[:12]}"
        rows.where(F.col("dump_name").isin(todo)).write.partitionBy("dump_name").parquet(stage)
        staged = spark.read.option("basePath", stage).parquet(stage)
        for name in todo:
            path = f"{out}/{vector_set_name(model, _day_of(name))}"
            embeddings_sink(dump_vectors(staged.where(F.col("dump_name") == F.lit(name))), path)
            log.info("exported vectors of %s", name)
    frames = []
    for name in names:
        path = f"{out}/{vector_set_name(model, _day_of(name))}"
        if exported(name):
            frames.append(spark.read.parquet(path).select(F.lit(_day_of(name)).alias("dump_day"), "tweet_id", "embeddings"))
    if not frames:
        return spark.createDataFrame([], "dump_day date, tweet_id bigint, embeddings array<float>")
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result


def _is_dump(name: str | None) -> bool:
    try:
        _day_of(name or "")
        return True
    except ValueError:
        return False
