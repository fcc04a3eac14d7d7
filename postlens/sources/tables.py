"""Reading the named tables of a data folder.

A data folder holds one parquet dataset per table (``<root>/<name>.parquet``).
Other formats go through :func:`table_scan`, which takes any Spark connector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from postlens.session import use_utc

SCRAPED_POSTS = "scraped_posts"
DUMP_ROWS = "dump_rows"
POSTS = "posts"
SENTIMENT = "sentiment"
POST_VECTORS = "post_vectors"
LABELLED_POSTS = "labelled_posts"
HEAD_WEIGHTS = "head_weights"
ENCODER_TOKENS = "encoder_tokens"
NEURAL_LAYERS = "neural_layers"


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in data folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def table_scan(
    spark: SparkSession,
    source: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read a table through a connector; a plain name reads a catalog table."""
    use_utc(spark)
    if fmt == "table":
        return spark.table(source)
    return spark.read.format(fmt).options(**(options or {})).load(source)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of data folder ``root``."""
    return table_scan(spark, table_path(root, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark knows."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def read_partitioned(spark: SparkSession, path: str, fmt: str = "parquet", schema: StructType | None = None) -> DataFrame:
    """Read a table written partitioned by ``post_date`` (partition pruning applies).

    With ``schema``, a table without any rows can be read too.
    """
    use_utc(spark)
    reader = spark.read.format(fmt)
    return (
        (reader.schema(schema) if schema else reader)
        .option("basePath", path)
        .option("recursiveFileLookup", "false")
        .load(path)
    )


def embeddings_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read vector datasets stored side by side: ``(tweet_id, embeddings, dataset)``, also when there are none."""
    return spark.read.schema("tweet_id long, embeddings array<double>, dataset string").parquet(path)
