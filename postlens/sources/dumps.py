"""Daily CSV dumps: fully quoted, headed files of ``Datetime, Tweet Id, Text, Username``.

Texts may hold commas, doubled quotes, LF and CRLF line breaks, padding
spaces, a trailing backslash and emoji, so both directions set the quote
escape to ``"``, turn off whitespace trimming, and read multi-line records.
A multi-line CSV file cannot be split, so readers should repartition before
costly work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.schemas import DUMP_HEADER, DUMP_TYPED
from postlens.session import use_utc

WRITE_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "escape": '"',
    "timestampFormat": "yyyy-MM-dd HH:mm:ssxxx",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "timestampFormat": "yyyy-MM-dd HH:mm:ssXXX",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def csv_dump_scan(spark: SparkSession, path: str, schema=DUMP_TYPED) -> DataFrame:
    """Read dumps with an explicit schema; empty text comes back as null."""
    use_utc(spark)
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)


def csv_dump_sink(df: DataFrame, path: str, chunk: int = 50_000, partition_by: str | None = None,
                  mode: str = "append") -> None:
    """Write rows as dump files of at most ``chunk`` rows, one header per file.

    ``df`` holds the four dump columns (plus ``partition_by`` if given); every
    row is written, the last partial chunk included.
    """
    use_utc(df.sparkSession)
    missing = [c for c in DUMP_HEADER if c not in df.columns]
    if missing:
        raise ValueError(f"dump rows lack columns {missing}")
    writer = df.write.mode(mode).options(**WRITE_OPTIONS).option("maxRecordsPerFile", chunk)
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(partition_by)
    writer.csv(path)


def csv_dump_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read dump files with every field as text, one row per data line, with the dump's name.

    The output matches the ``dump_rows`` table, so the same validation,
    quarantine and load apply to files and to that table.
    """
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField(c, T.StringType()) for c in DUMP_HEADER])
    opts = dict(READ_OPTIONS)
    opts.pop("timestampFormat")
    raw = spark.read.schema(schema).options(**opts).csv(path)
    name = F.regexp_extract(F.input_file_name(), r"(tweet_dump_[0-9]{4}-[0-9]{2}-[0-9]{2}\.csv)", 1)
    return raw.select(
        name.alias("dump_name"),
        F.col(DUMP_HEADER[0]).alias("datetime"),
        F.col(DUMP_HEADER[1]).alias("tweet_id"),
        F.col(DUMP_HEADER[2]).alias("text"),
        F.col(DUMP_HEADER[3]).alias("username"),
    )
