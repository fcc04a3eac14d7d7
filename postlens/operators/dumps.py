"""Validating, typing and loading the rows of the daily CSV dumps.

``dump_rows`` holds every data line of every dump as text:
``dump_name, datetime, tweet_id, text, username``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.dates import post_day
from postlens.functions.fields import dump_day, parse_dump_time, parse_tweet_id, validation_reason
from postlens.operators.dedupe import one_per_key, post_order


def typed_dump_rows(rows: DataFrame) -> DataFrame:
    """Every dump row with typed day, time and id; unreadable fields are null."""
    return rows.select(
        dump_day("dump_name").alias("dump_day"),
        parse_dump_time("datetime").alias("created_at"),
        parse_tweet_id("tweet_id").alias("tweet_id"),
        "text",
        "username",
    )


def with_reason(rows: DataFrame) -> DataFrame:
    return rows.withColumn("reason", validation_reason("datetime", "tweet_id"))


def quarantine(rows: DataFrame) -> DataFrame:
    """Rows that fail validation, unchanged, with the reason."""
    return with_reason(rows).where(F.col("reason").isNotNull()).select(
        "dump_name", "datetime", "tweet_id", "text", "username", "reason"
    )


def valid_posts(rows: DataFrame) -> DataFrame:
    """Valid rows in post shape: ``tweet_id, created_at, content, username`` plus the dump name."""
    return with_reason(rows).where(F.col("reason").isNull()).select(
        parse_tweet_id("tweet_id").alias("tweet_id"),
        parse_dump_time("datetime").alias("created_at"),
        F.col("text").alias("content"),
        "username",
        "dump_name",
    )


def load_posts(rows: DataFrame, by_dump: bool = False) -> DataFrame:
    """Valid rows, one per ``tweet_id`` (with ``by_dump``, per dump and ``tweet_id``) under the post order, with ``post_date``."""
    valid = valid_posts(rows)
    one = one_per_key(valid, ["dump_name", "tweet_id"], post_order()) if by_dump else one_per_key(valid.drop("dump_name"), ["tweet_id"], post_order())
    return one.withColumn("post_date", post_day("created_at"))


def load_report(rows: DataFrame) -> DataFrame:
    """Per dump: rows, valid, quarantined, distinct posts, repeats, posts outside its day.

    Two combined aggregations: first per (dump, post), then per dump, so a
    dump with many rows is still counted in parallel.
    """
    typed = with_reason(rows).select(
        "dump_name",
        F.col("reason").isNull().alias("ok"),
        parse_tweet_id("tweet_id").alias("tid"),
        parse_dump_time("datetime").alias("ts"),
    )
    key = F.when(F.col("ok"), F.col("tid"))
    per_post = typed.groupBy("dump_name", key.alias("post")).agg(
        F.count("*").alias("rows"),
        F.count_if("ok").alias("valid"),
        F.max(F.when(F.col("ok"), post_day("ts") != dump_day("dump_name"))).alias("outside"),
    )
    agg = per_post.groupBy("dump_name").agg(
        F.sum("rows").alias("rows"),
        F.sum("valid").alias("valid"),
        F.count("post").alias("posts"),
        F.count_if(F.col("post").isNotNull() & F.col("outside")).alias("outside_day"),
    )
    return agg.select(
        "dump_name",
        dump_day("dump_name").alias("dump_day"),
        F.col("rows").cast("long").alias("rows"),
        F.col("valid").cast("long").alias("valid"),
        (F.col("rows") - F.col("valid")).cast("long").alias("quarantined"),
        F.col("posts").cast("long").alias("posts"),
        (F.col("valid") - F.col("posts")).cast("long").alias("repeats"),
        F.col("outside_day").cast("long").alias("outside_day"),
    )


def export_rows(rows: DataFrame) -> DataFrame:
    """Rows for vector export: valid id and non-null text, one per id (smallest text).

    The time field is not checked here; only the id and text matter.
    """
    df = rows.select(parse_tweet_id("tweet_id").alias("tweet_id"), F.col("text")).where(
        F.col("tweet_id").isNotNull() & F.col("text").isNotNull()
    )
    return df.groupBy("tweet_id").agg(F.min("text").alias("text"))
