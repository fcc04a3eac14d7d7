"""One row per key, chosen by a total order.

Posts and labels arrive more than once (re-appended loads, re-fetches,
re-scoring runs). Every job first resolves them to one row per id with the same
rules, so that all results agree with each other.

The choice is a ``row_number`` window: one hash shuffle on the id, then a sort
within each partition. The output stays hash-partitioned on the id, so a later
join or aggregation on the id adds no second shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.dates import as_date, post_day, utc_instant

# Among rows of one post: latest created_at, then smallest content, then smallest
# username; nulls sort last in each.
def post_order() -> list[Column]:
    return [
        F.col("created_at").desc_nulls_last(),
        F.col("content").asc_nulls_last(),
        F.col("username").asc_nulls_last(),
    ]

# Among label rows of one post: latest scored_at, then smallest emotion, sarcasm
# and cyberbullying; nulls sort last.
def label_order() -> list[Column]:
    return [
        F.col("scored_at").desc_nulls_last(),
        F.col("emotion").asc_nulls_last(),
        F.col("sarcasm").asc_nulls_last(),
        F.col("cyberbullying").asc_nulls_last(),
    ]


def one_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key group under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def latest_posts(posts: DataFrame, since=None) -> DataFrame:
    """One row per ``tweet_id`` of the posts table, with its UTC ``post_date``.

    ``since`` (a date) drops posts whose chosen time is before that day. It is
    applied before the shuffle, which is safe: the chosen row has the latest
    time of its id, so rows before ``since`` can only belong to ids that are
    dropped anyway, and the scan can skip them, whole partitions if the table
    is partitioned by ``post_date``.
    """
    if since is not None and "post_date" in posts.columns:
        posts = posts.where(F.col("post_date") >= F.lit(as_date(since)))
    df = posts.select("tweet_id", "created_at", "content", "username")
    if since is not None:
        df = df.where(F.col("created_at") >= F.lit(utc_instant(since)))
    return one_per_key(df, ["tweet_id"], post_order()).withColumn("post_date", post_day("created_at"))


def latest_days(posts: DataFrame) -> DataFrame:
    """``(tweet_id, created_at, post_date)`` as in :func:`latest_posts`, without reading or shuffling texts."""
    latest = posts.groupBy("tweet_id").agg(F.max("created_at").alias("created_at"))
    return latest.withColumn("post_date", post_day("created_at"))


def current_labels(sentiment: DataFrame) -> DataFrame:
    """One label row per ``tweet_id``: the latest scoring run wins."""
    df = sentiment.select("tweet_id", "emotion", "sarcasm", "cyberbullying", "scored_at")
    return one_per_key(df, ["tweet_id"], label_order())
