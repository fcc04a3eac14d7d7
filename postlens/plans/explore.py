"""Exploring labelled posts: joins, filtered samples and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import labelled as L
from postlens.sources.tables import POSTS, SENTIMENT, read_table


def sentiment_join(spark: SparkSession, root: str) -> DataFrame:
    """Current labels joined to their posts: text, labels and posting time."""
    posts, sentiment = read_table(spark, root, POSTS), read_table(spark, root, SENTIMENT)
    return L.labelled_posts(posts, sentiment).select(
        "tweet_id", "content", "emotion", "sarcasm", "cyberbullying", "created_at", "post_date"
    )


def racism_sample(
    spark: SparkSession,
    root: str,
    start: str = "2022-05-01",
    end: str = "2022-05-04",
    cyberbullying: str | None = "racism",
    sarcasm: str | None = None,
    emotion: str | None = None,
    limit: int = 15,
) -> DataFrame:
    """The interactive explorer, set to its worked example: posts labelled
    racist in the first four days of May 2022, the 15 earliest."""
    posts, sentiment = read_table(spark, root, POSTS), read_table(spark, root, SENTIMENT)
    return L.explore_posts(
        posts,
        sentiment,
        date_range=(start, end),
        sarcasm=sarcasm,
        cyberbullying=cyberbullying,
        emotion=emotion,
        limit=limit,
    )


def fear_week_export(
    spark: SparkSession,
    root: str,
    start: str = "2022-05-20",
    end: str = "2022-05-26",
    emotion: str | None = "fear",
    sarcasm: str | None = None,
    cyberbullying: str | None = None,
) -> DataFrame:
    """Every post labelled with fear in the week around the 24 May 2022 spike."""
    posts, sentiment = read_table(spark, root, POSTS), read_table(spark, root, SENTIMENT)
    return L.label_filter_export(
        posts,
        sentiment,
        date_range=(start, end),
        sarcasm=sarcasm,
        cyberbullying=cyberbullying,
        emotion=emotion,
    )
