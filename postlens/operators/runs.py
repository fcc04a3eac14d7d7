"""Bookkeeping over stored labels: runs, re-scores, coverage and gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.labelled import LABEL_COLUMNS


def scoring_runs(sentiment: DataFrame, posts_one: DataFrame) -> DataFrame:
    """One row per labelling run (distinct ``scored_at``).

    rows = its label rows; posts = distinct ids; orphans = ids not in posts;
    first_day/last_day = range of UTC post days of its ids found in posts.
    Aggregated per (run, id) first, so one big run is still spread over many
    tasks.
    """
    per_post = sentiment.groupBy("scored_at", "tweet_id").agg(F.count("*").alias("n"))
    known = posts_one.select("tweet_id", "post_date", F.lit(True).alias("known"))
    joined = per_post.join(known, "tweet_id", "left")
    return joined.groupBy("scored_at").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count("*").cast("long").alias("posts"),
        F.count_if(F.col("known").isNull()).cast("long").alias("orphans"),
        F.min("post_date").alias("first_day"),
        F.max("post_date").alias("last_day"),
    )


def _pick(prefix: str, asc_time: bool) -> list:
    time_key = F.col("scored_at") if asc_time else -F.unix_micros("scored_at")
    key = [time_key.alias("k0")]
    for i, c in enumerate(LABEL_COLUMNS):
        key += [F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(f"v{i}")]
    return F.min(F.struct(*key, F.col("scored_at").alias("t"), *[F.col(c).alias(c) for c in LABEL_COLUMNS])).alias(prefix)


def rescore_changes(sentiment: DataFrame) -> DataFrame:
    """Posts scored by several runs whose earliest and latest labels differ.

    Within one run the smallest labels (nulls last) represent it. Null equals
    null only.
    """
    agg = sentiment.groupBy("tweet_id").agg(_pick("first", True), _pick("last", False))
    changed = F.lit(False)
    for c in LABEL_COLUMNS:
        changed = changed | ~F.col(f"first.{c}").eqNullSafe(F.col(f"last.{c}"))
    return agg.where((F.col("first.t") != F.col("last.t")) & changed).select(
        "tweet_id",
        F.col("first.t").alias("first_scored_at"),
        F.col("last.t").alias("last_scored_at"),
        F.col("first.emotion").alias("first_emotion"),
        F.col("last.emotion").alias("last_emotion"),
        F.col("first.sarcasm").alias("first_sarcasm"),
        F.col("last.sarcasm").alias("last_sarcasm"),
        F.col("first.cyberbullying").alias("first_cyberbullying"),
        F.col("last.cyberbullying").alias("last_cyberbullying"),
    )


def label_coverage_daily(posts_one: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Per UTC day: posts, how many have any label row, how many do not."""
    scored_ids = sentiment.select("tweet_id").distinct().withColumn("scored", F.lit(True))
    joined = posts_one.where(F.col("created_at").isNotNull()).join(scored_ids, "tweet_id", "left")
    agg = joined.groupBy("post_date").agg(
        F.count("*").alias("posts"), F.count_if(F.col("scored").isNotNull()).alias("scored")
    )
    return agg.select(
        "post_date",
        F.col("posts").cast("long"),
        F.col("scored").cast("long"),
        (F.col("posts") - F.col("scored")).cast("long").alias("unscored"),
        (F.col("posts") == F.col("scored")).alias("complete"),
    )


def unscored_posts(posts_one: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Posts with no label row at all (a row of null labels counts as scored)."""
    return posts_one.join(sentiment.select("tweet_id"), "tweet_id", "left_anti").select(
        "tweet_id", "created_at", "content", "username", "post_date"
    )
