"""Labelled posts: current labels joined to their posts, and filters over them."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.dates import as_date, utc_instant
from postlens.operators.dedupe import current_labels, latest_posts
from postlens.schemas import check_label

LABEL_COLUMNS = ("emotion", "sarcasm", "cyberbullying")


def labelled_posts(posts: DataFrame, sentiment: DataFrame, since=None) -> DataFrame:
    """Each post that has labels, with its text, current labels and posting time.

    Inner join on ``tweet_id`` of :func:`latest_posts` and :func:`current_labels`.
    Both sides come out of a shuffle on ``tweet_id``, so the sort-merge join
    reuses that partitioning. ``created_at`` is the post's time; the scoring
    time stays in the label table.
    """
    left = latest_posts(posts, since=since)
    right = current_labels(sentiment).drop("scored_at")
    return left.join(right, "tweet_id", "inner").select(
        "tweet_id", "content", *LABEL_COLUMNS, "created_at", "post_date", "username"
    )


def date_range_filter(df: DataFrame, start, end=None, ts: str = "created_at") -> DataFrame:
    """Keep rows whose UTC day of ``ts`` lies in ``[start, end]``, both included.

    Written as an instant range so it reaches the parquet scan as a pushed
    filter; a null time never matches. ``end`` defaults to ``start``. Where the
    table has the day of ``created_at`` as ``post_date``, that is filtered too, so
    other days' partitions are not read.
    """
    last = as_date(end if end is not None else start)
    lo, hi = utc_instant(start), utc_instant(last + dt.timedelta(days=1))
    if ts == "created_at" and "post_date" in df.columns:
        df = df.where(F.col("post_date").between(F.lit(as_date(start)), F.lit(last)))
    return df.where((F.col(ts) >= F.lit(lo)) & (F.col(ts) < F.lit(hi)))


def day_window_filter(df: DataFrame, day, ts: str = "date") -> DataFrame:
    """Keep rows in the half-open window ``[day 00:00, day+1 00:00)`` UTC."""
    return date_range_filter(df, day, day, ts=ts)


def label_predicate(sarcasm=None, cyberbullying=None, emotion=None) -> Column:
    """AND of the given label equalities; an absent filter means any value.

    Unknown label values raise instead of silently matching nothing. A null
    label never equals a given filter.
    """
    preds = [F.lit(True)]
    for head, value in (("sarcasm", sarcasm), ("cyberbullying", cyberbullying), ("emotion", emotion)):
        if value is not None:
            check_label(head, value)
            preds.append(F.col(head) == F.lit(value))
    return reduce(lambda a, b: a & b, preds)


def label_filter(
    df: DataFrame,
    date_range: tuple | None = None,
    sarcasm: str | None = None,
    cyberbullying: str | None = None,
    emotion: str | None = None,
) -> DataFrame:
    """Filter labelled posts by an inclusive date range and optional labels."""
    if date_range is not None:
        df = date_range_filter(df, date_range[0], date_range[1])
    return df.where(label_predicate(sarcasm=sarcasm, cyberbullying=cyberbullying, emotion=emotion))


def explore_posts(
    posts: DataFrame,
    sentiment: DataFrame,
    date_range: tuple | None = None,
    sarcasm: str | None = None,
    cyberbullying: str | None = None,
    emotion: str | None = None,
    limit: int = 15,
) -> DataFrame:
    """The interactive question: a few labelled posts matching the filters.

    Ordered by posting time, then id, so the sample is reproducible; the
    limit plans as a top-k (``TakeOrderedAndProject``), not a full sort.
    """
    since = date_range[0] if date_range is not None else None
    df = label_filter(
        labelled_posts(posts, sentiment, since=since),
        date_range=date_range,
        sarcasm=sarcasm,
        cyberbullying=cyberbullying,
        emotion=emotion,
    )
    return (
        df.orderBy("created_at", "tweet_id")
        .limit(limit)
        .select("content", "cyberbullying", "sarcasm", "emotion", "created_at")
    )


def label_filter_export(
    posts: DataFrame,
    sentiment: DataFrame,
    date_range: tuple | None = None,
    sarcasm: str | None = None,
    cyberbullying: str | None = None,
    emotion: str | None = None,
) -> DataFrame:
    """Every labelled post matching the filters, with no row limit."""
    since = date_range[0] if date_range is not None else None
    df = label_filter(
        labelled_posts(posts, sentiment, since=since),
        date_range=date_range,
        sarcasm=sarcasm,
        cyberbullying=cyberbullying,
        emotion=emotion,
    )
    return df.select("tweet_id", "content", *LABEL_COLUMNS, "created_at")


def abuse_targets(labelled: DataFrame) -> DataFrame:
    """Accounts mentioned in racist or sexist posts, with the number of people who wrote those.

    A mention is ``@`` and a run of ASCII letters, digits or underscores, not
    preceded by one of these (as in a mail address). A post counts once per
    account, and the case of names does not matter.
    """
    names = F.regexp_extract_all("content", F.lit("(?<![A-Za-z0-9_])@([A-Za-z0-9_]+)"), 1)
    mentions = labelled.where(F.col("content").isNotNull() & F.col("cyberbullying").isNotNull()).select(
        F.explode(F.array_distinct(F.transform(names, F.lower))).alias("account"), "cyberbullying", F.lower("username").alias("author")
    )
    # One row per account and author first, so that a much mentioned account is no hot key.
    label = F.col("cyberbullying")
    by_author = mentions.groupBy("account", "author").agg(
        F.count_if(label == "racism").alias("racism"), F.count_if(label == "sexism").alias("sexism"), F.count("*").alias("mentions")
    )
    abusive = F.col("racism") + F.col("sexism") > 0
    return by_author.groupBy("account").agg(
        F.sum("racism").alias("racism"),
        F.sum("sexism").alias("sexism"),
        F.sum("mentions").alias("mentions"),
        F.count_if(abusive & F.col("author").isNotNull()).alias("authors"),
    ).where(abusive)
