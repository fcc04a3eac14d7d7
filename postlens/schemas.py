"""Table schemas and label domains shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Label lists of the three heads, in the order that breaks score ties.
EMOTIONS = ("sadness", "joy", "love", "anger", "fear", "surprise")
SARCASM = ("normal", "sarcasm")
CYBERBULLYING = ("neutral", "racism", "sexism")

HEADS = {
    "emotion": EMOTIONS,
    "sarcasm": SARCASM,
    "cyberbullying": CYBERBULLYING,
}

# Column order of a daily CSV dump and its header line.
DUMP_HEADER = ("Datetime", "Tweet Id", "Text", "Username")

POSTS = T.StructType(
    [
        T.StructField("tweet_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("content", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("post_date", T.DateType()),
    ]
)

SENTIMENT = T.StructType(
    [
        T.StructField("tweet_id", T.LongType()),
        T.StructField("emotion", T.StringType()),
        T.StructField("sarcasm", T.StringType()),
        T.StructField("cyberbullying", T.StringType()),
        T.StructField("scored_at", T.TimestampType()),
        T.StructField("post_date", T.DateType()),
    ]
)

RAW_POST = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("date", T.TimestampType()),
        T.StructField("content", T.StringType()),
        T.StructField("user", T.StructType([T.StructField("username", T.StringType())])),
        T.StructField("lang", T.StringType()),
    ]
)

# A daily dump read back with types: the CSV header names, typed.
DUMP_TYPED = T.StructType(
    [
        T.StructField("Datetime", T.TimestampType()),
        T.StructField("Tweet Id", T.LongType()),
        T.StructField("Text", T.StringType()),
        T.StructField("Username", T.StringType()),
    ]
)

POINTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("value", T.ArrayType(T.DoubleType())),
    ]
)

CLUSTERS = T.StructType(
    [
        T.StructField("point", T.LongType()),
        T.StructField("component", T.LongType()),
        T.StructField("role", T.StringType()),
    ]
)


def check_label(head: str, value: str | None) -> None:
    """Raise ValueError when ``value`` is not a label of ``head``.

    Filters on labels must name a real label: a misspelt filter would silently
    match nothing.
    """
    if value is None:
        return
    if head not in HEADS:
        raise ValueError(f"unknown head {head!r}")
    if value not in HEADS[head]:
        raise ValueError(f"{value!r} is not a {head} label; expected one of {HEADS[head]}")
