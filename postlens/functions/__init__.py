"""Column expressions used across the jobs; all run JVM-side."""

from postlens.functions.dates import day_bounds, post_day, utc_instant
from postlens.functions.fields import dump_day, parse_dump_time, parse_tweet_id, validation_reason
from postlens.functions.text import signed_buckets, token_codes, tokens
from postlens.functions.vectors import euclidean_distance, first_embedding, first_label, vector_xy

__all__ = [
    "day_bounds",
    "dump_day",
    "euclidean_distance",
    "first_embedding",
    "first_label",
    "parse_dump_time",
    "parse_tweet_id",
    "post_day",
    "signed_buckets",
    "token_codes",
    "tokens",
    "utc_instant",
    "validation_reason",
    "vector_xy",
]
