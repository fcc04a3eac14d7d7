"""Hashed encoder and linear heads against DuckDB SQL."""

from __future__ import annotations

import pytest
from postlens.plans import expected_sql as R
from tests.oracle import assert_same, duck


def test_token_rules(spark):
    from postlens.functions.text import tokens

    # Made-up text with mixed case, punctuation, digits, another script and an emoji.
    df = spark.createDataFrame([("Héllo, WORLD_x 12 日本語 😀 a-b",), ("",), (None,)], "t string")
    got = [r[0] for r in df.select(tokens("t")).collect()]
    assert got == [["héllo", "world", "x", "12", "日本語", "a", "b"], [], None]


def _labels(spark, root):
    sql = R.TOKEN_COUNTS_CTE + """
    SELECT p.tweet_id,
      max(b.label) FILTER (WHERE b.head = 'emotion') AS emotion,
      max(b.label) FILTER (WHERE b.head = 'sarcasm') AS sarcasm,
      max(b.label) FILTER (WHERE b.head = 'cyberbullying') AS cyberbullying,
      CAST(timezone('UTC', p.created_at) AS DATE) AS post_date
    FROM p LEFT JOIN best b ON b.tweet_id = p.tweet_id
    WHERE CAST(timezone('UTC', p.created_at) AS DATE) BETWEEN DATE '{lo}' AND DATE '{hi}'
    GROUP BY p.tweet_id, p.created_at
    """
    return sql
