"""Vector export jobs against DuckDB SQL."""

from __future__ import annotations

import pytest

from postlens.plans import expected_sql as R
from postlens.plans import vectors
from tests.oracle import assert_same, duck, stop_at_call


def test_export_matches_expected_sql(spark, sf001, scratch):
    assert_same(vectors.embedding_export(spark, sf001, out=scratch), duck(sf001, R.EMBEDDING_EXPORT_SQL))


def test_backfill_matches_and_resumes(spark, sf001, scratch, monkeypatch):
    with monkeypatch.context() as m, pytest.raises(InterruptedError):
        stop_at_call(m, vectors, "embeddings_sink", 4)
        vectors.embedding_backfill(spark, sf001, out=scratch)
    full = vectors.embedding_backfill(spark, sf001, out=scratch)
    assert_same(full, duck(sf001, R.EMBEDDING_BACKFILL_SQL))


def test_export_odd_rows(spark, odd, scratch):
    assert_same(vectors.embedding_export(spark, odd, out=scratch), duck(odd, R.EMBEDDING_EXPORT_SQL))
