"""Stored-label bookkeeping jobs against DuckDB SQL."""

from __future__ import annotations

import pytest

from postlens.plans import expected_sql as R
from postlens.plans import runs
from tests.oracle import assert_same, duck

CASES = [
    (runs.current_labels, R.CURRENT_LABELS_SQL),
    (runs.scoring_runs, R.SCORING_RUNS_SQL),
    (runs.rescore_changes, R.RESCORE_CHANGES_SQL),
    (runs.label_coverage_daily, R.LABEL_COVERAGE_DAILY_SQL),
    (runs.unscored_posts, R.UNSCORED_POSTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001, sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(odd, sql))
