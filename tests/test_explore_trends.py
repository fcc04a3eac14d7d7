"""Exploration and trend jobs against their DuckDB SQL."""

from __future__ import annotations

import pytest

from postlens.plans import explore, trends
from postlens.plans import expected_sql as R
from tests.oracle import assert_same, duck

CASES = [
    (explore.sentiment_join, R.SENTIMENT_JOIN_SQL, False),
    (explore.racism_sample, R.RACISM_SAMPLE_SQL, True),
    (explore.fear_week_export, R.FEAR_WEEK_EXPORT_SQL, False),
    (trends.label_combination_counts, R.LABEL_COMBINATION_COUNTS_SQL, False),
    (trends.label_share, R.LABEL_SHARE_SQL, False),
    (trends.label_daily, R.LABEL_DAILY_SQL, False),
    (trends.emotion_daily, R.EMOTION_DAILY_SQL, False),
    (trends.emotion_day_over_day, R.EMOTION_DAY_OVER_DAY_SQL, False),
    (trends.emotion_spike, R.EMOTION_SPIKE_SQL, False),
    (trends.spike_drilldown, R.SPIKE_DRILLDOWN_SQL, True),
    (trends.emotion_trend_report, R.EMOTION_TREND_REPORT_SQL, False),
    (trends.daily_volume, R.DAILY_VOLUME_SQL, False),
    (trends.label_spike, R.LABEL_SPIKE_SQL, False),
    (trends.spike_terms, R.SPIKE_TERMS_SQL, False),
    (trends.cyberbullying_targets, R.CYBERBULLYING_TARGETS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf001, job, sql, ordered):
    assert_same(job(spark, sf001), duck(sf001, sql), ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES[:6] + CASES[-2:], ids=[c[0].__name__ for c in CASES[:6] + CASES[-2:]])
def test_odd_rows(spark, odd, job, sql, ordered):
    assert_same(job(spark, odd), duck(odd, sql), ordered=ordered)


def test_unknown_label_is_an_error(spark, sf001):
    with pytest.raises(ValueError):
        explore.racism_sample(spark, sf001, cyberbullying="Racism")


def test_fear_spike_day(spark, sf001):
    rows = {r.emotion: r.post_date.isoformat() for r in trends.emotion_spike(spark, sf001).collect()}
    assert rows["fear"] == "2022-05-24"


def test_shares_sum_to_one(spark, sf001):
    from pyspark.sql import functions as F

    sums = trends.emotion_daily(spark, sf001).groupBy("post_date").agg(F.sum("share").alias("s")).collect()
    assert sums and all(abs(r.s - 1.0) < 1e-9 for r in sums)
