"""Label trends over calendar days, as charted in the project's report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import labelled as L
from postlens.operators import trends as T
from postlens.operators.dedupe import latest_days
from postlens.sources.tables import POSTS, SENTIMENT, read_table

PERIOD = ("2022-05-01", "2022-07-12")


def _labelled(spark: SparkSession, root: str, since=None) -> DataFrame:
    return L.labelled_posts(read_table(spark, root, POSTS), read_table(spark, root, SENTIMENT), since=since)


def label_combination_counts(spark: SparkSession, root: str, start: str = "2022-05-01", end: str = "2022-05-31") -> DataFrame:
    """Labelled posts for each of the 36 label combinations over a date range."""
    return T.label_combination_counts(L.date_range_filter(_labelled(spark, root, since=start), start, end))


def label_share(spark: SparkSession, root: str, start: str = PERIOD[0], end: str = PERIOD[1]) -> DataFrame:
    """Count and percentage of each label of each head over the collection period."""
    return T.label_share(L.date_range_filter(_labelled(spark, root, since=start), start, end))


def emotion_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily count and share of each emotion."""
    return T.emotion_daily(_labelled(spark, root))


def label_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily count and share of every label of all three heads."""
    return T.label_daily(_labelled(spark, root))


def emotion_day_over_day(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day change of each emotion's count and share."""
    return T.emotion_day_over_day(emotion_daily(spark, root))


def emotion_spike(spark: SparkSession, root: str, days: int = 7, k: int = 1) -> DataFrame:
    """Per emotion, the days whose share most exceeds the trailing week's mean."""
    return T.emotion_spike(emotion_daily(spark, root), days=days, k=k)


def spike_drilldown(spark: SparkSession, root: str, emotion: str = "fear", days: int = 7, limit: int = 15) -> DataFrame:
    """Posts carrying an emotion on that emotion's spike day."""
    labelled = _labelled(spark, root)
    return T.spike_drilldown(labelled, T.emotion_daily(labelled), emotion=emotion, days=days, limit=limit)


def emotion_trend_report(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """The daily emotion trend table with change, baseline and spike flag."""
    return T.emotion_trend_report(emotion_daily(spark, root), days=days)


def daily_volume(spark: SparkSession, root: str) -> DataFrame:
    """Posts per UTC day, each post counted once."""
    return T.daily_volume(latest_days(read_table(spark, root, POSTS)))


def label_spike(spark: SparkSession, root: str, days: int = 7, k: int = 1) -> DataFrame:
    """Per head and label, the days whose share most exceeds the trailing week's mean.

    The emotion spike generalised to sarcasm and cyberbullying labels, for
    spotting days when, say, racism labels surge.
    """
    return T.emotion_spike(label_daily(spark, root), days=days, k=k, key=["head", "label"])


def spike_terms(spark: SparkSession, root: str, days: int = 7, top: int = 20) -> DataFrame:
    """Per emotion, the words that explain its spike day."""
    labelled = _labelled(spark, root)
    return T.spike_terms(labelled, T.emotion_daily(labelled), days=days, top=top)


def cyberbullying_targets(spark: SparkSession, root: str) -> DataFrame:
    """The accounts that racist and sexist posts are aimed at."""
    return L.abuse_targets(_labelled(spark, root))
