"""Jobs over stored labels: current labels, runs, re-scores, coverage, gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import runs as R
from postlens.operators.dedupe import current_labels as resolve_labels
from postlens.operators.dedupe import latest_days, latest_posts
from postlens.sources.tables import POSTS, SENTIMENT, read_table


def current_labels(spark: SparkSession, root: str) -> DataFrame:
    """One current label row per post: the latest scoring wins."""
    return resolve_labels(read_table(spark, root, SENTIMENT))


def scoring_runs(spark: SparkSession, root: str) -> DataFrame:
    """Past labelling runs: rows, posts, orphans and the post days covered."""
    return R.scoring_runs(read_table(spark, root, SENTIMENT), latest_days(read_table(spark, root, POSTS)))


def rescore_changes(spark: SparkSession, root: str) -> DataFrame:
    """Posts whose labels changed between their earliest and latest run."""
    return R.rescore_changes(read_table(spark, root, SENTIMENT))


def label_coverage_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day: posts, scored and unscored, to plan backfills."""
    return R.label_coverage_daily(latest_days(read_table(spark, root, POSTS)), read_table(spark, root, SENTIMENT))


def unscored_posts(spark: SparkSession, root: str) -> DataFrame:
    """Posts that have no stored labels yet."""
    return R.unscored_posts(latest_posts(read_table(spark, root, POSTS)), read_table(spark, root, SENTIMENT))
