"""Trained heads: held-out accuracy against the majority class."""

from __future__ import annotations

from pyspark.sql import Observation
from pyspark.sql import functions as F

from postlens.plans import training
from postlens.schemas import HEADS


def test_heads_beat_majority_at_larger_scale(spark, data_dir, scratch):
    report = {r.head: r for r in training.classifier_train(spark, f"{data_dir}/sf0.1", out=f"{scratch}/m").collect()}
    assert set(report) == set(HEADS)
    for head, r in report.items():
        assert r.n_train > 0 and r.n_test > 0
        assert r.accuracy >= r.majority_accuracy + 0.10, (head, r.accuracy, r.majority_accuracy)


def test_labels_every_post(spark, sf001, scratch):
    out = training.label_with_trained_heads(spark, sf001, target=f"{scratch}/l")
    rows = out.collect()
    assert len(rows) == len({r.tweet_id for r in rows})
    from postlens.operators.dedupe import latest_posts
    from postlens.sources.tables import read_table

    posts = latest_posts(read_table(spark, sf001, "posts"))
    assert len(rows) == posts.count()
    nulls = {r.tweet_id for r in posts.where(F.col("content").isNull()).collect()}
    for r in rows:
        if r.tweet_id in nulls:
            assert r.emotion is None and r.sarcasm is None and r.cyberbullying is None
        else:
            assert r.emotion in HEADS["emotion"] and r.sarcasm in HEADS["sarcasm"]
            assert r.cyberbullying in HEADS["cyberbullying"]


def test_trains_after_an_observed_query(spark, tiny, scratch):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get == {"n": 3}
    assert {r["head"] for r in training.classifier_train(spark, tiny, out=f"{scratch}/m").collect()} == set(HEADS)
