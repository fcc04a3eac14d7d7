"""Jobs that train the three heads on hand-labelled posts and label with them."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import training as TR
from postlens.operators.dedupe import latest_posts
from postlens.schemas import HEADS
from postlens.session import cut_lineage, new_work_dir
from postlens.sources.tables import LABELLED_POSTS, POSTS, read_partitioned, read_table


def train_heads(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Fit, save (to ``<out>/<head>``) and evaluate one model per head."""
    labelled = read_table(spark, root, LABELLED_POSTS)
    report = []
    for head in HEADS:
        examples = cut_lineage(TR.clean_examples(labelled, head))
        train, test = TR.split(examples)
        majority = TR.majority_label(train)
        TR.fit_head(train, head).write().overwrite().save(f"{out}/{head}")
        # A freshly fitted model holds on to the session, which cannot be sent to tasks once it has observed a query.
        scored = PipelineModel.load(f"{out}/{head}").transform(test)
        stats = scored.agg(
            F.count("*").alias("n"),
            F.count_if(F.col("label_index") == F.lit(majority)).alias("maj"),
            F.count_if(F.col(f"{head}_index") == F.col("label_index")).alias("hit"),
        ).first()
        n_train = train.count()
        n = stats.n or 0
        report.append(
            (head, int(n_train), int(n), (stats.maj / n) if n else None, (stats.hit / n) if n else None)
        )
    return spark.createDataFrame(
        report, "head string, n_train bigint, n_test bigint, majority_accuracy double, accuracy double"
    )


def classifier_train(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Train and save one classifier per head; report held-out accuracy against the majority class."""
    return train_heads(spark, root, out or new_work_dir(spark, "heads"))


def label_with_trained_heads(spark: SparkSession, root: str, models: str | None = None, target: str | None = None) -> DataFrame:
    """Label every post with heads trained on the hand-labelled posts.

    Trains and saves the heads (unless ``models`` points at saved ones),
    labels one row per post, and writes the labels partitioned by ``post_date``.
    """
    if models is None:
        models = new_work_dir(spark, "heads")
        train_heads(spark, root, models)
    target = target or new_work_dir(spark, "trained_labels")
    df = latest_posts(read_table(spark, root, POSTS)).select("tweet_id", "content", "post_date")
    for head in HEADS:
        df = TR.apply_head(PipelineModel.load(f"{models}/{head}"), df, head)
    df = df.select("tweet_id", *HEADS, "post_date")
    df.write.mode("overwrite").partitionBy("post_date").parquet(target)
    return read_partitioned(spark, target, schema=df.schema)
