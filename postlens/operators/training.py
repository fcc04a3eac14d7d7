"""Training text classifiers for the three heads on hand-labelled posts.

Each head is a Spark ML pipeline: tokens (runs of letters or digits,
lower-cased), hashed binary bag of words, multinomial logistic regression.
Training is distributed (one aggregation per optimiser step) and the fitted
pipeline is saved so later jobs can load it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import TOKEN_PATTERN
from postlens.schemas import HEADS

FEATURES = 1 << 12


def clean_examples(labelled: DataFrame, head: str) -> DataFrame:
    """Usable examples of one head: ``example_id, content, label, label_index``.

    Labels are trimmed and lower-cased; rows with no text or a label outside
    the head's list are dropped, and identical rows count once.
    """
    labels = HEADS[head]
    clean = labelled.where(F.col("head") == F.lit(head)).select(
        "example_id", "content", F.lower(F.trim("label")).alias("label")
    )
    clean = clean.where(F.col("content").isNotNull() & F.col("label").isin(*labels)).distinct()
    index = F.array_position(F.array(*[F.lit(x) for x in labels]), F.col("label")) - F.lit(1)
    return clean.withColumn("label_index", index.cast("double"))


def split(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every fifth example (by id) is held out for testing."""
    held = F.pmod(F.col("example_id"), F.lit(5)) == F.lit(0)
    return examples.where(~held), examples.where(held)


def head_pipeline(head: str, text_col: str = "content") -> Pipeline:
    """Unfitted pipeline for one head; its prediction column is ``<head>_index``."""
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol=text_col, outputCol=f"_{head}_tokens", pattern=TOKEN_PATTERN, gaps=False),
            HashingTF(inputCol=f"_{head}_tokens", outputCol=f"_{head}_features", numFeatures=FEATURES, binary=True),
            LogisticRegression(
                featuresCol=f"_{head}_features",
                labelCol="label_index",
                predictionCol=f"{head}_index",
                probabilityCol=f"_{head}_probability",
                rawPredictionCol=f"_{head}_raw",
                maxIter=50,
                regParam=0.1,
                family="multinomial",
            ),
        ]
    )


def fit_head(train: DataFrame, head: str) -> PipelineModel:
    """The fitted pipeline of one head. Without examples, it gives every text the head's first label."""
    if not train.count():
        first = [("", 0.0)]
        train = train.sparkSession.createDataFrame(first, "content string, label_index double")
    return head_pipeline(head).fit(train)


def majority_label(train: DataFrame) -> float:
    """Index of the most frequent training label; ties go to the earlier label."""
    row = train.groupBy("label_index").count().orderBy(F.desc("count"), F.asc("label_index")).first()
    return float(row.label_index) if row else 0.0


def apply_head(model: PipelineModel, df: DataFrame, head: str, text_col: str = "content") -> DataFrame:
    """Add the head's label column; null text gives a null label."""
    labels = HEADS[head]
    src = F.col(text_col)
    tmp = df.withColumn("_text", F.coalesce(src, F.lit("")))
    stages = model.stages
    stages[0].setInputCol("_text")
    out = model.transform(tmp)
    label = F.element_at(F.array(*[F.lit(x) for x in labels]), F.col(f"{head}_index").cast("int") + 1)
    out = out.withColumn(head, F.when(src.isNotNull(), label))
    drop = [c for c in out.columns if c.startswith(f"_{head}_") or c in ("_text", f"{head}_index")]
    return out.drop(*drop)
