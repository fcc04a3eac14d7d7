"""Small projections, filters and helpers used by the jobs and by users directly."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.operators.labelled import date_range_filter


def post_project(raw: DataFrame) -> DataFrame:
    """A raw post flattened to time, id, text and user name."""
    return raw.select(
        F.col("date").alias("created_at"),
        F.col("id").alias("tweet_id"),
        F.col("content"),
        F.col("user.username").alias("username"),
    )


def lang_filter(df: DataFrame, lang: str = "en", col: str = "lang") -> DataFrame:
    """Posts tagged exactly ``lang`` by the service (no language detection)."""
    return df.where(F.col(col) == F.lit(lang))


def date_eq_filter(df: DataFrame, day, ts: str = "created_at") -> DataFrame:
    """Posts of one UTC calendar day."""
    return date_range_filter(df, day, day, ts=ts)


def drop_null_text(df: DataFrame, col: str = "content") -> DataFrame:
    """Rows whose text is not null."""
    return df.na.drop(subset=[col])


def vector_dim_filter(df: DataFrame, dim: int = 256, col: str = "value") -> DataFrame:
    """Vectors of exactly ``dim`` non-null elements."""
    return df.where(F.col(col).isNotNull() & (F.size(col) == F.lit(dim)) & F.forall(col, lambda x: x.isNotNull()))


def points_project(df: DataFrame, id_col: str, vec_col: str) -> DataFrame:
    """Any table as typed clustering points ``(id bigint, value array<double>)``."""
    return df.select(F.col(id_col).cast("long").alias("id"), F.col(vec_col).cast("array<double>").alias("value"))


def slice_count(df: DataFrame) -> int:
    """Number of rows in a selection (one aggregation)."""
    return int(df.agg(F.count(F.lit(1)).alias("n")).first().n)


ANNOTATION = T.ArrayType(
    T.StructType([T.StructField("result", T.StringType()), T.StructField("embeddings", T.ArrayType(T.FloatType()))])
)


class DocumentAssembler(Transformer, HasInputCol, HasOutputCol):
    """Wrap each text as a one-element annotation array ``[{result: text, embeddings: null}]``.

    Null text gives an empty array, so ``first_label`` of it is null.
    """

    def __init__(self, inputCol: str = "content", outputCol: str = "document"):
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol)

    def _transform(self, df: DataFrame) -> DataFrame:
        text = F.col(self.getInputCol())
        one = F.array(F.struct(text.alias("result"), F.lit(None).cast("array<float>").alias("embeddings")))
        return df.withColumn(self.getOutputCol(), F.when(text.isNotNull(), one).otherwise(F.array().cast(ANNOTATION)))


def document_assemble(df: DataFrame, input_col: str = "content", output_col: str = "document") -> DataFrame:
    return DocumentAssembler(inputCol=input_col, outputCol=output_col).transform(df)
