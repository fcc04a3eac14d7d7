"""Running a user-supplied model over a table (batched, loaded once per worker).

The model is a Python object the user hands over through a loader function;
it is applied with ``predict_batch_udf``, which feeds it NumPy batches through
Arrow and caches the loaded model in each Python worker.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def model_inference(
    df: DataFrame,
    make_predict_fn: Callable[[], Callable],
    input_col: str,
    return_type: T.DataType,
    output_col: str = "prediction",
    batch_size: int = 1024,
    input_shape: list[int] | None = None,
) -> DataFrame:
    """Add ``output_col`` = the model's output for each row of ``input_col``.

    ``make_predict_fn`` is called once per Python worker and returns the
    batch function. Rows whose input is null get a null output without
    reaching the model.
    """
    predict = predict_batch_udf(
        make_predict_fn,
        return_type=return_type,
        batch_size=batch_size,
        input_tensor_shapes=[input_shape] if input_shape else None,
    )
    src = F.col(input_col)
    safe = F.coalesce(src, F.array_repeat(F.lit(0.0).cast("float"), F.lit(input_shape[0] if input_shape else 0)))
    return df.withColumn(output_col, F.when(src.isNotNull(), predict(safe)))


class LinearModel:
    """A linear scorer: per output group, a (labels x dim) weight matrix."""

    def __init__(self, groups: dict[str, np.ndarray]):
        self.groups = {k: np.asarray(v, dtype=np.float64) for k, v in groups.items()}

    def save(self, spark: SparkSession, path: str) -> str:
        """Write the weights to ``path``, on any file system that Spark reaches."""
        rows = [(name, w.tolist()) for name, w in self.groups.items()]
        spark.createDataFrame(rows, "name string, weights array<array<double>>").coalesce(1).write.parquet(path)
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Read a saved model: one row per output group."""
        return cls({r.name: np.array(r.weights) for r in spark.read.parquet(path).collect()})

    def predict(self, x: np.ndarray) -> dict[str, np.ndarray]:
        return {name: x @ w.T for name, w in self.groups.items()}


def linear_model_loader(model: LinearModel) -> Callable[[], Callable]:
    """A ``make_predict_fn`` for a :class:`LinearModel`, whose weights travel with the function."""
    groups = model.groups

    def make_predict_fn():
        def predict(x: np.ndarray) -> dict[str, np.ndarray]:
            return {name: x.astype(np.float64) @ w.T for name, w in groups.items()}

        return predict

    return make_predict_fn


def scores_struct(groups: dict[str, np.ndarray]) -> T.StructType:
    """Return type for a :class:`LinearModel`: one ``array<double>`` per group."""
    return T.StructType([T.StructField(name, T.ArrayType(T.DoubleType())) for name in groups])


def expand_struct(col: str, fields: list[str]) -> list[Column]:
    return [F.col(col).getField(f).alias(f) for f in fields]
