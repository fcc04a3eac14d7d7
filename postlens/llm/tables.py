"""Tables that an operator writes once and reads several times."""

from __future__ import annotations

from pyspark.sql import DataFrame

from postlens.session import new_work_dir


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` as Parquet in a new folder under the shared ``spark.checkpoint.dir``, read back with the same schema.

    The rows are computed once, later steps read only the columns they need,
    and losing an executor loses none of them. The folder lives as long as
    the checkpoint folder's other contents.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
