"""Vector and annotation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def euclidean_distance(a: Column | str, b: Column | str) -> Column:
    """L2 distance between two equal-length vector columns, in double precision."""
    diffs = F.zip_with(_col(a).cast("array<double>"), _col(b).cast("array<double>"), lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(diffs, F.lit(0.0).cast("double"), lambda acc, v: acc + v))


def vector_xy(vec: Column | str) -> tuple[Column, Column]:
    """Elements 0 and 1 of a vector, as plot coordinates."""
    col = _col(vec)
    return F.get(col, 0).cast("double"), F.get(col, 1).cast("double")


def first_label(annotations: Column | str) -> Column:
    """``result`` of the first annotation; null for a null or empty array."""
    return F.get(_col(annotations).getField("result"), 0)


def first_embedding(annotations: Column | str) -> Column:
    """``embeddings`` of the first annotation; null for a null or empty array."""
    return F.get(_col(annotations), 0).getField("embeddings")
