"""Compare Spark results with DuckDB SQL over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("scraped_posts", "dump_rows", "posts", "sentiment", "post_vectors", "labelled_posts", "head_weights",
          "encoder_tokens", "neural_layers")


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = f"{root}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm_value(v):
    import datetime as dt

    if v is None:
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm_value(v.item())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    import datetime as dt

    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(frame: pd.DataFrame, columns=None) -> list[tuple]:
    cols = list(columns or frame.columns)
    out = []
    for rec in frame[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(None if (not isinstance(x, (list, tuple)) and not hasattr(x, "__len__") and pd.isna(x)) else x) for x in rec))
    return out


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    recs = []
    for r in df.collect():
        recs.append(tuple(_norm_value(r[c]) for c in cols))
    return cols, recs


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same(df, expected: pd.DataFrame, ordered: bool = False) -> None:
    cols, got = spark_rows(df)
    want = rows_of(expected, cols)
    if not ordered:
        got = sorted(got, key=_sort_key)
        want = sorted(want, key=_sort_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (a, b) in enumerate(zip(got, want)):
        assert a == b, f"row {i} differs:\n spark  {a}\n duckdb {b}"


def stop_at_call(monkeypatch, module, name: str, call: int) -> None:
    """Make ``module.name`` raise at its ``call``-th use, as a job that is stopped half way."""
    real, calls = getattr(module, name), []

    def counted(*args, **kwargs):
        calls.append(1)
        if len(calls) == call:
            raise InterruptedError(name)
        return real(*args, **kwargs)

    monkeypatch.setattr(module, name, counted)
