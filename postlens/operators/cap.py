"""Keep at most ``n`` rows per day, the newest, without ranking whole days in one task.

A plain ``row_number`` over each day would send a day's rows to one task,
and one day may hold a large share of all rows. Instead:

1. Count rows per (day, second). This combines map-side and yields at most
   86,400 small rows per day.
2. Per day, walk the seconds from the newest and find the boundary second
   where the running count reaches ``n``, with how many of its rows still fit.
3. Keep every row newer than its day's boundary second; rank only the rows of
   the boundary second itself (one second of posts) to fill the rest. Days
   with at most ``n`` rows have no boundary and keep everything.

The result is exact; ties on time go to the smaller key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cap_per_day(df: DataFrame, n: int, day: str = "post_date", ts: str = "created_at", key: str = "tweet_id") -> DataFrame:
    """Rows of ``df`` (non-null ``ts``) limited to the ``n`` newest per ``day``."""
    if n < 0:
        raise ValueError("n must be >= 0")
    if n == 0:
        return df.limit(0)
    sec = F.floor(F.unix_micros(F.col(ts)) / F.lit(1_000_000)).alias("_sec")
    rows = df.where(F.col(ts).isNotNull()).withColumn("_sec", sec)
    hist = rows.groupBy(day, "_sec").agg(F.count("*").alias("_n"))
    newest_first = Window.partitionBy(day).orderBy(F.col("_sec").desc()).rowsBetween(Window.unboundedPreceding, 0)
    walked = hist.withColumn("_upto", F.sum("_n").over(newest_first))
    # The boundary second: the newest second whose running count reaches n.
    cuts = (
        walked.where((F.col("_upto") >= F.lit(n)) & (F.col("_upto") - F.col("_n") < F.lit(n)))
        .select(day, F.col("_sec").alias("_cut"), (F.lit(n) - (F.col("_upto") - F.col("_n"))).alias("_room"))
    )
    # One row per day over the cap: the table grows with the number of days,
    # not with the rows, so the join below is a broadcast-sized lookup.
    marked = rows.join(F.broadcast(cuts), day, "left")
    keep_all = marked.where(F.col("_cut").isNull() | (F.col("_sec") > F.col("_cut")))
    edge = marked.where(F.col("_sec") == F.col("_cut"))
    rank = Window.partitionBy(day).orderBy(F.col(ts).desc(), F.col(key).asc())
    edge_kept = edge.withColumn("_r", F.row_number().over(rank)).where(F.col("_r") <= F.col("_room")).drop("_r")
    cols = df.columns
    return keep_all.select(*cols).unionByName(edge_kept.select(*cols))
