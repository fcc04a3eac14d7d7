"""Getting posts in: raw feed, daily CSV dumps, and the date-partitioned posts table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.functions.dates import day_bounds, dump_file_name, post_day, utc_instant
from postlens.operators import dumps as D
from postlens.operators.cap import cap_per_day
from postlens.operators.dedupe import latest_posts, one_per_key, post_order
from postlens.operators.labelled import day_window_filter
from postlens.schemas import DUMP_HEADER, DUMP_TYPED
from postlens.schemas import POSTS as POSTS_SCHEMA
from postlens.session import new_work_dir
from postlens.sources.dumps import csv_dump_scan, csv_dump_sink
from postlens.sources.sinks import partition_overwrite
from postlens.sources.tables import DUMP_ROWS, POSTS, SCRAPED_POSTS, path_exists, read_partitioned, read_table
from postlens.streaming.batches import BATCH, current_rows

POST_COLUMNS = ("tweet_id", "created_at", "content", "username", "post_date")


# ---- raw feed -------------------------------------------------------------------


def flatten_english(raw: DataFrame, lang: str = "en", by_day: bool = False) -> DataFrame:
    """Raw posts tagged ``lang`` in post shape, one row per id (with ``by_day``, per id and UTC day).

    When re-fetched rows of an id differ, the smallest content, then the
    smallest user name win (nulls last). Empty text becomes null; ``empty_text``
    tells it from a missing one.
    """
    tagged = raw.where(F.col("lang") == F.lit(lang)).select(
        F.col("id").alias("tweet_id"),
        F.col("date").alias("created_at"),
        F.col("content").alias("raw_content"),
        F.col("user.username").alias("username"),
    )
    order = [
        F.col("raw_content").asc_nulls_last(),
        F.col("username").asc_nulls_last(),
        F.col("created_at").asc_nulls_last(),
    ]
    tagged = tagged.withColumn("post_date", post_day("created_at"))
    one = one_per_key(tagged, ["tweet_id", "post_date"] if by_day else ["tweet_id"], order)
    return one.select(
        "tweet_id",
        "created_at",
        F.when(F.col("raw_content") != F.lit(""), F.col("raw_content")).alias("content"),
        "username",
        "post_date",
        F.coalesce(F.col("raw_content") == F.lit(""), F.lit(False)).alias("empty_text"),
    )


def english_posts(spark: SparkSession, root: str) -> DataFrame:
    """Every raw English post, once, in post shape with its UTC day."""
    return flatten_english(read_table(spark, root, SCRAPED_POSTS)).select(*POST_COLUMNS)


def _as_dump(df: DataFrame, *more) -> DataFrame:
    return df.select(
        F.col("created_at").alias(DUMP_HEADER[0]),
        F.col("tweet_id").cast("string").alias(DUMP_HEADER[1]),
        F.col("content").alias(DUMP_HEADER[2]),
        F.col("username").alias(DUMP_HEADER[3]),
        *more,
    )


def collect_day_dump(
    spark: SparkSession,
    root: str,
    day: str = "2022-05-24",
    n: int = 2_000_000,
    out: str | None = None,
    chunk: int = 50_000,
) -> DataFrame:
    """One day's English posts, at most ``n`` newest, written as that day's CSV dump.

    Returns the dump as read back: ``datetime, tweet_id, text, username``.
    """
    out = out or new_work_dir(spark, "dumps")
    raw = day_window_filter(read_table(spark, root, SCRAPED_POSTS), day, ts="date")
    kept = cap_per_day(flatten_english(raw), n)
    path = f"{out}/{dump_file_name(day)}"
    csv_dump_sink(_as_dump(kept), path, chunk=chunk, mode="errorifexists")
    back = csv_dump_scan(spark, path)
    return back.select(
        F.col(DUMP_HEADER[0]).alias("datetime"),
        F.col(DUMP_HEADER[1]).alias("tweet_id"),
        F.col(DUMP_HEADER[2]).alias("text"),
        F.col(DUMP_HEADER[3]).alias("username"),
    )


def collect_period_dumps(
    spark: SparkSession, root: str, first: str = "01-05-2022", last: str = "12-07-2022", n: int = 2_000_000,
    out: str | None = None,
) -> DataFrame:
    """The English posts of each day of a period, at most ``n`` newest a day, in one CSV dump per day.

    ``first`` and ``last`` are written day-first and both included. All days
    are written in one job, as ``<out>/dump=tweet_dump_YYYY-MM-DD``; collecting
    a day again replaces its dump. Returns the dumps as read back.
    """
    start, after = day_bounds(first)[0], day_bounds(last)[1]
    out = out or new_work_dir(spark, "dumps")
    raw = read_table(spark, root, SCRAPED_POSTS).where(
        (F.col("date") >= F.lit(utc_instant(start))) & (F.col("date") < F.lit(utc_instant(after)))
    )
    kept = cap_per_day(flatten_english(raw, by_day=True), n)
    name = F.concat(F.lit("tweet_dump_"), F.date_format("post_date", "yyyy-MM-dd"))
    rows = _as_dump(kept, name.alias("dump")).hint("rebalance", F.col("dump"))
    csv_dump_sink(rows, out, partition_by="dump", mode="overwrite")
    back = csv_dump_scan(spark, out, T.StructType([*DUMP_TYPED.fields, T.StructField("dump", T.StringType())]))
    return back.select(
        F.to_date(F.substring("dump", -10, 10)).alias("dump_day"),
        F.col(DUMP_HEADER[0]).alias("datetime"),
        F.col(DUMP_HEADER[1]).alias("tweet_id"),
        F.col(DUMP_HEADER[2]).alias("text"),
        F.col(DUMP_HEADER[3]).alias("username"),
    ).where((F.col("dump_day") >= start) & (F.col("dump_day") < after))


# ---- posts table ----------------------------------------------------------------


def daily_cap(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """Posts limited to the ``n`` newest per UTC day (ties to the smaller id)."""
    posts = latest_posts(read_table(spark, root, POSTS)).where(F.col("created_at").isNotNull())
    return cap_per_day(posts, n).select(*POST_COLUMNS)


def posts_dedupe(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Rewrite the posts table with each post once, partitioned by ``post_date``.

    Running it on its own output changes nothing.
    """
    target = target or new_work_dir(spark, "posts")
    one = latest_posts(read_table(spark, root, POSTS)).select(*POST_COLUMNS)
    one.write.mode("overwrite").partitionBy("post_date").parquet(target)
    return read_partitioned(spark, target, schema=POSTS_SCHEMA).select(*POST_COLUMNS)


def csv_dump_round_trip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the posts table as quoted daily dumps (one folder per day) and read it back."""
    out = out or new_work_dir(spark, "roundtrip")
    posts = read_table(spark, root, POSTS).where(F.col("created_at").isNotNull())
    rows = _as_dump(posts).withColumn("post_date", post_day(F.col(DUMP_HEADER[0])))
    csv_dump_sink(rows, out, partition_by="post_date", mode="errorifexists")
    schema = csv_dump_schema_with_day()
    back = csv_dump_scan(spark, out, schema=schema)
    return back.select(
        F.col(DUMP_HEADER[1]).alias("tweet_id"),
        F.col(DUMP_HEADER[0]).alias("created_at"),
        F.col(DUMP_HEADER[2]).alias("content"),
        F.col(DUMP_HEADER[3]).alias("username"),
        "post_date",
    )


def csv_dump_schema_with_day() -> T.StructType:
    """The typed dump schema plus the ``post_date`` folder column."""
    return T.StructType(DUMP_TYPED.fields + [T.StructField("post_date", T.DateType())])


# ---- daily dumps ----------------------------------------------------------------


def dump_typed_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every dump row with typed time and id; unreadable fields are null."""
    return D.typed_dump_rows(read_table(spark, root, DUMP_ROWS))


def dump_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Dump rows that fail validation, with the reason, kept beside the load."""
    out = out or new_work_dir(spark, "quarantine")
    bad = D.quarantine(read_table(spark, root, DUMP_ROWS))
    bad.write.mode("overwrite").partitionBy("dump_name").parquet(out)
    return spark.read.schema(bad.schema).parquet(out).select("dump_name", "datetime", "tweet_id", "text", "username", "reason")


def dump_load_report(spark: SparkSession, root: str) -> DataFrame:
    """Per dump: rows, valid, quarantined, posts, repeats and posts outside its day."""
    return D.load_report(read_table(spark, root, DUMP_ROWS))


def dump_bulk_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Validate all dumps, quarantine bad rows, and load valid posts once each.

    The posts table at ``target`` is written partitioned by ``post_date``;
    loading a dump again replaces its own rows, so the table stays the same. Bad rows go to ``<target>_quarantine``.
    """
    return _load_dumps(spark, read_table(spark, root, DUMP_ROWS), target or new_work_dir(spark, "posts"))


def _load_dumps(spark: SparkSession, rows: DataFrame, target: str) -> DataFrame:
    """Add the valid rows to the posts at ``target``, so that loading dumps one by one equals loading them together.

    Each dump has its own partition below every day, and the posts are read with one row per post.
    """
    partition_overwrite(D.quarantine(rows), f"{target}_quarantine", "dump_name")
    partition_overwrite(D.load_posts(rows, by_dump=True).select(*POST_COLUMNS, F.col("dump_name").alias(BATCH)), target, ["post_date", BATCH])
    return current_rows(spark, target, POSTS_SCHEMA, "tweet_id", post_order()).select(*POST_COLUMNS)


def csv_bulk_load(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Load daily dump files (a folder or glob of CSV dumps) into the posts table.

    The files are read as text with their dump names, validated like the
    ``dump_rows`` table, bad rows go to ``<target>_quarantine``, and each
    valid post is merged into the posts already there.
    """
    from postlens.sources.dumps import csv_dump_rows

    rows = csv_dump_rows(spark, path)
    return _load_dumps(spark, rows, target)


def merge_posts(spark: SparkSession, incoming: DataFrame, target: str) -> int:
    """Upsert posts into the table at ``target``; rows already there always win.

    Only days that gain rows are rewritten. The new rows and the kept rows of
    those days are staged first, because a table cannot be overwritten while
    it is being read. Returns the number of rows added.
    """
    existing = read_partitioned(spark, target, schema=POSTS_SCHEMA)
    fresh = incoming.join(existing.select("tweet_id"), "tweet_id", "left_anti").select(*POST_COLUMNS)
    stage = f"{target}_merge_{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%d%H%M%S%f')}"
    fresh.write.mode("errorifexists").parquet(stage)
    added = spark.read.schema(POSTS_SCHEMA).parquet(stage)
    n = added.count()
    if n == 0:
        return 0
    days = added.select("post_date").distinct()
    kept = existing.join(F.broadcast(days), existing["post_date"].eqNullSafe(days["post_date"]), "left_semi")
    rewrite = f"{stage}_days"
    kept.select(*POST_COLUMNS).unionByName(added.select(*POST_COLUMNS)).write.mode("errorifexists").partitionBy(
        "post_date"
    ).parquet(rewrite)
    partition_overwrite(read_partitioned(spark, rewrite, schema=POSTS_SCHEMA).select(*POST_COLUMNS), target)
    return n


def posts_merge(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Upsert valid dump rows into the posts table without duplicating posts.

    If there is no table at ``target`` yet, the posts table is first written there
    once per post (as :func:`posts_dedupe` does). The dump rows are then merged into it:
    only days that gain rows are rewritten, and merging them again changes nothing.
    """
    target = target or new_work_dir(spark, "posts")
    if not path_exists(spark, f"{target}/_SUCCESS"):
        posts_dedupe(spark, root, target=target)
    incoming = D.load_posts(read_table(spark, root, DUMP_ROWS))
    merge_posts(spark, incoming, target)
    return read_partitioned(spark, target, schema=POSTS_SCHEMA).select(*POST_COLUMNS)
