"""Raw feed, dump and posts-table jobs against DuckDB SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from postlens.operators.cap import cap_per_day
from postlens.plans import ingest
from postlens.plans import expected_sql as R
from tests.oracle import assert_same, duck

CASES = [
    (ingest.english_posts, R.ENGLISH_POSTS_SQL),
    (ingest.collect_day_dump, R.COLLECT_DAY_DUMP_SQL),
    (ingest.daily_cap, R.DAILY_CAP_SQL),
    (ingest.posts_dedupe, R.POSTS_DEDUPE_SQL),
    (ingest.csv_dump_round_trip, R.CSV_DUMP_ROUND_TRIP_SQL),
    (ingest.dump_typed_scan, R.DUMP_TYPED_SCAN_SQL),
    (ingest.dump_quarantine, R.DUMP_QUARANTINE_SQL),
    (ingest.dump_load_report, R.DUMP_LOAD_REPORT_SQL),
    (ingest.dump_bulk_load, R.DUMP_BULK_LOAD_SQL),
    (ingest.posts_merge, R.POSTS_MERGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001, sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(odd, sql))


def test_cap_matches_brute_force_with_ties(spark):
    # Made-up posts over two days.
    base = dt.datetime(2022, 5, 1, 12, 0, 0, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(200):
        # Many rows share a second and some share an exact instant, to test ties.
        ts = base + dt.timedelta(seconds=i // 7, microseconds=(i % 3) * 10)
        rows.append((1000 - i, ts, dt.date(2022, 5, 1 + (i % 2))))
    df = spark.createDataFrame(rows, "tweet_id long, created_at timestamp, post_date date")
    for n in (0, 1, 5, 37, 100, 500):
        got = sorted(r.tweet_id for r in cap_per_day(df, n).collect())
        want = []
        for day in {r[2] for r in rows}:
            group = sorted((r for r in rows if r[2] == day), key=lambda r: (-r[1].timestamp(), r[0]))
            want += [r[0] for r in group[:n]]
        assert got == sorted(want), n


def test_round_trip_keeps_every_character(spark, scratch):
    from postlens.sources.dumps import csv_dump_scan, csv_dump_sink

    # Made-up post texts covering the awkward CSV cases.
    texts = ["plain", 'say "hi", ok', "l1\nl2", "a\r\nb", "", "  pad  ", "back\\", "emoji 😀", "c,d", None]
    ts = dt.datetime(2022, 5, 1, 1, 2, 3, 456789, tzinfo=dt.timezone.utc)
    rows = [(ts, str(i), t, "u") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "Datetime timestamp, `Tweet Id` string, Text string, Username string")
    csv_dump_sink(df, f"{scratch}/d.csv", chunk=3)
    back = {r["Tweet Id"]: r for r in csv_dump_scan(spark, f"{scratch}/d.csv").collect()}
    assert len(back) == len(texts)
    for i, t in enumerate(texts):
        assert back[i]["Text"] == (t or None)
        assert back[i]["Datetime"].replace(tzinfo=None) == dt.datetime(2022, 5, 1, 1, 2, 3)


def test_bulk_load_rerun_is_a_no_op(spark, sf001, scratch):
    first = sorted(tuple(r) for r in ingest.dump_bulk_load(spark, sf001, target=f"{scratch}/p").collect())
    again = sorted(tuple(r) for r in ingest.dump_bulk_load(spark, sf001, target=f"{scratch}/p").collect())
    assert first == again


def test_merge_twice_changes_nothing(spark, sf001, scratch):
    from postlens.operators import dumps as D
    from postlens.sources.tables import read_table

    target = f"{scratch}/m"
    first = sorted(tuple(r) for r in ingest.posts_merge(spark, sf001, target=target).collect())
    added = ingest.merge_posts(spark, D.load_posts(read_table(spark, sf001, "dump_rows")), target)
    assert added == 0
    from postlens.sources.tables import read_partitioned

    again = sorted(tuple(r) for r in read_partitioned(spark, target).select(*ingest.POST_COLUMNS).collect())
    assert first == again


def test_merge_adds_new_posts_and_keeps_existing(spark, scratch):
    # Made-up posts: id 1 exists already, id 2 is new.
    existing = spark.createDataFrame(
        [(1, dt.datetime(2022, 5, 1, 1, tzinfo=dt.timezone.utc), "old", "a", dt.date(2022, 5, 1))],
        "tweet_id long, created_at timestamp, content string, username string, post_date date",
    )
    existing.write.partitionBy("post_date").parquet(f"{scratch}/t")
    incoming = spark.createDataFrame(
        [
            (1, dt.datetime(2022, 5, 1, 2, tzinfo=dt.timezone.utc), "new", "a", dt.date(2022, 5, 1)),
            (2, dt.datetime(2022, 5, 2, 2, tzinfo=dt.timezone.utc), "two", "b", dt.date(2022, 5, 2)),
        ],
        "tweet_id long, created_at timestamp, content string, username string, post_date date",
    )
    assert ingest.merge_posts(spark, incoming, f"{scratch}/t") == 1
    from postlens.sources.tables import read_partitioned

    got = {r.tweet_id: r.content for r in read_partitioned(spark, f"{scratch}/t").collect()}
    assert got == {1: "old", 2: "two"}


def test_dedupe_is_idempotent(spark, sf001, scratch):
    once = ingest.posts_dedupe(spark, sf001, target=f"{scratch}/a")
    once.select(F.col("tweet_id"), "created_at", "content", "username").write.parquet(f"{scratch}/src/posts.parquet")
    twice = ingest.posts_dedupe(spark, f"{scratch}/src", target=f"{scratch}/b")
    assert sorted(tuple(r) for r in once.collect()) == sorted(tuple(r) for r in twice.collect())


def test_csv_files_bulk_load(spark, sf001, scratch):
    from postlens.sources.tables import read_table

    for day in ("2022-05-24", "2022-05-25"):
        ingest.collect_day_dump(spark, sf001, day=day, out=f"{scratch}/dumps")
    loaded = ingest.csv_bulk_load(spark, f"{scratch}/dumps/*", f"{scratch}/posts")
    want = ingest.flatten_english(read_table(spark, sf001, "scraped_posts")).where(
        F.col("post_date").isin(dt.date(2022, 5, 24), dt.date(2022, 5, 25))
    )
    # Dumps keep whole seconds of the posting time.
    want = want.withColumn("created_at", F.date_trunc("second", "created_at"))
    got = sorted(tuple(r) for r in loaded.collect())
    exp = sorted(tuple(r) for r in want.select(*ingest.POST_COLUMNS).collect())
    assert got == exp


def _dump_rows(spark, *rows):
    """Made-up dump rows of one day each."""
    return spark.createDataFrame(list(rows), "dump_name string, datetime string, tweet_id string, text string, username string")


def test_loading_dumps_one_by_one_equals_loading_them_together(spark, scratch):
    first = [("tweet_dump_2022-05-21.csv", f"2022-05-21 10:00:0{k}+00:00", str(k), f"t{k}", "u") for k in range(1, 6)]
    second = [
        ("tweet_dump_2022-05-22.csv", "2022-05-21 23:59:30+00:00", "8", "spilled over", "u"),
        ("tweet_dump_2022-05-22.csv", "2022-05-22 08:00:00+00:00", "9", "next day", "u"),
        ("tweet_dump_2022-05-22.csv", "2022-05-22 09:00:00+00:00", "1", "moved", "u"),
        ("tweet_dump_2022-05-22.csv", "2022-05-22 09:00:00+00:00", "10\n", "id ends in a line break", "u"),
    ]
    ingest._load_dumps(spark, _dump_rows(spark, *first), f"{scratch}/steps")
    steps = ingest._load_dumps(spark, _dump_rows(spark, *second), f"{scratch}/steps")
    whole = ingest._load_dumps(spark, _dump_rows(spark, *first, *second), f"{scratch}/whole")
    assert sorted(steps.collect()) == sorted(whole.collect())
    assert steps.count() == 7


def test_a_day_that_loses_its_last_post_is_emptied(spark, scratch):
    for day in ("21", "22"):
        rows = _dump_rows(spark, (f"tweet_dump_2022-05-{day}.csv", f"2022-05-{day} 10:00:00+00:00", "1", "same post", "u"))
        found = ingest._load_dumps(spark, rows, f"{scratch}/posts").collect()
    assert [str(r["post_date"]) for r in found] == ["2022-05-22"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_period_dumps_match_sql_and_can_be_collected_again(spark, data_dir, scratch, folder):
    root = f"{data_dir}/{folder}"
    expected = duck(root, R.COLLECT_PERIOD_DUMPS_SQL)
    assert_same(ingest.collect_period_dumps(spark, root, out=f"{scratch}/dumps"), expected)
    again = ingest.collect_period_dumps(spark, root, out=f"{scratch}/dumps")
    assert again.count() == len(expected)


@pytest.mark.parametrize("day", ["31-02-2022", "05-13-2022", "2022-05-01", ""])
def test_period_dates_must_be_day_first(spark, sf001, day):
    with pytest.raises(ValueError):
        ingest.collect_period_dumps(spark, sf001, first=day)


def test_day_ranges_read_only_their_partitions(spark, sf001, scratch):
    from postlens.operators.dedupe import latest_posts
    from postlens.operators.labelled import date_range_filter
    from postlens.sources.tables import read_partitioned

    posts = ingest.posts_dedupe(spark, sf001, target=f"{scratch}/p")
    stored = read_partitioned(spark, f"{scratch}/p")
    found = date_range_filter(stored, "2022-05-03", "2022-05-04")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "post_date" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert found.count() == date_range_filter(posts.drop("post_date"), "2022-05-03", "2022-05-04").count() > 0
    plan = latest_posts(stored, since="2022-07-01")._jdf.queryExecution().executedPlan().toString()
    assert "post_date" in plan.split("PartitionFilters: [")[1].split("]")[0]
