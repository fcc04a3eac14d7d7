"""Label counts, shares and their movement over calendar days.

Each count is one aggregation with conditional counts per label
(``count_if``), so the data is read once, every count is combined map-side,
and labels that never occur still get a zero. The per-day tables are tiny (days
times labels), so the window steps after them cost nothing at any scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.text import tokens
from postlens.schemas import EMOTIONS, HEADS


def _slot(head: str, label: str) -> str:
    return f"n__{head}__{label}"


def _total(head: str) -> str:
    return f"t__{head}"


def _head_counts(heads: dict[str, tuple[str, ...]]) -> list:
    exprs = []
    for head, labels in heads.items():
        exprs += [F.count_if(F.col(head) == F.lit(lab)).alias(_slot(head, lab)) for lab in labels]
        exprs.append(F.count(head).alias(_total(head)))
    return exprs


def _long_form(wide: DataFrame, keys: list[str], heads: dict[str, tuple[str, ...]]) -> DataFrame:
    """Turn one row of per-label counts into one row per (head, label)."""
    entries = [
        F.struct(
            F.lit(head).alias("head"),
            F.lit(lab).alias("label"),
            F.col(_slot(head, lab)).alias("posts"),
            F.col(_total(head)).alias("head_total"),
        )
        for head, labels in heads.items()
        for lab in labels
    ]
    return wide.select(*keys, F.inline(F.array(*entries)))


def label_share(labelled: DataFrame) -> DataFrame:
    """Count and percentage of every label of every head.

    share_pct = 100 * posts / posts whose label for that head is non-null.
    """
    wide = labelled.agg(*_head_counts(HEADS))
    return _long_form(wide, [], HEADS).select(
        "head",
        "label",
        F.col("posts").cast("long").alias("posts"),
        F.try_divide(F.col("posts") * F.lit(100.0), F.col("head_total")).alias("share_pct"),
    )


def label_daily(labelled: DataFrame) -> DataFrame:
    """Per head, UTC day and label: count and share among that head's labelled posts."""
    wide = labelled.where(F.col("created_at").isNotNull()).groupBy("post_date").agg(*_head_counts(HEADS))
    return (
        _long_form(wide, ["post_date"], HEADS)
        .where(F.col("head_total") > 0)
        .select(
            "head",
            "post_date",
            "label",
            F.col("posts").cast("long").alias("posts"),
            (F.col("posts") / F.col("head_total")).alias("share"),
        )
    )


def emotion_daily(labelled: DataFrame) -> DataFrame:
    """Per UTC day and emotion: count and share among that day's labelled posts.

    Every day with a labelled post gets all six emotions, absent ones at 0.
    """
    return emotion_counts(labelled.where(F.col("created_at").isNotNull() & F.col("emotion").isNotNull()))


def emotion_counts(dated: DataFrame) -> DataFrame:
    """Per ``post_date`` and emotion: count and share, from rows with a day and an emotion."""
    heads = {"emotion": EMOTIONS}
    wide = dated.groupBy("post_date").agg(*_head_counts(heads))
    return _long_form(wide, ["post_date"], heads).select(
        "post_date",
        F.col("label").alias("emotion"),
        F.col("posts").cast("long").alias("posts"),
        (F.col("posts") / F.col("head_total")).alias("share"),
    )


def label_combination_counts(labelled: DataFrame) -> DataFrame:
    """Posts for every combination of the three labels (36 rows, zeros kept)."""
    combos = [(e, s, c) for e in HEADS["emotion"] for s in HEADS["sarcasm"] for c in HEADS["cyberbullying"]]
    complete = labelled.where(
        F.col("emotion").isNotNull() & F.col("sarcasm").isNotNull() & F.col("cyberbullying").isNotNull()
    )
    counts = [
        F.count_if(
            (F.col("emotion") == F.lit(e)) & (F.col("sarcasm") == F.lit(s)) & (F.col("cyberbullying") == F.lit(c))
        ).alias(f"c{i}")
        for i, (e, s, c) in enumerate(combos)
    ]
    wide = complete.agg(*counts)
    entries = [
        F.struct(
            F.lit(e).alias("emotion"),
            F.lit(s).alias("sarcasm"),
            F.lit(c).alias("cyberbullying"),
            F.col(f"c{i}").cast("long").alias("posts"),
        )
        for i, (e, s, c) in enumerate(combos)
    ]
    return wide.select(F.inline(F.array(*entries)))


def daily_volume(posts_one_per_id: DataFrame) -> DataFrame:
    """Posts per UTC day; rows without a time are ignored."""
    return (
        posts_one_per_id.where(F.col("created_at").isNotNull())
        .groupBy("post_date")
        .agg(F.count("*").alias("posts"))
    )


def _by_day(key):
    keys = [key] if isinstance(key, str) else list(key)
    return Window.partitionBy(*keys).orderBy(F.unix_date("post_date"))


def emotion_day_over_day(daily: DataFrame, key: str = "emotion") -> DataFrame:
    """Change of each label's count and share since the previous calendar day.

    The previous day is found with a RANGE frame of exactly one day, so a
    missing day gives nulls rather than the last earlier day.
    """
    prev = _by_day(key).rangeBetween(-1, -1)
    df = daily.select(
        "post_date",
        key,
        "posts",
        "share",
        F.max("posts").over(prev).alias("prev_posts"),
        F.max("share").over(prev).alias("prev_share"),
    )
    return df.select(
        "post_date",
        key,
        "posts",
        "share",
        "prev_posts",
        "prev_share",
        (F.col("posts") - F.col("prev_posts")).alias("count_change"),
        (F.col("share") - F.col("prev_share")).alias("share_change"),
        F.try_divide(F.col("posts") - F.col("prev_posts"), F.col("prev_posts")).cast("double").alias("rel_change"),
    )


def with_baseline(daily: DataFrame, days: int = 7, key: str = "emotion") -> DataFrame:
    """Add the mean share of the same label over the preceding ``days`` calendar days.

    Missing days are skipped, not counted as zero; null when there are none.
    """
    trailing = _by_day(key).rangeBetween(-days, -1)
    return daily.withColumn("baseline", F.avg("share").over(trailing))


def emotion_spike(daily: DataFrame, days: int = 7, k: int = 1, key="emotion") -> DataFrame:
    """Per label, the ``k`` days whose share most exceeds its trailing baseline.

    Days with no earlier day in the window are not candidates; ties go to the
    earlier day. ``key`` names the label column (or columns, such as
    ``["head", "label"]``).
    """
    keys = [key] if isinstance(key, str) else list(key)
    scored = with_baseline(daily, days, key).where(F.col("baseline").isNotNull())
    scored = scored.withColumn("excess", F.col("share") - F.col("baseline"))
    rank = Window.partitionBy(*keys).orderBy(F.col("excess").desc(), F.col("post_date").asc())
    return (
        scored.withColumn("rank", F.row_number().over(rank))
        .where(F.col("rank") <= k)
        .select(*keys, "rank", "post_date", "share", "baseline", "excess")
    )


def emotion_trend_report(daily: DataFrame, days: int = 7) -> DataFrame:
    """The charted trend table: counts, shares, change, baseline and spike flag."""
    scored = with_baseline(emotion_day_over_day(daily), days)
    largest_excess = Window.partitionBy("emotion").orderBy((F.col("share") - F.col("baseline")).desc_nulls_last(), "post_date")
    is_spike = F.col("baseline").isNotNull() & (F.row_number().over(largest_excess) == 1)
    return scored.select("post_date", "emotion", "posts", "share", "share_change", "baseline", is_spike.alias("is_spike"))


def spike_drilldown(labelled: DataFrame, daily: DataFrame, emotion: str = "fear", days: int = 7, limit: int = 15) -> DataFrame:
    """Posts carrying ``emotion`` on that emotion's rank-1 spike day.

    The spike table has at most one row, so it is broadcast into a semi join
    that keeps the scan of labelled posts free of any shuffle on the day.
    """
    spike = emotion_spike(daily, days, 1).where(F.col("emotion") == F.lit(emotion)).select("post_date")
    return (
        labelled.where(F.col("emotion") == F.lit(emotion))
        .join(F.broadcast(spike), "post_date", "left_semi")
        .orderBy("created_at", "tweet_id")
        .limit(limit)
        .select("tweet_id", "content", "emotion", "created_at", "post_date")
    )


def spike_terms(labelled: DataFrame, daily: DataFrame, days: int = 7, top: int = 20) -> DataFrame:
    """The words that set the posts of each emotion's spike day apart from the ``days`` before.

    ``excess`` is the share of that day's posts that hold a word, less its
    share in the earlier posts. Words are compared by their exact counts, so
    rounding decides no rank; ties go to the smaller word.
    """
    spikes = emotion_spike(daily, days, 1).select("emotion", F.col("post_date").alias("spike"))
    near = labelled.where(F.col("content").isNotNull()).join(F.broadcast(spikes), "emotion").where(
        F.col("post_date").between(F.date_sub("spike", days), F.col("spike"))
    )
    marked = near.select("emotion", "spike", (F.col("post_date") == F.col("spike")).alias("on_day"), "content")
    totals = marked.groupBy("emotion").agg(F.count_if("on_day").alias("all_day"), F.count_if(~F.col("on_day")).alias("all_before"))
    words = marked.select("emotion", "spike", "on_day", F.explode(F.array_distinct(tokens("content"))).alias("token"))
    counts = words.groupBy("emotion", "spike", "token").agg(
        F.count_if("on_day").alias("posts"), F.count_if(~F.col("on_day")).alias("before")
    )
    counts = counts.where(F.col("posts") > 0).join(F.broadcast(totals), "emotion")
    whole = [F.col(c).cast("decimal(19,0)") for c in ("posts", "all_before", "before", "all_day")]
    exact = F.when(F.col("all_before") == 0, whole[0]).otherwise(whole[0] * whole[1] - whole[2] * whole[3])
    rank = F.row_number().over(Window.partitionBy("emotion").orderBy(exact.desc(), "token"))
    share = F.col("posts") / F.col("all_day")
    baseline = F.coalesce(F.try_divide("before", "all_before"), F.lit(0.0))
    return counts.withColumn("rank", rank).where(F.col("rank") <= top).select(
        "emotion", "rank", F.col("spike").alias("post_date"), "token", "posts",
        share.alias("share"), baseline.alias("baseline"), (share - baseline).alias("excess"),
    )
