"""Calendar-day expressions. Post days are UTC days, whatever the session zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def as_date(value: str | dt.date) -> dt.date:
    """Accept an ISO date string or a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def utc_instant(day: str | dt.date) -> dt.datetime:
    """Midnight UTC at the start of ``day``, as an aware datetime literal."""
    d = as_date(day)
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


def post_day(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp (null stays null).

    Computed from epoch microseconds so the session time zone cannot move it.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(MICROS_PER_DAY)).cast("int"))


def day_bounds(text: str) -> tuple[dt.date, dt.date]:
    """The day that a day-first text such as ``24-05-2022`` names, and the next one; ValueError when it names none."""
    day = dt.datetime.strptime(text, "%d-%m-%Y").date()
    return day, day + dt.timedelta(days=1)


def dataset_names(day: Column, model: str) -> Column:
    """The dump, vector and cluster dataset names of one day, as a struct."""
    stamp = F.date_format(day, "yyyy-MM-dd")
    return F.struct(
        F.format_string("tweet_dump_%s.csv", stamp).alias("dump"),
        F.format_string(f"{model}_embeddings_%s", stamp).alias("vectors"),
        F.format_string(f"{model}_clusters_%s", stamp).alias("clusters"),
    )


def dump_file_name(day: str | dt.date) -> str:
    """File name of the daily dump of ``day``."""
    return f"tweet_dump_{as_date(day).isoformat()}.csv"


def vector_set_name(model: str, day: str | dt.date) -> str:
    """Name of the vector dataset one model writes for one day's dump."""
    return f"{model}_embeddings_{as_date(day).isoformat()}"


def cluster_set_name(model: str, day: str | dt.date) -> str:
    """Name of the cluster assignments written for one day's vectors."""
    return f"{model}_clusters_{as_date(day).isoformat()}"
