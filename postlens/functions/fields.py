"""Validation and typing of the text fields of a daily CSV dump.

A dump row is valid when its time reads ``YYYY-MM-DD HH:MM:SS+HH:MM`` (or
``-HH:MM``) and names a real instant, and its id is 1 to 19 ASCII digits no
larger than the largest BIGINT. Fields are never trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}\z"
ID_SHAPE = r"^[0-9]{1,19}\z"
DUMP_NAME_DAY = r"^tweet_dump_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_dump_time(text: Column | str) -> Column:
    """The instant in a dump time field, or null when it is malformed or unreal."""
    col = _col(text)
    return F.when(
        col.rlike(TIME_SHAPE),
        F.try_to_timestamp(col, F.lit("yyyy-MM-dd HH:mm:ssXXX")),
    )


def parse_tweet_id(text: Column | str) -> Column:
    """The id in a dump id field, or null unless it is 1-19 digits within BIGINT."""
    col = _col(text)
    return F.when(col.rlike(ID_SHAPE), col.try_cast("bigint"))


def validation_reason(time_text: Column | str, id_text: Column | str) -> Column:
    """Why a dump row is rejected: 'header', 'bad_time', 'bad_id'; null when valid."""
    t, i = _col(time_text), _col(id_text)
    return (
        F.when((t == F.lit("Datetime")) & (i == F.lit("Tweet Id")), F.lit("header"))
        .when(parse_dump_time(t).isNull(), F.lit("bad_time"))
        .when(parse_tweet_id(i).isNull(), F.lit("bad_id"))
    )


def dump_day(name: Column | str) -> Column:
    """The day in a dump name ``tweet_dump_YYYY-MM-DD.csv``."""
    col = _col(name)
    return F.try_to_date(F.regexp_extract(col, DUMP_NAME_DAY, 1), "yyyy-MM-dd")
