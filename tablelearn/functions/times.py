"""Timestamp helpers. All use ``timestamp_ntz``, so the session time zone has no effect."""

import math
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    hour,
    lit,
    month,
    replace,
    sin,
    substring,
    weekday,
    when,
)

from tablelearn.functions.columns import ColumnLike, column

# Supported timestamp formats: yyyy/M/d H:mm and yyyy-MM-dd HH:mm:ss.
SLASH_TIMESTAMP_PATTERN = r"\d{4}/\d\d?/\d\d? \d\d?:\d\d"
DASH_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"

HOURS_PER_DAY = 24


def parse_timestamp(text: ColumnLike) -> Column:
    """Parse either supported format, ignoring surrounding spaces. Return null if invalid.

    The regex validates the format and the cast rejects out-of-range dates and times, which is
    much cheaper than trying each format in turn.
    """
    text = column(text)
    well_formed = text.rlike(
        rf"\A *(?!0000)(?:{SLASH_TIMESTAMP_PATTERN}|{DASH_TIMESTAMP_PATTERN}) *\z"
    )
    return when(
        well_formed, replace(text, lit("/"), lit("-")).try_cast("timestamp_ntz")
    )


def format_timestamp(timestamp: ColumnLike) -> Column:
    """Format as yyyy-MM-dd HH:mm:ss. Avoids ``date_format``, which shifts times in a DST gap."""
    return substring(column(timestamp).cast("string"), 1, len("yyyy-MM-dd HH:mm:ss"))


def timestamp_ntz_lit(dt: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal from a datetime."""
    return lit(dt.isoformat(sep=" ")).cast("timestamp_ntz")


def is_workday(timestamp: ColumnLike) -> Column:
    """Return 1 for Monday to Friday and 0 for weekends, ignoring holidays."""
    return (weekday(column(timestamp)) < 5).cast("int")


def day_type_label(
    timestamp: ColumnLike, labels: tuple[str, str] = ("workday", "rest_day")
) -> Column:
    """Map the ``is_workday`` flag to a string label."""
    workday_flag = is_workday(timestamp)
    return when(workday_flag == 1, labels[0]).when(workday_flag == 0, labels[1])


def cyclic_encode(
    value: ColumnLike, period: float = HOURS_PER_DAY
) -> tuple[Column, Column]:
    """Encode a periodic value as sine and cosine, so that hour 23 is adjacent to hour 0."""
    angle = 2 * math.pi * column(value) / period
    return sin(angle), cos(angle)


def calendar_parts(timestamp: ColumnLike) -> dict[str, Column]:
    """Return a timestamp's calendar features, keyed by column name. Monday is weekday 0."""
    timestamp = column(timestamp)
    hour_sin, hour_cos = cyclic_encode(hour(timestamp))
    return {
        "hour": hour(timestamp),
        "month": month(timestamp),
        "weekday": weekday(timestamp),
        "is_workday": is_workday(timestamp),
        "day_type": day_type_label(timestamp),
        "hour_sin": hour_sin,
        "hour_cos": hour_cos,
    }
