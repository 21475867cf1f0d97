"""Timestamp helpers for publish times, crawl windows and calendar buckets.

All timestamps are ``TIMESTAMP_NTZ`` values in UTC, so nothing depends on the session's time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    convert_timezone,
    date_format,
    floor,
    lit,
    make_dt_interval,
    substring,
    trunc,
    when,
)

from kiosque.functions.columns import ColumnOrName, as_column

HOURS_PER_DAY = 24

# The provider's timestamp format, e.g. 2024-03-31T23:59:59Z. Year 0000 is invalid.
_UTC_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"


def parse_utc(text: ColumnOrName) -> Column:
    """Parse a UTC timestamp formatted exactly like ``2024-03-31T23:59:59Z``, returning null if it is invalid."""
    text = as_column(text)
    return when(
        text.rlike(_UTC_TIMESTAMP_PATTERN),
        substring(text, 1, 19).try_cast("timestamp_ntz"),
    )


def utc_literal(timestamp: dt.datetime) -> Column:
    """Build a timestamp literal. Naive datetimes are treated as UTC."""
    return lit(_to_naive_utc(timestamp).isoformat()).cast("timestamp_ntz")


def format_utc(timestamp: dt.datetime) -> str:
    """Format a datetime in the provider's format, with second precision. Naive datetimes are treated as UTC."""
    return f"{_to_naive_utc(timestamp).isoformat(timespec='seconds')}Z"


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def epoch_millis(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to milliseconds since the Unix epoch."""
    return floor(
        seconds_between(utc_literal(dt.datetime(1970, 1, 1)), timestamp) * 1000
    ).cast("long")


def truncate_to_day(timestamp: ColumnOrName) -> Column:
    """Return the date of a timestamp."""
    return as_column(timestamp).cast("date")


def truncate_to_week(timestamp: ColumnOrName) -> Column:
    """Return the start date (Monday) of the week containing a timestamp."""
    return trunc(truncate_to_day(timestamp), "week")


def display_date(timestamp: ColumnOrName) -> Column:
    """Format a date for the search page, e.g. ``Mon Mar 04 2024``."""
    return date_format(truncate_to_day(timestamp), "EEE MMM dd yyyy")


def add_hours(timestamp: ColumnOrName, hours: Column) -> Column:
    """Add ``hours`` to a timestamp. A date is treated as midnight at the start of that day."""
    return as_column(timestamp).cast("timestamp_ntz") + make_dt_interval(hours=hours)


def truncate_to_window(timestamp: ColumnOrName, hours: int) -> Column:
    """Return the start of a timestamp's tumbling window. Windows are ``hours`` long and aligned to midnight."""
    if hours <= 0 or HOURS_PER_DAY % hours:
        raise ValueError(
            f"a crawl window must divide the day evenly, but {hours} hours do not"
        )
    hour = F.hour(timestamp)
    return add_hours(truncate_to_day(timestamp), hour - hour % hours)


def last_completed_window(
    timestamp: ColumnOrName, hours: int, time_zone: str
) -> Column:
    """Return the start of the last window completed as of ``timestamp``, in ``time_zone`` local time."""
    local_time = convert_timezone(lit("UTC"), lit(time_zone), timestamp)
    return add_hours(truncate_to_window(local_time, hours), lit(-hours))


def folder_window_hours(landing_hour: ColumnOrName) -> Column:
    """Return the hours covered by a landing partition. Daily runs write to hour 0, hourly runs to the others."""
    return when(as_column(landing_hour) == 0, HOURS_PER_DAY).otherwise(1)


def _to_naive_utc(timestamp: dt.datetime) -> dt.datetime:
    return (
        timestamp.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
