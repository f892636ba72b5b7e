"""Durations, calendar buckets and dimension keys. Calendar values use UTC, the configured session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    dayofmonth,
    hour,
    lit,
    minute,
    month,
    pmod,
    second,
    timestamp_micros,
    to_date,
    trunc,
    unix_micros,
    weekday,
    year,
)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // MICROSECOND


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the unrounded time from `start` to `end` in `unit`s, negative if `end` is earlier."""
    return (unix_micros(end) - unix_micros(start)) / to_microseconds(unit)


def time_bucket_start(instant: Column | str, interval: timedelta) -> Column:
    """Return the start of the epoch-aligned bucket of length `interval` that contains `instant`."""
    epoch_micros = unix_micros(instant)
    return timestamp_micros(
        epoch_micros - pmod(epoch_micros, lit(to_microseconds(interval)))
    )


def hour_start(instant: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return time_bucket_start(instant, HOUR)


def week_start(instant: Column | str) -> Column:
    """Return the date of the Monday that starts the week."""
    day = to_date(instant)
    return date_sub(day, weekday(day))


def month_start(instant: Column | str) -> Column:
    """Return the date of the first day of the month."""
    return trunc(to_date(instant), "month")


def date_key(instant: Column | str) -> Column:
    """Return the date dimension key as a YYYYMMDD integer."""
    return year(instant) * 10_000 + month(instant) * 100 + dayofmonth(instant)


def time_key(instant: Column | str) -> Column:
    """Return the time-of-day dimension key as an HHMMSS integer."""
    return hour(instant) * 10_000 + minute(instant) * 100 + second(instant)
