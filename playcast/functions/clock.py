"""Date and time expressions.

Timestamp parts are computed from epoch seconds because ``hour`` and ``to_date`` depend on the
session time zone. Weather is keyed by UTC hour regardless of the caller's session settings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Inclusive hour range for each time-of-day bucket; all other hours are night.
DAYTIME_HOURS = {"morning": (5, 11), "afternoon": (12, 16), "evening": (17, 20)}
TIMES_OF_DAY = (*DAYTIME_HOURS, "night")


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour of a timestamp (0 to 23)."""
    return F.floor(F.pmod(F.unix_seconds(ts), SECONDS_PER_DAY) / SECONDS_PER_HOUR)


def hour_start(ts: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    seconds = F.unix_seconds(ts)
    return F.timestamp_seconds(seconds - F.pmod(seconds, SECONDS_PER_HOUR))


def truncate_to_second(ts: Column | str) -> Column:
    """Truncate a timestamp to whole seconds."""
    return F.timestamp_seconds(F.unix_seconds(ts))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in whole seconds, rounding down even when negative."""
    return F.unix_seconds(F.timestamp_micros(F.unix_micros(end) - F.unix_micros(start)))


def padded_time_parts(ts: Column | str) -> list[Column]:
    """Return the UTC hour, minute and second of a timestamp, each zero-padded to two digits."""
    seconds = F.unix_seconds(ts)
    minute = F.floor(F.pmod(seconds, SECONDS_PER_HOUR) / 60)
    parts = (utc_hour(ts), minute, F.pmod(seconds, 60))
    return [F.lpad(part.cast("string"), 2, "0") for part in parts]


def format_iso_timestamp(ts: Column | str) -> Column:
    """Format a timestamp as ISO 8601 in UTC, e.g. ``2024-03-18T05:55:57Z``."""
    time = F.concat_ws(":", *padded_time_parts(ts))
    return F.concat(utc_date(ts).cast("string"), F.lit("T"), time, F.lit("Z"))


def day_of_week(date: Column | str) -> Column:
    """Return the day of the week, from 1 (Sunday) to 7 (Saturday)."""
    return F.dayofweek(date).cast("long")


def week_start(date: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(date, F.weekday(date))


def time_of_day(hour: Column) -> Column:
    """Map an hour to its time-of-day bucket."""
    buckets = [
        F.when(hour.between(*hours), name) for name, hours in DAYTIME_HOURS.items()
    ]
    return F.coalesce(*buckets, F.lit("night"))
