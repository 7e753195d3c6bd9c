"""Display labels for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playcast.functions.clock import padded_time_parts, utc_date

DISPLAY_ZONE = "America/New_York"
WEEKDAYS = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")


def weekday_label(day_of_week: Column) -> Column:
    """Map a day of the week to its abbreviation, from 1 (``Sun``) to 7 (``Sat``)."""
    return F.get(F.lit(list(WEEKDAYS)), (day_of_week - 1).cast("int"))


def local_time_label(ts: Column | str, time_zone: str = DISPLAY_ZONE) -> Column:
    """Format a timestamp in ``time_zone``, e.g. ``Mar 05, 2024 21:07``."""
    local_ts = F.from_utc_timestamp(ts, time_zone)
    hour, minute, _ = padded_time_parts(local_ts)
    return F.concat(
        F.date_format(utc_date(local_ts), "MMM dd, yyyy "), hour, F.lit(":"), minute
    )


def album_label(artist: Column | str, album: Column | str) -> Column:
    """Return ``Artist — Album``, or null if either is null."""
    return F.concat(artist, F.lit(" — "), album)


def days_label(days: Column) -> Column:
    """Format a number of days, e.g. ``12d``."""
    return F.concat(days.cast("string"), F.lit("d"))


def thousands_label(number: Column) -> Column:
    """Round to an integer (half to even) and add thousands separators, e.g. ``12,346``."""
    return F.format_number(F.bround(number), 0)


def location_label(latitude: Column | str, longitude: Column | str) -> Column:
    """Format coordinates, e.g. ``43.500, -0.012``. Return null if either is null."""
    label = F.format_string("%.3f, %.3f", F.round(latitude, 3), F.round(longitude, 3))
    return F.when(F.isnotnull(latitude) & F.isnotnull(longitude), label)
