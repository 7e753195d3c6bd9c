"""Raw zone storage keys, which encode each file's channel and arrival time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playcast.functions.clock import padded_time_parts, utc_date

# Backreferences require the timestamp in the file name to match the partition directories.
_PLAY_KEY = (
    r"dt=(?!0000)(\d{4})-(\d\d)-(\d\d)/([^/]+)/hr=(\d\d)/min=(\d\d)"
    r"/plays_\1\2\3T\5\6([0-5]\d)Z\.json\z"
)


def raw_key(
    received_at: Column | str,
    channel: Column | str,
    *,
    dataset: str = "plays",
    by_minute: bool = True,
    extension: str = "json",
) -> Column:
    """A key like ``bronze/plays/dt=2024-03-18/ios/hr=05/min=55/plays_20240318T055557Z.json``."""
    day = utc_date(received_at).cast("string")
    hour, minute, second = padded_time_parts(received_at)
    prefix_parts = [
        F.lit(f"bronze/{dataset}/dt="),
        day,
        F.lit("/"),
        channel,
        F.lit("/hr="),
        hour,
    ]
    if by_minute:
        prefix_parts += [F.lit("/min="), minute]
    timestamp_parts = [F.translate(day, "-", ""), F.lit("T"), hour, minute, second]
    suffix = f"Z.{extension.lstrip('.').lower()}"
    return F.concat(
        *prefix_parts, F.lit(f"/{dataset}_"), *timestamp_parts, F.lit(suffix)
    )


def parse_channel(path: Column | str) -> Column:
    """Extract the channel, or an empty string if the path does not end in a play file key."""
    return F.regexp_extract(path, _PLAY_KEY, 4)


def parse_arrival_time(path: Column | str) -> Column:
    """Extract the arrival time from a play file key, or null if it is invalid or inconsistent."""
    key = F.regexp_extract(path, _PLAY_KEY, 0)
    return F.regexp_replace(key, _PLAY_KEY, "$1-$2-$3 $5:$6:$7Z").try_cast("timestamp")
