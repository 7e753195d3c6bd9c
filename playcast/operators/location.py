"""Validate device GPS fixes and use them to geolocate play events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcast import schemas
from playcast.functions.clock import truncate_to_second
from playcast.functions.measures import nan_to_null
from playcast.operators.joins import asof_join
from playcast.operators.listening import PLAY_THRESHOLD, qualified_plays
from playcast.session import checkpoint

MAX_ACCURACY_M = 500.0


def get_latest_fix_per_delivery(
    deliveries: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the last fix of each delivery, valid or not; supports streaming."""
    latest_fix = F.try_element_at("fixes", F.lit(-1))
    return deliveries.select(
        "device_id",
        "seq",
        F.col("delivered_at").alias("fixed_at"),
        *[latest_fix[name].alias(name) for name in schemas.GPS_FIX.names],
        *extra_columns,
    )


def is_valid_fix(max_accuracy_m: float = MAX_ACCURACY_M) -> Column:
    """Check that a fix has both coordinates and an accuracy radius below ``max_accuracy_m``."""
    has_latitude, has_longitude = (
        nan_to_null(name).isNotNull() for name in ("latitude", "longitude")
    )
    return has_latitude & has_longitude & (F.col("accuracy_m") < max_accuracy_m)


def get_valid_fixes(
    deliveries: DataFrame, *extra_columns: str, max_accuracy_m: float = MAX_ACCURACY_M
) -> DataFrame:
    """Return the latest fix of each delivery if it is valid; supports streaming."""
    return get_latest_fix_per_delivery(deliveries, *extra_columns).where(
        is_valid_fix(max_accuracy_m)
    )


def get_latest_fix_per_device(fixes: DataFrame) -> DataFrame:
    """Return the latest fix for each device; supports streaming."""
    latest_fix = F.max(F.struct("fixed_at", "seq", *schemas.GPS_FIX.names))
    device_fixes = fixes.groupBy("device_id").agg(latest_fix.alias("fix"))
    return device_fixes.select("device_id", "fix.*").select(*fixes.columns)


def with_latest_fix(
    df: DataFrame, fixes: DataFrame, time_column: str, tiebreaker_column: str
) -> DataFrame:
    """Add the struct ``fix``: the device's latest fix as of ``time_column``, regardless of age.

    ``tiebreaker_column`` orders a device's rows that have equal timestamps.
    """
    return asof_join(
        df,
        fixes,
        ["device_id"],
        rows_order=(time_column, tiebreaker_column),
        facts_order=("fixed_at", "seq"),
        name="fix",
    )


def locate_observations(observations: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return each distinct observation with its device's last known location at that time."""
    observation_times = observations.select("device_id", "seq", "observed_at")
    located = with_latest_fix(
        observation_times, get_valid_fixes(deliveries), "observed_at", "seq"
    )
    fix_columns = [
        F.col("fix")[name].alias(name) for name in ("fixed_at", *schemas.GPS_FIX.names)
    ]
    # Deduplicate last, when duplicates are already co-located, to avoid an extra shuffle.
    return located.select(*observation_times.columns, *fix_columns).distinct()


def build_play_events(plays: DataFrame) -> DataFrame:
    """Convert qualified plays with a ``fix`` column to the event format that devices send.

    The id is a deterministic hash of the device and track run, so it is stable across task
    retries and job reruns.
    """
    return plays.select(
        "device_id",
        "start_seq",
        "committed_at",
        F.sha2(F.concat_ws("/", "device_id", "start_seq"), 256).alias("id"),
        "track_id",
        "track_name",
        "artist_name",
        F.coalesce("album_name", F.lit("")).alias("album_name"),
        F.coalesce("duration_ms", F.lit(0)).alias("duration_ms"),
        truncate_to_second("started_at").alias("played_at"),
        "release_date",
        "fix.latitude",
        "fix.longitude",
    )


def capture_plays(
    observations: DataFrame, deliveries: DataFrame, threshold: float = PLAY_THRESHOLD
) -> DataFrame:
    """Build play events, timestamped at the start of the run and located as of commit time."""
    plays = checkpoint(qualified_plays(observations, threshold))
    return build_play_events(
        with_latest_fix(plays, get_valid_fixes(deliveries), "committed_at", "start_seq")
    )
