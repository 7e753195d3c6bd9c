"""Queries that derive track runs, plays, locations and sessions from device signals."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from playcast.operators import devices, listening, location, recommits
from playcast.operators.listening import PLAY_THRESHOLD
from playcast.plans.ingest import capture_to_outbox
from playcast.plans.warehouse import Warehouse
from playcast.queries.common import FULL_INPUT_BATCH
from playcast.sources.inputs import read_input

RUN_COLUMNS = ("device_id", "start_seq", "track_id", "artist_name")


def _read_observations(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_input(spark, input_dir, "player_observations")


def _read_signals(spark: SparkSession, input_dir: str) -> tuple[DataFrame, DataFrame]:
    return _read_observations(spark, input_dir), read_input(
        spark, input_dir, "gps_deliveries"
    )


def track_runs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each device's single-track runs with their actual listening time."""
    runs = listening.track_runs(_read_observations(spark, input_dir))
    return runs.select(
        *RUN_COLUMNS, "duration_ms", "started_at", "ended_at", "listened_ms"
    )


def qualify_plays(
    spark: SparkSession, input_dir: str, threshold: float = PLAY_THRESHOLD
) -> DataFrame:
    """Return the runs that qualify as plays and the time at which each qualified."""
    plays = listening.qualified_plays(_read_observations(spark, input_dir), threshold)
    return plays.select(*RUN_COLUMNS, "started_at", "committed_at")


def qualify_plays_recommit(
    spark: SparkSession, input_dir: str, threshold: float = PLAY_THRESHOLD
) -> DataFrame:
    """Return plays as counted on the device, where pausing and resuming can recommit a track."""
    return recommits.repeated_commits(_read_observations(spark, input_dir), threshold)


def track_completion(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each track's starts that qualified as plays, and listened versus credited time."""
    return devices.track_completion(
        listening.track_runs(_read_observations(spark, input_dir))
    )


def filter_gps_accuracy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the latest GPS fix from each delivery if it meets the accuracy threshold."""
    return location.get_valid_fixes(
        read_input(spark, input_dir, "gps_deliveries")
    ).distinct()


def asof_location(spark: SparkSession, input_dir: str) -> DataFrame:
    """As-of join each observation to its device's latest valid GPS fix."""
    return location.locate_observations(*_read_signals(spark, input_dir))


def capture_plays(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return geolocated play events from device signals and write their payloads to the outbox."""
    return capture_to_outbox(
        Warehouse.scratch(spark), *_read_signals(spark, input_dir), FULL_INPUT_BATCH
    )


def latest_per_device(spark: SparkSession, input_dir: str, n: int = 30) -> DataFrame:
    """Return the latest ``n`` plays for each device."""
    return devices.latest_per_device(
        location.capture_plays(*_read_signals(spark, input_dir)), n
    )


def listening_sessions(
    spark: SparkSession, input_dir: str, session_gap: timedelta = devices.SESSION_GAP
) -> DataFrame:
    """Sessionize plays by device and summarize each session's length, artists and grid cells."""
    return devices.listening_sessions(
        location.capture_plays(*_read_signals(spark, input_dir)), session_gap
    )


def device_home_cells(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the grid cell with the most listening activity for each device."""
    return devices.home_cells(location.capture_plays(*_read_signals(spark, input_dir)))
