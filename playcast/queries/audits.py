"""Audit queries for the incoming feeds, the plays and weather tables, and the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playcast.operators import audits, feeds, run_log
from playcast.operators.staging import stage_plays
from playcast.queries.common import (
    read_play_files,
    read_requests,
    load_deduplicated_plays,
)
from playcast.sources.inputs import read_input
from playcast.sources.raw_zone import parse_raw_plays

_TIME_AND_LOCATION_COLUMNS = ("played_at", "latitude", "longitude")


def signal_health(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report received, duplicate and lost messages and the maximum delay per device and feed."""
    observations = read_input(spark, input_dir, "player_observations")
    return feeds.signal_health(
        observations, read_input(spark, input_dir, "gps_deliveries")
    )


def rejection_reasons(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count request validation failures by field, arrival day and channel."""
    return feeds.rejection_reasons(read_requests(spark, input_dir))


def load_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile the raw zone with the plays table to find the days that need loading."""
    raw_plays = parse_raw_plays(read_play_files(spark, input_dir))
    return feeds.load_reconciliation(
        raw_plays, read_input(spark, input_dir, "bronze_plays")
    )


def replay_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """The play ids that came more than once, and in how many versions."""
    return audits.replay_audit(read_input(spark, input_dir, "bronze_plays"))


def double_commit_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find plays that were recorded under multiple IDs."""
    return audits.double_commit_audit(
        stage_plays(read_input(spark, input_dir, "bronze_plays"))
    )


def grid_rounding_mismatch(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find plays whose grid cell changes under half-even rounding."""
    return audits.grid_rounding_mismatch(
        stage_plays(read_input(spark, input_dir, "bronze_plays"))
    )


def weather_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count plays matched to weather, and unmatched plays by reason, for each play date."""
    return audits.weather_coverage(
        load_deduplicated_plays(spark, input_dir, *_TIME_AND_LOCATION_COLUMNS),
        read_input(spark, input_dir, "bronze_weather"),
        read_input(spark, input_dir, "weather_codes"),
    )


def weather_key_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find cell-days with missing or duplicate hours, and count extra plays from join fan-out."""
    return audits.weather_key_audit(
        read_input(spark, input_dir, "bronze_weather"),
        load_deduplicated_plays(spark, input_dir, *_TIME_AND_LOCATION_COLUMNS),
    )


def run_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize each scheduled job's runs, failures, recoveries and most often failing task."""
    return run_log.run_history(read_input(spark, input_dir, "run_log"))


def mart_count_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each mart's logged row count between runs and flag drops of more than 50%."""
    return run_log.mart_count_drift(read_input(spark, input_dir, "run_log"))
