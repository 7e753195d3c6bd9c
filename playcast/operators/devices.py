"""Device listening analytics: play history, sessions, home cells and track completion."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcast.functions.grid import cell_columns, has_coordinates
from playcast.functions.labels import location_label
from playcast.functions.measures import most_frequent
from playcast.operators.ordered import PreviousNonNull, RunningSum, build_ordered_groups
from playcast.operators.ranking import top_n_per_group
from playcast.session import checkpoint

SESSION_GAP = timedelta(minutes=30)
PLAY_ORDER_COLUMNS = ["committed_at", "start_seq"]


def _cell() -> Column:
    return F.when(has_coordinates(), F.struct(*cell_columns())).alias("cell")


def latest_per_device(events: DataFrame, n: int = 30) -> DataFrame:
    """Return the latest ``n`` play events per device, as shown in its history list."""
    newest_first = [F.desc(name) for name in PLAY_ORDER_COLUMNS]
    return top_n_per_group(events, ["device_id"], newest_first, n).select(
        "device_id",
        "position",
        "start_seq",
        "committed_at",
        "played_at",
        "track_name",
        "artist_name",
        location_label("latitude", "longitude").alias("location_label"),
    )


def listening_sessions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize play events per device; a session ends after more than ``gap`` of inactivity."""
    required_columns = [
        "device_id",
        *PLAY_ORDER_COLUMNS,
        "played_at",
        "duration_ms",
        "artist_name",
        _cell(),
    ]
    commit_us = F.unix_micros("committed_at")
    is_same_session = commit_us - F.col("previous_us") <= gap // timedelta(
        microseconds=1
    )
    return (
        build_ordered_groups(
            checkpoint(events.select(*required_columns)),
            ["device_id"],
            PLAY_ORDER_COLUMNS,
        )
        .running(previous_us=PreviousNonNull(commit_us))
        .running(session_no=RunningSum(F.when(is_same_session, 0).otherwise(1)))
        .rows.groupBy("device_id", "session_no")
        .agg(
            F.min("played_at").alias("started_at"),
            F.max("committed_at").alias("ended_at"),
            F.count("*").alias("play_count"),
            F.try_sum("duration_ms").alias("total_duration_ms"),
            F.count_distinct("artist_name").alias("unique_artists"),
            F.count_distinct("cell").alias("cells"),
        )
    )


def home_cells(events: DataFrame) -> DataFrame:
    """Return each device's most frequent grid cell and its share of the device's located plays."""
    located_count = F.when(F.col("cell").isNotNull(), F.col("count"))
    home_cell = most_frequent(F.col("cell"), located_count)
    return (
        events.groupBy("device_id", _cell())
        .count()
        .groupBy("device_id")
        .agg(
            F.sum("count").alias("play_count"),
            F.zeroifnull(F.sum(located_count)).alias("located_plays"),
            F.count("cell").alias("cells"),
            home_cell["lat_bucket"].alias("home_lat"),
            home_cell["lon_bucket"].alias("home_lon"),
            (F.max(located_count) / F.sum(located_count)).alias("home_share"),
        )
    )


def track_completion(runs: DataFrame) -> DataFrame:
    """Compute each track's completion rate and its listened versus credited time."""
    is_play = F.col("committed_at").isNotNull()
    return runs.groupBy("track_id").agg(
        F.count("*").alias("runs"),
        F.count_distinct("device_id").alias("devices"),
        F.count_if(is_play).alias("plays"),
        (F.count_if(is_play) / F.count("*")).alias("completion_rate"),
        F.sum("listened_ms").alias("listened_ms"),
        F.try_sum(F.zeroifnull(F.when(is_play, F.col("duration_ms")))).alias(
            "credited_ms"
        ),
    )
