"""Derive track runs from player observations, and plays from runs.

A *run* is the period during which one track stays current on one device. It qualifies as a *play*
once 75% of the track has been played, excluding pauses. The rules are running aggregates over each
device's time-ordered signals, so they scale to any number of signals per device.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcast.operators.ordered import (
    LastNonNull,
    Lead,
    OrderedGroups,
    PreviousNonNull,
    RunningSum,
    build_ordered_groups,
)

PLAY_THRESHOLD = 0.75

TRACK_COLUMNS = (
    "track_id",
    "track_name",
    "artist_name",
    "album_name",
    "duration_ms",
    "release_date",
)
_RUN_START_COLUMNS = ("started_at", *TRACK_COLUMNS, "counted")


def derive_player_signals(observations: DataFrame, *extra_columns: str) -> DataFrame:
    """Map each observation independently to a player signal; supports streaming.

    ``cue`` is ``song`` if the row identifies the current track, ``end`` if it ends any run, and
    null otherwise. ``sets_playing`` is the new playback state, or null to leave it unchanged. The
    other columns describe the run that the row would start.
    """
    ends_run = ~F.col("logging_enabled") | F.col("item_kind").isNull()
    is_song = ~ends_run & (F.col("item_kind") == "song") & F.col("track_id").isNotNull()
    has_playback_state = is_song & F.col("status").isin("playing", "paused", "stopped")
    return observations.select(
        "device_id",
        F.unix_micros("observed_at").alias("at_us"),
        "seq",
        F.when(ends_run, "end").when(is_song, "song").alias("cue"),
        F.when(ends_run, False)
        .when(has_playback_state, F.col("status") == "playing")
        .alias("sets_playing"),
        is_song.alias("on_song"),
        F.col("seq").alias("start_seq"),
        F.col("observed_at").alias("started_at"),
        *TRACK_COLUMNS,
        F.lit(0).cast("long").alias("banked_us"),
        F.lit(False).alias("counted"),
        *extra_columns,
    )


def required_listen_us(threshold: float) -> Column:
    """Return the listening time a play requires: 0 without a duration, null on overflow."""
    duration = F.greatest("duration_ms", F.lit(0)).cast("decimal(19,0)")
    return F.ceil(duration * (Decimal(str(threshold)) * 1000)).try_cast("long")


def _current_track_update() -> Column:
    """Return the new current track, in a struct to distinguish "no track" from "no update"."""
    track = F.when(F.col("cue") == "song", F.col("track_id"))
    return F.when(F.col("cue").isNotNull(), F.struct(track.alias("track_id")))


def build_player_timeline(
    signals: DataFrame, threshold: float = PLAY_THRESHOLD
) -> OrderedGroups:
    """Order each device's signals, drop heartbeats and add the player state after each signal.

    ``starts`` marks a run's first row, and ``run`` holds the ``start_seq`` and ``required_us`` of
    the open run. While ``playing``, the interval until ``next_us`` counts as listening time and
    is stored in ``gap_us``; ``heard_us`` is its running total per device.
    """
    starts_run = F.col("cue").eqNullSafe("song") & ~F.equal_null(
        "track_id", "before.track_id"
    )
    run = F.struct("start_seq", required_listen_us(threshold).alias("required_us"))
    no_run = F.struct(F.lit(None).alias("start_seq"), F.lit(None).alias("required_us"))
    gap_us = F.zeroifnull(F.when(F.col("playing"), F.col("next_us") - F.col("at_us")))
    # Most signals are heartbeats that repeat the previous one. Keep a repeat only if it is the
    # device's last signal, since that marks its latest event time.
    signal_state = F.struct("cue", "sets_playing", "on_song")
    is_heartbeat = (
        signal_state.eqNullSafe(F.col("said"))
        & ~F.col("starts")
        & F.isnotnull("followed")
    )
    return (
        build_ordered_groups(signals, ["device_id"], ["at_us", "seq"])
        .running(
            before=PreviousNonNull(_current_track_update()),
            said=PreviousNonNull(signal_state),
            followed=Lead(F.col("seq")),
        )
        .with_columns(starts=starts_run)
        .where(~is_heartbeat)
        .running(
            next_us=Lead(F.col("at_us")),
            run=LastNonNull(
                F.when(F.col("starts"), run).when(F.col("cue") == "end", no_run)
            ),
            playing=LastNonNull(
                F.coalesce("sets_playing", F.when(F.col("starts"), False))
            ),
        )
        .with_columns(gap_us=gap_us)
        .running(heard_us=RunningSum(F.col("gap_us")))
    )


def build_runs_from_signals(
    signals: DataFrame, threshold: float = PLAY_THRESHOLD
) -> DataFrame:
    """Build ``track_runs`` from signals, plus the columns that ``build_resume_signals`` needs."""
    run_baseline_us = F.col("heard_us") - F.col("gap_us") - F.col("banked_us")
    run_signals = (
        build_player_timeline(signals, threshold)
        .running(origin_us=LastNonNull(F.when(F.col("starts"), run_baseline_us)))
        .rows.where(F.col("run.start_seq").isNotNull())
    )
    listened_us = F.col("heard_us") - F.col("origin_us")
    required_us = F.col("run.required_us")
    remaining_us = required_us - (listened_us - F.col("gap_us"))
    is_playing_song = F.col("playing") & F.col("on_song")
    due_us = F.when(
        is_playing_song & (remaining_us > 0), F.try_add("at_us", remaining_us)
    )
    commits_immediately = is_playing_song & (required_us == 0)
    commit_us = F.when(commits_immediately, F.col("at_us")).when(
        remaining_us <= F.col("gap_us"), due_us
    )
    last_row = F.struct("at_us", "seq", "playing", "on_song", due_us.alias("due_us"))

    def first_where(condition: Column, value: Column) -> Column:
        return F.first(F.when(condition, value), ignorenulls=True)

    has_ended = F.bool_and(F.col("next_us").isNotNull())
    return run_signals.groupBy(
        "device_id", F.col("run.start_seq").alias("start_seq")
    ).agg(
        *[
            first_where(F.col("starts"), F.col(name)).alias(name)
            for name in _RUN_START_COLUMNS
        ],
        F.timestamp_micros(F.when(has_ended, F.max("next_us"))).alias("ended_at"),
        F.timestamp_micros(F.min(commit_us)).alias("committed_at"),
        F.max(listened_us).alias("listened_us"),
        first_where(F.col("next_us").isNull(), last_row).alias("open_end"),
    )


def build_resume_signals(runs: DataFrame) -> DataFrame:
    """Compact each open run from ``build_runs_from_signals`` into one signal holding its state.

    Replaying it before later signals yields the same run; ``counted`` marks an earlier commit.
    """
    return runs.where(F.col("open_end").isNotNull()).select(
        "device_id",
        "open_end.at_us",
        "open_end.seq",
        F.lit("song").alias("cue"),
        F.col("open_end.playing").alias("sets_playing"),
        "open_end.on_song",
        "start_seq",
        "started_at",
        *TRACK_COLUMNS,
        F.col("listened_us").alias("banked_us"),
        (F.col("counted") | F.col("committed_at").isNotNull()).alias("counted"),
    )


def track_runs(observations: DataFrame, threshold: float = PLAY_THRESHOLD) -> DataFrame:
    """Return one row per run with its first observation's track, end time and listening time.

    ``ended_at`` is null while the run is open. ``committed_at`` is when the listening time reached
    ``threshold`` of the track duration, or null if it never did or the current item was not a
    song at that point. A track without a duration commits as soon as it plays.
    """
    return build_runs_from_signals(
        derive_player_signals(observations), threshold
    ).select(
        "device_id",
        "start_seq",
        *TRACK_COLUMNS,
        "started_at",
        "ended_at",
        F.expr("listened_us div 1000").alias("listened_ms"),
        "committed_at",
    )


def qualified_plays(
    observations: DataFrame, threshold: float = PLAY_THRESHOLD
) -> DataFrame:
    """Return the runs that qualify as plays: at most one per run, even for a track on repeat."""
    runs = track_runs(observations, threshold)
    return runs.where(F.col("committed_at").isNotNull()).drop("ended_at", "listened_ms")
