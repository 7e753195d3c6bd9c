"""The client's repeat rule: pausing and resuming a committed track can commit it again.

A run consists of *segments* of uninterrupted playback, identified by the ``stretch`` column. A
commit resets the accumulated listening time, but its whole segment is added back at the next
pause. The next commit is therefore due once the required listening time has elapsed since that
segment *started*, and no earlier than the following segment. This is independent of earlier
history, so each segment links to the commit that would follow it, and a run's commits form a
chain of these links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcast.operators.joins import asof_join
from playcast.operators.listening import (
    PLAY_THRESHOLD,
    TRACK_COLUMNS,
    derive_player_signals,
    build_player_timeline,
    required_listen_us,
)
from playcast.operators.ordered import LastNonNull, PreviousNonNull, RunningSum
from playcast.session import checkpoint, materialize_to_disk

_RUN_KEYS = ["device_id", "start_seq"]
_SEGMENT_KEYS = [*_RUN_KEYS, "stretch"]

COMMIT_COLUMNS = (*_RUN_KEYS, "commit_no", "track_id", "started_at", "committed_at")
COUNTER_COLUMNS = ("past_commits", "untold_commits")


def repeated_commits(
    observations: DataFrame, threshold: float = PLAY_THRESHOLD
) -> DataFrame:
    """Return one row per commit under the repeat rule, numbered by ``commit_no`` within its run."""
    return _resolve_commits(
        _build_segments(derive_player_signals(observations), threshold)
    ).select(*COMMIT_COLUMNS)


def compute_incremental_commits(
    signals: DataFrame, runs: DataFrame, threshold: float = PLAY_THRESHOLD
) -> tuple[DataFrame, DataFrame]:
    """Return the new commits in ``signals`` and synthetic signals for the open ``runs``.

    The synthetic signals are a compacted history that replays to the same state: one segment that
    restores the accumulated listening time, then the segment still playing, if any. Their
    ``COUNTER_COLUMNS`` hold the run's commit count and how many of those commits the replay omits.
    """
    counters = (
        signals.where(F.col(COUNTER_COLUMNS[0]).isNotNull())
        .select(*_RUN_KEYS, *COUNTER_COLUMNS)
        .distinct()
    )
    segments = _build_segments(signals, threshold)
    commits = checkpoint(
        _resolve_commits(segments)
        .join(counters, _RUN_KEYS, "left")
        .withColumn("commit_no", F.col("commit_no") + F.zeroifnull("untold_commits"))
    )
    run_states = (
        segments.unionByName(commits, allowMissingColumns=True)
        .unionByName(counters, allowMissingColumns=True)
        .groupBy(*_RUN_KEYS)
        .agg(
            F.min("heard_from_us").alias("run_from_us"),
            F.max("at_us").alias("stretch_at_us"),
            F.max("stretch").alias("stretch"),
            F.max(F.greatest("commit_no", "past_commits")).alias("past_commits"),
            F.max_by(F.struct("stretch", "heard_from_us"), "commit_no").alias(
                "last_commit"
            ),
        )
    )
    open_runs = runs.where(F.col("open_end").isNotNull()).join(
        run_states, _RUN_KEYS, "left"
    )
    new_commits = commits.where(F.col("commit_no") > F.zeroifnull("past_commits"))
    return new_commits.select(*COMMIT_COLUMNS), _build_synthetic_signals(
        open_runs, threshold
    )


def _build_synthetic_signals(open_runs: DataFrame, threshold: float) -> DataFrame:
    latest_us = F.col("open_end.at_us")
    is_playing = F.col("open_end.playing")
    required_us = required_listen_us(threshold)
    segment_start_us = F.when(is_playing, F.col("stretch_at_us")).otherwise(latest_us)
    has_committed = is_playing & F.equal_null("stretch", "last_commit.stretch")
    consumed_us = F.zeroifnull(
        F.col("last_commit.heard_from_us") - F.col("run_from_us")
    )
    accumulated_us = F.col("listened_us") - consumed_us - (latest_us - segment_start_us)
    carryover_us = F.when(has_committed, required_us).otherwise(accumulated_us)
    replayed_commits = F.zeroifnull(
        (carryover_us >= required_us).cast("long")
    ) + has_committed.cast("long")

    def build_signal(
        seq: int, at_us: Column, sets_playing: Column | bool, on_song: Column | bool
    ) -> Column:
        return F.struct(
            F.lit(seq).cast("long").alias("seq"),
            at_us.alias("at_us"),
            F.lit(sets_playing).alias("sets_playing"),
            F.lit(on_song).alias("on_song"),
        )

    synthetic_signals = F.array(
        build_signal(0, segment_start_us - carryover_us, True, True),
        build_signal(1, segment_start_us, False, True),
        # If the deadline passed without a commit, no song was current at that time.
        build_signal(2, segment_start_us, is_playing, has_committed),
        build_signal(3, latest_us, is_playing, F.col("open_end.on_song")),
    )
    past_commits = F.zeroifnull("past_commits")
    return open_runs.select(
        *_RUN_KEYS,
        "started_at",
        *TRACK_COLUMNS,
        F.inline(synthetic_signals),
        F.lit("song").alias("cue"),
        F.lit(0).cast("long").alias("banked_us"),
        F.lit(False).alias("counted"),
        past_commits.alias("past_commits"),
        (past_commits - replayed_commits).alias("untold_commits"),
    )


def _build_segments(signals: DataFrame, threshold: float) -> DataFrame:
    return checkpoint(
        _link_segments(checkpoint(_get_playing_intervals(signals, threshold)))
    )


def _resolve_commits(segments: DataFrame) -> DataFrame:
    """Return the ``segments`` that contain a commit, with ``commit_no`` and ``committed_at``."""
    first_commits = segments.where(F.col("first_commit").isNotNull()).select(
        *_RUN_KEYS, "first_commit.*", F.lit(1).cast("long").alias("commit_no")
    )
    links = segments.where(F.col("next_commit").isNotNull()).select(
        *_SEGMENT_KEYS, "next_commit"
    )
    # A link may point to a segment that does not exist; the inner join drops that last commit.
    return (
        _find_reachable_commits(first_commits, links)
        .join(segments, _SEGMENT_KEYS)
        .withColumn(
            "committed_at", F.timestamp_micros(F.coalesce("commit_us", "at_us"))
        )
    )


def _get_playing_intervals(signals: DataFrame, threshold: float) -> DataFrame:
    """Return playback intervals with their bounds in the device's cumulative listening time."""
    run_id = F.col("run.start_seq")
    state = F.struct("playing", run_id.alias("start_seq"))
    is_segment_start = F.col("playing").eqNullSafe(True) & ~state.eqNullSafe(
        F.col("state_before")
    )
    return (
        build_player_timeline(signals, threshold)
        .running(
            head=LastNonNull(
                F.when(F.col("starts"), F.struct("track_id", "started_at"))
            ),
            state_before=PreviousNonNull(state),
            last_played_run=PreviousNonNull(F.when(F.col("playing"), run_id)),
        )
        .with_columns(opens_stretch=is_segment_start)
        .running(stretch=RunningSum(F.col("opens_stretch").cast("long")))
        .rows.where("playing")
        .select(
            "device_id",
            "run.*",
            "head.*",
            "stretch",
            "at_us",
            "on_song",
            "opens_stretch",
            (~run_id.eqNullSafe(F.col("last_played_run"))).alias("opens_run"),
            (F.col("heard_us") - F.col("gap_us")).alias("heard_from_us"),
            F.col("heard_us").alias("heard_to_us"),
        )
    )


def _link_segments(intervals: DataFrame) -> DataFrame:
    """Return each segment with its ``next_commit`` and, if it starts a run, its ``first_commit``.

    ``next_commit`` is the commit that would follow one in this segment. Both are structs of
    ``stretch`` and ``commit_us``, where a null ``commit_us`` means the start of that segment.
    """
    segments = intervals.where("opens_stretch").select(
        *_SEGMENT_KEYS,
        "track_id",
        "started_at",
        "at_us",
        "heard_from_us",
        "opens_run",
        "required_us",
        F.try_add("heard_from_us", "required_us").alias("target_us"),
    )
    spans = intervals.where(F.col("heard_to_us") > F.col("heard_from_us")).select(
        *_SEGMENT_KEYS,
        "on_song",
        "heard_to_us",
        (F.col("heard_from_us") + 1).alias("first_us"),
        (F.col("at_us") - F.col("heard_from_us")).alias("clock_offset_us"),
    )
    joined = asof_join(
        segments,
        spans,
        _RUN_KEYS,
        rows_order=("target_us", "stretch"),
        facts_order=("first_us", "stretch"),
        name="span",
    )

    def commit_at_start(segment: Column) -> Column:
        return F.struct(
            segment.alias("stretch"), F.lit(None).cast("long").alias("commit_us")
        )

    target_reached = F.col("target_us") <= F.col("span.heard_to_us")
    on_time_commit = F.struct(
        "span.stretch",
        F.try_add("target_us", "span.clock_offset_us").alias("commit_us"),
    )
    deferred_commit = commit_at_start(F.col("span.stretch") + 1)
    due_commit = F.when(
        target_reached,
        F.when(F.col("span.on_song"), on_time_commit).otherwise(deferred_commit),
    )
    is_zero_threshold = F.col("required_us") == 0
    reached_in_segment = is_zero_threshold | (
        target_reached & (F.col("span.stretch") == F.col("stretch"))
    )
    first_commit = F.when(
        is_zero_threshold, commit_at_start(F.col("stretch"))
    ).otherwise(due_commit)
    next_commit = F.when(
        reached_in_segment, commit_at_start(F.col("stretch") + 1)
    ).otherwise(due_commit)
    return joined.select(
        *_SEGMENT_KEYS,
        "track_id",
        "started_at",
        "at_us",
        "heard_from_us",
        F.when(F.col("opens_run"), first_commit).alias("first_commit"),
        next_commit.alias("next_commit"),
    )


def _find_reachable_commits(commits: DataFrame, links: DataFrame) -> DataFrame:
    """Find all commits reachable from the initial ``commits`` using pointer jumping.

    Each iteration doubles both the resolved length of every chain and the hops each link covers,
    so a run with a million commits takes twenty iterations and is never held in a single task.
    """
    hops = 1
    while not links.isEmpty():
        current_commit = F.struct("stretch", "commit_us", "commit_no")
        linked_commit = F.col("next_commit").withField(
            "commit_no", F.col("commit_no") + hops
        )
        commits = (
            commits.join(links, _SEGMENT_KEYS, "left")
            .select(*_RUN_KEYS, F.inline(F.array(current_commit, linked_commit)))
            .where(F.col("stretch").isNotNull())
        )
        midpoints = links.select(
            *_RUN_KEYS, F.col("stretch").alias("origin"), "next_commit.stretch"
        )
        doubled_links = midpoints.join(links, _SEGMENT_KEYS)
        links = materialize_to_disk(
            doubled_links.select(
                *_RUN_KEYS, F.col("origin").alias("stretch"), "next_commit"
            )
        )
        hops *= 2
    return commits
