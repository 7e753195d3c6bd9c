"""Pure-Python reference implementations of the Spark listening and deduplication logic."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import groupby, zip_longest

from playcast.operators.staging import DEDUP_ORDER

ZERO = timedelta(0)


def deduplicate_by(records: list[dict], *leading_cols: str) -> list[dict]:
    """Return the first record per ID, ordered by ``leading_cols`` and then ``DEDUP_ORDER``."""
    sort_cols = [*leading_cols, *DEDUP_ORDER]
    ranked = sorted(
        records, key=lambda row: [(row[col] is not None, row[col]) for col in sort_cols]
    )
    return list({row["id"]: row for row in reversed(ranked)}.values())


def sessionize_runs(observations: list[dict]) -> list[dict]:
    """Return each run's first observation, end time and ``steps``: (start, end, is_playing, is_song)."""
    observations_by_device = defaultdict(dict)
    for row in observations:
        observations_by_device[row["device_id"]][row["observed_at"], row["seq"]] = row
    runs = []
    for rows_by_sort_key in observations_by_device.values():
        rows = [rows_by_sort_key[sort_key] for sort_key in sorted(rows_by_sort_key)]
        run, is_playing = None, False
        for row, next_row in zip_longest(rows, rows[1:]):
            observed_at = row["observed_at"]
            is_inactive = not row["logging_enabled"] or row["item_kind"] is None
            is_song = (
                not is_inactive
                and row["item_kind"] == "song"
                and row["track_id"] is not None
            )
            if run and (
                is_inactive or (is_song and row["track_id"] != run["track_id"])
            ):
                run["ended_at"], run = observed_at, None
            if is_song and not run:
                run = row | {
                    "start_seq": row["seq"],
                    "started_at": observed_at,
                    "ended_at": None,
                }
                run["steps"], is_playing = [], False
                runs.append(run)
            if is_song and row["status"] in ("playing", "paused", "stopped"):
                is_playing = row["status"] == "playing"
            if run:
                run["steps"].append(
                    (observed_at, (next_row or row)["observed_at"], is_playing, is_song)
                )
    for run in runs:
        play_time = sum(
            (end - start for start, end, is_playing, _ in run["steps"] if is_playing),
            ZERO,
        )
        run["listened_ms"] = play_time // timedelta(milliseconds=1)
    return runs


def _get_required_play_time(run: dict, threshold: float) -> timedelta:
    max_duration_ms = 10**13
    return (
        timedelta(milliseconds=min(max(run["duration_ms"] or 0, 0), max_duration_ms))
        * threshold
    )


def plays(observations: list[dict], threshold: float = 0.75) -> list[dict]:
    committed_plays = []
    for run in sessionize_runs(observations):
        remaining_time = _get_required_play_time(run, threshold)
        for start, end, is_playing, is_song in run["steps"]:
            if is_playing and remaining_time <= end - start:
                committed_plays += (
                    [run | {"committed_at": start + remaining_time}] if is_song else []
                )
                break
            remaining_time -= (end - start) * is_playing
    return committed_plays


def find_repeated_commits(observations: list[dict]) -> list[dict]:
    commits = []
    for run in sessionize_runs(observations):
        accumulated_time, commit_count = ZERO, 0
        for is_playing, segment in groupby(run["steps"], key=lambda step: step[2]):
            if not is_playing:
                continue
            steps = list(segment)
            segment_start = steps[0][0]
            segment_end = steps[-1][1]
            commit_time = segment_start + max(
                ZERO, _get_required_play_time(run, 0.75) - accumulated_time
            )
            in_non_song_step = any(
                start < commit_time <= end and not is_song
                for start, end, _, is_song in steps
            )
            if commit_time <= segment_end and not in_non_song_step:
                accumulated_time = ZERO
                commit_count = commit_count + 1
                commits.append(
                    run | {"commit_no": commit_count, "committed_at": commit_time}
                )
            accumulated_time += segment_end - segment_start
    return commits


def get_location_as_of(deliveries: list[dict], device_id: str, as_of: datetime) -> dict:
    def is_valid_fix(fix: dict) -> bool:
        is_complete = all(
            value is not None and not math.isnan(value) for value in fix.values()
        )
        return is_complete and fix["accuracy_m"] < 500

    candidates = [
        row
        for row in deliveries
        if row["device_id"] == device_id and row["delivered_at"] <= as_of
        if row["fixes"] and is_valid_fix(row["fixes"][-1])
    ]
    if not candidates:
        return dict.fromkeys(["fixed_at", "latitude", "longitude", "accuracy_m"])
    latest = max(candidates, key=lambda row: (row["delivered_at"], row["seq"]))
    return {"fixed_at": latest["delivered_at"], **latest["fixes"][-1]}


def locate_plays(observations: list[dict], deliveries: list[dict]) -> list[dict]:
    return [
        play | get_location_as_of(deliveries, play["device_id"], play["committed_at"])
        for play in plays(observations)
    ]
