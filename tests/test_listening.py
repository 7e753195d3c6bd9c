from datetime import timedelta

import pytest

from playcast import schemas
from playcast.operators import devices, listening, location
from playcast.operators.recommits import repeated_commits
from tests import brute_force
from tests.rows import (
    NAN,
    at,
    collect_multiset,
    make_delivery,
    collect_dicts,
    frame,
    random_signals,
    collect_tuples,
)
from tests.rows import make_observation as seen

RUN_COLUMNS = ("device_id", "start_seq", "track_id", "started_at")
ADVERT = {"item_kind": "other"}

# Track "a" qualifies after 150 seconds. Each case is (observations, expected commit second or None).
TRACES = {
    "heard out": ([seen(0, "a"), seen(200, "b")], 150),
    "dropped early": ([seen(0, "a"), seen(147, "b")], None),
    "met exactly at the change": ([seen(0, "a"), seen(150, "b")], 150),
    "met exactly at a pause": ([seen(0, "a"), seen(150, "a", "paused")], 150),
    "paused": (
        [seen(0, "a"), seen(100, "a", "paused"), seen(400, "a"), seen(500, "b")],
        450,
    ),
    "seeking": (
        [seen(0, "a"), seen(100, "a", "other"), seen(140, "a"), seen(200, "b")],
        150,
    ),
    "queue emptied": (
        [seen(0, "a"), seen(100, None), seen(110, "a"), seen(200, "b")],
        None,
    ),
    "on repeat": ([seen(0, "a"), seen(300, "a"), seen(600, "a")], 150),
    "no duration": ([seen(0, "a", "paused", duration_ms=None), seen(7, "a")], 7),
    "logging off": (
        [seen(0, "a"), seen(100, "a", logging_enabled=False), seen(200, "b")],
        None,
    ),
    "first seen paused": ([seen(0, "a", "paused"), seen(10, "a"), seen(20, "b")], None),
    "due during an advert": (
        [seen(0, "a"), seen(140, None, **ADVERT), seen(160, "a")],
        None,
    ),
    "advert before": (
        [seen(0, "a"), seen(9, None, **ADVERT), seen(20, "a"), seen(200, "b")],
        150,
    ),
    "never heard of again": ([seen(0, "a")], None),
}


def make_observations_df(spark, rows):
    return frame(spark, schemas.PLAYER_OBSERVATIONS, rows)


@pytest.fixture(scope="module")
def signals():
    return random_signals(seed=7)


def test_qualified_plays_commit_at_expected_times(spark):
    observations = [
        row | {"device_id": name}
        for name, (trace, _) in TRACES.items()
        for row in trace
    ]
    plays_df = listening.qualified_plays(make_observations_df(spark, observations))
    assert sorted(collect_tuples(plays_df, "device_id", "committed_at")) == sorted(
        (name, at(second)) for name, (_, second) in TRACES.items() if second is not None
    )


def test_track_runs_and_plays_match_brute_force(spark, signals, splitting):
    observations, _ = signals
    runs = collect_dicts(
        listening.track_runs(make_observations_df(spark, observations))
    )
    columns = (*RUN_COLUMNS, "artist_name", "duration_ms", "ended_at", "listened_ms")
    assert collect_multiset(runs, *columns) == collect_multiset(
        brute_force.sessionize_runs(observations), *columns
    )
    plays = [run for run in runs if run["committed_at"]]
    assert collect_multiset(plays, *RUN_COLUMNS, "committed_at") == collect_multiset(
        brute_force.plays(observations), *RUN_COLUMNS, "committed_at"
    )


def test_qualification_threshold_is_configurable(spark, signals):
    observations, _ = signals
    plays_df = listening.qualified_plays(
        make_observations_df(spark, observations), threshold=0.25
    )
    expected = brute_force.plays(observations, threshold=0.25)
    assert collect_multiset(plays_df, *RUN_COLUMNS, "committed_at") == collect_multiset(
        expected, *RUN_COLUMNS, "committed_at"
    )


def test_repeated_commits_match_brute_force(spark, signals, splitting):
    play_pause_observations = [
        seen(60 * n, "a", ("playing", "paused")[n % 2]) for n in range(120)
    ]
    observations = signals[0] + play_pause_observations
    columns = (*RUN_COLUMNS, "commit_no", "committed_at")
    expected = brute_force.find_repeated_commits(observations)
    assert max(commit["commit_no"] for commit in expected) > 16
    assert collect_multiset(
        repeated_commits(make_observations_df(spark, observations)), *columns
    ) == collect_multiset(expected, *columns)


def test_locate_observations_uses_latest_valid_gps_fix(spark, signals, splitting):
    observations, deliveries = signals
    located_df = location.locate_observations(
        make_observations_df(spark, observations),
        frame(spark, schemas.GPS_DELIVERIES, deliveries),
    )
    distinct_observations = {
        (row["device_id"], row["seq"]): row for row in observations
    }.values()
    expected = [
        row
        | brute_force.get_location_as_of(
            deliveries, row["device_id"], row["observed_at"]
        )
        for row in distinct_observations
    ]
    assert collect_multiset(located_df) == collect_multiset(
        expected, *located_df.columns
    )


def test_capture_plays_uses_start_time_and_location_at_commit(spark):
    observations = [seen(0.7, "a"), seen(200, "b", duration_ms=None)]
    deliveries = [
        make_delivery(20, (1.0, 1.0, 5.0), (2.0, 2.0, 499.0)),
        make_delivery(130, (3.0, 3.0, 5.0), (NAN, 3.0, 5.0)),
        make_delivery(140, (4.0, 4.0, 500.0)),
        make_delivery(145),
        make_delivery(200, (5.0, 5.0, -1.0)),
    ]
    events_df = location.capture_plays(
        make_observations_df(spark, observations),
        frame(spark, schemas.GPS_DELIVERIES, deliveries),
    )
    first, second = collect_dicts(events_df.orderBy("start_seq"))
    assert (first["played_at"], first["committed_at"], first["latitude"]) == (
        at(0),
        at(150.7),
        2.0,
    )
    assert (second["album_name"], second["duration_ms"], second["latitude"]) == (
        "",
        0,
        5.0,
    )
    assert first["id"] != second["id"]


def make_events_df(spark, *events):
    schema = (
        "device_id string, start_seq long, committed_at timestamp, played_at timestamp,"
        " track_name string, artist_name string, duration_ms long,"
        " latitude double, longitude double"
    )
    rows = [
        {
            "device_id": "phone",
            "start_seq": n,
            "committed_at": at(second),
            "played_at": at(second),
        }
        | {
            "artist_name": artist,
            "duration_ms": 10,
            "latitude": latitude,
            "longitude": latitude,
        }
        for n, (second, artist, latitude) in enumerate(events)
    ]
    return frame(spark, schema, rows)


def test_session_ends_only_when_inactivity_gap_is_exceeded(spark, splitting):
    evenly_spaced_events = [(1_800 * n, "ab"[n % 2], n / 100) for n in range(30)]
    events_df = make_events_df(
        spark, *evenly_spaced_events, (1_800 * 30 + 0.001, None, None)
    )
    sessions_df = devices.listening_sessions(events_df, timedelta(minutes=30)).orderBy(
        "session_no"
    )
    assert collect_tuples(
        sessions_df, "session_no", "play_count", "unique_artists", "cells"
    ) == [
        (1, 30, 2, 4),
        (2, 1, 0, 0),
    ]


def test_home_cell_has_most_plays_with_lowest_latitude_tiebreak(spark):
    events_df = make_events_df(
        spark, *[(0, "a", latitude) for latitude in (2.0, 2.04, 1.0, 1.0, *[None] * 3)]
    )
    assert collect_tuples(devices.home_cells(events_df)) == [
        ("phone", 7, 4, 2, 1.0, 1.0, 0.5)
    ]
    no_location_df = devices.home_cells(make_events_df(spark, (0, "a", None)))
    assert collect_tuples(no_location_df) == [("phone", 1, 0, 0, None, None, None)]


def test_latest_per_device_orders_newest_first(spark):
    events_df = make_events_df(spark, (9, "a", None), (5, "b", 1.0), (9, "c", 1.0))
    history_df = devices.latest_per_device(events_df, n=2).orderBy("position")
    assert collect_tuples(history_df, "artist_name", "location_label") == [
        ("c", "1.000, 1.000"),
        ("a", None),
    ]
