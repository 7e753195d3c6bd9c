"""Streaming results match batch results for any micro-batch split, including restarts and replays."""

import random
from collections import Counter
from datetime import timedelta
from functools import partial
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from playcast import schemas
from playcast.functions.grid import CELL_KEYS
from playcast.operators.marts import plays_by_artist
from playcast.operators.recommits import COMMIT_COLUMNS, repeated_commits
from playcast.operators.staging import with_cell_and_hour
from playcast.sources import raw_zone
from playcast.streaming import devices, ingest, plays
from playcast.streaming.artist_mart import LiveArtistMart
from tests import brute_force
from tests.rows import (
    HOUR,
    to_arrow_table,
    at,
    collect_multiset,
    make_delivery,
    collect_dicts,
    frame,
    make_observation,
    make_play,
    random_plays,
    random_signals,
    raw_file,
    request,
    collect_tuples,
    make_weather_hour,
)

CRASH_MESSAGE = "a crash made up for the test"
RECORDS = random_plays(seed=5, count=300)
WEATHER = [
    make_weather_hour(10),
    make_weather_hour(10, temperature_f=1.5),
    make_weather_hour(13, weather_code=2),
]
COMMIT = ("device_id", "start_seq", "committed_at", "track_id")


def crash_after_output(start_job):
    """Run a job and inject a failure after a micro-batch writes its output but before it commits."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_and_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError(CRASH_MESSAGE)

        return original_foreach_batch(writer, process_and_fail)

    with mock.patch.object(DataStreamWriter, "foreachBatch", failing_foreach_batch):
        with pytest.raises(StreamingQueryException, match=CRASH_MESSAGE):
            start_job().result()


@pytest.fixture
def feed(spark, tmp_path):
    """Run a job once per batch of its (schema, batches) inputs, failing and replaying the second batch."""

    def run(job, *inputs):
        input_dirs = [tmp_path / f"inbox{n}" for n in range(len(inputs))]
        for batch_index in range(len(inputs[0][1])):
            streams = []
            for input_dir, (schema, batches) in zip(input_dirs, inputs, strict=True):
                input_dir.mkdir(exist_ok=True)
                file_name = f"{len(list(input_dir.iterdir()))}.parquet"
                pq.write_table(
                    to_arrow_table(schema, batches[batch_index]), input_dir / file_name
                )
                streams.append(spark.readStream.schema(schema).parquet(str(input_dir)))
            if batch_index == 1:
                crash_after_output(partial(job, *streams))
            result_df = job(*streams).result()
        return result_df

    return run


def batch_by_arrival(rows, *boundaries):
    """Split rows into batches by ``received_at`` at the given ``boundaries``, in seconds."""
    batches = [[] for _ in range(len(boundaries) + 1)]
    for row in rows:
        batches[
            sum(row["received_at"] >= at(boundary) for boundary in boundaries)
        ].append(row)
    return batches


PLAY_BATCHES = (schemas.PLAYS, batch_by_arrival(RECORDS, HOUR, 30 * HOUR))
FIRST_ARRIVALS = brute_force.deduplicate_by(RECORDS, "received_at")


def assign_cell_and_hour(spark, records):
    return collect_dicts(
        with_cell_and_hour(frame(spark, schemas.PLAYS, records)).dropna(
            subset=CELL_KEYS
        )
    )


def test_dedup_keeps_first_arrivals(warehouse, feed):
    assert collect_multiset(
        feed(partial(plays.dedup, warehouse), PLAY_BATCHES)
    ) == collect_multiset(FIRST_ARRIVALS)


def test_dedup_keeps_new_ids_and_drops_duplicates_regardless_of_delay(warehouse, feed):
    def make_play_on_day(day, play_id):
        return make_play(play_id, received_at=at(day * 24 * HOUR))

    batches = [
        [make_play_on_day(0, "old")],
        [make_play_on_day(400, "new")],
        [make_play_on_day(1, "delayed"), make_play_on_day(401, "old")],
    ]
    result_df = feed(partial(plays.dedup, warehouse), (schemas.PLAYS, batches))
    assert collect_multiset(result_df) == collect_multiset(
        [
            make_play_on_day(0, "old"),
            make_play_on_day(400, "new"),
            make_play_on_day(1, "delayed"),
        ]
    )


def test_intermediate_sum_can_exceed_bigint_between_batches(warehouse, feed):
    durations = [[2**62, 2**62], [-(2**62), 5]]
    batches = [
        [
            make_play(f"{batch_index}-{n}", duration_ms=ms)
            for n, ms in enumerate(batch_durations)
        ]
        for batch_index, batch_durations in enumerate(durations)
    ]
    result_df = feed(partial(plays.hourly_cells, warehouse), (schemas.PLAYS, batches))
    assert collect_tuples(result_df, "total_duration_ms") == [(2**62 + 5,)]


def test_hourly_cells_count_each_id_once(spark, warehouse, feed):
    result_df = feed(partial(plays.hourly_cells, warehouse), PLAY_BATCHES)
    expected = Counter(
        (row["lat_bucket"], row["lon_bucket"], row["played_at"].replace(minute=0))
        for row in assign_cell_and_hour(spark, FIRST_ARRIVALS)
    )
    assert sorted(
        collect_tuples(result_df, *CELL_KEYS, "hour_start", "play_count")
    ) == sorted((*key, count) for key, count in expected.items())


def test_weather_lookups_request_each_cell_day_on_first_arrival(spark, warehouse, feed):
    first_arrivals = {}
    for row in sorted(
        assign_cell_and_hour(spark, RECORDS), key=lambda row: row["received_at"]
    ):
        key = row["lat_bucket"], row["lon_bucket"], row["played_at"].date()
        first_arrivals.setdefault(key, row["received_at"])
    result_df = feed(partial(plays.weather_lookups, warehouse), PLAY_BATCHES)
    assert sorted(collect_tuples(result_df)) == sorted(
        (*key, arrival) for key, arrival in first_arrivals.items()
    )


def test_live_artist_mart_updates_state_incrementally(spark, warehouse, feed, codes):
    job = LiveArtistMart(warehouse, frame(spark, schemas.WEATHER, WEATHER), codes)
    historical_plays = [
        make_play(f"p{n}", track_id=f"t{n}", played_at=at(-n * 24 * HOUR))
        for n in range(1, 30)
    ]
    feed(
        job.start,
        (schemas.PLAYS, [historical_plays, [make_play("today", artist_name="Other")]]),
    )
    state_dir = Path(warehouse.root, "state/live_artist_mart")
    # Corrupt the ledger files for earlier days so that any read of them fails.
    for file in state_dir.glob("ledger/*/number=0/*.parquet"):
        file.write_text("unreadable")

    result_df = feed(
        job.start,
        (schemas.PLAYS, [[make_play("new"), make_play("today", played_at=at(9))]]),
    )
    assert collect_tuples(result_df, "artist_name", "total_plays", "unique_tracks") == [
        ("Artist", 32, 29)
    ]
    assert pq.read_table(state_dir / "sums/page=0").num_rows < 10


def make_request_batches():
    valid_body = raw_file(make_play("p"))["body"][1:-1]
    batches = [
        [request(1, valid_body), request(2, None)],
        [
            request(3, valid_body),
            request(4, "{}"),
            request(5, valid_body, received_at=at(24 * HOUR)),
        ],
    ]
    return schemas.PLAY_REQUESTS, batches


def test_ingest_lands_and_quarantines_each_request_once(warehouse, feed):
    landed_df = feed(partial(ingest.ingest, warehouse), make_request_batches())
    assert sorted(collect_tuples(landed_df, "request_id")) == [(1,), (3,), (5,)]
    assert sorted(collect_tuples(warehouse.rejected_requests.read(), "request_id")) == [
        (2,),
        (4,),
    ]


def test_health_counts_accumulate_across_batches(warehouse, feed):
    assert sorted(
        collect_tuples(
            feed(partial(ingest.ingest_health, warehouse), make_request_batches())
        )
    ) == [
        ("ios", at(11 * HOUR), 4, 2, 2, 1, 0),
        ("ios", at(24 * HOUR), 1, 1, 0, 0, 1),
    ]


def test_raw_zone_stream_loads_each_file_exactly_once(spark, warehouse, tmp_path):
    def write_raw_file(file):
        path = Path(tmp_path, "zone", file["path"])
        path.parent.mkdir(parents=True)
        path.write_text(file["body"])

    def start_job():
        return ingest.load_raw_zone(
            warehouse, raw_zone.stream_files(spark, f"{tmp_path}/zone")
        )

    write_raw_file(raw_file(make_play("a")))
    start_job().result()
    write_raw_file(raw_file(make_play("b", received_at=at(-900 * HOUR))))
    write_raw_file(raw_file(make_play("cut off", source="lastfm")) | {"body": "[{"})
    crash_after_output(start_job)
    assert sorted(collect_tuples(start_job().result(), "id")) == [("a",), ("b",)]
    assert collect_tuples(warehouse.set_aside_plays.read(), "reason") == [
        ("unreadable body",)
    ]


def test_out_of_order_gps_fix_does_not_overwrite_last_location(warehouse, feed):
    batches = [
        [
            make_delivery(50, (1.0, 1.0, 5.0)),
            make_delivery(1, (1.0, 1.0, 5.0), device_id="other"),
        ],
        [
            make_delivery(40, (2.0, 2.0, 5.0)),
            make_delivery(60, (2.0, 2.0, 900.0)),
            make_delivery(1, (3.0, 3.0, 5.0), device_id="other", seq=2),
        ],
    ]
    result_df = feed(
        partial(devices.last_location, warehouse), (schemas.GPS_DELIVERIES, batches)
    )
    assert sorted(collect_tuples(result_df, "device_id", "latitude")) == [
        ("other", 3.0),
        ("phone", 1.0),
    ]


def test_captured_plays_match_brute_force_when_either_stream_lags(warehouse, feed):
    observations, deliveries = random_signals(seed=11)
    job = devices.CapturedPlays(warehouse, timedelta(minutes=10))
    finalized_df = feed(
        job.start,
        (schemas.PLAYER_OBSERVATIONS, batch_by_arrival(observations, 6_000, 24_000)),
        (schemas.GPS_DELIVERIES, batch_by_arrival(deliveries, 13_000, 16_000)),
    )
    expected = collect_multiset(
        brute_force.locate_plays(observations, deliveries), *COMMIT, "latitude"
    )
    emitted = collect_multiset(finalized_df, *COMMIT, "latitude")
    assert emitted <= expected and emitted.total() > 0.9 * expected.total()
    assert collect_multiset(job.drain(), *COMMIT, "latitude") == expected


def test_play_committed_between_observations_uses_gps_fix_as_of_commit_time(
    warehouse, feed
):
    def make_heartbeat(seconds):
        return make_observation(seconds, None, device_id="other")

    fixes = [
        make_delivery(second, (float(n), 0.0, 5.0))
        for n, second in enumerate([9, 140, 160, 900])
    ]
    result_df = feed(
        devices.CapturedPlays(warehouse, timedelta(0)).start,
        (
            schemas.PLAYER_OBSERVATIONS,
            [
                [make_observation(0, "a"), make_heartbeat(900)],
                [make_observation(5_000, None), make_heartbeat(6_000)],
            ],
        ),
        (schemas.GPS_DELIVERIES, [fixes, [make_delivery(6_000, (9.0, 0.0, 5.0))]]),
    )
    assert collect_tuples(result_df, "committed_at", "latitude") == [(at(150), 1.0)]


def test_stream_resumes_after_drain_and_quarantines_late_signals(warehouse, feed):
    job = devices.QualifiedPlays(warehouse, timedelta(seconds=100))
    first_batch = [
        make_observation(0, "z", duration_ms=0),
        make_observation(10, "a"),
        make_observation(210, "b"),
    ]
    feed(job.start, (schemas.PLAYER_OBSERVATIONS, [first_batch]))
    assert sorted(collect_tuples(job.drain(), "track_id")) == [("a",), ("z",)]

    late_observation = make_observation(50, "a", "paused", received_at=at(400))
    feed(
        job.start,
        (
            schemas.PLAYER_OBSERVATIONS,
            [[late_observation, make_observation(400, None)]],
        ),
    )
    assert sorted(collect_tuples(job.drain(), "track_id")) == [("a",), ("b",), ("z",)]
    assert collect_tuples(job.too_late.read(), "seq") == [(50,)]


def test_buffered_signal_is_written_once_processed_when_due_and_evicted(
    warehouse, feed
):
    seconds_per_day = 24 * HOUR
    job = devices.QualifiedPlays(warehouse, timedelta(days=2))
    future_dated = [
        make_observation(
            300 * seconds_per_day + second,
            track,
            device_id="fast",
            received_at=at(second),
        )
        for second, track in ((0, "f"), (200, None))
    ]
    across_midnight = [
        make_observation(seconds_per_day - 100, "a"),
        make_observation(seconds_per_day + 100, None),
    ]

    feed(job.start, (schemas.PLAYER_OBSERVATIONS, [future_dated + across_midnight]))
    buffered_files = set(
        Path(warehouse.root, "state", job.name, "waiting").rglob("*.parquet")
    )
    for days, expected_tracks in ((3, []), (4, ["a"]), (303, ["a", "f"])):
        result_df = feed(
            job.start,
            (
                schemas.PLAYER_OBSERVATIONS,
                [[make_observation(days * seconds_per_day, None)]],
            ),
        )
        assert (
            sorted(track for (track,) in collect_tuples(result_df, "track_id"))
            == expected_tracks
        )
        if days == 3:
            assert len(buffered_files) == 3 and all(
                file.exists() for file in buffered_files
            )
    assert [file.parts[-3] for file in buffered_files if file.exists()] == ["day=20100"]


@pytest.mark.parametrize("fixes", [[], [make_delivery(1_000, (1.0, 1.0, 900.0))]])
def test_watermark_advances_with_inaccurate_fixes_or_idle_gps_stream(
    warehouse, feed, fixes
):
    idle_timeout = timedelta(days=1) if fixes else timedelta(seconds=500)
    result_df = feed(
        devices.CapturedPlays(warehouse, timedelta(0), max_silence=idle_timeout).start,
        (
            schemas.PLAYER_OBSERVATIONS,
            [
                [
                    make_observation(0, "a"),
                    make_observation(200, None),
                    make_observation(1_000, None),
                ]
            ],
        ),
        (schemas.GPS_DELIVERIES, [fixes]),
    )
    assert collect_tuples(result_df, "track_id", "latitude") == [("a", None)]


def test_late_signals_are_included_after_replay(spark, warehouse, feed):
    signals = random_signals(seed=12)
    input_schemas = (schemas.PLAYER_OBSERVATIONS, schemas.GPS_DELIVERIES)
    batches_by_stream = [batch_by_arrival(rows, 15_000, 30_000) for rows in signals]
    for first_batch, second_batch, _ in batches_by_stream:
        second_batch += first_batch[::4]
        del first_batch[::4]
    job = devices.CapturedPlays(warehouse, timedelta(minutes=10))

    feed(
        job.start,
        *[
            (schema, batches[:2])
            for schema, batches in zip(input_schemas, batches_by_stream)
        ],
    )
    assert not job.too_late.read().isEmpty()
    job.finish(
        *[
            frame(spark, schema, batches[0] + batches[1])
            for schema, batches in zip(input_schemas, batches_by_stream)
        ]
    )
    feed(
        job.start,
        *[
            (schema, batches[2:])
            for schema, batches in zip(input_schemas, batches_by_stream)
        ],
    )
    assert job.too_late.read().isEmpty()
    expected = brute_force.locate_plays(*signals)
    assert collect_multiset(job.drain(), *COMMIT, "latitude") == collect_multiset(
        expected, *COMMIT, "latitude"
    )


def test_batch_does_not_rewrite_idle_device_state(warehouse, feed):
    job = devices.QualifiedPlays(warehouse, timedelta(0))
    idle_observations = [
        make_observation(0, "a", device_id=f"idle {n}") for n in range(5)
    ]
    active_observations = [make_observation(second, "b") for second in (10, 20, 30)]
    feed(
        job.start,
        (
            schemas.PLAYER_OBSERVATIONS,
            [
                [*idle_observations, active_observations[0]],
                active_observations[1:2],
                active_observations[2:],
            ],
        ),
    )
    state_page = pq.read_table(
        Path(warehouse.root, "state", job.name, "carried/page=0")
    )
    assert state_page["device_id"].to_pylist() == ["phone"]


def test_repeated_commits_match_batch_result_across_micro_batch_boundaries(
    spark, warehouse, feed
):
    choice = random.Random(13).choice
    observations = []
    for device in range(300):
        event_time_s = 0
        duration_ms = choice([100_000, 100_000, 200_000, 400_000, 0, 2**62])
        for seq in range(30):
            event_time_s += choice([0, 25, 25, 50, 100])
            status = choice(["playing", "playing", "paused"])
            item_kind = choice(["song"] * 4 + ["other"])
            overrides = {
                "device_id": str(device),
                "seq": seq,
                "duration_ms": duration_ms,
            }
            observations.append(
                make_observation(
                    event_time_s, "a", status, item_kind=item_kind, **overrides
                )
            )
    job = devices.RepeatedCommits(warehouse, timedelta(seconds=100))
    feed(
        job.start,
        (schemas.PLAYER_OBSERVATIONS, batch_by_arrival(observations, 400, 460, 800)),
    )
    expected_df = repeated_commits(
        frame(spark, schemas.PLAYER_OBSERVATIONS, observations)
    )
    assert collect_multiset(job.drain(), *COMMIT_COLUMNS) == collect_multiset(
        expected_df
    )
