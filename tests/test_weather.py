"""Tests for weather providers and jobs. Services are mocked; no test opens a connection."""

import io
import json
import time
from datetime import date
from itertools import accumulate
from urllib.error import URLError
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from playcast import schemas
from playcast.operators.weather import (
    explode_hourly,
    geo_time_buckets,
    validate_responses,
)
from playcast.plans import weather as jobs
from playcast.sources import remote_calls
from playcast.sources.providers import RecordedProvider, RemoteProvider
from playcast.sources.weather_codes import WMO_CODES, write_codes_csv
from tests.rows import (
    DAY,
    HOUR,
    NAN,
    at,
    collect_multiset,
    frame,
    make_hourly_weather,
    make_play,
    make_response,
    collect_tuples,
    make_weather_hour,
)

TIMEOUT_OVERRIDES = {"timed_out": True, "hourly": None}


def make_cell_day_keys_df(spark, latitudes):
    rows = [make_weather_hour(lat_bucket=float(latitude)) for latitude in latitudes]
    return frame(spark, schemas.CELL_DAY, rows)


def test_hourly_arrays_are_truncated_to_temperature_length_but_not_padded(spark):
    responses = [
        make_response(1, hourly=make_hourly_weather(3, temperature_2m=[NAN, 1.0])),
        make_response(2, hourly=make_hourly_weather(3, precipitation=[0.0])),
        make_response(3, hourly=make_hourly_weather(3, time=None)),
        make_response(4, hourly=make_hourly_weather(0)),
        make_response(5, timed_out=True),
    ]
    validated_df = validate_responses(
        frame(spark, schemas.WEATHER_RESPONSES, responses)
    )
    hourly_df = explode_hourly(validated_df, "response_id")
    assert collect_tuples(hourly_df, "response_id", "hour", "temperature_f") == [
        (1, 0, None),
        (1, 1, 1.0),
    ]
    reasons = [reason for (reason,) in collect_tuples(validated_df, "reason")]
    assert reasons == [None, "short list", "missing list", None, "timed out"]


def test_retries_only_timeouts_and_at_most_twice(spark, warehouse):
    attempts = {
        1: [TIMEOUT_OVERRIDES, TIMEOUT_OVERRIDES, {}],
        2: [*[TIMEOUT_OVERRIDES] * 3, {}],
        3: [{"hourly": None}, {}],
    }
    responses = [
        make_response(10 * latitude + attempt, lat_bucket=float(latitude), **outcome)
        for latitude, outcomes in attempts.items()
        for attempt, outcome in enumerate(outcomes)
    ]
    provider = RecordedProvider(frame(spark, schemas.WEATHER_RESPONSES, responses))
    hourly_df = jobs.fetch_weather(
        warehouse, make_cell_day_keys_df(spark, [1, 2, 3, 4]), provider, "batch"
    )
    assert collect_multiset(hourly_df, "lat_bucket") == {(1.0,): 24}
    assert sorted(
        collect_tuples(warehouse.failed_lookups.read(), "lat_bucket", "reason")
    ) == [
        (2.0, "timed out"),
        (3.0, "no hourly data"),
        (4.0, "no response"),
    ]
    assert not collect_tuples(
        jobs.fetch_weather(
            warehouse, make_cell_day_keys_df(spark, []), provider, "batch"
        )
    )


def test_remote_provider_calls_service_once_per_attempt_and_handles_failures(
    spark, warehouse, tmp_path
):
    response = {"hourly": make_hourly_weather()}
    call_log_dir = tmp_path / "calls"
    call_log_dir.mkdir()

    def mock_fetch(latitude, longitude, day, timeout_s):
        log_path = call_log_dir / str(int(latitude))
        with log_path.open("a") as log_file:
            log_file.write(str(TaskContext.get().partitionId()))
        if latitude == 1 and len(log_path.read_text()) < 3:
            raise TimeoutError
        if latitude == 2:
            time.sleep(1.4 * timeout_s)
        if latitude == 3:
            raise OSError("refused")
        return {4: {"hourly": {"time": 7}}, 5: {"error": True}}.get(latitude, response)

    provider = RemoteProvider(mock_fetch, concurrency=2, timeout_s=0.5, retry_pause_s=0)
    hourly_df = jobs.fetch_weather(
        warehouse, make_cell_day_keys_df(spark, range(6)), provider, "batch"
    )

    assert collect_multiset(hourly_df, "lat_bucket") == {(0.0,): 24, (1.0,): 24}
    reasons = dict(
        collect_tuples(warehouse.failed_lookups.read(), "lat_bucket", "reason")
    )
    assert reasons.pop(4)
    assert reasons == {2: "timed out", 3: "OSError('refused')", 5: "no hourly data"}
    partition_ids_per_lookup = [
        (call_log_dir / str(latitude)).read_text() for latitude in range(6)
    ]
    assert list(map(len, partition_ids_per_lookup)) == [1, 3, 3, 1, 1, 1]
    assert len(set("".join(partition_ids_per_lookup))) <= 2


def test_hung_calls_count_toward_concurrency_limit(spark, warehouse, tmp_path):
    log_path = tmp_path / "journal"

    def mock_slow_fetch(latitude, longitude, day, timeout_s):
        with log_path.open("a", buffering=1) as log_file:
            log_file.write("+1\n")
            time.sleep(4 * timeout_s)
            log_file.write("-1\n")

    provider = RemoteProvider(
        mock_slow_fetch, concurrency=6, timeout_s=0.05, retry_pause_s=0
    )
    jobs.fetch_weather(
        warehouse, make_cell_day_keys_df(spark, range(60)), provider, "batch"
    )
    assert collect_multiset(warehouse.failed_lookups.read(), "reason") == {
        ("timed out",): 60
    }
    assert 3 <= max(accumulate(map(int, log_path.read_text().split()))) <= 6


def test_http_fetch_requests_one_day_in_weather_table_units(monkeypatch):
    request_params = {}

    def mock_urlopen(url, timeout):
        if "slow" in url:
            raise URLError(TimeoutError())
        request_params.update(parse_qs(urlsplit(url).query), timeout=timeout)
        return io.BytesIO(b'{"hourly": null}')

    monkeypatch.setattr(remote_calls, "urlopen", mock_urlopen)
    fetch = remote_calls.HttpFetch("https://weather.invalid/hours?model=best")
    assert fetch(42.3, -71.1, DAY, 30) == {"hourly": None}
    assert request_params["start_date"] == request_params["end_date"] == ["2024-03-18"]
    assert (
        request_params["model"],
        request_params["latitude"],
        request_params["timeout"],
    ) == (["best"], ["42.3"], 30)
    assert request_params["temperature_unit"] == ["fahrenheit"]
    assert ["time", *request_params["hourly"][0].split(",")] == schemas.HOURLY.names
    with pytest.raises(TimeoutError):
        remote_calls.HttpFetch("https://slow.invalid")(0.0, 0.0, DAY, 30)


def test_load_weather_inserts_each_missing_hour_once(spark, warehouse):
    warehouse.weather.append(frame(spark, schemas.WEATHER, [make_weather_hour(1)] * 2))
    rows_by_path = {
        "b": [make_weather_hour(2, temperature_f=3.0)],
        "a": [
            make_weather_hour(hour, temperature_f=temp_f)
            for hour, temp_f in [(1, 9.0), (2, 1.0), (2, 2.0)]
        ],
    }
    files = [
        {"path": path, "body": json.dumps(rows_by_path[path], default=str)}
        for path in rows_by_path
    ]
    hourly_df = jobs.scan_weather_files(
        warehouse, frame(spark, schemas.RAW_FILES, files), "batch"
    )
    for _ in range(2):
        jobs.load_weather(warehouse, hourly_df)
    assert collect_multiset(warehouse.weather.read(), "hour", "temperature_f") == {
        (1, 50.0): 2,
        (2, 1.0): 1,
    }


def test_upsert_revisions_replaces_only_revised_hours(spark, warehouse):
    existing_rows = [
        make_weather_hour(0),
        make_weather_hour(0),
        make_weather_hour(5),
        make_weather_hour(0, lat_bucket=1.0),
    ]
    warehouse.weather.append(frame(spark, schemas.WEATHER, existing_rows))
    responses = [
        make_response(1, hourly=make_hourly_weather(2, 61.0)),
        make_response(2, hourly=make_hourly_weather(1, None)),
        make_response(3, **TIMEOUT_OVERRIDES),
    ]
    for _ in range(2):
        jobs.upsert_revisions(
            warehouse, frame(spark, schemas.WEATHER_RESPONSES, responses)
        )
    assert collect_multiset(
        warehouse.revised_weather.read(), "hour", "temperature_f", "response_id"
    ) == {
        (0, None, 2): 1,
        (1, 61.0, 1): 1,
        (5, 50.0, None): 1,
        (0, 50.0, None): 1,
    }


def test_late_play_backfill_skips_lookups_for_stored_cell_days(spark, warehouse, codes):
    warehouse.weather_codes.replace(codes)
    warehouse.weather.append(frame(spark, schemas.WEATHER, [make_weather_hour()]))
    late_overrides = {"received_at": at(49 * HOUR)}
    plays = [
        make_play("stored", **late_overrides),
        make_play("gap", played_at=at(HOUR), **late_overrides),
        make_play("new cell", latitude=1.0, **late_overrides),
        make_play("on time", latitude=2.0),
    ]
    responses = [
        make_response(n, lat_bucket=lat) for n, lat in enumerate([42.3, 1.0, 2.0])
    ]
    provider = RecordedProvider(frame(spark, schemas.WEATHER_RESPONSES, responses))
    plays_df = frame(spark, schemas.PLAYS, plays)
    result_df = jobs.backfill_late_play_weather(warehouse, plays_df, provider, "b")
    assert sorted(
        collect_tuples(result_df, "id", "dt", "days_late", "weather_origin")
    ) == [
        ("gap", date(2024, 3, 20), 2, "none"),
        ("new cell", date(2024, 3, 20), 2, "fetched"),
        ("stored", date(2024, 3, 20), 2, "stored"),
    ]
    assert collect_multiset(warehouse.weather.read(), "lat_bucket") == {
        (42.3,): 1,
        (1.0,): 24,
    }


def test_weather_codes_csv_round_trips_special_characters(spark, warehouse, tmp_path):
    texts = ["", " padded ", 'a,"b"', "two\nlines", "cr\r\nlf\r", "back\\slash\\"]
    texts += ["32 °F", '""', "#"]
    code_rows = [
        {"weather_code": code, "description": text, "category": text, "severity": 0}
        for code, text in enumerate(texts)
    ]
    write_codes_csv(
        frame(spark, schemas.WEATHER_CODES, code_rows), str(tmp_path / "codes")
    )
    jobs.seed_weather_codes(warehouse, str(tmp_path / "codes"))
    assert collect_multiset(warehouse.weather_codes.read()) == collect_multiset(
        code_rows
    )


@pytest.mark.parametrize(
    ("lines", "complaint"),
    [
        ("1,A,B,0\r\n1,C,D,0", "more than once"),
        ("one,A,B,0", "MALFORMED"),
        (",A,B,0", "not be null"),
    ],
)
def test_invalid_weather_codes_csv_leaves_table_unchanged(
    warehouse, tmp_path, lines, complaint
):
    jobs.seed_weather_codes(warehouse)
    header = "weather_code,description,category,severity"
    (tmp_path / "codes.csv").write_text(f"{header}\r\n{lines}\r\n")
    with pytest.raises(Exception, match=complaint):
        jobs.seed_weather_codes(warehouse, str(tmp_path / "codes.csv"))
    assert sorted(collect_tuples(warehouse.weather_codes.read())) == list(WMO_CODES)


def test_date_outside_python_range_fails_only_its_own_lookup(spark):
    response = {"hourly": make_hourly_weather()}
    year_zero_df = make_cell_day_keys_df(spark, [1]).withColumn(
        "date", F.expr("make_date(0, 12, 31)")
    )
    responses_df = RemoteProvider(lambda *_: response, 1)(
        make_cell_day_keys_df(spark, [0]).union(year_zero_df)
    )
    reasons = dict(collect_tuples(responses_df, "lat_bucket", "reason"))
    assert reasons[0] is None and "out of range" in reasons[1]


def test_geo_time_buckets_support_half_even_rounding(spark):
    plays_df = frame(
        spark, schemas.PLAYS, [make_play("p", latitude=42.25, longitude=-71.25)]
    )
    for half_even, expected_cell in ((False, (42.3, -71.3)), (True, (42.2, -71.2))):
        buckets_df = geo_time_buckets(plays_df, half_even=half_even)
        assert collect_tuples(buckets_df, "lat_bucket", "lon_bucket") == [expected_cell]
