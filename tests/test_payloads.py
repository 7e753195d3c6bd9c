"""Tests for payload validation and encoding. The malformed payloads are synthetic."""

import json
from datetime import UTC, date, datetime

import pytest

from playcast import schemas
from playcast.operators import payloads
from playcast.plans.ingest import export_payloads, ingest_requests
from playcast.queries.ingest import encode_play_payloads
from tests.rows import (
    HOUR,
    NAN,
    EXTREME_JSON_VALUES,
    at,
    collect_dicts,
    frame,
    make_play,
    request,
    collect_tuples,
    wire,
)

VALID_PAYLOAD = json.dumps(wire(make_play("p")))
REJECTED = object()

# Each case is (field name, raw JSON text or None to omit the field, expected value).
FIELD_CASES = [
    ("id", None, REJECTED),
    ("id", "7", REJECTED),
    ("id", '""', ""),
    ("track_name", r'" é\n🎵"', " é\n🎵"),
    ("track_id", '["t"]', REJECTED),
    ("album_name", "null", REJECTED),
    ("duration_ms", "0", 0),
    ("duration_ms", "1000.0", 1000),
    ("duration_ms", "2e3", 2000),
    ("duration_ms", '"215000"', 215_000),
    ("duration_ms", "9223372036854775807", 2**63 - 1),
    *[
        ("duration_ms", text, REJECTED)
        for text in (
            "-1",
            "12.7",
            "127e-1",
            "true",
            '" 5"',
            '"1e3"',
            "9223372036854775808",
            "1e19",
        )
    ],
    ("duration_ms", "9007199254740993e0", 9_007_199_254_740_993),
    ("duration_ms", "92233720368547758070e-1", 2**63 - 1),
    ("duration_ms", "0.00120E+4", 12),
    ("duration_ms", "0e99999999999999999999", 0),
    *[
        ("duration_ms", text, REJECTED)
        for text in (f"{2**63}e0", "1e-400", "1e9999999999")
    ],
    ("latitude", '{"é": 1, "ü": 2, "ü": [3]}', REJECTED),
    ("latitude", "[1]", REJECTED),
    ("track_name", r'"a\": \"b\": 1"', 'a": "b": 1'),
    ("id", '"first", "id": "last"', "last"),
    ("latitude", None, None),
    ("latitude", "null", None),
    ("latitude", "90", 90.0),
    ("latitude", '"-12.50"', -12.5),
    ("longitude", "-180.0", -180.0),
    ("longitude", "1e-05", 0.00001),
    *[
        ("latitude", text, REJECTED)
        for text in ("90.01", '"NaN"', '""', "false", "1e999", r'"1\n"')
    ],
    (
        "played_at",
        '"2024-01-02T01:30:00+02:00"',
        datetime(2024, 1, 1, 23, 30, tzinfo=UTC),
    ),
    (
        "played_at",
        '"2024-01-02T01:30:00-23:59"',
        datetime(2024, 1, 3, 1, 29, tzinfo=UTC),
    ),
    ("played_at", '"2024-03-10 02:30:00"', datetime(2024, 3, 10, 2, 30, tzinfo=UTC)),
    ("played_at", '"2024-03-18T00:00:00.1234569999Z"', at(0.123_456)),
    *[
        ("played_at", json.dumps(value), REJECTED)
        for value in (
            "2024-03-18",
            "2024-03-18T10:00",
            "2023-02-29T10:00:00Z",
            "2024-03-18T24:00:00Z",
            "2024-03-18T10:00:60Z",
            "2024-03-18T10:00:00+0200",
            "2024-03-18T10:00:00Z\n",
            1_710_000_000,
        )
    ],
    ("release_date", None, None),
    ("release_date", "1999", date(1999, 1, 1)),
    ("release_date", '"1999"', date(1999, 1, 1)),
    ("release_date", "1", date(1, 1, 1)),
    ("release_date", '"2020-02-29"', date(2020, 2, 29)),
    *[
        ("release_date", json.dumps(value), REJECTED)
        for value in ("abcd", 0, "0000", 10**12, "99", "", True)
        + ("1999-07", "1999-02-30", "1999-7-1")
    ],
]


def make_payload_with_field(field, text):
    base_payload = json.dumps(
        {
            name: value
            for name, value in json.loads(VALID_PAYLOAD).items()
            if name != field
        }
    )
    return base_payload if text is None else f'{base_payload[:-1]}, "{field}": {text}}}'


def validate(spark, raw_payloads):
    requests_df = frame(
        spark,
        schemas.PLAY_REQUESTS,
        map(request, range(len(raw_payloads)), raw_payloads),
    )
    return collect_dicts(payloads.validate_payloads(requests_df).orderBy("request_id"))


@pytest.fixture(scope="module")
def field_results(spark):
    cases = [case[:2] for case in FIELD_CASES]
    return dict(
        zip(
            cases,
            validate(spark, [make_payload_with_field(*case) for case in cases]),
            strict=True,
        )
    )


@pytest.mark.parametrize(("field", "text", "expected"), FIELD_CASES)
def test_field_validation(field_results, field, text, expected):
    result = field_results[field, text]
    if expected is REJECTED:
        assert (result["valid"], result["bad_fields"]) == (False, field)
    else:
        assert (result["valid"], result["bad_fields"], result[field]) == (
            True,
            "",
            expected,
        )


def test_rejects_payload_that_is_not_a_single_json_object(spark):
    with_trailing_data = [
        VALID_PAYLOAD + suffix
        for suffix in (" x", "]", "}", VALID_PAYLOAD, f",{VALID_PAYLOAD}", ",1]")
    ]
    invalid_payloads = [
        None,
        "",
        "null",
        "7",
        '"text"',
        f"[{VALID_PAYLOAD}]",
        VALID_PAYLOAD[:-1],
        VALID_PAYLOAD.replace('"', "'"),
    ]
    invalid_payloads += with_trailing_data + [
        f'{{}}], "list": [{VALID_PAYLOAD}',
        f'{VALID_PAYLOAD}], "other": [{{}}',
    ]
    invalid_payloads += [
        make_payload_with_field("x", text)
        for text in ("01", "1.", "NaN", r'"\q"', '"\n"', "[1,]", "1 2")
    ]
    assert {row["bad_fields"] for row in validate(spark, invalid_payloads)} == {
        "payload"
    }


def test_ignores_extreme_values_in_unknown_fields(spark):
    assert all(
        row["valid"]
        for row in validate(
            spark, [make_payload_with_field("x", x) for x in EXTREME_JSON_VALUES]
        )
    )


def test_reports_all_invalid_fields_in_sorted_order(spark):
    whitespace_padded, wrong_case = validate(
        spark, [f"\n {VALID_PAYLOAD}\t", '{"ID": "p", "latitude": 99}']
    )
    assert whitespace_padded["valid"]
    assert wrong_case["bad_fields"] == (
        "album_name,artist_name,duration_ms,id,latitude,played_at,track_id,track_name"
    )


def test_every_request_is_landed_or_quarantined_exactly_once(
    spark, warehouse, tmp_path
):
    year_one_payload = make_payload_with_field(
        "played_at", '"0001-01-01T00:00:00.000001Z"'
    )
    requests = [
        request(1, VALID_PAYLOAD, received_at=at(-0.000_001)),
        request(2, year_one_payload, source=""),
        request(3, make_payload_with_field("source", '"forged"'), source="a/b=é %"),
        request(4, "{"),
    ]
    for _ in range(2):
        ingest_requests(
            warehouse, frame(spark, schemas.PLAY_REQUESTS, requests), "first"
        )
    ingest_requests(
        warehouse,
        frame(spark, schemas.PLAY_REQUESTS, [request(5, VALID_PAYLOAD)]),
        "second",
    )

    landed_rows = collect_tuples(
        warehouse.landed.read(), "request_id", "source", "received_at", "played_at"
    )
    assert sorted(landed_rows) == [
        (1, "ios", at(-0.000_001), at(10 * HOUR)),
        (2, "", at(11 * HOUR), datetime(1, 1, 1, 0, 0, 0, 1, UTC)),
        (3, "a/b=é %", at(11 * HOUR), at(10 * HOUR)),
        (5, "ios", at(11 * HOUR), at(10 * HOUR)),
    ]
    rejected_df = warehouse.rejected_requests.read()
    assert collect_tuples(rejected_df, "request_id", "payload", "bad_fields") == [
        (4, "{", "payload")
    ]
    assert list(
        tmp_path.glob("warehouse/raw/landed/dt=2024-03-17/channel=ios/*/*.json")
    )


def test_payload_round_trip_preserves_special_characters_and_float_precision(
    spark, warehouse
):
    track_name = 'q"uo\\te\r\n\t🎵 '
    plays = [
        make_play(
            "a",
            track_name=track_name,
            latitude=0.1 + 0.2,
            longitude=1e-7,
            played_at=at(1.9),
        ),
        make_play(
            "b", album_name=None, duration_ms=None, release_date=None, latitude=NAN
        ),
    ]
    exported = export_payloads(warehouse, frame(spark, schemas.PLAYS, plays), "batch")
    full_row, sparse_row = collect_dicts(
        payloads.decode_payloads(exported.read()).orderBy("id")
    )
    assert json.loads(full_row["payload"]) == wire(plays[0]) | {
        "played_at": "2024-03-18T00:00:01Z"
    }
    assert (full_row["track_name"], full_row["latitude"], full_row["played_at"]) == (
        track_name,
        0.1 + 0.2,
        at(1),
    )
    assert (sparse_row["album_name"], sparse_row["duration_ms"]) == ("", 0)
    assert not {"release_date", "latitude"} & set(json.loads(sparse_row["payload"]))


def test_storage_keys_collide_for_same_second_and_source(spark):
    arrivals = [(5.1, "ios"), (5.9, "ios"), (5.5, "lastfm"), (6, "ios")]
    requests = [
        request(n, None, received_at=at(second), source=source)
        for n, (second, source) in enumerate(arrivals)
    ]
    keys_df = payloads.storage_keys(frame(spark, schemas.PLAY_REQUESTS, requests))
    assert collect_tuples(keys_df.orderBy("request_id"), "sharing") == [
        (2,),
        (2,),
        (1,),
        (1,),
    ]
