"""Builders for a complete set of small input tables covering edge cases. All data is synthetic."""

from __future__ import annotations

import json
import random
from datetime import date, timedelta
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq

from playcast.sources.inputs import INPUT_SCHEMAS
from tests.rows import (
    WEATHER_CODE_ROWS,
    DAY,
    HOUR,
    NAN,
    to_arrow_table,
    at,
    make_hourly_weather,
    random_plays,
    random_signals,
    make_raw_path,
    request,
    make_response,
    make_weather_hour,
    wire,
)

_CELL_DAYS = [
    {"lat_bucket": lat, "lon_bucket": -71.1, "date": DAY + timedelta(days)}
    for lat, days in product([42.3, 0.0, -0.2], [-2, 0])
]
_TEXTS = [
    "",
    " ",
    "é",
    "e\u0301",
    "\uff5e",
    "🎵",
    'a "b"\\',
    "two\r\nlines",
    "NaN",
    "null",
]
_MISTYPED_VALUES = [
    None,
    5,
    12.5,
    -1,
    "12",
    "",
    "1999",
    "2023-02-29",
    True,
    [],
    {"id": "x"},
]


def _make_plays(seed: int, count: int) -> list[dict]:
    choice = random.Random(seed).choice
    edge_cases = {
        "artist_name": _TEXTS,
        "track_name": _TEXTS,
        "duration_ms": [-300, 300, 10**15],
        "latitude": [NAN, float("inf"), -0.15, 42.35, 90.0],
        "longitude": [NAN, -71.25, -180.0],
        "release_date": [None, date(1901, 1, 1), DAY + timedelta(1)],
        "played_at": [at(10 * HOUR + 0.5), at(-400 * 24 * HOUR), at(-185 * HOUR)],
        "source": ["", "IOS", "web"],
    }
    return [
        record
        | {
            field: choice(edge_cases[field])
            for field in edge_cases
            if choice(range(8)) == 0
        }
        for record in random_plays(seed, count)
    ]


def _make_play_payloads(seed: int, count: int) -> list[dict]:
    """Build JSON-serializable plays, some with a missing field or a value of the wrong type."""
    choice = random.Random(seed).choice
    payloads = []
    for record in map(wire, random_plays(seed, count)):
        field = choice(list(record))
        incomplete = {key: value for key, value in record.items() if key != field}
        mistyped = record | {field: choice(_MISTYPED_VALUES)}
        retitled = record | {"track_name": choice(_TEXTS)}
        payloads.append(
            choice([record, record, record, retitled, mistyped, incomplete])
        )
    return payloads


def _make_weather(seed: int) -> list[dict]:
    choice = random.Random(seed).choice
    return [
        make_weather_hour(
            hour,
            temperature_f=choice([None, NAN, -5.0, -4.0, 44.9, 45.0, 50.05, 50.1]),
            precipitation_in=choice([0.0, 0.1]),
            weather_code=choice([None, 1, 1, 2, 3, 99]),
            **key,
        )
        for key in _CELL_DAYS[seed % 2 :]
        for hour in range(25)
        for _ in range(choice([0, 1, 1, 1, 2]))
    ]


def _make_requests() -> list[dict]:
    choice = random.Random(1).choice
    payloads = [
        *map(json.dumps, _make_play_payloads(1, 300)),
        None,
        "",
        "[]",
        "null",
        '{"id": "cut',
    ]
    arrival_times = [
        at(0.5),
        at(0.75),
        at(11 * HOUR),
        at(24 * HOUR - 0.001),
        at(24 * HOUR),
    ]
    return [
        request(
            request_id,
            payload,
            source=choice(["ios", "lastfm", "a/b"]),
            received_at=choice(arrival_times),
        )
        for request_id, payload in enumerate(payloads)
    ]


def _make_play_files() -> list[dict]:
    choice = random.Random(2).choice
    payloads = _make_play_payloads(2, 300)
    invalid_items = [[], [], [None], [7]]
    json_arrays = [
        json.dumps(payloads[n : n + 4] + choice(invalid_items))
        for n in range(0, 280, 4)
    ]
    bodies = [
        *json_arrays,
        *map(json.dumps, payloads[280:]),
        "[]",
        "[{",
        "",
        "7",
        f"{json_arrays[0]} and more",
    ]
    paths = [
        make_raw_path(
            at(choice([24, 48, 72]) * HOUR + second), choice(["ios", "lastfm"])
        )
        + choice([""] * 15 + [".tmp"])
        for second in range(len(bodies))
    ]
    return [
        {"path": path, "body": body} for path, body in zip(paths, bodies, strict=True)
    ]


def _make_weather_files() -> list[dict]:
    choice = random.Random(3).choice
    overrides = [{}] * 9 + [
        {"hour": None},
        {"hour": 3.0},
        {"date": "18.3.24"},
        {"weather_code": 2.0},
    ]
    records = [
        row | {"date": str(row["date"])} | choice(overrides) for row in _make_weather(4)
    ]
    bodies = [*(json.dumps(records[n::5]) for n in range(5)), "[]", "{}", "[{"]
    return [
        {"path": f"site-{n}/dt={DAY}.json", "body": body}
        for n, body in enumerate(bodies)
    ]


def _make_responses() -> list[dict]:
    choice = random.Random(4).choice
    payloads = [
        make_hourly_weather(),
        make_hourly_weather(24, 31.5),
        make_hourly_weather(12, NAN),
        make_hourly_weather(0),
        make_hourly_weather(time=[]),
        None,
    ]
    return [
        make_response(
            response_id,
            lat_bucket=key["lat_bucket"],
            request_date=key["date"],
            fetched_at=at(choice([1, 2])),
            timed_out=choice([False, False, True]),
            hourly=choice(payloads[:2] + payloads),
        )
        for response_id, key in enumerate(_CELL_DAYS * 4)
    ]


def _make_run_log() -> list[dict]:
    choice = random.Random(5).choice
    row_counts = ["{}", '{"error": "x"}', '{"mart_a": "7"}', "[1]", "{", None]
    row_counts += [
        json.dumps({"mart_a": count, "mart_b": 10, "other": 1})
        for count in (0, 4, 5, 10)
    ]
    return [
        {
            "dag_id": choice(["one", "One"]),
            "run_id": choice("abcdefgh"),
            "status": choice(["success", "success", "failure"]),
            "task_failed": choice([None, "", "load", "fetch"]),
            "row_counts": choice(row_counts),
            "ran_at": at(choice(range(5))),
        }
        for _ in range(120)
    ]


def write_edge_case_tables(output_dir: Path) -> None:
    """Write every input table to ``output_dir`` as Parquet."""
    observations, deliveries = random_signals(seed=6)
    tables = {
        "bronze_plays": _make_plays(7, 600),
        "bronze_weather": _make_weather(1),
        "weather_codes": WEATHER_CODE_ROWS,
        "play_requests": _make_requests(),
        "raw_play_files": _make_play_files(),
        "raw_weather_files": _make_weather_files(),
        "weather_responses": _make_responses(),
        "player_observations": observations,
        "gps_deliveries": deliveries,
        "run_log": _make_run_log(),
    }
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(schema, tables[name]), output_dir / f"{name}.parquet"
        )
