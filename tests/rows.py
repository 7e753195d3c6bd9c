"""Builders for small test inputs. All artists, tracks, locations and devices are synthetic."""

from __future__ import annotations

import json
import random
from collections import Counter
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playcast import schemas

DAY = date(2024, 3, 18)
HOUR = 3_600
NAN = float("nan")

# Valid JSON values designed to exercise parser limits and edge cases.
EXTREME_JSON_VALUES = [
    '{"k": 1, "k": 2, "é": [":", "{", ", "]}',
    f'"{"s" * 21_000_000}"',
    "[" * 1_100 + "]" * 1_100,
    f"[{'7' * 1_100}]",
    f'{{"{"n" * 60_000}": 1}}',
]

WEATHER_CODE_ROWS = [
    {"weather_code": 1, "description": "Bright", "category": "Fair", "severity": 0},
    {"weather_code": 2, "description": "Drizzle", "category": "Wet", "severity": 2},
    {"weather_code": 3, "description": "Drizzle", "category": "Wet", "severity": 2},
]


def at(seconds: float) -> datetime:
    """Return the UTC timestamp ``seconds`` after the start of ``DAY`` (a Monday)."""
    return datetime(DAY.year, DAY.month, DAY.day, tzinfo=UTC) + timedelta(
        seconds=seconds
    )


def to_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema.toNullable()))


def frame(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame from ``rows``, filling missing columns with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow_table(schema, rows), schema.toNullable())


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    ]


def collect_multiset(rows: DataFrame | Iterable[dict], *columns: str) -> Counter:
    """Collect rows into a multiset for order-independent comparison."""
    if isinstance(rows, DataFrame):
        return Counter(collect_tuples(rows, *columns))
    return Counter(tuple(row[name] for name in columns or row) for row in rows)


def make_play(id: str, **overrides) -> dict:
    return {
        "id": id,
        "track_id": "t1",
        "track_name": "Title",
        "artist_name": "Artist",
        "album_name": "Album",
        "duration_ms": 180_000,
        "played_at": at(10 * HOUR),
        "release_date": date(2024, 3, 1),
        "latitude": 42.31,
        "longitude": -71.08,
        "source": "ios",
        "received_at": at(11 * HOUR),
    } | overrides


def make_weather_hour(hour: int = 10, **overrides) -> dict:
    """Build an hourly weather row whose default join keys match ``make_play``."""
    return {
        "lat_bucket": 42.3,
        "lon_bucket": -71.1,
        "date": DAY,
        "hour": hour,
        "time": None,
        "temperature_f": 50.0,
        "apparent_temp_f": 48.0,
        "precipitation_in": 0.0,
        "weather_code": 1,
        "wind_speed_mph": 3.0,
    } | overrides


def make_hourly_weather(
    hours: int = 24, temperature: float = 60.0, **overrides
) -> dict:
    return {
        "time": [f"{hour:02d}:00" for hour in range(hours)],
        "temperature_2m": [temperature] * hours,
        "apparent_temperature": [58.0] * hours,
        "precipitation": [0.1] * hours,
        "weather_code": [2] * hours,
        "wind_speed_10m": [4.0] * hours,
    } | overrides


def make_response(response_id: int, **overrides) -> dict:
    return {
        "response_id": response_id,
        "lat_bucket": 42.3,
        "lon_bucket": -71.1,
        "request_date": DAY,
        "fetched_at": at(response_id),
        "timed_out": False,
        "hourly": make_hourly_weather(),
    } | overrides


def wire(record: dict) -> dict:
    """Return the play event fields of a record as JSON-serializable values."""
    fields = {name: record[name] for name in schemas.PLAY_EVENT.names}
    return json.loads(json.dumps(fields, default=lambda value: value.isoformat()))


def request(request_id: int, payload: str | None, **overrides) -> dict:
    fields = {"request_id": request_id, "payload": payload}
    return fields | {"source": "ios", "received_at": at(11 * HOUR)} | overrides


def make_raw_path(received_at: datetime, source: str = "ios") -> str:
    partition_path = (
        f"dt={received_at:%Y-%m-%d}/{source}/hr={received_at:%H}/min={received_at:%M}"
    )
    return f"site/bronze/plays/{partition_path}/plays_{received_at:%Y%m%dT%H%M%S}Z.json"


def raw_file(*records: dict) -> dict:
    """Build a raw play file, deriving its path from the first record's arrival time and source."""
    path = make_raw_path(records[0]["received_at"], records[0]["source"])
    return {"path": path, "body": json.dumps([wire(record) for record in records])}


def random_plays(seed: int, count: int) -> list[dict]:
    """Generate low-cardinality plays so that ids, arrival times and play times often tie."""
    choice = random.Random(seed).choice
    return [
        make_play(
            choice(
                [
                    "hot",
                    f"id{choice(range(count // 4))}",
                    f"ID{choice(range(count // 4))}",
                ]
            ),
            track_id=choice("abc"),
            artist_name=choice(
                ["Ann", "ann", "Ann ", "Bo", f"Rare {choice(range(20))}"]
            ),
            album_name=choice([None, "", "Album"]),
            duration_ms=choice([None, 0, 8_700, 200_000]),
            played_at=at(choice([-30, 3, 10, 10.5, 13, 18, 23]) * HOUR),
            latitude=choice([None, 42.25, 42.31, 42.31, -0.04]),
            longitude=choice([None, -71.08, -71.08, -71.08]),
            source=choice([None, "ios", "lastfm"]),
            received_at=at(choice(range(6)) * 12 * HOUR),
        )
        for _ in range(count)
    ]


def make_observation(
    seconds: float, track: str | None, status: str = "playing", **overrides
) -> dict:
    """Build an observation of a 200-second song, or of an empty queue if ``track`` is None."""
    return {
        "device_id": "phone",
        "seq": int(seconds),
        "observed_at": at(seconds),
        "status": status,
        "item_kind": track and "song",
        "track_id": track,
        "track_name": track and f"Title {track}",
        "artist_name": track and f"Artist {track}",
        "album_name": None,
        "duration_ms": track and 200_000,
        "release_date": None,
        "logging_enabled": True,
        "received_at": at(seconds),
    } | overrides


def make_delivery(seconds: float, *fixes: tuple, **overrides) -> dict:
    return {
        "device_id": "phone",
        "seq": int(seconds),
        "delivered_at": at(seconds),
        "fixes": [dict(zip(schemas.GPS_FIX.names, fix, strict=True)) for fix in fixes],
        "received_at": at(seconds),
    } | overrides


def random_signals(seed: int) -> tuple[list[dict], list[dict]]:
    """Generate player observations and GPS deliveries, heavily skewed toward one device.

    Event times can repeat or go backward, and rows can be duplicated or arrive up to ten minutes
    late. Most gaps are multiples of 25 seconds so that thresholds are often met exactly.
    """
    rng = random.Random(seed)
    choice = rng.choice
    observations, deliveries = [], []
    for device_id, row_count, idle_gap in [
        ("busy", 900, 0),
        *((f"d{n}", 40, 9_000) for n in range(12)),
    ]:
        event_time, track = 0, "a"
        for seq in range(row_count):
            event_time += choice(
                [-25, 0, 0, 25, 25, 25, 50, 50, 75, 200, 0.000_001, idle_gap]
            )
            track = choice("abcd") if rng.random() < 0.12 else track
            metadata = {
                "device_id": device_id,
                "seq": seq,
                "received_at": at(event_time + choice([1, 1, 600])),
            }
            row = make_observation(
                event_time,
                track,
                choice(["playing"] * 5 + ["paused", "paused", "stopped", "other"]),
                item_kind=choice(["song"] * 25 + ["other"] * 5 + [None]),
                track_id=choice([track] * 30 + [None]),
                duration_ms=choice(
                    [200_000] * 4 + [100_000, 100_000, 33_333, None, 0, -5, 2**62]
                ),
                logging_enabled=rng.random() > 0.02,
                **metadata,
            )
            observations += [row] * choice([1] * 9 + [2])
            if rng.random() < 0.4:
                fix = (
                    rng.uniform(-80, 80),
                    choice([1.0] * 8 + [NAN]),
                    choice([-1.0, 5.0, 500.0]),
                )
                delivery_time = event_time + choice([0, 25, 150, 2_000])
                metadata |= {"received_at": at(delivery_time + choice([1, 600]))}
                deliveries += [
                    make_delivery(
                        delivery_time, *[fix] * choice([0, 1, 1, 2]), **metadata
                    )
                ] * choice([1, 2])
    rng.shuffle(observations)
    return observations, deliveries
