"""Tests for reading raw zone files. The malformed files are synthetic."""

import json
from datetime import timedelta

import pytest
from pyspark.errors import AnalysisException

from playcast import schemas
from playcast.operators.json_records import get_rejected_records, filter_valid_records
from playcast.sources import raw_zone
from tests.rows import (
    DAY,
    HOUR,
    EXTREME_JSON_VALUES,
    at,
    collect_multiset,
    collect_dicts,
    frame,
    make_play,
    raw_file,
    make_raw_path,
    collect_tuples,
    wire,
)

RECORD = wire(make_play("p"))


def make_raw_files_df(spark, bodies):
    rows = [
        {"path": make_raw_path(at(n)), "body": body} for n, body in enumerate(bodies)
    ]
    return frame(spark, schemas.RAW_FILES, rows)


def test_parses_arrays_and_single_objects_and_rejects_invalid_records(spark):
    mixed_records = [
        RECORD,
        None,
        [RECORD],
        RECORD | {"id": 5, "played_at": "soon"},
        RECORD,
    ]
    valid_body = json.dumps([RECORD])
    unreadable_bodies = [valid_body[:-1], valid_body + "]", "3", ""]
    bodies = [
        json.dumps(mixed_records),
        json.dumps(RECORD, indent=2),
        "[]",
        *unreadable_bodies,
    ]
    records_df = raw_zone.parse_play_files(make_raw_files_df(spark, bodies))
    assert sorted(
        collect_tuples(filter_valid_records(records_df), "received_at", "position")
    ) == [
        (at(0), 0),
        (at(0), 4),
        (at(1), 0),
    ]
    assert set(collect_tuples(get_rejected_records(records_df))) == {
        (make_raw_path(at(0)), 1, "not an object"),
        (make_raw_path(at(0)), 2, "not an object"),
        (make_raw_path(at(0)), 3, "lacks id,played_at"),
        *((make_raw_path(at(n)), None, "unreadable body") for n in range(3, 7)),
    }


def test_mistyped_optional_fields_become_null(spark):
    mistyped_fields = {
        "album_name": 1,
        "duration_ms": "5",
        "release_date": "1999",
        "latitude": "1.5",
    }
    body = json.dumps(RECORD | mistyped_fields | {"longitude": 999, "source": "forged"})
    (parsed_row,) = collect_dicts(
        raw_zone.parse_raw_plays(make_raw_files_df(spark, [body]))
    )
    assert [parsed_row[name] for name in mistyped_fields] == [None] * 4
    assert (parsed_row["longitude"], parsed_row["source"]) == (999.0, "ios")


def test_rejects_paths_with_invalid_layout_or_timestamp(spark):
    valid_path = make_raw_path(at(5 * HOUR + 60))
    invalid_paths = [
        valid_path + ".tmp",
        valid_path.replace("hr=05", "hr=06"),
        valid_path.replace("dt=2024-03-18", "dt=2024-03-19"),
        valid_path.replace("03-18", "02-30").replace("0318", "0230"),
        valid_path.replace("hr=05", "hr=25").replace("T05", "T25"),
        valid_path.replace("/ios", ""),
    ]
    files_df = frame(
        spark,
        schemas.RAW_FILES,
        [{"path": path, "body": "[]"} for path in invalid_paths],
    )
    assert collect_multiset(raw_zone.parse_play_files(files_df), "reason") == {
        ("unexpected path",): len(invalid_paths)
    }


def test_first_arrival_day_ignores_files_without_plays(spark):
    rows = [{"path": make_raw_path(at(-HOUR)), "body": "[]"}, raw_file(make_play("p"))]
    assert raw_zone.first_arrival_day(frame(spark, schemas.RAW_FILES, rows)) == DAY
    assert raw_zone.first_arrival_day(frame(spark, schemas.RAW_FILES, rows[:1])) is None


def test_reads_full_directory_date_range_or_single_file(spark, tmp_path):
    plays = [
        make_play("a"),
        make_play("b", source="last fm+"),
        make_play("c", received_at=at(30 * HOUR)),
    ]
    for file in map(raw_file, plays):
        (tmp_path / file["path"]).parent.mkdir(parents=True)
        (tmp_path / file["path"]).write_text(file["body"].replace(",", ",\n"))
    raw_root = f"{tmp_path}/*/bronze/plays"

    def collect_plays(files_df):
        return collect_multiset(
            raw_zone.parse_raw_plays(files_df), *schemas.PLAYS.names
        )

    file_path = str(tmp_path / raw_file(plays[2])["path"])
    day_before = DAY - timedelta(days=1)
    assert collect_plays(raw_zone.read_files(spark, raw_root)) == collect_multiset(
        plays
    )
    assert collect_plays(raw_zone.read_files(spark, file_path)) == collect_multiset(
        plays[2:]
    )
    assert collect_plays(
        raw_zone.read_days(spark, raw_root, DAY, DAY)
    ) == collect_multiset(plays[:2])
    assert collect_plays(
        raw_zone.read_days(spark, raw_root, day_before, DAY + timedelta(9))
    ) == collect_multiset(plays)
    assert not collect_plays(
        raw_zone.read_days(spark, raw_root, day_before, day_before)
    )
    with pytest.raises(AnalysisException):
        raw_zone.read_files(spark, f"{raw_root}/dt={day_before}")


def test_weather_parser_accepts_unquoted_nan(spark):
    key_fields = '"lat_bucket": 1, "lon_bucket": 2.5, "date": "2024-03-18"'
    value_fields = r'"time": "\" NaN", "temperature_f": NaN, "weather_code": 210.0'
    record = f'{{{key_fields}, "hour": 3.0, {value_fields}}}'
    bodies = [
        f"[{', '.join([record] * 3_000)}]",
        f'[{{{key_fields}, "hour": NaN}}, {{{key_fields}, "hour": 1, "time": NaN, "weather_code": 2.5}}]',
        record,
    ]
    records_df = raw_zone.parse_weather_files(make_raw_files_df(spark, bodies))
    assert collect_multiset(
        filter_valid_records(records_df),
        "hour",
        "time",
        "temperature_f",
        "weather_code",
    ) == {
        (3, '" NaN', None, 210): 3_000,
        (1, None, None, None): 1,
    }
    assert collect_multiset(get_rejected_records(records_df), "reason") == {
        ("lacks hour",): 1,
        ("unreadable body",): 1,
    }


def test_preserves_unicode_regardless_of_default_charset_or_sibling_elements(spark):
    title = "Bröv 歌 🎵"
    unicode_record = RECORD | {"track_name": title, "é": 1, "è": 2}
    arrays = [
        [unicode_record],
        [None, unicode_record],
        ["", unicode_record],
        [json.dumps(RECORD), [RECORD], unicode_record, 7],
    ]
    files = [
        {
            "path": make_raw_path(at(second)),
            "body": json.dumps(content, ensure_ascii=second % 2 == 0),
        }
        for second, content in enumerate([unicode_record, *arrays])
    ]
    parsed_df = raw_zone.parse_raw_plays(
        frame(spark, schemas.RAW_FILES, files)
    ).orderBy("path")
    assert collect_tuples(parsed_df, "position", "track_name") == [
        (n, title) for n in (0, 0, 1, 1, 2)
    ]


def test_extreme_values_and_duplicate_keys_do_not_drop_records(spark):
    valid_record = json.dumps(RECORD)
    edge_case_records = [
        f'{valid_record[:-1]}, "x": {value}}}' for value in EXTREME_JSON_VALUES
    ]
    edge_case_records.append(f'{valid_record[:-1]}, "latitude": {{"é": 1, "ü": 2}}}}')
    records_df = raw_zone.parse_play_files(
        make_raw_files_df(
            spark, [f"[{valid_record}, {x}, {valid_record}]" for x in edge_case_records]
        )
    )
    assert collect_multiset(records_df, "latitude", "reason") == {
        (42.31, None): 3 * len(edge_case_records) - 1,
        (None, None): 1,
    }

    duplicate_key_body = '[{"lat_bucket": 1, "lon_bucket": 2, "date": "2024-03-18", "hour": 1, "hour": 2}]'
    assert collect_tuples(
        filter_valid_records(
            raw_zone.parse_weather_files(make_raw_files_df(spark, [duplicate_key_body]))
        ),
        "hour",
    ) == [(2,)]


def test_distinguishes_excessive_nesting_from_malformed_json(spark):
    nested_array = "[" * 1_100 + "]" * 1_100
    deeply_nested_bodies = [
        f'[{{"id": {nested_array}, "hour": {nested_array}}}]',
        f'[7, {{"x": {nested_array}}}]',
    ]
    truncated_bodies = [
        f'[{{"id": "{nested_array}"',
        f'[{{"id": "{nested_array}',
        "[" + "{}," * 1_100,
    ]
    files_df = make_raw_files_df(spark, deeply_nested_bodies + truncated_bodies)
    for parse in (raw_zone.parse_play_files, raw_zone.parse_weather_files):
        assert collect_multiset(parse(files_df), "reason") == {
            ("nested too deeply",): 2,
            ("unreadable body",): 3,
        }
