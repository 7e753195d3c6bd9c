"""Tests for the CLI commands that keep a warehouse up to date between daily runs."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playcast import cli, queries
from playcast.plans.dashboard import REPORTS
from playcast.plans.late_signals import CapturedHistory
from playcast.sources.inputs import INPUT_SCHEMAS
from playcast.sources.raw_zone import NoRawFilesError
from playcast.streaming.jobs import StreamJob
from tests.rows import (
    DAY,
    to_arrow_table,
    make_delivery,
    make_observation,
    make_play,
    raw_file,
    request,
    make_response,
    collect_tuples,
    make_weather_hour,
    wire,
)

TABLES = {
    "bronze_plays": [make_play("p")],
    "play_requests": [request(1, json.dumps(wire(make_play("p"))))],
    "raw_play_files": [raw_file(make_play("p"))],
    "weather_responses": [make_response(1)],
    "player_observations": [
        make_observation(0, "a"),
        make_observation(200, None),
        make_observation(900, None),
    ],
    "gps_deliveries": [
        make_delivery(second, (42.31, -71.08, 5.0)) for second in (1, 900)
    ],
}


@pytest.fixture(scope="module")
def inputs(tmp_path_factory) -> Path:
    input_dir = tmp_path_factory.mktemp("inputs")
    for name, rows in TABLES.items():
        pq.write_table(
            to_arrow_table(INPUT_SCHEMAS[name], rows), input_dir / f"{name}.parquet"
        )
    play_file = raw_file(make_play("p"))
    (input_dir / play_file["path"]).parent.mkdir(parents=True)
    (input_dir / play_file["path"]).write_text(play_file["body"])
    return input_dir


@pytest.fixture
def run(warehouse):
    def run_command(*args) -> None:
        warehouse_args = [
            "--warehouse",
            warehouse.root,
            "--database",
            warehouse.database,
        ]
        assert cli.main([*map(str, args), *warehouse_args]) == 0

    return run_command


def test_loads_and_revisions_propagate_to_marts_and_reports(
    warehouse, run, inputs, tmp_path
):
    (tmp_path / "hours.json").write_text(json.dumps([make_weather_hour(date=str(DAY))]))
    file_with_duplicates = raw_file(make_play("p"), make_play("p"))
    (tmp_path / file_with_duplicates["path"]).parent.mkdir(parents=True)
    (tmp_path / file_with_duplicates["path"]).write_text(file_with_duplicates["body"])
    raw_args = ["--raw", tmp_path / "site/bronze/plays", "--day", DAY]

    run("init")
    run("refresh-artists", *raw_args, "--raw-weather", tmp_path / "hours.json")
    assert collect_tuples(
        warehouse.artist_mart.read(), "total_plays", "avg_temp_f"
    ) == [(1, 50.0)]

    run("revise-weather", "--responses", inputs / "weather_responses.parquet")
    run("load-weather", "--raw-weather", tmp_path / "hours.json")
    for command in ("load-plays", "merge-plays", "compact"):
        run(command, *raw_args)
    run("build")
    assert collect_tuples(
        warehouse.artist_mart.read(), "total_plays", "avg_temp_f"
    ) == [(1, 60.0)]
    tables = (warehouse.plays, warehouse.staged_plays, warehouse.compacted)
    assert [table.read().count() for table in tables] == [2, 1, 2]
    assert {
        report.name for report in Path(warehouse.root, "reports").iterdir()
    } == REPORTS.keys()


@pytest.mark.parametrize("job", StreamJob)
def test_stream_processes_backlog_and_writes_one_row(
    spark, warehouse, run, inputs, job
):
    source_dir = inputs / "site" if job == StreamJob.LOAD_RAW_FOLDER else inputs
    warehouse.weather.create()
    warehouse.weather_codes.create()
    stream_args = ["--max-lateness-hours=1", "--max-batch-bytes=1000000"]
    run("stream", job, "--input", source_dir, *stream_args)
    if job == StreamJob.INGEST:
        assert warehouse.landed.read().count() == 1
    else:
        (table_path,) = Path(warehouse.root, "live").iterdir()
        assert spark.read.parquet(str(table_path)).count() == 1


def test_daily_fails_without_raw_files_unless_allow_empty_is_set(
    warehouse, run, inputs
):
    bad_path_args = [
        "--raw",
        inputs / "mistyped",
        "--provider",
        inputs / "weather_responses.parquet",
    ]
    run("init")
    with pytest.raises(NoRawFilesError):
        run("daily", *bad_path_args, "--day", DAY)
    assert collect_tuples(warehouse.run_log.read(), "status", "task_failed") == [
        ("failure", "load_plays")
    ]
    run("daily", *bad_path_args, "--day", DAY, "--allow-empty")


def test_catch_up_loads_available_days_then_raises_for_missing_days(
    warehouse, run, inputs
):
    provider_args = ["--provider", inputs / "weather_responses.parquet"]
    run("init")
    with pytest.raises(NoRawFilesError, match="2024-03-19"):
        run("catch-up", "--raw", inputs / "site/bronze/plays", *provider_args)
    warehouse.weather.clear()
    run("fill-weather", *provider_args, "--zone", "Asia/Tokyo")
    columns = ("total_plays", "avg_temp_f", "most_common_time_of_day")
    assert collect_tuples(warehouse.artist_mart.read(), *columns) == [
        (1, 60.0, "evening")
    ]


def test_replay_signals_and_listener_commands(warehouse, run, inputs, capsys):
    signal_args = ["--observations", inputs / "player_observations.parquet"]
    signal_args += ["--deliveries", inputs / "gps_deliveries.parquet"]
    run("init")
    run("replay-signals", *signal_args)
    assert collect_tuples(CapturedHistory(warehouse).plays.read(), "track_id") == [
        ("a",)
    ]
    run("listeners", *signal_args, "--provider", inputs / "weather_responses.parquet")
    for device_id, is_shown in (("phone", True), ("Phone", False)):
        run("listener", "--device", device_id)
        assert ("Artist a" in capsys.readouterr().out) == is_shown
