"""Idempotency and failure recovery tests for loads, pipeline runs and incremental updates."""

import json
import os
from datetime import timedelta
from unittest import mock

import pyarrow.parquet as pq
import pytest

from playcast import cli, schemas
from playcast.operators.marts import plays_by_artist
from playcast.plans import runs
from playcast.plans.late_signals import CapturedHistory
from playcast.plans.models import published, read_silver_models
from playcast.plans.run_log import Run
from playcast.sources.providers import RecordedProvider
from playcast.sources.table import Table
from tests import brute_force
from tests.rows import (
    DAY,
    HOUR,
    to_arrow_table,
    at,
    collect_multiset,
    frame,
    make_play,
    random_signals,
    raw_file,
    make_response,
    collect_tuples,
)

NEXT_DAY = {"received_at": at(30 * HOUR)}


class SimulatedCrash(Exception):
    """Raised by tests to simulate a job failure."""


def inject_crash(target, attribute):
    return mock.patch.object(target, attribute, side_effect=SimulatedCrash)


@pytest.fixture
def plays_of(spark):
    return lambda *records: frame(spark, schemas.PLAYS, records)


def read_stored_ids(table, column="id"):
    return sorted(id for (id,) in collect_tuples(table.read(), column))


def read_run_log(warehouse):
    entries = collect_tuples(
        warehouse.run_log.read().orderBy("ran_at"), "task_failed", "row_counts"
    )
    return [(task, json.loads(counts)) for task, counts in entries]


def test_logs_success_when_mart_row_counts_fail(warehouse):
    Run(warehouse, "daily", "run").log_success()
    ((status, counts),) = collect_tuples(
        warehouse.run_log.read(), "status", "row_counts"
    )
    assert (status, list(json.loads(counts))) == ("success", ["error"])


def test_cli_runs_pipeline_from_raw_directory(spark, warehouse, tmp_path, capsys):
    plays = [
        make_play(f"day {n}", received_at=at((11 + 24 * n) * HOUR)) for n in range(4)
    ]
    for file in map(raw_file, [plays[0] | {"source": "web"}, *plays[1:]]):
        (tmp_path / file["path"]).parent.mkdir(parents=True)
        (tmp_path / file["path"]).write_text(file["body"])
    pq.write_table(
        to_arrow_table(schemas.WEATHER_RESPONSES, [make_response(1)]),
        tmp_path / "replies",
    )
    warehouse_args = ["--warehouse", warehouse.root, "--database", warehouse.database]
    input_args = [
        "--raw",
        f"{tmp_path}/site/bronze/plays",
        "--provider",
        f"{tmp_path}/replies",
    ]

    assert cli.main(["init", *warehouse_args]) == 0
    assert (
        cli.main(
            [
                "backfill",
                *warehouse_args,
                *input_args,
                "--first=2024-03-19",
                "--last=2024-03-20",
            ]
        )
        == 0
    )
    assert read_stored_ids(warehouse.plays) == ["day 1", "day 2"]
    assert cli.main(["daily", *warehouse_args, *input_args, "--day=2024-03-18"]) == 1
    assert cli.main(["check", *warehouse_args]) == 1
    assert read_stored_ids(warehouse.plays) == ["day 0", "day 1", "day 2"]
    assert "accepted_values on stg_plays.source" in capsys.readouterr().out


def test_catch_up_runs_only_incomplete_days(spark, warehouse, codes, plays_of):
    def make_play_on_day(day_offset, play_id):
        return make_play(play_id, received_at=at((11 + 24 * day_offset) * HOUR))

    warehouse.weather_codes.replace(codes)
    warehouse.plays.append(
        plays_of(
            make_play_on_day(0, "no raw"),
            make_play_on_day(1, "whole"),
            make_play_on_day(3, "half"),
        )
    )
    landed_files = [
        raw_file(make_play_on_day(1, "whole")),
        raw_file(make_play_on_day(3, "half"), make_play_on_day(3, "rest")),
    ]
    files_df = frame(
        spark,
        schemas.RAW_FILES,
        [*landed_files, raw_file(make_play_on_day(4, "cut")) | {"body": "["}],
    )
    provider = RecordedProvider(
        frame(spark, schemas.WEATHER_RESPONSES, [make_response(1)])
    )

    result = runs.catch_up(warehouse, files_df, provider, last="2024-03-23")
    expected_outcomes = ["kept", "kept", "no_files", "loaded", "loaded", "no_files"]
    assert result.outcomes == {
        DAY + timedelta(n): outcome for n, outcome in enumerate(expected_outcomes)
    }
    assert collect_multiset(warehouse.run_log.read(), "task_failed") == {
        (None,): 2,
        ("load_plays",): 2,
    }
    rerun_result = runs.catch_up(
        warehouse, files_df, provider, "2024-03-21", "2024-03-21"
    )
    assert list(rerun_result.outcomes.values()) == ["kept"]
    assert read_stored_ids(warehouse.plays) == ["half", "no raw", "rest", "whole"]


def test_out_of_order_signal_replay_matches_full_recompute(spark, warehouse):
    observations, deliveries = random_signals(seed=14)
    history = CapturedHistory(warehouse)
    columns = ("device_id", "committed_at", "latitude")

    def replay_batch(batch_index):
        return history.replay(
            frame(spark, schemas.PLAYER_OBSERVATIONS, observations[batch_index::3]),
            frame(spark, schemas.GPS_DELIVERIES, deliveries[batch_index::3]),
        )

    replay_batch(2)
    plays_before_crash = collect_multiset(history.plays.read(), *columns)
    with inject_crash(Table, "replace_partitions"), pytest.raises(SimulatedCrash):
        replay_batch(0)
    assert collect_multiset(history.plays.read(), *columns) == plays_before_crash
    assert len(collect_multiset(replay_batch(0), "merge_action")) == 3
    replay_batch(1)
    assert replay_batch(0).isEmpty()
    expected = brute_force.locate_plays(observations, deliveries)
    assert collect_multiset(history.plays.read(), *columns) == collect_multiset(
        expected, *columns
    )
