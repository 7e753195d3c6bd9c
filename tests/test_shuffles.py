"""Test how often jobs shuffle full play records, using one wide column that dominates row size."""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playcast import schemas
from playcast.operators import quality
from playcast.operators.marts import plays_by_artist
from playcast.plans import runs
from playcast.plans.models import read_silver_models
from playcast.queries.common import create_seeded_warehouse
from playcast.queries.streams import stream_artist_mart
from playcast.sources.providers import RecordedProvider
from tests.rows import (
    WEATHER_CODE_ROWS,
    HOUR,
    to_arrow_table,
    at,
    collect_multiset,
    frame,
    make_play,
    collect_tuples,
    make_weather_hour,
)

PLAYS, WIDTH = 400, 8_000
BRONZE_TABLES = ("bronze_plays", "bronze_weather", "weather_codes")


@pytest.fixture
def folder_with_wide(tmp_path):
    def write_inputs(wide_column: str) -> str:
        # Use synthetic random data so that shuffle compression cannot shrink the column.
        random_values = [
            random.Random(n).randbytes(WIDTH // 2).hex() for n in range(PLAYS)
        ]
        plays = [
            make_play(f"p{n}", received_at=at(n)) | {wide_column: text}
            for n, text in enumerate(random_values)
        ]
        duplicate_play = plays[0] | {"played_at": at(HOUR), "received_at": at(PLAYS)}
        unmatched_weather = [make_weather_hour(lon_bucket=n / 10) for n in range(1_800)]
        tables = [
            to_arrow_table(schemas.PLAYS, [*plays, duplicate_play]),
            to_arrow_table(schemas.WEATHER, [make_weather_hour(), *unmatched_weather]),
            to_arrow_table(schemas.WEATHER_CODES, WEATHER_CODE_ROWS),
        ]
        for name, table in zip(BRONZE_TABLES, tables, strict=True):
            pq.write_table(table, tmp_path / f"{name}.parquet")
        return str(tmp_path)

    return write_inputs


@pytest.fixture
def copies_shuffled(spark, tmp_path_factory):
    """Yield a function that divides shuffle bytes in the test's event log by the wide column's size."""
    log_dir = tmp_path_factory.mktemp("events")
    spark_context = spark._jsc.sc()
    jvm = spark._jvm
    conf = spark_context.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "test", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )

    def get_shuffle_ratio() -> float:
        spark_context.listenerBus().waitUntilEmpty()
        lines = (log_dir / "test.inprogress").read_bytes().splitlines()
        task_events = [json.loads(line) for line in lines if b'"Task Metrics"' in line]
        write_metrics = [
            event["Task Metrics"]["Shuffle Write Metrics"] for event in task_events
        ]
        assert write_metrics
        return sum(metrics["Shuffle Bytes Written"] for metrics in write_metrics) / (
            PLAYS * WIDTH
        )

    listener.start()
    spark_context.listenerBus().waitUntilEmpty()
    spark_context.addSparkListener(listener)
    yield get_shuffle_ratio
    spark_context.removeSparkListener(listener)
    listener.stop()


def test_bulk_append_writes_one_file_per_day_partition(spark, warehouse, monkeypatch):
    monkeypatch.setattr("playcast.sources.table._ROWS_PER_TASK", 10)
    monkeypatch.setattr("playcast.sources.table._MAX_FILES_PER_TASK", 3)
    plays = [make_play(f"p{n}", received_at=at(n % 5 * 24 * HOUR)) for n in range(40)]
    warehouse.plays.in_bulk().append(frame(spark, schemas.PLAYS, plays).repartition(4))
    assert len(warehouse.plays.files()) == 5
    assert collect_multiset(warehouse.plays.read()) == collect_multiset(plays)


def test_streaming_mart_shuffles_each_new_play_once(
    spark, folder_with_wide, copies_shuffled
):
    mart_df = stream_artist_mart(spark, folder_with_wide("track_name"))
    assert copies_shuffled() < 1.5
    assert collect_tuples(mart_df, "total_plays", "first_played") == [(PLAYS, at(HOUR))]


def test_catch_up_quality_checks_do_not_reshuffle_ids(
    spark, folder_with_wide, copies_shuffled
):
    warehouse = create_seeded_warehouse(spark, folder_with_wide("id"), *BRONZE_TABLES)
    provider = RecordedProvider(frame(spark, schemas.WEATHER_RESPONSES, []))
    result = runs.catch_up(warehouse, frame(spark, schemas.RAW_FILES, []), provider)
    assert copies_shuffled() < 1.5
    assert result.failed_checks == []


def test_uniqueness_check_finds_duplicate_without_shuffling_unique_ids(
    spark, folder_with_wide, copies_shuffled
):
    plays_df = spark.read.parquet(f"{folder_with_wide('id')}/bronze_plays.parquet")
    violations_df = quality.find_violations(
        {"plays": plays_df}, [quality.Check("plays", "id", "unique")]
    )
    assert collect_tuples(violations_df, "bad_value", "row_count") == [
        (plays_df.first().id, 2)
    ]
    assert copies_shuffled() < 0.5
