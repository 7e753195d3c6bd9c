"""End-to-end pipeline runs. Each returns part of its stored output, even if a check failed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playcast.functions.clock import utc_date
from playcast.plans import runs
from playcast.plans.late_signals import ALLOWED_LATENESS, CapturedHistory
from playcast.plans.listeners import KPIS, ListenerDashboards
from playcast.plans.warehouse import Warehouse
from playcast.queries.common import (
    FULL_INPUT_BATCH,
    read_play_files,
    read_requests,
    load_recorded_provider,
    create_seeded_warehouse,
)
from playcast.session import create_literal_df
from playcast.sources.inputs import read_input
from playcast.sources.raw_zone import first_arrival_day

STORED_TABLES = ("bronze_plays", "bronze_weather", "weather_codes", "run_log")

_DAY_STATUS_SCHEMA = (
    StructType().add("dt", "date").add("outcome", "string").add("task_failed", "string")
)


def daily_run(spark: SparkSession, folder: str, day: str | None = None) -> DataFrame:
    """Process one arrival day (default: the first with a raw play) and return the artist mart."""
    warehouse = create_seeded_warehouse(spark, folder, *STORED_TABLES)
    files = read_play_files(spark, folder)
    run_day = day or first_arrival_day(files)
    runs.daily_run(warehouse, files, load_recorded_provider(spark, folder), run_day)
    return warehouse.artist_mart.read()


def backfill_days(
    spark: SparkSession, folder: str, first: str | None = None, last: str | None = None
) -> DataFrame:
    """Rebuild the warehouse from the raw zone alone and return the location mart."""
    warehouse = create_seeded_warehouse(spark, folder, "weather_codes")
    files = read_play_files(spark, folder)
    runs.backfill(warehouse, files, load_recorded_provider(spark, folder), first, last)
    return warehouse.marts["mart_plays_by_location"].read()


def requests_to_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse from the posted requests alone and return the weather mart."""
    warehouse = create_seeded_warehouse(spark, folder, "weather_codes")
    requests = read_requests(spark, folder)
    runs.run_requests(
        warehouse, requests, load_recorded_provider(spark, folder), FULL_INPUT_BATCH
    )
    return warehouse.marts["mart_plays_by_weather"].read()


def _read_signals(spark: SparkSession, folder: str) -> list[DataFrame]:
    return [
        read_input(spark, folder, table)
        for table in ("player_observations", "gps_deliveries")
    ]


def observations_to_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse from device signals alone and return the artist mart."""
    warehouse = create_seeded_warehouse(spark, folder, "weather_codes")
    provider = load_recorded_provider(spark, folder)
    runs.run_signals(
        warehouse, *_read_signals(spark, folder), provider, FULL_INPUT_BATCH
    )
    return warehouse.artist_mart.read()


def catch_up_days(
    spark: SparkSession, folder: str, first: str | None = None, last: str | None = None
) -> DataFrame:
    """Load missed days into a populated warehouse and return each day's status and row counts."""
    warehouse = create_seeded_warehouse(spark, folder, *STORED_TABLES)
    files = read_play_files(spark, folder)
    result = runs.catch_up(
        warehouse, files, load_recorded_provider(spark, folder), first, last
    )
    outcomes = [
        (day, outcome, result.task_failed(day))
        for day, outcome in result.outcomes.items()
    ]
    status_df = create_literal_df(spark, outcomes, _DAY_STATUS_SCHEMA)
    arrival_day = utc_date("received_at")
    for metric, df, day in (
        ("plays_before", read_input(spark, folder, "bronze_plays"), arrival_day),
        ("plays_after", warehouse.plays.read(), arrival_day),
        ("weather_rows", warehouse.weather.read(), F.col("date")),
        ("enriched_rows", spark.table("plays_enriched"), F.col("play_date")),
    ):
        status_df = status_df.join(
            df.groupBy(day.alias("dt")).agg(F.count("*").alias(metric)), "dt", "left"
        )
    return status_df.fillna(0)


def listener_dashboards(spark: SparkSession, folder: str) -> DataFrame:
    """Build per-listener marts from device signals and return each listener's KPIs."""
    dashboards = ListenerDashboards(
        create_seeded_warehouse(spark, folder, "weather_codes")
    )
    dashboards.build(
        *_read_signals(spark, folder), load_recorded_provider(spark, folder)
    )
    return dashboards.tables[KPIS].read()


def replay_late_signals(
    spark: SparkSession, folder: str, max_lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Store plays from on-time signals, replay late ones, and return each play's merge action."""
    history = CapturedHistory(Warehouse.scratch(spark))
    history.capture_timely(*_read_signals(spark, folder), max_lateness)
    changes = history.replay_set_aside()
    join_keys = ["device_id", "start_seq"]
    stored = history.plays.read().join(
        changes.select(*join_keys, "merge_action"), join_keys, "left"
    )
    deleted = changes.where(F.col("new").isNull()).select("old.*", "merge_action")
    play_columns = [
        "track_id",
        "artist_name",
        "played_at",
        "committed_at",
        "latitude",
        "longitude",
    ]
    all_plays = stored.fillna({"merge_action": "kept"}).unionByName(deleted)
    return all_plays.select(*join_keys, *play_columns, "merge_action")
