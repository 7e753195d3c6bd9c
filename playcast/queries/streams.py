"""Queries that run the streaming jobs over an input table until it is fully consumed.

Each job's input is replayed in batches by arrival time, with a restart between batches.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playcast.functions.clock import utc_date
from playcast.functions.raw_keys import parse_arrival_time
from playcast.operators.recommits import COMMIT_COLUMNS
from playcast.plans.warehouse import Warehouse
from playcast.queries.listening import RUN_COLUMNS
from playcast.sources.inputs import read_json_input, read_input
from playcast.streaming import devices, ingest, plays
from playcast.streaming.artist_mart import LiveArtistMart
from playcast.streaming.runner import Stream, replay


def _run_on_replayed_plays(
    spark: SparkSession, folder: str, job: Callable[..., Stream]
) -> DataFrame:
    bronze_plays = read_input(spark, folder, "bronze_plays")
    return replay(partial(job, Warehouse.scratch(spark)), [bronze_plays]).result()


def _read_static_weather(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {
        "weather": read_input(spark, folder, "bronze_weather"),
        "codes": read_input(spark, folder, "weather_codes"),
    }


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and ingest the requests as a stream and return the raw zone contents."""
    job = partial(ingest.ingest, Warehouse.scratch(spark))
    landed = replay(job, [read_json_input(spark, folder, "play_requests")]).result()
    return landed.withColumn("dt", utc_date("received_at"))


def stream_ingest_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return streaming counts of accepted, rejected and late requests per channel and hour."""
    job = partial(ingest.ingest_health, Warehouse.scratch(spark))
    return replay(job, [read_json_input(spark, folder, "play_requests")]).result()


def stream_load_raw_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw files into a plays table, loading each file once, and return the table."""
    files = read_json_input(spark, folder, "raw_play_files")
    job = partial(ingest.load_raw_zone, Warehouse.scratch(spark))
    return replay(
        job, [files.withColumn("received_at", parse_arrival_time("path"))]
    ).result()


def stream_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the play stream, keeping the first arrival of each play."""
    return _run_on_replayed_plays(spark, folder, plays.dedup)


def stream_enrich_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich the first arrival of each play with weather and calendar attributes."""
    job = partial(plays.enrich, **_read_static_weather(spark, folder))
    return _run_on_replayed_plays(spark, folder, job)


def stream_weather_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weather lookup queue: one entry per cell and play day, added when first seen."""
    return _run_on_replayed_plays(spark, folder, plays.weather_lookups)


def stream_hourly_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return streaming play counts per cell and event-time hour."""
    cells = _run_on_replayed_plays(spark, folder, plays.hourly_cells).drop("last_batch")
    return cells.withColumn(
        "total_duration_ms", cells.total_duration_ms.try_cast("long")
    )


def stream_artist_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Return the artist mart, maintained incrementally from a stream of plays."""
    mart = LiveArtistMart(
        Warehouse.scratch(spark), **_read_static_weather(spark, folder)
    )
    return replay(mart.start, [read_input(spark, folder, "bronze_plays")]).result()


def stream_last_location(spark: SparkSession, folder: str) -> DataFrame:
    """Return each device's latest valid GPS fix, maintained from a stream of deliveries."""
    job = partial(devices.last_location, Warehouse.scratch(spark))
    return replay(job, [read_input(spark, folder, "gps_deliveries")]).result()


def _run_on_replayed_signals(
    job: devices.PlayStream, folder: str, *tables: str
) -> DataFrame:
    """Run ``job``, then replay the signals that exceeded its ``max_lateness`` so none are lost."""
    input_dfs = [read_input(job.warehouse.spark, folder, table) for table in tables]
    replay(job.start, input_dfs)
    return job.finish(*input_dfs)


def stream_qualify_plays(
    spark: SparkSession, folder: str, max_lateness: timedelta = devices.MAX_LATENESS
) -> DataFrame:
    """Return the qualified plays derived from a stream of player observations."""
    job = devices.QualifiedPlays(Warehouse.scratch(spark), max_lateness)
    qualified = _run_on_replayed_signals(job, folder, "player_observations")
    return qualified.select(*RUN_COLUMNS, "started_at", "committed_at")


def stream_recommit_plays(
    spark: SparkSession, folder: str, max_lateness: timedelta = devices.MAX_LATENESS
) -> DataFrame:
    """Return commits from streamed observations, letting a paused and resumed track count again."""
    job = devices.RepeatedCommits(Warehouse.scratch(spark), max_lateness)
    return _run_on_replayed_signals(job, folder, "player_observations").select(
        *COMMIT_COLUMNS
    )


def stream_capture_plays(
    spark: SparkSession, folder: str, max_lateness: timedelta = devices.MAX_LATENESS
) -> DataFrame:
    """Return geolocated play events from streams of player observations and GPS deliveries."""
    job = devices.CapturedPlays(Warehouse.scratch(spark), max_lateness)
    return _run_on_replayed_signals(
        job, folder, "player_observations", "gps_deliveries"
    )
