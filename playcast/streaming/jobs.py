"""Run streaming jobs by name, reading their source tables from an input directory."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from enum import StrEnum
from functools import partial

from playcast.plans.warehouse import Warehouse
from playcast.sources.inputs import read_input, stream_input
from playcast.sources.raw_zone import stream_files
from playcast.streaming import devices, ingest, plays
from playcast.streaming.artist_mart import LiveArtistMart
from playcast.streaming.runner import Stream


class StreamJob(StrEnum):
    """Jobs that the ``stream`` command can run."""

    INGEST = "ingest"
    INGEST_HEALTH = "ingest-health"
    LOAD_RAW_ZONE = "load-raw-zone"
    LOAD_RAW_FOLDER = "load-raw-folder"
    DEDUP = "dedup"
    ENRICH = "enrich"
    WEATHER_LOOKUPS = "weather-lookups"
    HOURLY_CELLS = "hourly-cells"
    ARTIST_MART = "artist-mart"
    LAST_LOCATION = "last-location"
    QUALIFY = "qualify"
    RECOMMIT = "recommit"
    CAPTURE = "capture"


# Stream class and input tables for each job that waits for late signals.
_PLAY_STREAM_SPECS = {
    StreamJob.QUALIFY: (devices.QualifiedPlays, ["player_observations"]),
    StreamJob.RECOMMIT: (devices.RepeatedCommits, ["player_observations"]),
    StreamJob.CAPTURE: (
        devices.CapturedPlays,
        ["player_observations", "gps_deliveries"],
    ),
}


@dataclass(frozen=True)
class StreamSettings:
    """A job's trigger interval, batch size limit, allowed lateness and idle feed timeout."""

    every: str | None = None
    max_batch_bytes: int | None = None
    max_lateness: timedelta = devices.MAX_LATENESS
    max_silence: timedelta = devices.MAX_IDLE_TIME

    @property
    def pace(self) -> dict[str, str]:
        """File source options that limit each micro-batch to ``max_batch_bytes``."""
        return (
            {"maxBytesPerTrigger": str(self.max_batch_bytes)}
            if self.max_batch_bytes
            else {}
        )


def run_job(
    job: StreamJob, warehouse: Warehouse, input_dir: str, settings: StreamSettings
) -> None:
    """Start or resume ``job``, wait for it to terminate, and flush any pending output.

    Jobs that need weather use the data that is in the warehouse when they start.
    """
    if job not in _PLAY_STREAM_SPECS:
        _start(job, warehouse, input_dir, settings).query.awaitTermination()
        return
    spark, (stream_cls, tables) = warehouse.spark, _PLAY_STREAM_SPECS[job]
    play_stream = stream_cls(
        warehouse, settings.max_lateness, max_silence=settings.max_silence
    )
    streams = [
        stream_input(spark, input_dir, table, **settings.pace) for table in tables
    ]
    play_stream.start(*streams, every=settings.every).query.awaitTermination()
    play_stream.finish(*(read_input(spark, input_dir, table) for table in tables))


def _start(
    job: StreamJob, warehouse: Warehouse, input_dir: str, settings: StreamSettings
) -> Stream:
    spark = warehouse.spark
    every = settings.every
    source_options = settings.pace
    read_stream = partial(stream_input, spark, input_dir, **source_options)
    match StreamJob(job):
        case StreamJob.INGEST:
            return ingest.ingest(warehouse, read_stream("play_requests"), every)
        case StreamJob.INGEST_HEALTH:
            return ingest.ingest_health(warehouse, read_stream("play_requests"), every)
        case StreamJob.LOAD_RAW_ZONE:
            return ingest.load_raw_zone(warehouse, read_stream("raw_play_files"), every)
        case StreamJob.LOAD_RAW_FOLDER:
            return ingest.load_raw_zone(
                warehouse, stream_files(spark, input_dir, **source_options), every
            )
        case StreamJob.DEDUP:
            return plays.dedup(warehouse, read_stream("bronze_plays"), every)
        case StreamJob.ENRICH:
            weather = warehouse.weather.read()
            codes = warehouse.weather_codes.read()
            return plays.enrich(
                warehouse, read_stream("bronze_plays"), weather, codes, every
            )
        case StreamJob.WEATHER_LOOKUPS:
            return plays.weather_lookups(warehouse, read_stream("bronze_plays"), every)
        case StreamJob.HOURLY_CELLS:
            return plays.hourly_cells(warehouse, read_stream("bronze_plays"), every)
        case StreamJob.ARTIST_MART:
            weather = warehouse.weather.read()
            codes = warehouse.weather_codes.read()
            return LiveArtistMart(warehouse, weather, codes).start(
                read_stream("bronze_plays"), every
            )
        case StreamJob.LAST_LOCATION:
            return devices.last_location(
                warehouse, read_stream("gps_deliveries"), every
            )
