"""Queries that plan weather lookups for plays, then fetch and store the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playcast.operators import weather
from playcast.plans import weather as jobs
from playcast.plans.loads import load_plays, scanned_plays, store_buckets
from playcast.plans.models import published, read_silver_models
from playcast.plans.warehouse import Warehouse
from playcast.queries.common import (
    FULL_INPUT_BATCH,
    read_play_files,
    load_recorded_provider,
    create_seeded_warehouse,
    read_weather_files,
)
from playcast.sources.inputs import read_input
from playcast.sources.providers import Provider
from playcast.sources.raw_zone import parse_raw_plays


def geo_time_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the cell and play-hour buckets of each arrival day's raw plays."""
    warehouse = Warehouse.scratch(spark)
    with scanned_plays(
        warehouse, read_play_files(spark, folder), FULL_INPUT_BATCH
    ) as plays:
        store_buckets(warehouse, plays)
    return warehouse.buckets.read()


def weather_lookup_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cell-day keys of the raw plays, flagging those still missing weather."""
    plays = parse_raw_plays(read_play_files(spark, folder))
    return weather.lookup_plan(plays, read_input(spark, folder, "bronze_weather"))


def explode_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Return one weather row per recorded response and hour, quarantining invalid responses."""
    responses = read_input(spark, folder, "weather_responses")
    jobs.quarantine_invalid_responses(
        Warehouse.scratch(spark), responses, FULL_INPUT_BATCH
    )
    return weather.explode_hourly(weather.validate_responses(responses), "response_id")


def _fetch_into_warehouse(
    spark: SparkSession, folder: str, provider: Provider | None
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    keys = weather.lookup_keys(parse_raw_plays(read_play_files(spark, folder)))
    jobs.fetch_weather(
        warehouse,
        keys,
        provider or load_recorded_provider(spark, folder),
        FULL_INPUT_BATCH,
    )
    return warehouse


def fetch_weather(
    spark: SparkSession, folder: str, provider: Provider | None = None
) -> DataFrame:
    """Fetch hourly weather for the raw plays' cells and play days, by default from recorded calls."""
    return _fetch_into_warehouse(spark, folder, provider).fetched_weather.read()


def failed_lookups(
    spark: SparkSession, folder: str, provider: Provider | None = None
) -> DataFrame:
    """Return the raw plays' cells and play days whose weather lookup failed, with the reason."""
    return _fetch_into_warehouse(spark, folder, provider).failed_lookups.read()


def load_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Insert missing hours from the raw weather files and return the weather table."""
    warehouse = create_seeded_warehouse(spark, folder, "bronze_weather")
    files = read_weather_files(spark, folder)
    jobs.load_weather(
        warehouse, jobs.scan_weather_files(warehouse, files, FULL_INPUT_BATCH)
    )
    return warehouse.weather.read()


def upsert_weather_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the provider's latest response for each hour and return the revised weather table."""
    warehouse = create_seeded_warehouse(spark, folder, "bronze_weather")
    jobs.upsert_revisions(warehouse, read_input(spark, folder, "weather_responses"))
    return warehouse.revised_weather.read()


def fill_weather_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch missing weather for stored plays, rebuild the models, and return one row per lookup."""
    warehouse = create_seeded_warehouse(
        spark, folder, "bronze_plays", "bronze_weather", "weather_codes"
    )
    lookups = jobs.fill_weather_gaps(
        warehouse, load_recorded_provider(spark, folder), FULL_INPUT_BATCH
    )
    with published(warehouse, read_silver_models(warehouse)):
        return lookups


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw plays that arrived after their play day, enriched with the play day's weather."""
    warehouse = create_seeded_warehouse(
        spark, folder, "bronze_weather", "weather_codes"
    )
    with scanned_plays(
        warehouse, read_play_files(spark, folder), FULL_INPUT_BATCH
    ) as plays:
        load_plays(warehouse, plays)
        provider = load_recorded_provider(spark, folder)
        return jobs.backfill_late_play_weather(
            warehouse, plays, provider, FULL_INPUT_BATCH
        )
