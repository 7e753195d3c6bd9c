"""Shared query helpers for reading input tables, building models and seeding warehouses."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playcast.operators.enrichment import enrich_plays
from playcast.operators.staging import deduplicate_plays, stage_in_place, stage_weather
from playcast.plans.models import Models, build_silver_models
from playcast.plans.warehouse import Warehouse
from playcast.session import run_in_parallel
from playcast.sources.inputs import read_json_input, read_input
from playcast.sources.providers import RecordedProvider

# Queries process their entire input as one batch and write side outputs under this batch ID.
FULL_INPUT_BATCH = "all"


def read_bronze(spark: SparkSession, input_dir: str) -> list[DataFrame]:
    """Read the bronze plays, weather and weather codes tables."""
    table_names = ("bronze_plays", "bronze_weather", "weather_codes")
    return [read_input(spark, input_dir, name) for name in table_names]


def load_silver(spark: SparkSession, input_dir: str) -> Models:
    """Build the staging and enriched models from the bronze input tables."""
    return build_silver_models(*read_bronze(spark, input_dir))


def load_enriched_plays(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stage the input plays and enrich them with weather."""
    plays, weather, codes = read_bronze(spark, input_dir)
    return enrich_plays(stage_in_place(plays), stage_weather(weather), codes)


def load_deduplicated_plays(
    spark: SparkSession, input_dir: str, *columns: str
) -> DataFrame:
    """Deduplicate the input plays by ID and select ``columns``."""
    return deduplicate_plays(read_input(spark, input_dir, "bronze_plays"), *columns)


def read_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the play requests, partitioned for parallel parsing."""
    return read_json_input(spark, input_dir, "play_requests")


def read_play_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the raw play files, partitioned for parallel parsing."""
    return read_json_input(spark, input_dir, "raw_play_files")


def read_weather_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the raw weather files, partitioned for parallel parsing."""
    return read_json_input(spark, input_dir, "raw_weather_files")


def load_recorded_provider(spark: SparkSession, input_dir: str) -> RecordedProvider:
    """Create a weather provider that replays the responses recorded in the input."""
    return RecordedProvider(read_input(spark, input_dir, "weather_responses"))


def create_seeded_warehouse(
    spark: SparkSession, input_dir: str, *table_names: str
) -> Warehouse:
    """Create a scratch warehouse seeded with copies of the named input tables."""
    warehouse = Warehouse.scratch(spark)
    target_tables = {
        "bronze_plays": warehouse.plays,
        "bronze_weather": warehouse.weather,
        "weather_codes": warehouse.weather_codes,
        "run_log": warehouse.run_log,
    }
    copy_tasks = [
        partial(
            target_tables[name].in_bulk().append, read_input(spark, input_dir, name)
        )
        for name in table_names
    ]
    run_in_parallel(spark, copy_tasks)
    return warehouse
