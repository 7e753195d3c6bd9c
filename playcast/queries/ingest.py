"""Queries for request ingestion, the raw zone and loads into the plays table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playcast.functions.clock import utc_date
from playcast.operators import payloads
from playcast.operators.audits import arrival_summary
from playcast.operators.joins import join_summary
from playcast.operators.json_records import get_rejected_records, filter_valid_records
from playcast.operators.staging import stage_plays
from playcast.plans import ingest, loads
from playcast.plans.loads import LoadMode
from playcast.plans.warehouse import Warehouse
from playcast.queries.common import (
    FULL_INPUT_BATCH,
    read_play_files,
    read_requests,
    create_seeded_warehouse,
    read_weather_files,
)
from playcast.session import checkpoint
from playcast.sources import raw_zone
from playcast.sources.inputs import read_input


def validate_plays(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate each request payload and list any invalid fields."""
    validated = payloads.validate_payloads(read_requests(spark, input_dir))
    return validated.select("request_id", "valid", "bad_fields")


def ingest_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Land valid requests in the raw zone, quarantine the rest, and return the landed plays."""
    warehouse = Warehouse.scratch(spark)
    ingest.ingest_requests(warehouse, read_requests(spark, input_dir), FULL_INPUT_BATCH)
    return warehouse.landed.read().withColumn("dt", utc_date("received_at"))


def raw_keys(spark: SparkSession, input_dir: str, extension: str = "json") -> DataFrame:
    """Return each request's storage key and the number of requests that collide on it."""
    return payloads.storage_keys(
        read_input(spark, input_dir, "play_requests"), extension
    )


def encode_play_payloads(spark: SparkSession, input_dir: str) -> DataFrame:
    """Export the staged plays as device request payloads, then decode the exported files."""
    staged_plays = stage_plays(read_input(spark, input_dir, "bronze_plays"))
    export_table = ingest.export_payloads(
        Warehouse.scratch(spark), staged_plays, FULL_INPUT_BATCH
    )
    return payloads.decode_payloads(export_table.read())


def scan_raw_zone(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse all raw files into typed plays and quarantine unparseable data.

    To read files from a directory, see ``raw_zone.read_files``.
    """
    records = checkpoint(raw_zone.parse_play_files(read_play_files(spark, input_dir)))
    Warehouse.scratch(spark).set_aside_plays.partition(FULL_INPUT_BATCH).replace(
        get_rejected_records(records)
    )
    return filter_valid_records(records)


def scan_day_partition(
    spark: SparkSession, input_dir: str, day: str | None = None
) -> DataFrame:
    """Return raw plays for one arrival day (the earliest by default), parsing only its files."""
    files = read_play_files(spark, input_dir)
    arrival_day = date.fromisoformat(day) if day else raw_zone.first_arrival_day(files)
    return raw_zone.parse_raw_plays(
        raw_zone.filter_files_by_day(files, arrival_day, arrival_day)
    )


def raw_zone_rejects(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the raw play and weather files and records that a load rejects, with the reason."""
    plays = raw_zone.parse_play_files(read_play_files(spark, input_dir))
    weather = raw_zone.parse_weather_files(read_weather_files(spark, input_dir))
    return (
        get_rejected_records(plays)
        .select(F.lit("plays").alias("dataset"), "*")
        .unionByName(
            get_rejected_records(weather).withColumn("dataset", F.lit("weather"))
        )
    )


def _load_plays_table(spark: SparkSession, input_dir: str, mode: LoadMode) -> DataFrame:
    warehouse = create_seeded_warehouse(spark, input_dir, "bronze_plays")
    with loads.scanned_plays(
        warehouse, read_play_files(spark, input_dir), FULL_INPUT_BATCH
    ) as plays:
        loads.load_plays(warehouse, plays, mode)
    return warehouse.plays.read()


def load_plays(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the raw zone, overwriting matching arrival day partitions; return the plays table."""
    return _load_plays_table(spark, input_dir, LoadMode.REPLACE_DAYS)


def load_plays_truncate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Truncate and reload plays from the raw zone, then summarize by arrival day and channel."""
    return arrival_summary(_load_plays_table(spark, input_dir, LoadMode.TRUNCATE))


def load_plays_append(spark: SparkSession, input_dir: str) -> DataFrame:
    """Append the raw plays and report row counts before and after, by arrival day and channel."""
    counts_before = arrival_summary(
        read_input(spark, input_dir, "bronze_plays")
    ).select("dt", "source", F.col("row_count").alias("rows_before"))
    counts_after = arrival_summary(_load_plays_table(spark, input_dir, LoadMode.APPEND))
    return join_summary(counts_after, counts_before, ["dt", "source"]).select(
        "dt",
        "source",
        F.zeroifnull("rows_before").alias("rows_before"),
        F.col("row_count").alias("rows_after"),
        "distinct_ids",
    )


def compact_raw_zone(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compact the raw zone into large files and summarize them by arrival day and channel."""
    warehouse = Warehouse.scratch(spark)
    loads.compact_raw_zone(
        warehouse, read_play_files(spark, input_dir), FULL_INPUT_BATCH
    )
    return (
        warehouse.compacted.read()
        .groupBy(utc_date("received_at").alias("dt"), "source")
        .agg(
            F.count_distinct("path").alias("source_files"),
            F.count("*").alias("play_count"),
            F.count_distinct("id").alias("distinct_ids"),
            F.try_sum("duration_ms").alias("total_duration_ms"),
            F.min("played_at").alias("first_played"),
            F.max("played_at").alias("last_played"),
        )
    )
