"""Fetch weather and keep the weather table complete without introducing duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcast.functions.clock import utc_date
from playcast.functions.grid import CELL_KEYS
from playcast.operators.enrichment import join_weather, join_weather_codes
from playcast.operators.json_records import get_rejected_records, filter_valid_records
from playcast.operators.ranking import first_per_group
from playcast.operators.staging import (
    deduplicate_plays,
    deduplicate_play_records,
    with_cell_and_hour,
)
from playcast.operators.weather import (
    CELL_DAY_KEYS,
    CELL_HOUR_KEYS,
    explode_hourly,
    validate_responses,
    lookup_keys,
    get_latest_revisions,
    get_weather_join_keys,
)
from playcast.plans.warehouse import Warehouse
from playcast.session import cached, checkpoint, run_in_parallel
from playcast.sources.providers import Provider
from playcast.sources.raw_zone import parse_weather_files
from playcast.sources.weather_codes import read_codes_csv, wmo_codes


def seed_weather_codes(warehouse: Warehouse, csv_path: str | None = None) -> None:
    """Overwrite the weather codes table from a CSV file or the built-in WMO codes.

    A file that is malformed or has duplicate codes is rejected, leaving the table unchanged.
    """
    spark = warehouse.spark
    table = warehouse.weather_codes
    source_codes = (
        wmo_codes(spark) if csv_path is None else read_codes_csv(spark, csv_path)
    )
    codes = checkpoint(table.conform(source_codes))
    if (
        duplicate := codes.groupBy("weather_code")
        .count()
        .where(F.col("count") > 1)
        .first()
    ):
        raise ValueError(
            f"weather code {duplicate.weather_code} is listed more than once"
        )
    table.replace(codes)


def fetch_weather(
    warehouse: Warehouse, keys: DataFrame, provider: Provider, batch_id: str
) -> DataFrame:
    """Fetch, store and return hourly weather for the cell-day ``keys``; quarantine failures."""
    # Checkpoint rather than cache, so that losing an executor does not repeat the provider calls.
    responses = checkpoint(provider(keys))
    weather_partition = warehouse.fetched_weather.partition(batch_id)
    failures_partition = warehouse.failed_lookups.partition(batch_id)
    run_in_parallel(
        warehouse.spark,
        [
            lambda: weather_partition.replace(explode_hourly(responses)),
            lambda: failures_partition.replace(
                responses.where(F.col("reason").isNotNull())
            ),
        ],
    )
    return weather_partition.read()


def _read_weather_partitions(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    return warehouse.weather.read_partitions(warehouse.weather.partitions_of(df))


def find_missing_hours(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Return rows whose cell-hour key is not stored, reading only the matching date partitions."""
    return df.join(_read_weather_partitions(warehouse, df), CELL_HOUR_KEYS, "left_anti")


def load_weather(warehouse: Warehouse, hourly_weather: DataFrame) -> None:
    """Append the rows missing from the weather table. Existing rows are never updated."""
    warehouse.weather.create().append(find_missing_hours(warehouse, hourly_weather))


def scan_weather_files(
    warehouse: Warehouse, files: DataFrame, batch_id: str
) -> DataFrame:
    """Parse weather ``files``, quarantine rejects and return the first valid record per key."""
    with cached(parse_weather_files(files)) as records:
        warehouse.set_aside_weather.partition(batch_id).replace(
            get_rejected_records(records)
        )
        deduplicated = first_per_group(
            filter_valid_records(records), CELL_HOUR_KEYS, ["path", "position"]
        )
        return checkpoint(deduplicated.drop("path", "position"))


def quarantine_invalid_responses(
    warehouse: Warehouse, responses: DataFrame, batch_id: str
) -> None:
    """Quarantine recorded ``responses`` that yield no hourly data, with the rejection reason."""
    invalid_responses = validate_responses(responses).where(F.col("reason").isNotNull())
    warehouse.unusable_responses.partition(batch_id).replace(invalid_responses)


def upsert_revisions(warehouse: Warehouse, responses: DataFrame) -> None:
    """Upsert the latest valid revision for each cell and hour into the weather table."""
    with cached(get_latest_revisions(responses)) as revisions:
        warehouse.revised_weather.create().upsert(revisions, CELL_HOUR_KEYS)


def fill_weather_gaps(
    warehouse: Warehouse, provider: Provider, batch_id: str
) -> DataFrame:
    """Fetch weather for each cell and day where a stored play of any age has no matching hour.

    Appends all fetched hours that are not already stored. Returns one row per lookup with a
    ``failed`` flag, ``hours_added``, and the number of plays missing weather before and after.
    """
    plays = deduplicate_plays(
        warehouse.plays.create().read(), "played_at", "latitude", "longitude"
    )
    required_hours = checkpoint(
        get_weather_join_keys(plays)
        .groupBy(*CELL_HOUR_KEYS)
        .agg(F.count("*").alias("plays"))
    )
    gaps = checkpoint(find_missing_hours(warehouse, required_hours))
    fetched_weather = fetch_weather(
        warehouse, gaps.select(*CELL_DAY_KEYS).distinct(), provider, batch_id
    )
    new_weather = checkpoint(find_missing_hours(warehouse, fetched_weather))
    warehouse.weather.append(new_weather)

    lookup_stats = (
        gaps.join(
            new_weather.select(*CELL_HOUR_KEYS, F.lit(True).alias("added")),
            CELL_HOUR_KEYS,
            "full",
        )
        .groupBy(*CELL_DAY_KEYS)
        .agg(
            F.count("added").alias("hours_added"),
            F.sum("plays").alias("gaps_before"),
            F.zeroifnull(F.sum(F.when(F.isnull("added"), F.col("plays")))).alias(
                "gaps_after"
            ),
        )
    )
    return lookup_stats.join(
        warehouse.failed_lookups.partition(batch_id).read(), CELL_DAY_KEYS, "left"
    ).select(
        *CELL_KEYS,
        F.col("date").alias("play_date"),
        F.isnotnull("reason").alias("failed"),
        "hours_added",
        "gaps_before",
        "gaps_after",
    )


def backfill_late_play_weather(
    warehouse: Warehouse, plays: DataFrame, provider: Provider, batch_id: str
) -> DataFrame:
    """Enrich ``plays`` that arrived after their play date with the weather at event time.

    Fetches only the cells and days with no stored rows. Returns the late-arriving plays with
    their weather and its ``weather_origin``: ``stored``, ``fetched`` or ``none``.
    """
    arrival_day = utc_date("received_at")
    late_plays = checkpoint(
        deduplicate_play_records(plays)
        .where(arrival_day > utc_date("played_at"))
        .select("id", arrival_day.alias("dt"), "played_at", "latitude", "longitude")
    )
    required_keys = lookup_keys(late_plays)
    missing_keys = required_keys.join(
        _read_weather_partitions(warehouse, required_keys), CELL_DAY_KEYS, "left_anti"
    )
    fetched_weather = fetch_weather(warehouse, missing_keys, provider, batch_id)
    warehouse.weather.append(fetched_weather)

    fetched_days = fetched_weather.select(
        *CELL_DAY_KEYS, F.lit("fetched").alias("origin")
    ).distinct()
    weather = (
        _read_weather_partitions(warehouse, required_keys)
        .join(fetched_days, CELL_DAY_KEYS, "left")
        .fillna({"origin": "stored"})
        .withColumnRenamed("date", "weather_date")
    )
    plays_with_weather = join_weather(with_cell_and_hour(late_plays), weather)
    return join_weather_codes(
        plays_with_weather, warehouse.weather_codes.read()
    ).select(
        "id",
        "dt",
        "play_date",
        F.datediff("dt", "play_date").cast("long").alias("days_late"),
        *CELL_KEYS,
        "temperature_f",
        "weather_category",
        F.coalesce("origin", F.lit("none")).alias("weather_origin"),
    )
