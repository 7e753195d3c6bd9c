"""The four data marts aggregated from enriched plays.

Distinct counts and modes use two-stage aggregation: count per group and value, then reduce per
group. Both stages partially aggregate before the shuffle and keep fixed-size state per key, so a
heavily played artist or cell needs no more memory than any other.

Each mart accepts additional grouping columns, such as a device ID, through ``group_cols``.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playcast import schemas
from playcast.functions.clock import TIMES_OF_DAY
from playcast.functions.grid import CELL_KEYS
from playcast.functions.measures import (
    frequency_sort_key,
    exact_temperature,
    mean_temperature,
    most_frequent,
    sum_duration,
    temperature_band,
    temperature_sums,
    to_minutes,
)

ALBUM_KEYS = ("artist_name", "album_name", "release_date")
WEATHER_CONDITION_KEYS = (
    "weather_category",
    "weather_description",
    "weather_severity",
    "temp_bucket_f",
)


def _subtotal_aggregates() -> list[Column]:
    return [
        F.count("*").alias("plays"),
        sum_duration().alias("duration"),
        *temperature_sums(),
    ]


def plays_per_time_of_day() -> list[Column]:
    """Return one play count aggregate per time of day, aliased to that time of day."""
    return [
        F.count_if(F.col("time_of_day") == name).alias(name) for name in TIMES_OF_DAY
    ]


def busiest_time_of_day(sum_fn: Callable[[str], Column] = F.sum) -> Column:
    """Return the most frequent time of day, summing ``plays_per_time_of_day`` with ``sum_fn``."""
    return F.least(
        *[frequency_sort_key(F.lit(name), sum_fn(name)) for name in TIMES_OF_DAY]
    )["value"]


def artist_subtotals(
    enriched: DataFrame, *group_cols: str, per_day: bool = False
) -> DataFrame:
    """Compute subtotals by artist and track, and by artist and weather category.

    The ``per_weather`` column flags the weather subtotals. If ``per_day`` is set, subtotals by
    artist and ``play_date`` are also included.
    """
    artist_keys = [*group_cols, "artist_name"]
    dimensions = ["track_id", "weather_category", *(["play_date"] if per_day else [])]
    return (
        enriched.withColumn("exact_temperature", exact_temperature())
        .groupingSets(
            [[*artist_keys, dim] for dim in dimensions], *artist_keys, *dimensions
        )
        .agg(
            (F.grouping("weather_category") == 0).alias("per_weather"),
            *_subtotal_aggregates(),
            F.count("duration_ms").alias("durations"),
            *plays_per_time_of_day(),
            F.min("played_at").alias("first_played"),
            F.max("played_at").alias("last_played"),
        )
    )


def roll_up_artists(subtotals: DataFrame, *group_cols: str) -> DataFrame:
    """Roll up the output of ``artist_subtotals`` into the artist mart."""

    # Each play appears in every grouping set; sum only weather subtotals to avoid double counting.
    def weather_subtotal(name: str) -> Column:
        return F.when(F.col("per_weather"), F.col(name))

    def sum_subtotals(name: str) -> Column:
        return F.sum(weather_subtotal(name))

    return subtotals.groupBy(*group_cols, "artist_name").agg(
        sum_subtotals("plays").alias("total_plays"),
        F.count("track_id").alias("unique_tracks"),
        to_minutes(
            F.when(sum_subtotals("durations") > 0, sum_subtotals("duration"))
        ).alias("total_minutes"),
        mean_temperature(sum_subtotals).alias("avg_temp_f"),
        most_frequent(F.col("weather_category"), weather_subtotal("plays")).alias(
            "most_common_weather"
        ),
        busiest_time_of_day(sum_subtotals).alias("most_common_time_of_day"),
        F.min("first_played").alias("first_played"),
        F.max("last_played").alias("last_played"),
    )


def plays_by_artist(enriched: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate play totals and the most common weather and time of day for each artist."""
    return roll_up_artists(artist_subtotals(enriched, *group_cols), *group_cols)


def artist_totals(enriched: DataFrame) -> DataFrame:
    """Compute only the artist mart's total plays and minutes, which need no subtotals."""
    return enriched.groupBy("artist_name").agg(
        F.count("*").alias("total_plays"),
        to_minutes(sum_duration()).alias("total_minutes"),
    )


def plays_by_weather(enriched: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate plays, minutes and distinct artists by known weather and ten-degree bucket."""
    return (
        enriched.where(F.col("weather_category").isNotNull())
        .withColumn("temp_bucket_f", temperature_band("temperature_f"))
        .groupBy(*group_cols, *WEATHER_CONDITION_KEYS)
        .agg(
            F.count("*").alias("play_count"),
            to_minutes(sum_duration()).alias("minutes_listened"),
            F.count_distinct("artist_name").alias("unique_artists"),
        )
    )


def plays_by_location(enriched: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate plays, minutes, distinct artists, top artist and mean temperature by grid cell.

    Plays with a latitude but no longitude are kept so that the quality checks report them.
    """
    return (
        enriched.where(F.col("lat_bucket").isNotNull())
        .withColumn("exact_temperature", exact_temperature())
        .groupBy(*group_cols, *CELL_KEYS, "artist_name")
        .agg(*_subtotal_aggregates())
        .groupBy(*group_cols, *CELL_KEYS)
        .agg(
            F.sum("plays").alias("play_count"),
            to_minutes(F.sum("duration")).alias("minutes_listened"),
            F.count("artist_name").alias("unique_artists"),
            most_frequent(F.col("artist_name"), F.col("plays")).alias("top_artist"),
            mean_temperature().alias("avg_temp_f"),
        )
    )


def album_rotation(enriched: DataFrame, *group_cols: str) -> DataFrame:
    """Compute play totals and age at first and last play for each album with a release date."""
    return (
        enriched.where(F.col("release_date").isNotNull())
        .groupBy(*group_cols, *ALBUM_KEYS)
        .agg(
            F.min("days_since_release").alias("days_until_first_play"),
            F.count("*").alias("total_plays"),
            to_minutes(sum_duration()).alias("total_minutes"),
            F.max("days_since_release").alias("days_in_rotation"),
        )
    )


class Mart(NamedTuple):
    """A mart definition: its build function, schema, key columns and play count column."""

    build: Callable[..., DataFrame]
    schema: StructType
    keys: tuple[str, ...]
    plays: str


MARTS = {
    "mart_plays_by_artist": Mart(
        plays_by_artist, schemas.ARTIST_MART, ("artist_name",), "total_plays"
    ),
    "mart_plays_by_weather": Mart(
        plays_by_weather, schemas.WEATHER_MART, WEATHER_CONDITION_KEYS, "play_count"
    ),
    "mart_plays_by_location": Mart(
        plays_by_location, schemas.LOCATION_MART, CELL_KEYS, "play_count"
    ),
    "mart_new_album_rotation": Mart(
        album_rotation, schemas.ALBUM_MART, ALBUM_KEYS, "total_plays"
    ),
}
