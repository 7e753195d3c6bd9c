"""Plan weather lookups and flatten provider responses into hourly rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcast import schemas
from playcast.functions.clock import (
    hour_start,
    format_iso_timestamp,
    utc_date,
    utc_hour,
)
from playcast.functions.grid import CELL_KEYS, cell_columns, has_coordinates
from playcast.functions.measures import nan_to_null
from playcast.operators.ranking import first_per_group

CELL_DAY_KEYS = [*CELL_KEYS, "date"]
CELL_HOUR_KEYS = [*CELL_DAY_KEYS, "hour"]


def get_weather_join_keys(plays: DataFrame) -> DataFrame:
    """Return the weather join key (grid cell, UTC date and hour) of each play with coordinates."""
    return plays.where(has_coordinates()).select(
        *cell_columns(),
        utc_date("played_at").alias("date"),
        utc_hour("played_at").alias("hour"),
    )


def lookup_keys(plays: DataFrame) -> DataFrame:
    """Return the distinct (grid cell, play date) pairs to request from the provider."""
    return get_weather_join_keys(plays).select(*CELL_DAY_KEYS).distinct()


def geo_time_buckets(plays: DataFrame, *, half_even: bool = False) -> DataFrame:
    """Return the distinct (grid cell, play hour) pairs for each arrival date ``dt``.

    ``half_even`` is only for comparison with tools that use half-even rounding; the models
    never use those cells.
    """
    return (
        plays.where(has_coordinates())
        .select(
            utc_date("received_at").alias("dt"),
            *cell_columns(half_even=half_even),
            hour_start("played_at").alias("time_bucket"),
        )
        .distinct()
        .withColumn("time_bucket", format_iso_timestamp("time_bucket"))
    )


def lookup_plan(plays: DataFrame, weather: DataFrame) -> DataFrame:
    """Count the required and missing weather hours for each grid cell and play date."""
    required_hours = get_weather_join_keys(plays).groupBy(*CELL_HOUR_KEYS).count()
    stored_hours = (
        weather.select(*CELL_HOUR_KEYS).distinct().withColumn("stored", F.lit(True))
    )
    return (
        required_hours.join(stored_hours, CELL_HOUR_KEYS, "left")
        .groupBy(*CELL_KEYS, F.col("date").alias("play_date"))
        .agg(
            F.sum("count").alias("play_count"),
            F.count("*").alias("hours_needed"),
            F.count_if(F.col("stored").isNull()).alias("hours_missing"),
        )
        .withColumn("needs_lookup", F.col("hours_missing") > 0)
    )


def invalid_response_reason() -> Column:
    """Return the rejection reason based on ``timed_out`` and ``hourly``, or null if valid."""
    arrays = [F.col("hourly")[name] for name in schemas.HOURLY.names]
    return (
        F.when(F.col("timed_out"), "timed out")
        .when(F.col("hourly").isNull(), "no hourly data")
        .when(F.greatest(*[values.isNull() for values in arrays]), "missing list")
        .when(
            F.least(*map(F.size, arrays)) < F.size("hourly.temperature_2m"),
            "short list",
        )
    )


def validate_responses(responses: DataFrame) -> DataFrame:
    """Rename ``request_date`` to ``date`` and add a rejection ``reason`` for invalid responses."""
    renamed = responses.withColumnRenamed("request_date", "date")
    return renamed.withColumn("reason", invalid_response_reason())


def explode_hourly(responses: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode valid responses into one row per temperature reading, keeping ``extra_columns``.

    The hour comes from the array index because provider timestamps are sometimes an hour off.
    """

    def get_hourly(name: str) -> Column:
        return F.get(F.col("hourly")[name], "hour")

    return (
        responses.where(F.col("reason").isNull())
        .select(
            "*", F.posexplode("hourly.temperature_2m").alias("hour", "temperature_f")
        )
        .select(
            *extra_columns,
            *CELL_DAY_KEYS,
            F.col("hour").cast("long"),
            get_hourly("time").alias("time"),
            nan_to_null("temperature_f").alias("temperature_f"),
            nan_to_null(get_hourly("apparent_temperature")).alias("apparent_temp_f"),
            nan_to_null(get_hourly("precipitation")).alias("precipitation_in"),
            get_hourly("weather_code").alias("weather_code"),
            nan_to_null(get_hourly("wind_speed_10m")).alias("wind_speed_mph"),
        )
    )


def get_latest_revisions(responses: DataFrame) -> DataFrame:
    """Return the latest weather for each grid cell and hour, with its source ``response_id``."""
    hourly = explode_hourly(validate_responses(responses), "response_id", "fetched_at")
    latest = first_per_group(
        hourly, CELL_HOUR_KEYS, [F.desc("fetched_at"), F.desc("response_id")]
    )
    return latest.select(*schemas.WEATHER.names, "response_id")
