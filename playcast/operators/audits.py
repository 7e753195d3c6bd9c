"""Data quality audits for unexpected counts: replays, double commits and missing weather."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcast import schemas
from playcast.functions.clock import seconds_between, utc_date, utc_hour
from playcast.functions.grid import (
    CELL_KEYS,
    cell_columns,
    grid_cell_half_even,
    has_coordinates,
)
from playcast.operators.staging import PLAY_COLUMNS
from playcast.operators.weather import (
    CELL_DAY_KEYS,
    CELL_HOUR_KEYS,
    get_weather_join_keys,
)

HOURS_PER_DAY = 24
COVERAGE_STATUSES = (
    "no_location",
    "no_weather_day",
    "no_weather_hour",
    "no_category",
    "covered",
)


def replay_audit(records: DataFrame) -> DataFrame:
    """Ids delivered more than once; more than one version means that their copies disagree."""
    versions = records.groupBy(*PLAY_COLUMNS).agg(
        F.count("*").alias("deliveries"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return (
        versions.groupBy("id")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.count("*").alias("versions"),
            F.min("first_received").alias("first_received"),
            F.max("last_received").alias("last_received"),
            F.min("played_at").alias("kept_played_at"),
            seconds_between(F.min("played_at"), F.max("played_at")).alias(
                "spread_seconds"
            ),
        )
        .where(F.col("deliveries") > 1)
    )


def double_commit_audit(staged_plays: DataFrame) -> DataFrame:
    """Find plays recorded under multiple ids, which deduplication by id cannot remove."""
    return (
        staged_plays.groupBy("track_id", "played_at", "source", *CELL_KEYS)
        .agg(F.count("*").alias("id_count"), F.min("id").alias("first_id"))
        .where(F.col("id_count") > 1)
    )


def grid_rounding_mismatch(staged_plays: DataFrame) -> DataFrame:
    """Find plays that would miss the weather join if weather cells were rounded half to even."""
    half_even_columns = {
        "even_lat_bucket": grid_cell_half_even(F.col("latitude")),
        "even_lon_bucket": grid_cell_half_even(F.col("longitude")),
    }
    lat_differs, lon_differs = (
        F.col(name) != F.col(f"even_{name}") for name in CELL_KEYS
    )
    return (
        staged_plays.where(has_coordinates())
        .select("id", "latitude", "longitude", *CELL_KEYS)
        .withColumns(half_even_columns)
        .where(lat_differs | lon_differs)
    )


def weather_coverage(
    plays: DataFrame, weather: DataFrame, codes: DataFrame
) -> DataFrame:
    """Count plays per date that have a weather category, and those that lack one by reason.

    Plays are pre-aggregated by cell and hour before the weather joins, so there are at most
    24 rows per join key.
    """
    hourly_plays = plays.groupBy(
        *cell_columns(),
        utc_date("played_at").alias("date"),
        utc_hour("played_at").alias("hour"),
    ).count()
    weather_hours = (
        weather.join(codes, "weather_code", "left")
        .groupBy(*CELL_HOUR_KEYS)
        .agg(F.bool_or(F.col("category").isNotNull()).alias("has_category"))
    )
    weather_days = (
        weather.select(*CELL_DAY_KEYS).distinct().withColumn("has_day", F.lit(True))
    )
    status = (
        F.when(
            F.col("lat_bucket").isNull() | F.col("lon_bucket").isNull(), "no_location"
        )
        .when(F.col("has_day").isNull(), "no_weather_day")
        .when(F.col("has_category").isNull(), "no_weather_hour")
        .when(~F.col("has_category"), "no_category")
        .otherwise("covered")
    )
    status_counts = [
        F.sum(F.when(F.col("outcome") == name, F.col("count")).otherwise(0)).alias(name)
        for name in COVERAGE_STATUSES
    ]
    return (
        hourly_plays.join(weather_hours, CELL_HOUR_KEYS, "left")
        .join(weather_days, CELL_DAY_KEYS, "left")
        .withColumn("outcome", status)
        .groupBy(F.col("date").alias("play_date"))
        .agg(F.sum("count").alias("play_count"), *status_counts)
    )


def weather_key_audit(weather: DataFrame, plays: DataFrame) -> DataFrame:
    """Find stored cell-days without exactly one row per hour, and the resulting join fan-out."""
    weather_hours = (
        weather.groupBy(*schemas.WEATHER.names)
        .count()
        .groupBy(*CELL_HOUR_KEYS)
        .agg(F.sum("count").alias("rows"), F.count("*").alias("versions"))
    )
    hourly_plays = (
        get_weather_join_keys(plays)
        .groupBy(*CELL_HOUR_KEYS)
        .agg(F.count("*").alias("plays"))
    )
    valid_hour_count = F.count_if(F.col("hour").between(0, HOURS_PER_DAY - 1))
    return (
        weather_hours.join(hourly_plays, CELL_HOUR_KEYS, "left")
        .groupBy(*CELL_DAY_KEYS)
        .agg(
            F.sum("rows").alias("row_count"),
            (HOURS_PER_DAY - valid_hour_count).alias("missing_hours"),
            F.count_if(F.col("rows") > 1).alias("repeated_hours"),
            F.count_if(F.col("versions") > 1).alias("conflicting_hours"),
            F.sum((F.col("rows") - 1) * F.zeroifnull("plays")).alias("surplus_plays"),
        )
        .where((F.col("missing_hours") > 0) | (F.col("row_count") != HOURS_PER_DAY))
    )


def arrival_summary(records: DataFrame) -> DataFrame:
    """Summarize stored play records by arrival date and source for load reconciliation."""
    return records.groupBy(utc_date("received_at").alias("dt"), "source").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("id").alias("distinct_ids"),
        F.min("played_at").alias("first_played"),
        F.max("played_at").alias("last_played"),
    )
