"""The central fact view: staged plays enriched with the weather at their time and location."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcast.functions.clock import day_of_week, time_of_day, utc_date, utc_hour
from playcast.functions.grid import CELL_KEYS
from playcast.functions.measures import nan_to_null
from playcast.operators.joins import prefilter_by_keys
from playcast.operators.weather import get_weather_join_keys

MEASURES = ("temperature_f", "apparent_temp_f", "precipitation_in", "wind_speed_mph")
CODE_LABELS = ("weather_description", "weather_category", "weather_severity")


def join_weather(plays: DataFrame, weather: DataFrame) -> DataFrame:
    """Add ``play_date`` to staged plays and left join staged weather on cell, date and UTC hour.

    Unmatched plays are kept, and a duplicate weather key duplicates the play. Including date and
    hour in the join key spreads hot cells and null cells across partitions; adaptive query
    execution handles the remaining skew.

    Weather is never broadcast. It grows with the plays, and at a few bytes per stored row Spark
    underestimates its size even when the files hold millions of rows.
    """
    hourly_weather = weather.withColumns(
        {name: nan_to_null(name) for name in MEASURES}
    ).hint("merge")
    return plays.withColumn("play_date", utc_date("played_at")).join(
        hourly_weather.withColumnRenamed("weather_date", "play_date"),
        [*CELL_KEYS, "play_date", "hour"],
        "left",
    )


def join_weather_codes(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Add the labels for ``weather_code``; unknown codes get nulls.

    There is no broadcast hint: Spark broadcasts the lookup table after checking its size.
    """
    labels = [F.col(name.removeprefix("weather_")).alias(name) for name in CODE_LABELS]
    return df.join(codes.select("weather_code", *labels), "weather_code", "left")


def prefilter_weather(plays: DataFrame, weather: DataFrame) -> DataFrame:
    """Return a superset of the staged ``weather`` matching ``plays``; reads ``plays`` eagerly.

    The date filter is pushed down to the scan; cells and hours are filtered before any shuffle.
    """
    join_keys = get_weather_join_keys(plays).withColumnRenamed("date", "weather_date")
    days = join_keys.select(F.unix_date("weather_date")).distinct().collect()
    dates_sql = ", ".join(f"date_from_unix_date({day})" for (day,) in days) or "NULL"
    pruned_weather = weather.where(f"weather_date IN ({dates_sql})")
    return prefilter_by_keys(
        pruned_weather, join_keys, *CELL_KEYS, "weather_date", "hour"
    )


def enrich_plays(
    plays: DataFrame,
    weather: DataFrame,
    codes: DataFrame,
    time_zone: str = "UTC",
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Enrich staged plays with weather measures and labels, calendar labels and album age.

    Weekday, month and time of day use ``time_zone``; everything else is UTC. Weather columns
    listed in ``extra_columns`` are appended last.
    """
    local_time = (
        F.col("played_at")
        if time_zone == "UTC"
        else F.from_utc_timestamp("played_at", time_zone)
    )
    return join_weather_codes(join_weather(plays, weather), codes).select(
        *plays.columns,
        *MEASURES,
        "weather_code",
        *CODE_LABELS,
        "play_date",
        day_of_week(utc_date(local_time)).alias("day_of_week"),
        F.month(utc_date(local_time)).cast("long").alias("month"),
        time_of_day(utc_hour(local_time)).alias("time_of_day"),
        F.datediff("play_date", "release_date")
        .cast("long")
        .alias("days_since_release"),
        *extra_columns,
    )
