"""Listening dashboard reports, computed from the marts and the enriched plays."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playcast.functions import labels
from playcast.functions.clock import (
    TIMES_OF_DAY,
    day_of_week,
    time_of_day,
    utc_date,
    utc_hour,
)
from playcast.functions.grid import CELL_KEYS
from playcast.functions.measures import most_frequent
from playcast.operators.marts import (
    ALBUM_KEYS,
    MARTS,
    WEATHER_CONDITION_KEYS,
    plays_per_time_of_day,
)
from playcast.operators.ranking import with_row_number, top_n
from playcast.session import create_literal_df

FEED_COLUMNS = (
    "played_at",
    "track_name",
    "artist_name",
    "album_name",
    "duration_ms",
    "temperature_f",
    "weather_description",
    "time_of_day",
    "day_of_week",
    "days_since_release",
    "latitude",
    "longitude",
)

_WEEK_SLOT_SCHEMA = StructType().add("day_of_week", "long").add("time_of_day", "string")


def _sum_rounded_minutes() -> Column:
    """Sum the artist mart's pre-rounded minutes and round half-even to one decimal place."""
    return F.bround(
        F.zeroifnull(F.sum(F.col("total_minutes").cast("decimal(28,2)"))), 1
    )


def summary_kpis(artist_mart: DataFrame, plays: DataFrame) -> DataFrame:
    """Return one row of KPIs. Tracks are counted by title; minutes are summed from the mart."""
    artist_totals = artist_mart.agg(
        F.sum("total_plays").alias("plays"),
        _sum_rounded_minutes().alias("minutes"),
        F.count("*").alias("artists"),
    )
    title_totals = plays.agg(F.count_distinct("track_name").alias("titles"))
    minutes = F.max("minutes")
    return artist_totals.unionByName(title_totals, allowMissingColumns=True).agg(
        F.zeroifnull(F.max("plays")).alias("total_plays"),
        minutes.cast("double").alias("total_minutes"),
        labels.thousands_label(minutes).alias("minutes_label"),
        F.max("artists").alias("total_artists"),
        F.max("titles").alias("total_tracks"),
    )


def listener_kpis(marts: Mapping[str, DataFrame], plays: DataFrame) -> DataFrame:
    """Compute each device's KPIs, top artist and top weather from ``marts`` keyed by device."""

    def aggregate_by_device(df: DataFrame, **metrics: Column) -> DataFrame:
        return df.groupBy("device_id").agg(
            *[expr.alias(name) for name, expr in metrics.items()]
        )

    by_category = marts["mart_plays_by_weather"].groupBy(
        "device_id", "weather_category"
    )
    kpi_dfs = [
        aggregate_by_device(
            marts["mart_plays_by_artist"],
            total_plays=F.sum("total_plays"),
            total_minutes=_sum_rounded_minutes().cast("double"),
            total_artists=F.count("*"),
            top_artist=most_frequent(F.col("artist_name"), F.col("total_plays")),
        ),
        aggregate_by_device(plays, total_tracks=F.count_distinct("track_name")),
        aggregate_by_device(
            by_category.agg(
                F.sum("play_count").alias("plays"), F.count("*").alias("rows")
            ),
            top_weather=most_frequent(F.col("weather_category"), F.col("plays")),
            weather_rows=F.sum("rows"),
        ),
        aggregate_by_device(
            marts["mart_plays_by_location"], location_rows=F.count("*")
        ),
        aggregate_by_device(marts["mart_new_album_rotation"], album_rows=F.count("*")),
    ]
    return reduce(lambda acc, df: acc.join(df, "device_id", "left"), kpi_dfs).fillna(0)


def top_artists(artist_mart: DataFrame, n: int = 15) -> DataFrame:
    """Return the ``n`` most played artists."""
    ranked = top_n(artist_mart, [F.desc("total_plays"), "artist_name"], n)
    return ranked.select("position", "artist_name", "total_plays")


def weather_share(weather_mart: DataFrame) -> DataFrame:
    """Compute each weather category's percentage of all plays with a weather category."""
    category_counts = weather_mart.groupBy("weather_category").agg(
        F.sum("play_count").alias("play_count")
    )
    # The unpartitioned window is safe: there is only one row per weather category.
    total_plays = F.sum("play_count").over(Window.partitionBy())
    return category_counts.withColumn(
        "share_pct", 100 * F.col("play_count") / total_plays
    )


def location_center(cells: DataFrame) -> DataFrame:
    """Compute the map centre as the mean of distinct grid cells, not weighted by play count."""
    return cells.agg(
        F.avg("lat_bucket").alias("center_lat"),
        F.avg("lon_bucket").alias("center_lon"),
        F.count("*").alias("cells"),
    )


def time_of_day_histogram(enriched: DataFrame) -> DataFrame:
    """Count plays by time of day, morning to night, including zeros. Empty input yields no rows."""
    bins = [
        F.struct(
            F.lit(position).cast("long").alias("position"),
            F.lit(name).alias("time_of_day"),
            F.col(name).alias("play_count"),
        )
        for position, name in enumerate(TIMES_OF_DAY, start=1)
    ]
    counts = enriched.agg(F.count("*").alias("plays"), *plays_per_time_of_day())
    return counts.where(F.col("plays") > 0).select(F.inline(F.array(*bins)))


def day_of_week_histogram(enriched: DataFrame) -> DataFrame:
    """Count plays by day of week, omitting days with no plays."""
    return enriched.groupBy("day_of_week").agg(
        labels.weekday_label(F.col("day_of_week")).alias("day_label"),
        F.count("*").alias("play_count"),
    )


def album_rotation_report(album_mart: DataFrame) -> DataFrame:
    """Rank all albums by days from release to first play and add display labels."""
    return with_row_number(
        album_mart, [], ["days_until_first_play", *ALBUM_KEYS]
    ).select(
        "position",
        *ALBUM_KEYS,
        labels.album_label("artist_name", "album_name").alias("label"),
        "days_until_first_play",
        labels.days_label(F.col("days_until_first_play")).alias("days_label"),
        "total_plays",
        "total_minutes",
    )


def recent_plays(
    enriched: DataFrame, n: int = 20, zone: str = labels.DISPLAY_ZONE
) -> DataFrame:
    """Return the ``n`` latest plays, with timestamps formatted in time zone ``zone``."""
    order_by = [F.desc("played_at"), "id", "temperature_f", "weather_description"]
    return top_n(enriched, order_by, n).select(
        "position",
        labels.local_time_label("played_at", zone).alias("played_at_local"),
        "track_name",
        "artist_name",
        "album_name",
        "temperature_f",
        "weather_description",
        "time_of_day",
    )


def play_feed(enriched: DataFrame) -> DataFrame:
    """Return all plays for export, newest first. The sort is range-partitioned across tasks."""
    return enriched.select(*FEED_COLUMNS).orderBy(F.desc("played_at"))


def rank_marts(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row keys of all four marts, ranked within each mart by descending play count."""
    key_dfs = [
        marts[name].select(
            F.lit(name).alias("mart"), F.col(mart.plays).alias("play_count"), *mart.keys
        )
        for name, mart in MARTS.items()
    ]
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), key_dfs)
    # Key columns from other marts are always null within a mart, so one sort order fits all four.
    keys = [*ALBUM_KEYS, *WEATHER_CONDITION_KEYS, *CELL_KEYS]
    ranked = with_row_number(combined, ["mart"], [-F.col("play_count"), *keys])
    return ranked.select("mart", "position", "play_count", *keys)


def local_time_profile(plays: DataFrame, zone: str = labels.DISPLAY_ZONE) -> DataFrame:
    """Count plays by weekday and time of day in ``zone``, and those whose UTC slot differs."""

    def to_week_slot(timestamp):
        return F.struct(
            day_of_week(utc_date(timestamp)).alias("day_of_week"),
            time_of_day(utc_hour(timestamp)).alias("time_of_day"),
        )

    all_slots = [(day, name) for day in range(1, 8) for name in TIMES_OF_DAY]
    return (
        plays.withColumn("local", to_week_slot(F.from_utc_timestamp("played_at", zone)))
        .select("local.*", (F.col("local") != to_week_slot("played_at")).alias("moved"))
        .unionByName(
            create_literal_df(plays.sparkSession, all_slots, _WEEK_SLOT_SCHEMA),
            allowMissingColumns=True,
        )
        .groupBy(*_WEEK_SLOT_SCHEMA.names)
        .agg(
            F.count("moved").alias("play_count"),
            F.count_if("moved").alias("relabelled"),
        )
    )
