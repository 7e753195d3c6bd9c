"""Charts and trends over the play history. All aggregate to play counts before ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playcast.functions.clock import utc_date, week_start
from playcast.operators.marts import ALBUM_KEYS
from playcast.operators.ranking import with_row_number, top_n_per_group
from playcast.session import checkpoint


def artist_weather_affinity(enriched_plays: DataFrame) -> DataFrame:
    """Compute ``lift``: a weather category's share of an artist's plays over its overall share."""
    artist_weather_counts = checkpoint(
        enriched_plays.where(F.col("weather_category").isNotNull())
        .groupBy("artist_name", "weather_category")
        .agg(F.count("*").alias("play_count"))
    )
    # Both windows are small: each partition has at most one row per weather category.
    total_plays = F.sum("plays").over(Window.partitionBy())
    artist_plays = F.sum("play_count").over(Window.partitionBy("artist_name"))
    overall_shares = (
        artist_weather_counts.groupBy("weather_category")
        .agg(F.sum("play_count").alias("plays"))
        .select(
            "weather_category", (F.col("plays") / total_plays).alias("overall_share")
        )
    )
    return (
        artist_weather_counts.withColumn(
            "artist_share", F.col("play_count") / artist_plays
        )
        .join(overall_shares, "weather_category")
        .select(
            *artist_weather_counts.columns,
            "artist_share",
            "overall_share",
            (F.col("artist_share") / F.col("overall_share")).alias("lift"),
        )
    )


def top_tracks_by_weather(enriched_plays: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most played tracks for each weather category and time of day."""
    group_keys = ["weather_category", "time_of_day"]
    track_counts = (
        enriched_plays.where(F.col("weather_category").isNotNull())
        .groupBy(*group_keys, "track_id")
        .agg(
            F.min("track_name").alias("track_name"),
            F.min("artist_name").alias("artist_name"),
            F.count("*").alias("play_count"),
        )
    )
    return top_n_per_group(
        track_counts, group_keys, [F.desc("play_count"), "track_id"], n
    ).select(
        *group_keys, "position", "track_id", "track_name", "artist_name", "play_count"
    )


def weekly_artist_chart(plays: DataFrame, n: int = 15) -> DataFrame:
    """Return each week's top ``n`` artists, with their previous week's rank among all artists."""
    week = week_start(utc_date("played_at")).alias("week_start")
    weekly_counts = plays.groupBy(week, "artist_name").agg(
        F.count("*").alias("play_count")
    )
    ranks = with_row_number(
        weekly_counts, ["week_start"], [-F.col("play_count"), "artist_name"]
    )
    previous_ranks = ranks.select(
        F.date_add("week_start", 7).alias("week_start"),
        "artist_name",
        F.col("position").alias("previous_position"),
    )
    return (
        ranks.where(F.col("position") <= n)
        .join(previous_ranks, ["week_start", "artist_name"], "left")
        .select(
            "week_start", "position", "artist_name", "play_count", "previous_position"
        )
    )


def album_release_curve(plays: DataFrame) -> DataFrame:
    """Count each album's plays by week since release; pre-release weeks are negative."""
    week = F.floor(F.datediff(utc_date("played_at"), "release_date") / 7).alias(
        "week_no"
    )
    # Each album has one row per week here, so the number of weeks bounds the partition size.
    album_window = Window.partitionBy(*ALBUM_KEYS)
    return (
        plays.where(F.col("release_date").isNotNull())
        .groupBy(*ALBUM_KEYS, week)
        .agg(F.count("*").alias("play_count"))
        .withColumn(
            "cumulative_plays",
            F.sum("play_count").over(album_window.orderBy("week_no")),
        )
        .withColumn(
            "cumulative_share",
            F.col("cumulative_plays") / F.sum("play_count").over(album_window),
        )
    )
