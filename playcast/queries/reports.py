"""Dashboard metrics and music charts computed from the play history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playcast.functions.grid import cell_columns
from playcast.functions.labels import DISPLAY_ZONE
from playcast.operators import charts, marts, reports
from playcast.operators.enrichment import enrich_plays, prefilter_weather
from playcast.operators.joins import lookup_by_key
from playcast.operators.ranking import top_n
from playcast.operators.staging import stage_plays, stage_weather
from playcast.plans.dashboard import refresh_dashboard
from playcast.plans.models import joined_once, published
from playcast.plans.warehouse import Warehouse
from playcast.queries.common import (
    read_bronze,
    load_enriched_plays,
    load_silver,
    load_deduplicated_plays,
)
from playcast.session import checkpoint


def summary_kpis(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the summary KPIs: plays, minutes, artists and track titles."""
    titles = load_deduplicated_plays(spark, input_dir, "track_name")
    return reports.summary_kpis(
        marts.artist_totals(load_enriched_plays(spark, input_dir)), titles
    )


def top_artists(spark: SparkSession, input_dir: str, n: int = 15) -> DataFrame:
    """Return the top ``n`` artists by play count."""
    return reports.top_artists(
        marts.artist_totals(load_enriched_plays(spark, input_dir)), n
    )


def weather_share(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the percentage of plays in each weather category."""
    return reports.weather_share(
        marts.plays_by_weather(load_enriched_plays(spark, input_dir))
    )


def location_center(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the centroid of the grid cells with plays, used to center the listening map."""
    cells = load_deduplicated_plays(spark, input_dir, "latitude", "longitude").select(
        *cell_columns()
    )
    return reports.location_center(
        cells.where(F.col("lat_bucket").isNotNull()).distinct()
    )


def time_of_day_histogram(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count plays in each of the four UTC time-of-day buckets."""
    return reports.time_of_day_histogram(load_enriched_plays(spark, input_dir))


def day_of_week_histogram(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count plays by UTC day of week."""
    return reports.day_of_week_histogram(load_enriched_plays(spark, input_dir))


def album_rotation_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all albums in ascending order of time from release to first play."""
    return reports.album_rotation_report(
        marts.album_rotation(load_enriched_plays(spark, input_dir))
    )


def recent_plays(
    spark: SparkSession, input_dir: str, n: int = 20, zone: str = DISPLAY_ZONE
) -> DataFrame:
    """Return the latest ``n`` plays with their local time and weather."""
    # Ranking needs only IDs and timestamps, so do it first to avoid staging and enriching all plays.
    latest_plays = top_n(
        load_deduplicated_plays(spark, input_dir, "played_at"),
        [F.desc("played_at"), "id"],
        n,
    )
    plays, weather, codes = read_bronze(spark, input_dir)
    staged_plays = checkpoint(stage_plays(lookup_by_key(plays, latest_plays, "id")))
    hourly_weather = prefilter_weather(staged_plays, stage_weather(weather))
    return reports.recent_plays(
        enrich_plays(staged_plays, hourly_weather, codes), n, zone
    )


def enriched_feed(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all plays with their reporting columns, newest first."""
    return reports.play_feed(load_enriched_plays(spark, input_dir))


def rank_marts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the rows of all four marts, ranked by descending play count within each mart."""
    with joined_once(load_silver(spark, input_dir)) as models:
        return reports.rank_marts(models)


def local_time_profile(
    spark: SparkSession, input_dir: str, zone: str = DISPLAY_ZONE
) -> DataFrame:
    """Count plays by local weekday and time of day, and how many have different UTC labels."""
    return reports.local_time_profile(
        load_deduplicated_plays(spark, input_dir, "played_at"), zone
    )


def dashboard_refresh(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish the models, write the eight reports, and return row and play counts for each."""
    warehouse = Warehouse.scratch(spark)
    with published(warehouse, load_silver(spark, input_dir)) as models:
        tables = refresh_dashboard(warehouse, models)

    def summarize_report(name: str) -> DataFrame:
        report = tables[name].read()
        count_columns = [
            column
            for column in report.columns
            if column in ("total_plays", "play_count")
        ]
        total_plays = (
            F.zeroifnull(F.sum(count_columns[0]))
            if count_columns
            else F.lit(None).cast("long")
        )
        return report.agg(
            F.lit(name).alias("report"),
            F.count("*").alias("row_count"),
            total_plays.alias("plays"),
        )

    return reduce(DataFrame.unionByName, map(summarize_report, tables))


def artist_weather_affinity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each artist's affinity for each weather category, relative to all plays."""
    return charts.artist_weather_affinity(load_enriched_plays(spark, input_dir))


def top_tracks_by_weather(
    spark: SparkSession, input_dir: str, n: int = 10
) -> DataFrame:
    """Return the top ``n`` tracks by play count for each weather category and time of day."""
    return charts.top_tracks_by_weather(load_enriched_plays(spark, input_dir), n)


def weekly_artist_chart(spark: SparkSession, input_dir: str, n: int = 15) -> DataFrame:
    """Return each week's top ``n`` artists by play count, with their previous week's rank."""
    return charts.weekly_artist_chart(
        load_deduplicated_plays(spark, input_dir, "played_at", "artist_name"), n
    )


def album_release_curve(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each album's plays by week since release, with running totals."""
    return charts.album_release_curve(
        load_deduplicated_plays(spark, input_dir, "played_at", *marts.ALBUM_KEYS)
    )
