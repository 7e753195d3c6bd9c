"""Approximate aggregations, ML models and graph analytics over the listening history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playcast.learning import clusters, recommendations, regression, skips
from playcast.operators import listening, regions, sketches, transitions
from playcast.queries.common import load_enriched_plays, load_deduplicated_plays
from playcast.sources.inputs import read_input


def approx_artist_mart(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each artist's distinct track count and most frequent weather and time of day."""
    return sketches.approx_artist_mart(load_enriched_plays(spark, input_dir))


def approx_location_mart(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the distinct artist count and top artist for each grid cell."""
    return sketches.approx_location_mart(load_enriched_plays(spark, input_dir))


def approx_top_tracks(spark: SparkSession, input_dir: str, n: int = 15) -> DataFrame:
    """Return the all-time top ``n`` tracks with approximate play counts."""
    return sketches.approx_top_tracks(
        load_deduplicated_plays(spark, input_dir, "track_id"), n
    )


def approx_rolling_uniques(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate rolling 7-day and cumulative distinct artist and title counts for each day."""
    plays = load_deduplicated_plays(
        spark, input_dir, "played_at", "track_name", "artist_name"
    )
    return sketches.approx_rolling_uniques(plays)


def approx_arrival_lag(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate arrival lag quantiles per arrival day and channel."""
    return sketches.approx_arrival_lag(read_input(spark, input_dir, "bronze_plays"))


def weather_listening_regression(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit a linear regression of plays per cell and hour on weather and time of day."""
    plays = load_deduplicated_plays(
        spark, input_dir, "played_at", "latitude", "longitude"
    )
    weather = read_input(spark, input_dir, "bronze_weather")
    return regression.fit_weather_regression(plays, weather)


def artist_context_clusters(
    spark: SparkSession, input_dir: str, k: int = clusters.NUM_CLUSTERS
) -> DataFrame:
    """Cluster artists by the weather and time of day of their plays."""
    codes = read_input(spark, input_dir, "weather_codes")
    return clusters.cluster_artists(
        clusters.artist_profiles(load_enriched_plays(spark, input_dir), codes), k
    )


def listening_regions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group adjacent grid cells with plays into regions (connected components)."""
    return regions.listening_regions(
        load_deduplicated_plays(spark, input_dir, "latitude", "longitude")
    )


def artist_transition_rank(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank artists by incoming transitions from other artists."""
    plays = listening.qualified_plays(
        read_input(spark, input_dir, "player_observations")
    )
    return transitions.transition_rank(plays)


def skip_prediction(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return predicted skip probability and actual outcome for each device's last 20% of runs."""
    runs = listening.track_runs(read_input(spark, input_dir, "player_observations"))
    return skips.predict_skips(runs)


def artist_recommendations(
    spark: SparkSession, input_dir: str, n: int = 10
) -> DataFrame:
    """Recommend new artists for each device and evaluate them on its last 20% of plays."""
    plays = listening.qualified_plays(
        read_input(spark, input_dir, "player_observations")
    )
    return recommendations.evaluate_recommendations(plays, n)
