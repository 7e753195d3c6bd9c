"""Approximate aggregations for histories too large to count exactly on every refresh.

The exact marts shuffle one row per group and distinct value. These aggregations shuffle one
mergeable, bounded-size sketch per group and task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playcast.functions.clock import seconds_between, utc_date
from playcast.functions.grid import CELL_KEYS
from playcast.functions.measures import most_frequent
from playcast.operators.marts import busiest_time_of_day, plays_per_time_of_day
from playcast.operators.ranking import top_n

# 2**14 HyperLogLog registers give a standard error of 0.8%.
HLL_BITS = 14

# A frequent-items sketch tracking m values has a count error of at most 3.5 / m of its input rows.
MAX_ARTISTS_TRACKED = 1_000
MAX_TRACKS_TRACKED = 10_000
TRACK_SHARDS = 16

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
LAG_QUANTILES = {"p50_lag_s": 0.5, "p90_lag_s": 0.9, "p99_lag_s": 0.99}


def _distinct_sketch(column: str) -> Column:
    # Hash first, because the sketch would otherwise ignore empty strings.
    return F.hll_sketch_agg(F.xxhash64(column), HLL_BITS)


def _frequent_items(column: str, n: int, max_tracked: int) -> Column:
    return F.call_function(
        "approx_top_k", F.col(column), F.lit(n), F.lit(max(n, max_tracked))
    )


def approx_artist_mart(enriched: DataFrame) -> DataFrame:
    """Estimate distinct tracks per artist. Weather and time of day (low cardinality) are exact."""
    return (
        enriched.groupBy("artist_name", "weather_category")
        .agg(
            F.count("*").alias("plays"),
            _distinct_sketch("track_id").alias("tracks"),
            *plays_per_time_of_day(),
        )
        .groupBy("artist_name")
        .agg(
            F.sum("plays").alias("total_plays"),
            F.hll_sketch_estimate(F.hll_union_agg("tracks")).alias("unique_tracks"),
            most_frequent(F.col("weather_category"), F.col("plays")).alias(
                "most_common_weather"
            ),
            busiest_time_of_day().alias("most_common_time_of_day"),
        )
    )


def approx_location_mart(enriched: DataFrame) -> DataFrame:
    """Estimate each cell's distinct artists and its top artist (within 1% of the cell's plays)."""
    # The sketch returns no items if no count exceeds its error bound. In that case every artist
    # is close to the top, so any of them is a valid fallback.
    top_artist = F.get(_frequent_items("artist_name", 1, MAX_ARTISTS_TRACKED), 0)[
        "item"
    ]
    return (
        enriched.where(F.col("lat_bucket").isNotNull())
        .groupBy(*CELL_KEYS)
        .agg(
            F.count("*").alias("play_count"),
            F.hll_sketch_estimate(_distinct_sketch("artist_name")).alias(
                "unique_artists"
            ),
            F.coalesce(top_artist, F.min("artist_name")).alias("top_artist"),
        )
    )


def approx_top_tracks(plays: DataFrame, n: int = 15) -> DataFrame:
    """Estimate the ``n`` most played tracks, with a count error of at most 0.035% of all plays.

    Tracks are sharded so that no single task merges every sketch in the cluster. If no count in
    a shard exceeds the sketch's error bound, the shard falls back to one of its tracks.
    """
    frequent_tracks = _frequent_items("track_id", n, MAX_TRACKS_TRACKED)
    fallback = F.struct(
        F.min("track_id").alias("item"), F.lit(1).cast("long").alias("count")
    )
    candidates = F.when(F.size(frequent_tracks) > 0, frequent_tracks).otherwise(
        F.array(fallback)
    )
    counts = (
        plays.groupBy(F.pmod(F.xxhash64("track_id"), max(TRACK_SHARDS, n)))
        .agg(candidates.alias("leaders"))
        .select(F.inline("leaders").alias("track_id", "estimated_plays"))
    )
    ranked = top_n(counts, [F.desc("estimated_plays"), "track_id"], n)
    return ranked.select("position", *counts.columns)


def approx_rolling_uniques(plays: DataFrame) -> DataFrame:
    """Estimate rolling 7-day and cumulative distinct artists and titles for each play date."""
    daily_sketches = plays.groupBy(utc_date("played_at").alias("play_date")).agg(
        F.count("*").alias("play_count"),
        _distinct_sketch("artist_name").alias("artists"),
        _distinct_sketch("track_name").alias("tracks"),
    )
    # The unpartitioned window is safe: there is one row per day regardless of play volume.
    date_window = Window.orderBy(F.unix_date("play_date"))
    windows = {
        "7d": date_window.rangeBetween(-6, 0),
        "to_date": date_window.rangeBetween(Window.unboundedPreceding, 0),
    }
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name).over(window)).alias(
            f"{name}_{suffix}"
        )
        for suffix, window in windows.items()
        for name in ("artists", "tracks")
    ]
    return daily_sketches.select("play_date", "play_count", *estimates)


def approx_arrival_lag(records: DataFrame) -> DataFrame:
    """Estimate quantiles of play-to-arrival lag in seconds, per arrival date and source."""
    lag = seconds_between("played_at", "received_at")
    quantiles = F.percentile_approx(
        lag, list(LAG_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return records.groupBy(utc_date("received_at").alias("dt"), "source").agg(
        F.count("*").alias("row_count"),
        F.max(lag).alias("max_lag_s"),
        *[quantiles[index].alias(name) for index, name in enumerate(LAG_QUANTILES)],
    )
