"""Recommend artists that a device has not played yet.

Non-negative factorization of the device-artist interaction matrix assigns each device a dominant
latent factor, stored as ``taste``. Artists are scored by their listener count within that factor,
with overall listener count as the tiebreaker. Devices with the same factor therefore share one
ranking, and a device that has played h artists finds its top n within the first h + n entries. The
cost scales with the history rather than the device-artist cross product, and no artist is excluded.
"""

from __future__ import annotations

import math

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcast.learning.holdout import with_holdout_flag
from playcast.operators.devices import PLAY_ORDER_COLUMNS
from playcast.operators.joins import join_summary
from playcast.operators.ranking import with_row_number, top_n_per_group
from playcast.session import checkpoint

NUM_FACTORS = 12
MAX_PAIRS_PER_ID = 100_000

_PAIR_KEYS = ["device_id", "artist_name"]
_PAIRS_PER_BLOCK = 1_000_000


def recommend_artists(
    plays: DataFrame, n: int = 10, num_factors: int = NUM_FACTORS, seed: int = 0
) -> DataFrame:
    """Return the top ``n`` artists for each device, among those only other devices have played.

    ``num_factors`` sets the number of latent factors, and therefore of rankings. Higher values
    suit a larger audience, but training cost grows quadratically.
    """
    interactions = checkpoint(plays.select(*_PAIR_KEYS).dropna().distinct())
    devices = checkpoint(_assign_device_factors(interactions, num_factors, seed))
    listener_counts = checkpoint(
        interactions.join(devices, "device_id").groupBy("taste", "artist_name").count()
    )
    # Artists with no listeners in a factor fall back to the global ranking, stored as taste 0.
    global_scores = listener_counts.groupBy("artist_name").agg(
        (1 - 1 / (1 + F.sum("count"))).alias("score")
    )
    factor_scores = listener_counts.join(global_scores, "artist_name").select(
        "taste", "artist_name", (F.col("count") + F.col("score")).alias("score")
    )
    scores = factor_scores.unionByName(global_scores.withColumn("taste", F.lit(0)))
    rankings = with_row_number(scores, ["taste"], [-F.col("score"), "artist_name"])

    candidate_ranks = devices.withColumn(
        "taste", F.explode(F.array("taste", F.lit(0)))
    ).withColumn("position", F.explode(F.sequence(F.lit(1), F.col("artists") + n)))
    candidates = (
        candidate_ranks.join(rankings, ["taste", "position"])
        .groupBy(*_PAIR_KEYS)
        .agg(F.max("score").alias("score"))
        .join(interactions, _PAIR_KEYS, "left_anti")
    )
    top_artists = top_n_per_group(
        candidates, ["device_id"], [F.desc("score"), "artist_name"], n
    )
    return top_artists.select("device_id", "position", "artist_name", "score")


def _assign_device_factors(
    interactions: DataFrame, num_factors: int, seed: int
) -> DataFrame:
    """Return each device's artist count (``artists``) and 1-based dominant factor (``taste``)."""
    devices = interactions.groupBy("device_id").agg(F.count("*").alias("artists"))
    (pair_count,) = devices.agg(F.sum("artists")).first()
    if not pair_count:
        return devices.withColumn("taste", F.lit(1))
    num_blocks = math.ceil(pair_count / _PAIRS_PER_BLOCK) + 1
    pairs = checkpoint(with_factor_ids(interactions))
    model = ALS(
        rank=num_factors,
        implicitPrefs=True,
        nonnegative=True,
        alpha=4.0,
        regParam=0.1,
        maxIter=8,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        seed=seed,
    ).fit(pairs.select("user", "item", F.lit(1.0).alias("rating")))
    dominant_factor = F.array_position("features", F.array_max("features"))
    return (
        pairs.groupBy("device_id", F.col("user").alias("id"))
        .count()
        .join(model.userFactors, "id")
        .groupBy("device_id")
        .agg(
            F.sum("count").alias("artists"),
            F.min_by(dominant_factor, "id").alias("taste"),
        )
    )


def with_factor_ids(pairs: DataFrame, max_pairs: int = MAX_PAIRS_PER_ID) -> DataFrame:
    """Add the numeric ``user`` and ``item`` ids required by ALS.

    All pairs for one id are processed in a single task, so skewed keys are salted: an artist or
    device with more than ``max_pairs`` pairs gets several ids, each covering a subset of them.
    """
    for key_col, other_col, id_col in (
        ("device_id", "artist_name", "user"),
        (*_PAIR_KEYS[::-1], "item"),
    ):
        salt_counts = pairs.groupBy(key_col).agg(
            F.ceil(F.count("*") / max_pairs).alias("share")
        )
        joined = join_summary(pairs, salt_counts, [key_col])
        pairs = checkpoint(
            joined.withColumn("share", F.pmod(F.xxhash64(other_col), F.col("share")))
        )
        ids = with_row_number(
            pairs.select(key_col, "share").distinct(), [], [key_col, "share"]
        )
        pairs = pairs.join(
            ids.withColumnRenamed("position", id_col), [key_col, "share"]
        ).drop("share")
    return pairs


def evaluate_recommendations(
    plays: DataFrame, n: int = 10, num_factors: int = NUM_FACTORS, seed: int = 0
) -> DataFrame:
    """Recommend from each device's earlier plays and flag matches in its holdout set as ``hit``."""
    artist_plays = plays.where(F.col("artist_name").isNotNull()).select(
        *_PAIR_KEYS, *PLAY_ORDER_COLUMNS
    )
    history = with_holdout_flag(
        with_row_number(artist_plays, ["device_id"], PLAY_ORDER_COLUMNS)
    )
    pairs = checkpoint(history.select(*_PAIR_KEYS, "held_out").distinct())
    recommendations = recommend_artists(
        pairs.where(~F.col("held_out")), n, num_factors, seed
    )
    return recommendations.join(pairs.where("held_out"), _PAIR_KEYS, "left").select(
        *recommendations.columns, F.col("held_out").isNotNull().alias("hit")
    )
