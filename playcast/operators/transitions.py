"""Weighted PageRank over artist-to-artist transitions in the listening history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcast.operators.devices import PLAY_ORDER_COLUMNS
from playcast.operators.joins import join_summary
from playcast.operators.ordered import PreviousNonNull, build_ordered_groups
from playcast.session import checkpoint

DAMPING = 0.85
TOLERANCE = 1e-9

_MIN_TOLERANCE = 1e-13
_STEPS_PER_CHECKPOINT = 8


def count_artist_transitions(plays: DataFrame) -> DataFrame:
    """Count transitions (``moves``) from each ``origin`` to each different ``artist_name``.

    Plays that are not transitions have a null origin, so every played artist has a row.
    """
    artist_plays = plays.where(F.col("artist_name").isNotNull())
    history = checkpoint(
        artist_plays.select("device_id", *PLAY_ORDER_COLUMNS, "artist_name")
    )
    return (
        build_ordered_groups(history, ["device_id"], PLAY_ORDER_COLUMNS)
        .running(previous=PreviousNonNull(F.col("artist_name")))
        .rows.groupBy(
            F.nullif("previous", "artist_name").alias("origin"), "artist_name"
        )
        .agg(F.count("*").alias("moves"))
    )


def transition_rank(
    plays: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compute each artist's incoming and outgoing transition counts and PageRank ``score``.

    The scores sum to 1, with a total absolute error of at most ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    if tolerance < _MIN_TOLERANCE:
        raise ValueError(f"rounding errors rule out a tolerance below {_MIN_TOLERANCE}")
    transitions = checkpoint(count_artist_transitions(plays))
    is_transition = F.col("origin").isNotNull()
    incoming = transitions.groupBy("artist_name").agg(
        F.sum(F.when(is_transition, F.col("moves")).otherwise(0)).alias("moves_in")
    )
    outgoing = transitions.groupBy(F.col("origin").alias("artist_name")).agg(
        F.sum("moves").alias("moves_out")
    )
    artists = checkpoint(incoming.join(outgoing, "artist_name", "left").fillna(0))
    edges = transitions.join(
        artists.withColumnRenamed("artist_name", "origin"), "origin"
    ).select(
        "origin",
        "artist_name",
        (damping * F.col("moves") / F.col("moves_out")).alias("share"),
    )
    # Zero-weight self-loops keep every artist and its previous score in each iteration's output.
    self_loops = artists.select(
        F.col("artist_name").alias("origin"),
        "artist_name",
        F.lit(0.0).alias("share"),
        (F.col("moves_out") == 0).alias("dead_end"),
    )
    graph = checkpoint(edges.unionByName(self_loops, allowMissingColumns=True))
    return artists.join(
        _solve_pagerank(graph, artists, damping, tolerance), "artist_name"
    )


def propagate_weights(graph: DataFrame, weights: DataFrame) -> DataFrame:
    """Propagate each artist's ``weight`` along its edges. Edge counts may be heavily skewed."""
    is_self_loop = F.col("origin") == F.col("artist_name")
    origin_weights = weights.select(F.col("artist_name").alias("origin"), "weight")
    return (
        join_summary(graph, origin_weights, ["origin"], "inner")
        .groupBy("artist_name")
        .agg(
            (1 + F.sum(F.col("weight") * F.col("share"))).alias("weight"),
            F.max(F.when(is_self_loop, F.col("weight"))).alias("last_weight"),
            F.max("dead_end").alias("dead_end"),
        )
    )


def _solve_pagerank(
    graph: DataFrame, artists: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Iterate ``weight = 1 + inflow`` to convergence and normalize the weights to sum to 1.

    Dangling nodes redistribute their weight uniformly, which affects only the scale, so no
    iteration needs a global sum. Between checkpoints the weights are rescaled so that the total
    leaked weight equals the total added (1 per artist). This removes the slowest-decaying error
    component.
    """
    leak_rate = F.when(F.col("dead_end"), 1.0).otherwise(1 - damping)
    weights = artists.select("artist_name", F.lit(1 / (1 - damping)).alias("weight"))
    while True:
        for _ in range(_STEPS_PER_CHECKPOINT):
            weights = propagate_weights(graph, weights)
        weights = checkpoint(weights)
        num_artists, total_weight, leaked_weight, l1_delta = weights.agg(
            F.count("*"),
            F.sum("weight"),
            F.sum(F.col("weight") * leak_rate),
            F.sum(F.abs(F.col("weight") - F.col("last_weight"))),
        ).first()
        if (
            num_artists == 0
            or 2 * l1_delta * damping / (1 - damping) <= tolerance * total_weight
        ):
            return weights.select(
                "artist_name", (F.col("weight") / total_weight).alias("score")
            )
        weights = weights.withColumn(
            "weight", F.col("weight") * (num_artists / leaked_weight)
        )
