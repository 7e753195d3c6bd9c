"""Predict at the start of playback whether a track will be skipped before it counts as a play."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playcast.learning.holdout import with_holdout_flag
from playcast.operators.joins import join_summary
from playcast.operators.ordered import PreviousNonNull, RunningSum, build_ordered_groups
from playcast.session import checkpoint

# Pseudo-counts that smooth the per-device and per-track skip rates towards their priors.
DEVICE_PRIOR_WEIGHT = 6
TRACK_PRIOR_WEIGHT = 10

DEVICE_FOLDS = 10
MIN_PROBABILITY = 1e-4


def build_skip_features(runs: DataFrame) -> DataFrame:
    """Return ended runs with ``skipped``, ``held_out`` and the ``features`` known at start time."""
    ended_runs = runs.where(F.col("ended_at").isNotNull()).select(
        "device_id",
        "start_seq",
        "started_at",
        "track_id",
        "artist_name",
        "duration_ms",
        F.col("committed_at").isNull().alias("skipped"),
    )
    skip_flag = F.col("skipped").cast("long")
    history = build_ordered_groups(
        checkpoint(ended_runs), ["device_id"], ["started_at", "start_seq"]
    ).running(
        position=RunningSum(F.lit(1)),
        skips=RunningSum(skip_flag),
        previous=PreviousNonNull(F.struct("skipped", "artist_name")),
    )
    past_skips = F.col("skips") - skip_flag
    past_runs = F.col("position") - 1
    device_skip_rate = (past_skips + DEVICE_PRIOR_WEIGHT / 2) / (
        past_runs + DEVICE_PRIOR_WEIGHT
    )
    fold = F.pmod(F.xxhash64("device_id"), DEVICE_FOLDS)
    examples = checkpoint(
        with_holdout_flag(history.rows).withColumns(
            {"habit": device_skip_rate, "fold": fold}
        )
    )

    previous_outcome = F.col("previous.skipped").cast("double") - 0.5
    features = [
        F.log(F.col("habit") / (1 - F.col("habit"))),
        previous_outcome,
        F.when(F.col("artist_name") == F.col("previous.artist_name"), previous_outcome),
        F.log(F.col("duration_ms") / 200_000),
        (F.zeroifnull("duration_ms") <= 0).cast("double"),
        F.col("track_excess"),
    ]
    return join_summary(
        examples, _out_of_fold_track_residuals(examples), ["track_id", "fold"]
    ).select(
        "device_id",
        "start_seq",
        "skipped",
        "held_out",
        F.array(*map(F.zeroifnull, features)).alias("features"),
    )


def _out_of_fold_track_residuals(examples: DataFrame) -> DataFrame:
    """Compute each track's smoothed mean residual relative to the device skip rate.

    Only training examples from *other* folds are used. Including an example's own label would leak
    the target and make the model overweight this feature.
    """
    is_training = ~F.col("held_out")
    residual = F.when(
        is_training, F.col("skipped").cast("double") - F.col("habit")
    ).otherwise(0.0)

    def sum_other_folds(col_name: str) -> Column:
        return F.sum(col_name).over(Window.partitionBy("track_id")) - F.col(col_name)

    mean_residual = sum_other_folds("surprise") / (
        sum_other_folds("cases") + TRACK_PRIOR_WEIGHT
    )
    return (
        examples.groupBy("track_id", "fold")
        .agg(F.sum(residual).alias("surprise"), F.count_if(is_training).alias("cases"))
        .select("track_id", "fold", mean_residual.alias("track_excess"))
    )


def predict_skips(runs: DataFrame) -> DataFrame:
    """Fit a logistic regression on earlier runs and score each device's held-out latest runs."""
    examples = checkpoint(build_skip_features(runs))
    training = examples.where(~F.col("held_out"))
    n_skips, n_plays = training.agg(
        F.count_if("skipped"), F.count_if(~F.col("skipped"))
    ).first()
    if n_skips and n_plays:
        model_input = training.select(
            array_to_vector(F.col("features")).alias("features"),
            F.col("skipped").cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=1e-3, maxIter=50, tol=1e-4).fit(model_input)
        terms = [
            F.col("features")[i] * float(w) for i, w in enumerate(model.coefficients)
        ]
        probability = 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    else:
        probability = F.lit((n_skips + 1) / (n_skips + n_plays + 2))
    bounded_probability = MIN_PROBABILITY + probability * (1 - 2 * MIN_PROBABILITY)
    return examples.where("held_out").select(
        "device_id",
        "start_seq",
        "skipped",
        bounded_probability.alias("skip_probability"),
    )
