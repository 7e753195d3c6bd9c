"""Train/test split that holds out the end of each device's history for evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcast.operators.joins import join_summary

HOLDOUT_DIVISOR = 5


def with_holdout_flag(df: DataFrame) -> DataFrame:
    """Flag the last fifth (rounded down) of each device's rows by ``position`` as ``held_out``."""
    row_counts = df.groupBy("device_id").agg(F.count("*").alias("_length"))
    train_size = F.col("_length") - F.floor(F.col("_length") / HOLDOUT_DIVISOR)
    return (
        join_summary(df, row_counts, ["device_id"])
        .withColumn("held_out", F.col("position") > train_size)
        .drop("_length")
    )
