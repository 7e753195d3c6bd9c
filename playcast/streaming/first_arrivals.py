"""Streaming deduplication by key, with deterministic tie-breaking within a micro-batch.

``dropDuplicates`` keeps an arbitrary row from a micro-batch and shuffles every duplicate of a hot
key to one task. Here the streaming state is only a count per key, partially aggregated before the
shuffle. A key is new if all rows counted for it are in the current micro-batch, and a batch query
then selects its first row. There is no watermark, because it would also drop late unseen keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playcast.plans.warehouse import Warehouse
from playcast.streaming.runner import BatchHandler, start


def with_key_aggregates(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Union the rows of ``df`` with the running count and ``aggregates`` for their keys."""
    key_aggregates = df.groupBy(*keys).agg(F.count("*").alias("ever"), *aggregates)
    records = df.select(*keys, F.struct(*order_by).alias("row"))
    return records.unionByName(key_aggregates, allowMissingColumns=True)


def get_first_arrivals(
    batch_df: DataFrame, keys: Sequence[str], *aggregate_cols: str
) -> DataFrame:
    """Return each key's first row and ``is_new`` flag from a ``with_key_aggregates`` batch."""
    per_key = batch_df.groupBy(*keys).agg(
        F.min("row").alias("first"),
        (F.count("row") >= F.max("ever")).alias("is_new"),
        *[F.max(name).alias(name) for name in aggregate_cols],
    )
    return per_key.select(*keys, "first.*", "is_new", *aggregate_cols)


def start_first_arrivals(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    handler: BatchHandler,
    every: str | None,
) -> StreamingQuery:
    """Like ``runner.start``, but pass ``handler`` only each new key's first row by ``order_by``.

    That row has the ``keys`` and ``order_by`` columns; ``order_by`` must start with the arrival
    time. No micro-batch reads earlier output, and duplicates are dropped however late they arrive.
    """

    def handle_new_keys(batch_df: DataFrame, batch_id: int) -> None:
        handler(
            get_first_arrivals(batch_df, keys).where("is_new").drop("is_new"), batch_id
        )

    return start(
        warehouse, name, with_key_aggregates(df, keys, order_by), handle_new_keys, every
    )
