"""Start streaming queries and replay historical data through them."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from playcast.plans.warehouse import Warehouse
from playcast.session import cached, run_in_parallel, scratch_path
from playcast.sources.keyed_table import KeyedTable
from playcast.sources.table import Partition, Table

REPLAY_SLICES = 2

# State keys never expire, so keep state on disk in RocksDB and checkpoint only the changelog.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchHandler = Callable[[DataFrame, int], None]


class Stream(NamedTuple):
    """A started streaming query and its output table."""

    query: StreamingQuery
    table: Table | KeyedTable

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the output table."""
        self.query.awaitTermination()
        return self.table.create().read()


class DoubleBufferedState:
    """State carried between micro-batches, stored in two alternating partitions.

    Each micro-batch reads one partition and overwrites the other, so a retry sees the same
    input and old state never accumulates.
    """

    def __init__(self, warehouse: Warehouse, name: str, schema: StructType):
        self._slots = warehouse.table(
            f"state/{name}", schema, [Partition("slot", "long")]
        )

    def before(self, batch_id: int) -> DataFrame:
        """Return the input state for micro-batch ``batch_id``."""
        return self.after(batch_id - 1) if batch_id else self._slots.no_rows()

    def after(self, batch_id: int) -> DataFrame:
        """Return the state saved by ``batch_id``, which must be the latest micro-batch."""
        return self._slots.partition(batch_id % 2).read()

    def save(self, batch_id: int, state_df: DataFrame) -> None:
        """Save the output state of micro-batch ``batch_id``."""
        self._slots.partition(batch_id % 2).replace(state_df)

    def last_two(self) -> DataFrame:
        """Return all stored state, which covers the last two micro-batches."""
        return self._slots.create().read()


@contextmanager
def _override_spark_conf(
    spark: SparkSession, overrides: Mapping[str, str]
) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def start(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    handler: BatchHandler,
    every: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new and updated rows and ID to ``handler``.

    ``every`` is the trigger interval, such as ``"1 minute"``; with ``None`` the query processes
    the available data and stops. On restart Spark retries the unfinished micro-batch with the
    same ID, so ``handler`` must be idempotent. The checkpoint is stored in the warehouse because
    output keyed by batch ID is only valid with the checkpoint that assigned those IDs.
    """

    def handle_batch_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        # Spark disables AQE for stateful streams, but the handler runs plain batch queries,
        # which need it to split skewed joins and to size their output files.
        with _override_spark_conf(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            handler(batch_df, batch_id)

    spark = stream_df.sparkSession
    missing_defaults = {
        key: value
        for key, value in _STATE_DEFAULTS.items()
        if not spark.conf.get(key, None)
    }
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with _override_spark_conf(spark, missing_defaults):
        return (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", f"{warehouse.root}/checkpoints/{name}")
            .trigger(**trigger)
            .foreachBatch(handle_batch_with_aqe)
            .start()
        )


def make_upsert_handler(table: Table, keys: Sequence[str]) -> BatchHandler:
    """Return a batch handler that upserts a streaming aggregation into ``table`` on ``keys``."""

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        # Spark fails to cache a micro-batch that reports an output ordering; the shuffle clears it.
        with cached(batch_df.hint("rebalance")) as updates_df:
            table.upsert(updates_df, keys)

    return upsert_batch


def replay(
    job: Callable[..., Stream],
    source_dfs: Sequence[DataFrame],
    num_slices: int = REPLAY_SLICES,
) -> Stream:
    """Replay ``source_dfs`` through a streaming ``job`` in arrival order.

    ``job`` takes one stream per source. The ``received_at`` range is split into equal slices. Each
    slice is appended to the streams' input directories and the job resumes from its checkpoint, so
    rows with the same arrival time share a micro-batch. Null arrival times go in the first slice.
    """
    spark = source_dfs[0].sparkSession
    arrivals_df = reduce(
        DataFrame.union, [df.select("received_at") for df in source_dfs]
    )
    arrival_range = arrivals_df.agg(
        *[F.unix_micros(agg_fn("received_at")) for agg_fn in (F.min, F.max)]
    ).first()
    min_us, max_us = (micros or 0 for micros in arrival_range)
    boundaries = [
        min_us + (max_us + 1 - min_us) * i // num_slices for i in range(num_slices + 1)
    ]

    arrival_time = F.coalesce("received_at", F.timestamp_micros(F.lit(min_us)))
    input_tables = [
        Table(spark, scratch_path(spark, "inbox"), df.schema) for df in source_dfs
    ]
    for slice_start, slice_end in pairwise(
        F.timestamp_micros(F.lit(boundary)) for boundary in boundaries
    ):
        in_slice = (arrival_time >= slice_start) & (arrival_time < slice_end)
        table_sources = zip(input_tables, source_dfs, strict=True)
        run_in_parallel(
            spark,
            [partial(table.append, df.where(in_slice)) for table, df in table_sources],
        )
        stream = job(
            *[
                spark.readStream.schema(table.schema).parquet(table.path)
                for table in input_tables
            ]
        )
        stream.query.awaitTermination()
    return stream
