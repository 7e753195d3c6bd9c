"""Buffer late and out-of-order rows until the watermark passes their event time.

The watermark trails the slowest feed's latest arrival time by ``max_lateness``. It is based on
arrival time rather than device time: with an event-time watermark, one phone whose clock runs a
year ahead would mark every other device's rows as late. A feed that lags more than
``max_silence`` behind another no longer blocks the watermark from advancing.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playcast.plans.warehouse import BATCH_PARTITION, Warehouse
from playcast.session import run_in_parallel, create_literal_df
from playcast.sources.table import Partition
from playcast.streaming.runner import DoubleBufferedState

_MICROSECOND = timedelta(microseconds=1)
_DAY_US = timedelta(days=1) // _MICROSECOND
_BEFORE_ALL_TIME = -(2**63)
_AFTER_ALL_TIME = 2**63 - 1

_PROGRESS_SCHEMA = (
    StructType().add("number", "long").add("feed", "string").add("received_us", "long")
)


class ReorderBuffer:
    """Emits each row once, in the micro-batch where the watermark passes its ``at_us``.

    Buffered rows are written once, partitioned by day, and deleted after the watermark passes
    that day. Rows that arrive behind the watermark are quarantined in ``too_late``. Rows with a
    null event time only advance their feed's progress.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        feeds: Sequence[str],
        max_lateness: timedelta,
        max_silence: timedelta,
    ):
        self.feeds = feeds
        self.max_lateness = max_lateness
        self.max_silence = max_silence
        self.too_late = warehouse.table(f"quarantine/{name}", schema, [BATCH_PARTITION])
        day_partition = Partition(
            "day", "long", F.expr(f"(at_us - pmod(at_us, {_DAY_US})) div {_DAY_US}")
        )
        self._waiting = warehouse.table(
            f"state/{name}/waiting", schema, [day_partition, BATCH_PARTITION]
        )
        self._progress = DoubleBufferedState(
            warehouse, f"{name}/progress", _PROGRESS_SCHEMA
        )

    def admit(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Ingest a cached micro-batch with ``feed`` and ``received_at``; return the rows to emit."""
        spark = batch_df.sparkSession
        event_time = F.col("at_us")
        progress_by_feed = _collect_progress_by_feed(self._progress.before(batch_id))
        prev_watermark = self._settled_until(progress_by_feed)
        feed_stats_df = batch_df.groupBy("feed").agg(
            F.unix_micros(F.max("received_at")), F.some(event_time < prev_watermark)
        )
        has_late_rows = False
        for feed, max_received_us, feed_has_late_rows in feed_stats_df.collect():
            progress_by_feed[feed] = max(
                max_received_us, progress_by_feed.get(feed, max_received_us)
            )
            has_late_rows |= bool(feed_has_late_rows)
        watermark = self._settled_until(progress_by_feed)

        pending_df = batch_df.where(event_time >= watermark).withColumn(
            BATCH_PARTITION.name, F.lit(str(batch_id))
        )
        progress_df = create_literal_df(
            spark,
            [(batch_id, *entry) for entry in progress_by_feed.items()],
            _PROGRESS_SCHEMA,
        )
        # The previous micro-batch is committed, so days before its watermark are safe to delete.
        expired_days = [
            day for day in self._waiting_days() if day < prev_watermark // _DAY_US
        ]
        writes = [
            lambda: self._waiting.replace_partitions(pending_df),
            lambda: self._progress.save(batch_id, progress_df),
            *[self._waiting.partition(day).clear for day in expired_days],
        ]
        if has_late_rows:
            late_df = batch_df.where(event_time < prev_watermark)
            writes.append(lambda: self.too_late.partition(batch_id).replace(late_df))
        run_in_parallel(spark, writes)

        ready_df = batch_df.where(
            (event_time >= prev_watermark) & (event_time < watermark)
        ).drop("received_at")
        return ready_df.unionByName(self._waited(prev_watermark, watermark))

    def last_number(self) -> int | None:
        """Return the latest micro-batch ID, or ``None`` if no rows have arrived yet."""
        return self._progress.last_two().agg(F.max("number")).first()[0]

    def settled_after(self, batch_id: int) -> int:
        """Return the watermark after ``batch_id``, which must be the latest micro-batch."""
        return self._settled_until(
            _collect_progress_by_feed(self._progress.after(batch_id))
        )

    def waiting_after(self, batch_id: int) -> DataFrame:
        """Return the rows still pending after ``batch_id``, which must be the latest micro-batch."""
        return self._waited(self.settled_after(batch_id), _AFTER_ALL_TIME)

    def _settled_until(self, progress_by_feed: dict[str, int]) -> int:
        if not progress_by_feed:
            return _BEFORE_ALL_TIME
        slowest_feed_us = min(
            progress_by_feed.get(feed, _BEFORE_ALL_TIME) for feed in self.feeds
        )
        idle_cutoff_us = (
            max(progress_by_feed.values()) - self.max_silence // _MICROSECOND
        )
        return max(
            max(slowest_feed_us, idle_cutoff_us) - self.max_lateness // _MICROSECOND,
            _BEFORE_ALL_TIME,
        )

    def _waiting_days(self) -> list[int]:
        return [int(day) for day in self._waiting.stored_partitions()]

    def _waited(self, start_us: int, end_us: int) -> DataFrame:
        days = [
            day
            for day in self._waiting_days()
            if start_us // _DAY_US <= day <= end_us // _DAY_US
        ]
        event_time = F.col("at_us")
        return self._waiting.read_partitions(
            days, (event_time >= start_us) & (event_time < end_us)
        )


def _collect_progress_by_feed(progress_df: DataFrame) -> dict[str, int]:
    return {row.feed: row.received_us for row in progress_df.collect()}
