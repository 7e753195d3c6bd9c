"""Streaming jobs over device signals: last locations, qualified plays and geotagged play events.

Signals arrive late and out of order, and one late row can invalidate a play, so they are held in
a ``ReorderBuffer``. The batch operators then run on the signals it releases. The only state
carried forward is a few signals per device that summarize its history, and it is updated only
for devices with new signals. Unlike a per-device stateful function, this spreads a hot device
over many tasks and avoids duplicating the listening rules.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from playcast import schemas
from playcast.operators import recommits
from playcast.operators.joins import lookup_by_key
from playcast.operators.listening import (
    PLAY_THRESHOLD,
    derive_player_signals,
    build_resume_signals,
    build_runs_from_signals,
)
from playcast.operators.location import (
    get_valid_fixes,
    is_valid_fix,
    get_latest_fix_per_device,
    get_latest_fix_per_delivery,
    build_play_events,
    with_latest_fix,
)
from playcast.plans.late_signals import diff_plays
from playcast.plans.warehouse import BATCH_PARTITION, Warehouse
from playcast.session import cached, checkpoint, run_in_parallel, create_literal_df
from playcast.streaming.reordering import ReorderBuffer
from playcast.streaming.runner import Stream, start

MAX_LATENESS = timedelta(days=2)
MAX_IDLE_TIME = timedelta(days=1)

_PLAYER, _GPS = "player", "gps"
_REPLAYED = "replayed"


def last_location(
    warehouse: Warehouse, deliveries: DataFrame, every: str | None = None
) -> Stream:
    """Maintain each device's latest valid GPS fix, ignoring older fixes that arrive late."""
    latest_fixes = get_latest_fix_per_device(get_valid_fixes(deliveries))
    table = warehouse.keyed_table(
        "live/last_location", latest_fixes.schema, ["device_id"]
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_id, batch_df.hint("rebalance"))

    return Stream(
        start(warehouse, "last_location", latest_fixes, upsert_batch, every), table
    )


def _player_feed(signals: DataFrame) -> DataFrame:
    return signals.withColumn("feed", F.lit(_PLAYER))


def _gps_feed(fixes: DataFrame) -> DataFrame:
    """Tag fixes as GPS signals. Invalid fixes get a null event time and act only as heartbeats."""
    at_us = F.when(is_valid_fix(), F.unix_micros("fixed_at"))
    return fixes.withColumns({"at_us": at_us, "feed": F.lit(_GPS)})


def _union_feeds(*feeds: DataFrame) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), feeds)


class PlayStream(ABC):
    """Applies a listening rule to streaming signals and writes each play to ``table`` once.

    Signals that exceed ``max_lateness`` are stored in ``too_late`` until ``finish`` is called.
    """

    name: str
    schema: StructType
    feeds: tuple[str, ...] = (_PLAYER,)
    keys: tuple[str, ...] = ("device_id", "start_seq")
    stand_in_columns: tuple[str, ...] = ()

    def __init__(
        self,
        warehouse: Warehouse,
        max_lateness: timedelta = MAX_LATENESS,
        threshold: float = PLAY_THRESHOLD,
        max_silence: timedelta = MAX_IDLE_TIME,
    ):
        self.warehouse = warehouse
        self.threshold = threshold
        self._signal = _union_feeds(
            derive_player_signals(
                create_literal_df(warehouse.spark, [], schemas.PLAYER_OBSERVATIONS)
            ),
            _gps_feed(
                get_latest_fix_per_delivery(
                    create_literal_df(warehouse.spark, [], schemas.GPS_DELIVERIES)
                )
            ),
        ).schema.toNullable()
        for name in self.stand_in_columns:
            self._signal.add(name, "long")
        self._buffer = ReorderBuffer(
            warehouse, self.name, self._signal, self.feeds, max_lateness, max_silence
        )
        state_schema = (
            StructType()
            .add("device_id", "string")
            .add("signals", ArrayType(self._signal))
        )
        self._carried = warehouse.keyed_table(
            f"state/{self.name}/carried", state_schema, ["device_id"]
        )
        self.table = warehouse.table(
            f"live/{self.name}", self.schema, [BATCH_PARTITION]
        )
        self.too_late = self._buffer.too_late

    def start(self, *streams: DataFrame, every: str | None = None) -> Stream:
        """Start or resume with one stream per feed, each in ``received_at`` order; any may lag."""
        input_schema = schemas.extend(self._signal).add("received_at", "timestamp")
        signals = self._signals_of(*streams).to(input_schema)
        return Stream(
            start(self.warehouse, self.name, signals, self._advance, every), self.table
        )

    def finish(self, *history: DataFrame) -> DataFrame:
        """Process all remaining signals with ``replay_late`` and ``drain`` after the query ends."""
        self.replay_late(*history)
        return self.drain()

    def drain(self) -> DataFrame:
        """Flush pending plays and return the table's contents. Call after the query ends.

        The plays are written to the next micro-batch's partition and their signals stay buffered.
        If the stream is resumed, that micro-batch overwrites them, and each play is written
        permanently once it is finalized. The table therefore never contains duplicate plays.
        """
        last_batch_id = self._buffer.last_number()
        if last_batch_id is not None:
            buffered_signals = self._buffer.waiting_after(last_batch_id)
            with self._settled(self._resumed(buffered_signals, last_batch_id + 1)) as (
                plays,
                _,
            ):
                self.table.partition(last_batch_id + 1).replace(plays)
        return self.table.create().read()

    def replay_late(self, *history: DataFrame) -> None:
        """Reprocess the devices that have signals in ``too_late``. Call after the query ends.

        Their finalized plays and state are recomputed from ``history``, the full input of the
        streams so far. An interrupted replay is completed by the next call.
        """
        if not self.too_late.files():
            return
        last_batch_id = self._buffer.last_number()
        late_signals = self.too_late.read()
        signals = lookup_by_key(
            self._signals_of(*history).to(self._signal), late_signals, "device_id"
        )
        table_with_batch = self.warehouse.table(
            f"live/{self.name}",
            schemas.extend(self.schema).add(BATCH_PARTITION.name, "string"),
            [BATCH_PARTITION],
        )
        existing_plays = lookup_by_key(
            table_with_batch.read(
                F.col(BATCH_PARTITION.name) != str(last_batch_id + 1)
            ),
            late_signals,
            "device_id",
        )
        is_finalized = F.col("at_us") < self._buffer.settled_after(last_batch_id)
        with self._settled(checkpoint(signals.where(is_finalized))) as (
            plays,
            device_state,
        ):
            changes = diff_plays(
                existing_plays, plays.select(*self.schema.names), self.keys
            )
            changes = checkpoint(changes.where(F.col("merge_action") != "kept"))
            # Keep an updated play in its partition, so a partial write cannot duplicate it.
            partition_col = F.coalesce(
                F.col("old")[BATCH_PARTITION.name], F.lit(_REPLAYED)
            ).alias(BATCH_PARTITION.name)
            upserts = changes.where(F.col("new").isNotNull()).select(
                "new.*", partition_col
            )
            table_with_batch.upsert(
                upserts,
                self.keys,
                changes.where(F.col("old").isNotNull()).select("old.*"),
            )
            self._carried.amend(last_batch_id, device_state)
        self.too_late.clear()

    def _advance(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            signals = self._resumed(self._buffer.admit(batch_df, batch_id), batch_id)
            with self._settled(signals) as (plays, device_state):
                run_in_parallel(
                    batch_df.sparkSession,
                    [
                        lambda: self.table.partition(batch_id).replace(plays),
                        lambda: self._carried.upsert(batch_id, device_state),
                    ],
                )

    def _resumed(self, signals: DataFrame, batch_id: int) -> DataFrame:
        """Union ``signals`` with their devices' state signals from before ``batch_id``."""
        device_state = self._carried.before(
            batch_id, lambda df: lookup_by_key(df, signals, "device_id")
        )
        return signals.unionByName(device_state.select(F.inline("signals")))

    @contextmanager
    def _settled(self, signals: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield the new plays in ``signals`` and the updated state of each device."""
        runs = build_runs_from_signals(
            signals.where(F.col("feed") == _PLAYER), self.threshold
        )
        is_new = F.col("committed_at").isNotNull() & ~F.col("counted")
        with cached(runs.withColumn("is_new", is_new), fill=True) as runs:
            plays, state_signals = self._settle(runs, signals)
            signal_structs = state_signals.to(self._signal).select(
                "device_id", F.struct("*").alias("signal")
            )
            device_signals = _union_feeds(
                signal_structs, signals.select("device_id").distinct()
            )
            device_state = device_signals.groupBy("device_id").agg(
                F.collect_list("signal").alias("signals")
            )
            yield plays, device_state.withColumn("removed", F.size("signals") == 0)

    def _signals_of(self, observations: DataFrame) -> DataFrame:
        return _player_feed(derive_player_signals(observations, "received_at"))

    @abstractmethod
    def _settle(
        self, runs: DataFrame, signals: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the new plays in finalized ``signals`` and the few signals to keep as state."""


class QualifiedPlays(PlayStream):
    """Extracts the runs that qualify as plays from a stream of observations."""

    name = "qualified_plays"
    schema = (
        schemas.extend(schemas.COMMIT)
        .add("track_id", "string")
        .add("artist_name", "string")
        .add("started_at", "timestamp")
    )

    def _settle(
        self, runs: DataFrame, signals: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        return runs.where("is_new"), _player_feed(build_resume_signals(runs))


class RepeatedCommits(PlayStream):
    """Computes commits from a stream of observations using the phone's repeat rule."""

    name = "repeated_commits"
    keys = (*PlayStream.keys, "commit_no")
    stand_in_columns = recommits.COUNTER_COLUMNS
    schema = (
        schemas.extend(schemas.COMMIT)
        .add("commit_no", "long", False)
        .add("track_id", "string")
        .add("started_at", "timestamp")
    )

    def _settle(
        self, runs: DataFrame, signals: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        commits, state_signals = recommits.compute_incremental_commits(
            signals, runs, self.threshold
        )
        return commits, _player_feed(state_signals)


class CapturedPlays(PlayStream):
    """Builds complete play events from streams of observations and GPS deliveries."""

    name = "captured_plays"
    feeds = (_PLAYER, _GPS)
    schema = schemas.CAPTURED_PLAYS

    def _signals_of(self, observations: DataFrame, deliveries: DataFrame) -> DataFrame:
        gps_signals = _gps_feed(get_latest_fix_per_delivery(deliveries, "received_at"))
        return _union_feeds(super()._signals_of(observations), gps_signals)

    def _settle(
        self, runs: DataFrame, signals: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        fixes = signals.where(F.col("feed") == _GPS).select(
            "device_id", "seq", "fixed_at", *schemas.GPS_FIX.names
        )
        # A run still playing when its device goes idle commits retroactively once the device
        # reports again, so look up the fix for its due time now and keep it in state.
        lookup_time = F.when(F.col("is_new"), F.col("committed_at")).otherwise(
            F.timestamp_micros("open_end.due_us")
        )
        runs_to_locate = runs.withColumn("moment", lookup_time).where(
            F.col("moment").isNotNull()
        )
        runs_with_fix = with_latest_fix(runs_to_locate, fixes, "moment", "start_seq")
        pending_runs = runs_with_fix.where(~F.col("is_new") & F.col("fix").isNotNull())
        state_fixes = get_latest_fix_per_device(fixes).unionByName(
            pending_runs.select("device_id", "fix.*")
        )
        state_signals = _union_feeds(
            _player_feed(build_resume_signals(runs)), _gps_feed(state_fixes)
        )
        return build_play_events(runs_with_fix.where("is_new")), state_signals
