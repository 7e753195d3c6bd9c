"""Reconcile stored plays with late-arriving phone signals.

A single late signal can insert, update or delete much later plays, so each affected device is
recomputed from its full signal history. Other devices are filtered out at read time.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcast import schemas
from playcast.functions.clock import utc_date
from playcast.operators.joins import lookup_by_key
from playcast.operators.location import capture_plays
from playcast.plans.warehouse import Warehouse
from playcast.session import checkpoint, run_in_parallel
from playcast.sources.table import Partition, Table

ALLOWED_LATENESS = timedelta(minutes=5)

_PLAY_KEYS = ("device_id", "start_seq")
_FEED_SCHEMAS = {
    "observations": schemas.PLAYER_OBSERVATIONS,
    "deliveries": schemas.GPS_DELIVERIES,
}


def diff_plays(
    stored: DataFrame, recomputed: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join plays on ``keys`` as ``old`` and ``new`` structs, with a ``merge_action``."""
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .when(
            F.struct(*[old[name].alias(name) for name in recomputed.columns]) == new,
            "kept",
        )
        .otherwise("updated")
    )
    before = stored.select(*keys, F.struct("*").alias("old"))
    after = recomputed.select(*keys, F.struct("*").alias("new"))
    return before.join(after, list(keys), "full").withColumn("merge_action", action)


def _is_late(sent_at: str, wait: timedelta) -> Column:
    return F.unix_micros("received_at") - F.unix_micros(sent_at) > wait // timedelta(
        microseconds=1
    )


class CapturedHistory:
    """Tables of captured ``plays``, their source signals, and quarantined late signals."""

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        by_date = Partition("play_date", "date", utc_date("played_at"))
        self.plays = warehouse.table(
            "silver/captured_plays", schemas.CAPTURED_PLAYS, [by_date]
        )
        self._counted, self._late = (
            [
                warehouse.table(f"{prefix}{name}", schema, order=["device_id"])
                for name, schema in _FEED_SCHEMAS.items()
            ]
            for prefix in ("bronze/", "quarantine/late_")
        )

    def capture_timely(
        self,
        observations: DataFrame,
        deliveries: DataFrame,
        wait: timedelta = ALLOWED_LATENESS,
    ) -> None:
        """Process signals within the allowed lateness ``wait`` and quarantine the rest."""
        late_observation = _is_late("observed_at", wait)
        late_delivery = _is_late("delivered_at", wait)
        self._add(
            self._late,
            observations.where(late_observation),
            deliveries.where(late_delivery),
        )
        self.replay(
            observations.where(~late_observation), deliveries.where(~late_delivery)
        )

    def replay_set_aside(self) -> DataFrame:
        """Replay all quarantined signals regardless of lateness, then clear the quarantine."""
        changes = self.replay(*(table.create().read() for table in self._late))
        run_in_parallel(self.spark, [table.clear for table in self._late])
        return changes

    def replay(self, observations: DataFrame, deliveries: DataFrame) -> DataFrame:
        """Apply signals to the stored plays and return the ``diff_plays`` rows that changed.

        Duplicate signals are counted once, so replays can overlap, run in any order or be retried
        after an interruption. Only play date partitions with changes are rewritten.
        """
        self._add(self._counted, observations, deliveries)
        affected_devices = observations.select("device_id").union(
            deliveries.select("device_id")
        )
        *signals, stored = (
            lookup_by_key(table.read(), affected_devices, "device_id")
            for table in (*self._counted, self.plays.create())
        )
        changes = diff_plays(stored, capture_plays(*signals), _PLAY_KEYS)
        changes = checkpoint(changes.where(F.col("merge_action") != "kept"))
        new, old = (
            changes.where(F.isnotnull(side)).select(f"{side}.*")
            for side in ("new", "old")
        )
        self.plays.upsert(new, _PLAY_KEYS, stale=old)
        return changes

    def _add(self, tables: Sequence[Table], *signals: DataFrame) -> None:
        pairs = zip(tables, signals, strict=True)
        run_in_parallel(self.spark, [partial(table.append, df) for table, df in pairs])
