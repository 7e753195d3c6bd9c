"""Ingest plays into the raw zone from posted requests and phone signals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playcast.operators.location import capture_plays
from playcast.operators.payloads import encode_payload, validate_payloads
from playcast.plans.warehouse import BATCH_PARTITION, Warehouse
from playcast.session import cached, checkpoint
from playcast.sources.table import Table

PHONE_CHANNEL = "ios"

_PAYLOAD_LINE_SCHEMA = StructType().add("payload", "string", False)


def ingest_requests(warehouse: Warehouse, requests: DataFrame, batch: str) -> None:
    """Write valid plays from ``requests`` to the raw zone and quarantine invalid requests.

    Plays are partitioned by arrival date and source, alongside those from other batches.
    Re-ingesting a batch under the same name is idempotent.
    """
    with cached(validate_payloads(requests)) as validated:
        warehouse.rejected_requests.partition(batch).replace(
            validated.where(~F.col("valid"))
        )
        valid = validated.where(F.col("valid"))
        warehouse.landed.replace_partitions(
            valid.withColumn(BATCH_PARTITION.name, F.lit(batch))
        )


def export_payloads(warehouse: Warehouse, plays: DataFrame, batch: str) -> Table:
    """Write ``plays`` to the outbox as text, one payload per line; return the batch partition."""
    outbox = warehouse.table(
        "outbox", _PAYLOAD_LINE_SCHEMA, [BATCH_PARTITION], "text"
    ).partition(batch)
    outbox.replace(plays.select(encode_payload().alias("payload")))
    return outbox


def capture_to_outbox(
    warehouse: Warehouse, observations: DataFrame, deliveries: DataFrame, batch: str
) -> DataFrame:
    """Derive play events from phone signals, export their payloads, and return the events."""
    events = checkpoint(capture_plays(observations, deliveries))
    export_payloads(warehouse, events, batch)
    return events


def events_to_requests(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert play events to phone requests, using ``committed_at`` as the arrival time."""
    return events.select(
        F.xxhash64("id").alias("request_id"),
        encode_payload().alias("payload"),
        F.lit(PHONE_CHANNEL).alias("source"),
        F.col("committed_at").alias("received_at"),
        *extra_columns,
    )
