"""Streaming ingestion of posted requests and raw files. Input rows may arrive in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcast import schemas
from playcast.functions.clock import utc_date
from playcast.operators.payloads import hourly_ingest_health
from playcast.plans.ingest import ingest_requests
from playcast.plans.loads import scanned_plays
from playcast.plans.warehouse import BATCH_PARTITION, Warehouse, arrival_day_partition
from playcast.sources.table import Partition
from playcast.streaming.runner import Stream, start, make_upsert_handler


def ingest(
    warehouse: Warehouse, requests: DataFrame, every: str | None = None
) -> Stream:
    """Validate incoming requests, landing the valid plays and quarantining the rest."""

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        ingest_requests(warehouse, batch_df, f"stream_{batch_id}")

    return Stream(
        start(warehouse, "ingest", requests, ingest_batch, every), warehouse.landed
    )


def ingest_health(
    warehouse: Warehouse, requests: DataFrame, every: str | None = None
) -> Stream:
    """Maintain hourly counts of accepted, rejected and late requests per source.

    There is no watermark: state is only one row per hour and source, and no request is dropped.
    """
    counts = hourly_ingest_health(requests)
    date_partition = Partition("dt", "date", utc_date("hour_start"))
    table = warehouse.table(
        "live/ingest_health", counts.schema, [date_partition]
    ).create()
    upsert_batch = make_upsert_handler(table, ["source", "hour_start"])
    return Stream(start(warehouse, "ingest_health", counts, upsert_batch, every), table)


def load_raw_zone(
    warehouse: Warehouse, files: DataFrame, every: str | None = None
) -> Stream:
    """Append each raw file's plays exactly once to its arrival date partition, however old."""
    table = warehouse.table(
        "live/raw_plays", schemas.RAW_PLAYS, [arrival_day_partition(), BATCH_PARTITION]
    )

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_label = f"stream_{batch_id}"
        with scanned_plays(warehouse, batch_df, batch_label) as plays:
            table.replace_partitions(plays.withColumn("batch", F.lit(batch_label)))

    return Stream(start(warehouse, "load_raw_zone", files, load_batch, every), table)
