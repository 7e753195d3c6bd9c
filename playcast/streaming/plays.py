"""Streaming jobs over play records in ``received_at`` order. Late plays are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from playcast import schemas
from playcast.functions.clock import hour_start, utc_date
from playcast.functions.grid import CELL_KEYS, cell_columns, has_coordinates
from playcast.operators.enrichment import enrich_plays, prefilter_weather
from playcast.operators.staging import DEDUP_ORDER, stage_weather, with_cell_and_hour
from playcast.plans.warehouse import BATCH_PARTITION, Warehouse
from playcast.session import cached
from playcast.sources.table import Partition
from playcast.streaming.first_arrivals import start_first_arrivals
from playcast.streaming.runner import Stream

_ARRIVAL_ORDER = ["received_at", *DEDUP_ORDER]
_CELL_HOUR_KEYS = [*CELL_KEYS, "hour_start"]

_HOURLY_CELLS_SCHEMA = (
    StructType()
    .add("lat_bucket", "double", False)
    .add("lon_bucket", "double", False)
    .add("hour_start", "timestamp", False)
    .add("play_count", "long", False)
    .add("total_duration_ms", DecimalType(38))
    .add("last_batch", "long", False)
)


def dedup(warehouse: Warehouse, plays: DataFrame, every: str | None = None) -> Stream:
    """Append the first record for each id to a table, dropping duplicates resent by phones."""
    table = warehouse.table("live/unique_plays", schemas.PLAYS, [BATCH_PARTITION])

    def write_batch(new_plays: DataFrame, batch_id: int) -> None:
        table.partition(batch_id).replace(new_plays)

    query = start_first_arrivals(
        warehouse, "dedup", plays, ["id"], _ARRIVAL_ORDER, write_batch, every
    )
    return Stream(query, table)


def enrich(
    warehouse: Warehouse,
    plays: DataFrame,
    weather: DataFrame,
    codes: DataFrame,
    every: str | None = None,
) -> Stream:
    """Append the first record for each id, joined with the static ``weather`` at its play time."""
    table = warehouse.table(
        "live/enriched_plays", schemas.ENRICHED_PLAYS, [BATCH_PARTITION]
    )

    def write_batch(new_plays: DataFrame, batch_id: int) -> None:
        with cached(new_plays, fill=True):
            hourly_weather = prefilter_weather(new_plays, stage_weather(weather))
            enriched = enrich_plays(
                with_cell_and_hour(new_plays), hourly_weather, codes, warehouse.zone
            )
            table.partition(batch_id).replace(enriched)

    query = start_first_arrivals(
        warehouse, "enrich", plays, ["id"], _ARRIVAL_ORDER, write_batch, every
    )
    return Stream(query, table)


def weather_lookups(
    warehouse: Warehouse, plays: DataFrame, every: str | None = None
) -> Stream:
    """Queue one lookup per new grid cell and play date, including those from duplicate plays."""
    lookups = plays.where(has_coordinates()).select(
        *cell_columns(),
        utc_date("played_at").alias("play_date"),
        F.col("received_at").alias("requested_at"),
    )
    queue = warehouse.table("live/weather_lookups", lookups.schema, [BATCH_PARTITION])

    def write_batch(new_lookups: DataFrame, batch_id: int) -> None:
        queue.partition(batch_id).replace(new_lookups)

    cell_date_keys = [*CELL_KEYS, "play_date"]
    query = start_first_arrivals(
        warehouse,
        "weather_lookups",
        lookups,
        cell_date_keys,
        ["requested_at"],
        write_batch,
        every,
    )
    return Stream(query, queue)


def hourly_cells(
    warehouse: Warehouse, plays: DataFrame, every: str | None = None
) -> Stream:
    """Maintain play count and total duration per grid cell and play hour, deduplicated by id.

    A micro-batch rewrites only the date partitions it affects. Each row records the ``last_batch``
    that updated it, so a retried micro-batch skips the rows it has already updated.
    """
    date_partition = Partition("play_date", "date", utc_date("hour_start"))
    table = warehouse.table(
        "live/hourly_cells", _HOURLY_CELLS_SCHEMA, [date_partition]
    ).create()

    def aggregate_by_cell_hour(df: DataFrame) -> DataFrame:
        return df.groupBy(*_CELL_HOUR_KEYS).agg(
            F.sum("play_count").alias("play_count"),
            F.sum("total_duration_ms").alias("total_duration_ms"),
            F.max("last_batch").alias("last_batch"),
        )

    def merge_batch(new_plays: DataFrame, batch_id: int) -> None:
        play_metrics = new_plays.where(has_coordinates()).select(
            *cell_columns(),
            hour_start("played_at").alias("hour_start"),
            F.lit(1).alias("play_count"),
            F.col("duration_ms").cast(DecimalType(38)).alias("total_duration_ms"),
            F.lit(batch_id).cast("long").alias("last_batch"),
        )
        with cached(aggregate_by_cell_hour(play_metrics)) as deltas:
            existing_totals = table.read_partitions(table.partitions_of(deltas))
            already_updated = existing_totals.where(F.col("last_batch") == batch_id)
            pending_deltas = deltas.join(already_updated, _CELL_HOUR_KEYS, "left_anti")
            table.replace_partitions(
                aggregate_by_cell_hour(pending_deltas.unionByName(existing_totals))
            )

    query = start_first_arrivals(
        warehouse, "hourly_cells", plays, ["id"], _ARRIVAL_ORDER, merge_batch, every
    )
    return Stream(query, table)
