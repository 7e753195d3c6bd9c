"""Warehouse table definitions and their paths under the root directory."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playcast import schemas
from playcast.functions.clock import utc_date
from playcast.operators.marts import MARTS
from playcast.session import absolute_path, run_in_parallel, scratch_path
from playcast.sources.keyed_table import KeyedTable
from playcast.sources.table import Partition, Table, shards

ARTIST_SHARDS = 8
FILES_ORIGIN = "files"

# Output is partitioned by batch, so rerunning a batch overwrites its previous output.
BATCH_PARTITION = Partition("batch", "string")
DATE_PARTITION = Partition("date", "date")


def arrival_day_partition() -> Partition:
    """Partition by the UTC date of ``received_at``, so late plays never modify old partitions."""
    return Partition("dt", "date", utc_date("received_at"))


def channel_partition() -> Partition:
    """Partition by ``source``. Unsafe path names are sanitized and disambiguated with a hash."""
    source = F.col("source")
    prefix = F.regexp_replace(F.substring(source, 1, 32), r"[^\w.-]", "_")
    is_path_safe = source.rlike(r"\A[A-Za-z0-9][\w.-]{0,99}\z")
    name = F.when(is_path_safe, source).otherwise(
        F.concat(prefix, F.lit("~"), F.sha2(source, 256))
    )
    return Partition("channel", "string", name)


def origin_partition(name: str) -> Partition:
    """Partition by load origin, so one type of load never overwrites another's rows."""
    return Partition("origin", "string", F.lit(name))


class Warehouse:
    """The tables stored under ``root``. Marts are also registered in the catalog's ``database``.

    The models derive weekday, month and time-of-day labels in the time zone ``zone``.
    """

    def __init__(
        self, spark: SparkSession, root: str, database: str = "gold", zone: str = "UTC"
    ):
        self.spark = spark
        self.root = absolute_path(spark, root).rstrip("/")
        self.database = database
        self.zone = zone
        day = arrival_day_partition()
        channel = channel_partition()
        table = self.table

        self.landed = table(
            "raw/landed", schemas.LANDED_PLAYS, [day, channel, BATCH_PARTITION], "json"
        )
        self.compacted = table(
            "raw/compacted", schemas.RAW_PLAYS, [day, channel], "json"
        )
        self.buckets = table(
            "raw/buckets", schemas.GEO_TIME_BUCKETS, [Partition("dt", "date")], "json"
        )
        self.fetched_weather = table(
            "raw/weather", schemas.WEATHER, [BATCH_PARTITION, DATE_PARTITION], "json"
        )

        self.rejected_requests = table(
            "quarantine/requests", schemas.REJECTED_REQUESTS, [BATCH_PARTITION]
        )
        self.set_aside_plays = table(
            "quarantine/play_files", schemas.REJECTED_RECORDS, [BATCH_PARTITION]
        )
        self.set_aside_weather = table(
            "quarantine/weather_files", schemas.REJECTED_RECORDS, [BATCH_PARTITION]
        )
        self.failed_lookups = table(
            "quarantine/lookups", schemas.FAILED_LOOKUPS, [BATCH_PARTITION]
        )
        self.unusable_responses = table(
            "quarantine/responses", schemas.INVALID_RESPONSES, [BATCH_PARTITION]
        )

        # Raw file loads and request loads write to separate partitions of the same table.
        self.plays = table(
            "bronze/plays", schemas.PLAYS, [day, origin_partition(FILES_ORIGIN)]
        )
        self.posted_plays = table(
            "bronze/plays", schemas.PLAYS, [day, origin_partition("requests")]
        )
        self.weather = table("bronze/weather", schemas.WEATHER, [DATE_PARTITION])
        # The same files with one extra column, populated only for revised rows.
        self.revised_weather = table(
            "bronze/weather", schemas.REVISED_WEATHER, [DATE_PARTITION]
        )
        self.weather_codes = table("bronze/weather_codes", schemas.WEATHER_CODES)

        staged_schema = StructType(
            [*schemas.STAGED_PLAYS, schemas.PLAYS["received_at"]]
        )
        self.staged_plays = table("silver/staged_plays", staged_schema, [day])

        mart_partitions = {
            "mart_plays_by_artist": [shards(ARTIST_SHARDS, "artist_name")]
        }
        self.marts = {
            name: table(f"gold/{name}", mart.schema, mart_partitions.get(name, ()))
            for name, mart in MARTS.items()
        }
        self.artist_mart = self.marts["mart_plays_by_artist"]
        self.run_log = table("gold/run_log", schemas.RUN_LOG)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse with its own database in the session's shared directory."""
        return cls(
            spark, scratch_path(spark, "warehouse"), f"playcast_{uuid.uuid4().hex}"
        )

    def table(
        self,
        name: str,
        schema: StructType,
        partition_by: Sequence[Partition] = (),
        format: str = "parquet",
        order: Sequence[str] = (),
    ) -> Table:
        """Return the table at path ``name``, relative to the root."""
        return Table(
            self.spark, f"{self.root}/{name}", schema, partition_by, format, order
        )

    def keyed_table(
        self, name: str, schema: StructType, keys: Sequence[str]
    ) -> KeyedTable:
        """Return a table for frequent small upserts at path ``name``, relative to the root."""
        return KeyedTable(self.spark, f"{self.root}/{name}", schema, keys)

    def create_tables(self) -> None:
        """Create the plays, weather and run log tables if they do not exist."""
        run_in_parallel(
            self.spark, [self.plays.create, self.weather.create, self.run_log.create]
        )
