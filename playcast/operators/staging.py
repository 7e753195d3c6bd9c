"""Staging models: deduplicated plays, and weather with columns renamed for downstream models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playcast import schemas
from playcast.functions.clock import utc_hour
from playcast.functions.grid import cell_columns
from playcast.operators.joins import flag_by_key_hash, key_hashes
from playcast.operators.ranking import first_per_group

# Columns that describe the play itself, excluding its arrival time.
PLAY_COLUMNS = (*schemas.PLAY_EVENT.names, "source")

# Keep the earliest play per id; the remaining columns are deterministic tie-breakers.
DEDUP_ORDER = (
    "played_at",
    *(name for name in PLAY_COLUMNS if name not in ("id", "played_at")),
)

SUPERSEDED = "beaten"


def deduplicate_plays(plays: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate plays by id, returning ``id`` and ``columns``.

    Columns after the last requested one in ``DEDUP_ORDER`` cannot affect the result, so they
    are neither read nor shuffled.
    """
    order_by = DEDUP_ORDER[: max(map(DEDUP_ORDER.index, columns)) + 1]
    return first_per_group(plays, ["id"], order_by).select("id", *columns)


def deduplicate_play_records(plays: DataFrame) -> DataFrame:
    """Deduplicate plays by id, keeping all columns. Ties go to the earliest ``received_at``."""
    return first_per_group(plays, ["id"], [*DEDUP_ORDER, "received_at"])


def with_cell_and_hour(plays: DataFrame) -> DataFrame:
    """Add the grid cell and UTC hour used as weather join keys."""
    return plays.select("*", *cell_columns(), utc_hour("played_at").alias("hour"))


def stage_plays(plays: DataFrame) -> DataFrame:
    """Deduplicate plays by id and add the grid cell and hour."""
    return with_cell_and_hour(
        deduplicate_plays(plays, *DEDUP_ORDER).select(*PLAY_COLUMNS)
    )


def stage_in_place(plays: DataFrame) -> DataFrame:
    """Return the same rows as ``stage_plays``, for callers that do not need partitioning by id.

    Id hashes are computed eagerly to identify possible duplicates. Only those records are
    shuffled; the rest stay in their current partitions.
    """
    records = plays.select(*PLAY_COLUMNS)
    records = flag_by_key_hash(
        records, "id", key_hashes(records, "id", at_least=2), "_contested"
    )
    unique_plays = with_cell_and_hour(
        records.where(~F.col("_contested")).drop("_contested")
    )
    return unique_plays.unionByName(stage_plays(records.where("_contested")))


def stage_weather(weather: DataFrame) -> DataFrame:
    """Rename ``date`` in hourly weather. Duplicate keys are kept for quality checks to detect."""
    return weather.select(*schemas.WEATHER.names).withColumnRenamed(
        "date", "weather_date"
    )


def compute_merge_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the changes from merging two deduplicated sets of plays, tagged by ``merge_action``.

    An incoming record that ranks first for its id is ``inserted`` if the id is new, otherwise
    ``updated``. A superseded existing record is marked ``beaten``. An exact duplicate of an
    existing record produces no change.
    """
    dedup_window = Window.partitionBy("id").orderBy(*DEDUP_ORDER, "_new")
    is_first = F.rank().over(dedup_window) == 1
    is_new_id = F.every("_new").over(Window.partitionBy("id"))
    upsert = F.when(is_new_id, "inserted").otherwise("updated")
    action = F.when(F.col("_new") & is_first, upsert).when(
        ~F.col("_new") & ~is_first, SUPERSEDED
    )
    return (
        incoming.withColumn("_new", F.lit(True))
        .unionByName(existing.withColumn("_new", F.lit(False)))
        .select(*incoming.columns, action.alias("merge_action"))
        .where(F.col("merge_action").isNotNull())
    )
