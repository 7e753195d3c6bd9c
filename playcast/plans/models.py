"""Build and publish the models: three silver views and four gold tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playcast.functions.grid import CELL_KEYS
from playcast.operators.enrichment import enrich_plays
from playcast.operators.marts import MARTS
from playcast.operators.staging import stage_in_place, stage_plays, stage_weather
from playcast.plans.warehouse import Warehouse
from playcast.session import cached, run_in_parallel
from playcast.sources.table import Table

VIEWS = ("stg_plays", "stg_weather", "plays_enriched")

# Enriched plays pruned to the columns that marts, checks and reports use. Not published as a view.
FACTS = "facts"
_UNUSED_COLUMNS = (
    "latitude",
    "longitude",
    "hour",
    "apparent_temp_f",
    "precipitation_in",
    "wind_speed_mph",
    "weather_code",
    "play_date",
    "month",
)

Models = Mapping[str, DataFrame]
Staging = Callable[[DataFrame], DataFrame]


def build_silver_models(
    plays: DataFrame,
    weather: DataFrame,
    codes: DataFrame,
    zone: str = "UTC",
    stage: Staging = stage_in_place,
) -> Models:
    """Build ``VIEWS`` and ``FACTS`` from bronze ``plays`` and ``weather``.

    Time labels use time zone ``zone``. ``stage`` prepares the plays for the weather join.
    """
    staged = stage(plays)
    weather = stage_weather(weather)
    # Flag join fan-out from duplicate weather keys so staged plays can be derived from the facts.
    window = Window.partitionBy(*CELL_KEYS, "weather_date", "hour")
    flagged = weather.withColumn(
        "repeated", F.row_number().over(window.orderBy("weather_code")) > 1
    )
    return {
        "stg_plays": stage_plays(plays),
        "stg_weather": weather,
        "plays_enriched": enrich_plays(staged, weather, codes, zone),
        FACTS: enrich_plays(staged, flagged, codes, zone, ["repeated"]).drop(
            *_UNUSED_COLUMNS
        ),
    }


def read_silver_models(warehouse: Warehouse, stage: Staging = stage_in_place) -> Models:
    """Build the silver models from the current files of the warehouse's bronze tables."""
    tables = (warehouse.plays, warehouse.weather, warehouse.weather_codes)
    return build_silver_models(
        *(table.read() for table in tables), warehouse.zone, stage
    )


@contextmanager
def joined_once(silver: Models) -> Iterator[Models]:
    """Yield all seven models, sharing a single cached copy of ``FACTS``.

    The two play models contain only the columns used by marts, checks and reports.
    """
    with cached(silver[FACTS], fill=True) as facts:
        yield {
            "stg_plays": facts.where(~F.col("repeated").eqNullSafe(True)),
            "stg_weather": silver["stg_weather"],
            "plays_enriched": facts,
            **{name: mart.build(facts) for name, mart in MARTS.items()},
        }


def write_mart(warehouse: Warehouse, name: str, enriched: DataFrame) -> Table:
    """Rebuild the mart ``name`` from ``enriched`` plays and return its table."""
    table = warehouse.marts[name]
    table.replace(MARTS[name].build(enriched))
    return table


def register_mart(warehouse: Warehouse, name: str) -> None:
    """Create or update the catalog table ``name`` to point at the mart's current files."""
    spark = warehouse.spark
    table = warehouse.marts[name]
    qualified_name = f"{warehouse.database}.{name}"
    gold_location = _quote_sql_string(f"{warehouse.root}/gold")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {warehouse.database} LOCATION {gold_location}"
    )
    if spark.catalog.tableExists(qualified_name):
        spark.sql(
            f"ALTER TABLE {qualified_name} SET LOCATION {_quote_sql_string(table.path)}"
        )
        spark.catalog.refreshTable(qualified_name)
    else:
        # Shard directories are a storage detail, so do not expose them as a partition column.
        spark.catalog.createTable(
            qualified_name,
            table.path,
            "parquet",
            table.schema,
            recursiveFileLookup="true",
        )


def _quote_sql_string(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def read_published_models(warehouse: Warehouse) -> Models:
    """Read all seven published models from the catalog."""
    table_names = {name: name for name in VIEWS} | {
        name: f"{warehouse.database}.{name}" for name in MARTS
    }
    return {model: warehouse.spark.table(name) for model, name in table_names.items()}


def _register_views(silver: Models) -> None:
    for name in VIEWS:
        silver[name].createOrReplaceTempView(name)


def attach_models(warehouse: Warehouse) -> Models:
    """Register previously built models in the current session without scanning any plays."""
    _register_views(read_silver_models(warehouse, stage_plays))
    for name in MARTS:
        register_mart(warehouse, name)
    return read_published_models(warehouse)


@contextmanager
def published(warehouse: Warehouse, silver: Models) -> Iterator[Models]:
    """Publish ``silver`` as views and the marts as tables, then yield all seven models.

    Plays are deduplicated and joined with weather once. The result is shared by the four marts
    and any reads inside the block, such as checks and reports. The views and tables remain
    registered after the block exits.
    """

    def publish_mart(name: str) -> None:
        warehouse.marts[name].replace(models[name])
        register_mart(warehouse, name)

    _register_views(silver)
    with joined_once(silver) as models:
        run_in_parallel(
            warehouse.spark, [partial(publish_mart, name) for name in MARTS]
        )
        yield {
            **read_published_models(warehouse),
            **{name: models[name] for name in VIEWS},
        }
