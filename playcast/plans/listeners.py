"""Per-listener marts and KPIs, built for all devices in a single batch."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playcast import schemas
from playcast.operators.enrichment import enrich_plays, prefilter_weather
from playcast.operators.location import capture_plays
from playcast.operators.marts import MARTS
from playcast.operators.payloads import validate_payloads
from playcast.operators.reports import listener_kpis
from playcast.operators.staging import PLAY_COLUMNS, stage_weather, with_cell_and_hour
from playcast.operators.weather import lookup_keys
from playcast.plans.ingest import events_to_requests
from playcast.plans.warehouse import Warehouse
from playcast.plans.weather import fetch_weather, load_weather
from playcast.session import cached, checkpoint, run_in_parallel
from playcast.sources.providers import Provider

KPIS = "figures"

_BATCH = "listeners"


class ListenerDashboards:
    """The four marts with ``device_id`` in their keys, plus one ``KPIS`` row per device."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        id_field = schemas.COMMIT["device_id"]
        mart_schemas = {
            name: StructType([id_field, *mart.schema]) for name, mart in MARTS.items()
        }
        self.tables = {
            name: warehouse.table(f"listeners/{name}", schema, order=["device_id"])
            for name, schema in (mart_schemas | {KPIS: schemas.LISTENER_KPIS}).items()
        }

    def build(
        self, observations: DataFrame, deliveries: DataFrame, provider: Provider
    ) -> None:
        """Rebuild all tables from the given signals, sharing weather lookups across devices."""
        warehouse = self.warehouse
        events = checkpoint(capture_plays(observations, deliveries))
        validated = checkpoint(
            validate_payloads(events_to_requests(events, "device_id"))
        )
        warehouse.rejected_requests.partition(_BATCH).replace(
            validated.where(~F.col("valid"))
        )
        # An event's id is a hash of its device and run, so no deduplication is needed.
        plays = with_cell_and_hour(
            validated.where("valid").select("device_id", *PLAY_COLUMNS)
        )

        load_weather(
            warehouse, fetch_weather(warehouse, lookup_keys(plays), provider, _BATCH)
        )
        weather = prefilter_weather(plays, stage_weather(warehouse.weather.read()))
        enriched = enrich_plays(
            plays, weather, warehouse.weather_codes.read(), warehouse.zone
        )
        with cached(enriched, fill=True):
            mart_dfs = {
                name: mart.build(enriched, "device_id") for name, mart in MARTS.items()
            }
            writes = [
                partial(self.tables[name].replace, df) for name, df in mart_dfs.items()
            ]
            run_in_parallel(warehouse.spark, writes)
        stored_marts = {name: self.tables[name].read() for name in MARTS}
        self.tables[KPIS].replace(listener_kpis(stored_marts, plays))

    def of_device(self, device_id: str) -> dict[str, DataFrame]:
        """Return the marts and KPIs for one device, keyed by table name."""
        device_filter = F.col("device_id") == device_id
        return {name: table.read(device_filter) for name, table in self.tables.items()}
