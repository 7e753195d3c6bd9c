"""Materialize the dashboard reports so that serving them does not scan the plays."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from playcast.operators import reports
from playcast.plans.models import Models
from playcast.plans.warehouse import Warehouse
from playcast.session import run_in_parallel
from playcast.sources.table import Table

# Maps each report name to its builder function and input models.
REPORTS: dict[str, tuple[Callable[..., DataFrame], list[str]]] = {
    "summary_kpis": (reports.summary_kpis, ["mart_plays_by_artist", "plays_enriched"]),
    "top_artists": (reports.top_artists, ["mart_plays_by_artist"]),
    "weather_share": (reports.weather_share, ["mart_plays_by_weather"]),
    "location_center": (reports.location_center, ["mart_plays_by_location"]),
    "time_of_day_histogram": (reports.time_of_day_histogram, ["plays_enriched"]),
    "day_of_week_histogram": (reports.day_of_week_histogram, ["plays_enriched"]),
    "album_rotation_report": (
        reports.album_rotation_report,
        ["mart_new_album_rotation"],
    ),
    "recent_plays": (reports.recent_plays, ["plays_enriched"]),
}


def refresh_dashboard(
    warehouse: Warehouse, models: Models, names: Sequence[str] = tuple(REPORTS)
) -> dict[str, Table]:
    """Rebuild the named reports (all eight by default) from ``models`` and return their tables.

    Inside a ``models.published`` block, the reports reuse the enriched plays that the marts were
    built from. This keeps them consistent and avoids joining the history again.
    """
    tables = {}

    def write_report(name: str) -> None:
        build, inputs = REPORTS[name]
        report = build(*(models[model] for model in inputs))
        tables[name] = warehouse.table(f"reports/{name}", report.schema.toNullable())
        tables[name].replace(report)

    run_in_parallel(warehouse.spark, [partial(write_report, name) for name in names])
    return {name: tables[name] for name in names}
