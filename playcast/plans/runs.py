"""End-to-end pipeline runs: load plays, fetch weather, build models, run checks and log the run.

Every step is idempotent: it overwrites its previous output or inserts only missing rows. An
interrupted run is therefore recovered by rerunning it, and no progress state is stored.
"""

from __future__ import annotations

from contextlib import ExitStack
from datetime import UTC, date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcast.operators.feeds import load_reconciliation
from playcast.operators.quality import failed_checks, run_checks
from playcast.operators.weather import lookup_keys
from playcast.plans.ingest import events_to_requests, capture_to_outbox, ingest_requests
from playcast.plans.loads import scanned_plays, store_buckets
from playcast.plans.models import published, read_silver_models
from playcast.plans.run_log import Run, log_runs
from playcast.plans.warehouse import FILES_ORIGIN, Warehouse
from playcast.plans.weather import fetch_weather, load_weather
from playcast.sources.folders import date_range
from playcast.sources.providers import Provider
from playcast.sources.raw_zone import (
    NoRawFilesError,
    filter_files_by_day,
    arrival_day_from_path,
    parse_raw_plays,
)
from playcast.sources.table import Table


class RunResult(NamedTuple):
    """Result of a completed run. Marts are published even if quality checks failed."""

    run_id: str
    failed_checks: list[str]

    @property
    def passed(self) -> bool:
        """Whether every check passed."""
        return not self.failed_checks


def yesterday() -> date:
    """Return yesterday's UTC date, the latest complete arrival day."""
    return datetime.now(UTC).date() - timedelta(days=1)


def daily_run(
    warehouse: Warehouse,
    files: DataFrame,
    provider: Provider,
    day: date | str | None = None,
    *,
    require_files: bool = False,
) -> RunResult:
    """Process the raw ``files`` that arrived on ``day`` (``YYYY-MM-DD``), by default yesterday.

    With ``require_files``, a day with no files is logged as failed and raises ``NoRawFilesError``.
    """
    day = _as_date(day) or yesterday()
    run = _create_daily_run(warehouse, day)
    files = filter_files_by_day(files, day, day)
    if require_files and files.isEmpty():
        run.log_failure("load_plays")
        raise NoRawFilesError(day)
    return _run_files(run, files, provider)


class CatchUpResult(NamedTuple):
    """Result of a catch-up run, with each day's outcome: ``kept``, ``loaded`` or ``no_files``."""

    outcomes: dict[date, str]
    failed_checks: list[str]

    def task_failed(self, day: date) -> str | None:
        """Return the name of the task that failed for ``day``, if any."""
        if self.outcomes[day] == "no_files":
            return "load_plays"
        return (
            "quality_suite"
            if self.outcomes[day] == "loaded" and self.failed_checks
            else None
        )

    def require_files(self) -> None:
        """Raise ``NoRawFilesError`` if any day's outcome is ``no_files``."""
        if missing_days := [
            day for day, outcome in self.outcomes.items() if outcome == "no_files"
        ]:
            raise NoRawFilesError(*missing_days)


def catch_up(
    warehouse: Warehouse,
    files: DataFrame,
    provider: Provider,
    first: date | str | None = None,
    last: date | str | None = None,
) -> CatchUpResult:
    """Process the days from ``first`` to ``last`` whose stored plays do not match their ``files``.

    By default, the range ends one day after the last day with plays. Days with only stored plays
    are left unchanged (``kept``). All days are processed as one batch and the models are built
    once, but each day that is not ``kept`` gets its own run log entry.
    """
    first, last = _as_date(first), _as_date(last)
    run = Run(warehouse, "catch_up", "catch_up")
    files = filter_files_by_day(files, first, last)
    with run.task("load_reconciliation"):
        outcomes = _plan_days(warehouse, files, first, last)
    days_to_load = [
        str(day) for day, outcome in outcomes.items() if outcome == "loaded"
    ]
    if days_to_load:
        run = Run(
            warehouse, "catch_up", f"catch_up_{days_to_load[0]}_{days_to_load[-1]}"
        )
        _load_files(
            run, files.where(arrival_day_from_path().isin(days_to_load)), provider
        )
    result = CatchUpResult(outcomes, _publish_and_check(run))

    failed_task_by_day = {
        day: result.task_failed(day)
        for day, outcome in outcomes.items()
        if outcome != "kept"
    }
    log_runs(
        warehouse,
        {
            _create_daily_run(warehouse, day): task
            for day, task in failed_task_by_day.items()
        },
    )
    return result


def _plan_days(
    warehouse: Warehouse, files: DataFrame, first: date | None, last: date | None
) -> dict[date, str]:
    warehouse.create_tables()
    in_range = F.col("dt").between(str(first or date.min), str(last or date.max))
    stored_plays = warehouse.plays.read(in_range & (F.col("origin") == FILES_ORIGIN))
    reconciliation = load_reconciliation(parse_raw_plays(files), stored_plays)
    needs_load = dict(reconciliation.select("dt", "needs_load").collect())
    if not needs_load and not (first and last):
        return {}
    days_with_files = {
        day for (day,) in files.select(arrival_day_from_path()).distinct().collect()
    }

    def get_outcome(day: date) -> str:
        if not needs_load.get(day, True):
            return "kept"
        return "loaded" if str(day) in days_with_files else "no_files"

    days = date_range(
        first or min(needs_load), last or max(needs_load) + timedelta(days=1)
    )
    return {day: get_outcome(day) for day in days}


def backfill(
    warehouse: Warehouse,
    files: DataFrame,
    provider: Provider,
    first: date | str | None = None,
    last: date | str | None = None,
) -> RunResult:
    """Process the arrival days from ``first`` to ``last``, or all days by default.

    Equivalent to a daily run for each day, but all days are processed as one batch: weather is
    fetched once per grid cell and day, and the models are built once.
    """
    first, last = _as_date(first), _as_date(last)
    if first and last and first > last:
        raise ValueError(f"the first day, {first}, is after the last, {last}")
    run = Run(warehouse, "backfill", f"backfill_{first or 'start'}_{last or 'end'}")
    return _run_files(run, filter_files_by_day(files, first, last), provider)


def run_requests(
    warehouse: Warehouse, requests: DataFrame, provider: Provider, batch_id: str
) -> RunResult:
    """Validate and land ``requests``, then process all landed plays for their arrival days."""
    run = Run(warehouse, "requests", batch_id)
    return _run_requests(run, requests, provider)


def run_signals(
    warehouse: Warehouse,
    observations: DataFrame,
    deliveries: DataFrame,
    provider: Provider,
    batch_id: str,
) -> RunResult:
    """Convert device signals to payloads and process them through the request pipeline."""
    run = Run(warehouse, "signals", batch_id)
    with run.task("capture_plays"):
        events = capture_to_outbox(warehouse, observations, deliveries, batch_id)
    return _run_requests(run, events_to_requests(events), provider)


def _as_date(day: date | str | None) -> date | None:
    return date.fromisoformat(day) if isinstance(day, str) else day


def _create_daily_run(warehouse: Warehouse, day: date) -> Run:
    return Run(warehouse, "daily", f"daily_{day}")


def _run_files(run: Run, files: DataFrame, provider: Provider) -> RunResult:
    _load_files(run, files, provider)
    return _finish_run(run)


def _load_files(run: Run, files: DataFrame, provider: Provider) -> None:
    with ExitStack() as stack:
        with run.task("scan_raw_zone"):
            plays = stack.enter_context(scanned_plays(run.warehouse, files, run.run_id))
        with run.task("geo_time_buckets"):
            store_buckets(run.warehouse, plays)
        _fetch_and_load(run, plays, provider, run.warehouse.plays)


def _run_requests(run: Run, requests: DataFrame, provider: Provider) -> RunResult:
    landing_table = run.warehouse.landed
    with run.task("ingest_requests"):
        ingest_requests(run.warehouse, requests, f"{run.dag_id}_{run.run_id}")
        # The load overwrites the posted plays for these days, so read the full landed partitions.
        plays = landing_table.read_partitions(landing_table.partitions_of(requests))
    _fetch_and_load(run, plays, provider, run.warehouse.posted_plays)
    return _finish_run(run)


def _fetch_and_load(
    run: Run, plays: DataFrame, provider: Provider, target_table: Table
) -> None:
    with run.task("create_tables"):
        run.warehouse.create_tables()
    with run.task("fetch_weather"):
        hourly_weather = fetch_weather(
            run.warehouse, lookup_keys(plays), provider, run.run_id
        )
    with run.task("load_plays"):
        target_table.replace_partitions(plays)
    with run.task("load_weather"):
        load_weather(run.warehouse, hourly_weather)


def _publish_and_check(run: Run) -> list[str]:
    with ExitStack() as stack:
        with run.task("build_models"):
            models = stack.enter_context(
                published(run.warehouse, read_silver_models(run.warehouse))
            )
        with run.task("quality_suite"):
            return failed_checks(run_checks(models))


def _finish_run(run: Run) -> RunResult:
    result = RunResult(run.run_id, _publish_and_check(run))
    if result.passed:
        run.log_success()
    else:
        run.log_failure("quality_suite")
    return result
