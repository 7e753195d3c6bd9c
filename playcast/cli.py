"""Command-line interface with one subcommand per job, designed to be run by a scheduler.

A command exits with code 1 if a data quality check fails, and raises if a pipeline step fails.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from playcast import queries, schemas
from playcast.operators.quality import failed_checks, run_checks
from playcast.plans import incremental, loads, models, runs, weather
from playcast.plans.dashboard import refresh_dashboard
from playcast.plans.late_signals import CapturedHistory
from playcast.plans.listeners import ListenerDashboards
from playcast.plans.warehouse import Warehouse
from playcast.session import build_session
from playcast.sources import raw_zone
from playcast.sources.providers import Provider, RecordedProvider, RemoteProvider
from playcast.sources.remote_calls import HttpFetch
from playcast.streaming.devices import MAX_LATENESS, MAX_IDLE_TIME
from playcast.streaming.jobs import StreamJob, StreamSettings, run_job

_ARGUMENTS = {
    "name": {"help": "a name that the command 'list' shows", "metavar": "NAME"},
    "--input": {"help": "folder of input tables", "required": True},
    "--output": {
        "help": "new folder for the result as Parquet; without it, rows are shown"
    },
    "--warehouse": {"help": "root folder of the stored tables", "required": True},
    "--database": {"help": "catalog database that names the marts", "default": "gold"},
    "--zone": {
        "help": "time zone of weekdays, months and times of day",
        "default": "UTC",
    },
    "--allow-empty": {
        "help": "a day without raw files is no error",
        "action": "store_true",
    },
    "--device": {"help": "the id of a listener's device", "required": True},
    "--codes": {"help": "CSV file of weather codes; by default the WMO codes"},
    "--raw": {
        "help": "folder or pattern that holds the dt= folders of plays",
        "required": True,
    },
    "--raw-weather": {
        "help": "folder or pattern of raw weather files",
        "required": True,
    },
    "--requests": {"help": "Parquet table of posted requests", "required": True},
    "--observations": {
        "help": "Parquet table of player observations",
        "required": True,
    },
    "--deliveries": {"help": "Parquet table of GPS deliveries", "required": True},
    "--provider": {
        "help": "URL of a weather service, or a table of its replies",
        "required": True,
    },
    "--concurrency": {
        "help": "simultaneous calls to the service",
        "type": int,
        "default": 8,
    },
    "--batch": {
        "help": "name of this input; reuse it only to repeat the input",
        "required": True,
    },
    "--day": {"help": "arrival day, as YYYY-MM-DD", "type": date.fromisoformat},
    "--first": {"help": "first arrival day", "type": date.fromisoformat},
    "--last": {"help": "last arrival day", "type": date.fromisoformat},
    "--mode": {
        "choices": [mode.value for mode in loads.LoadMode],
        "default": "replace-days",
    },
    "--responses": {
        "help": "Parquet table of the provider's replies",
        "required": True,
    },
    "job": {"choices": [job.value for job in StreamJob]},
    "--every": {
        "help": "time between micro-batches, like '1 minute'; else catch up and end"
    },
    "--max-batch-bytes": {
        "help": "input per micro-batch; else all that is there",
        "type": int,
    },
    "--max-lateness-hours": {
        "help": "how long the listening streams wait for late signals",
        "type": float,
        "default": MAX_LATENESS / timedelta(hours=1),
    },
    "--max-silence-hours": {
        "help": "how long 'capture' waits for a feed that lags behind the other",
        "type": float,
        "default": MAX_IDLE_TIME / timedelta(hours=1),
    },
}
_WAREHOUSE = ("--warehouse", "--database", "--zone")
_PROVIDER = ("--provider", "--concurrency")
_SIGNALS = ("--observations", "--deliveries")
_STREAM = (
    "--every",
    "--max-batch-bytes",
    "--max-lateness-hours",
    "--max-silence-hours",
)


def _create_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.database, args.zone)


def _create_provider(spark: SparkSession, args: Namespace) -> Provider:
    if args.provider.startswith(("http://", "https://")):
        return RemoteProvider(HttpFetch(args.provider), args.concurrency)
    return RecordedProvider(
        spark.read.schema(schemas.WEATHER_RESPONSES).parquet(args.provider)
    )


def _read_play_files(spark: SparkSession, args: Namespace) -> tuple[DataFrame, str]:
    """Return the raw files for the selected day (or all days) and a batch name."""
    if args.day is None:
        return raw_zone.read_files(spark, args.raw), f"{args.command}_all"
    return (
        raw_zone.read_days(spark, args.raw, args.day, args.day),
        f"{args.command}_{args.day}",
    )


def _read_raw_files(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.first and args.last:
        return raw_zone.read_days(spark, args.raw, args.first, args.last)
    return raw_zone.read_files(spark, args.raw)


def _read_phone_signals(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    return (
        spark.read.schema(schemas.PLAYER_OBSERVATIONS).parquet(args.observations),
        spark.read.schema(schemas.GPS_DELIVERIES).parquet(args.deliveries),
    )


def _exit_code(failures: Sequence[str]) -> int:
    for failure in failures:
        print(f"check failed: {failure}")
    return 1 if failures else 0


def _docstring_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a directory of input tables."""
    result = queries.discover_queries()[args.name](spark, args.input)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _init(spark: SparkSession, args: Namespace) -> None:
    """Create any missing warehouse tables and seed the weather codes."""
    warehouse = _create_warehouse(spark, args)
    warehouse.create_tables()
    weather.seed_weather_codes(warehouse, args.codes)


def _run_daily(spark: SparkSession, args: Namespace) -> int:
    """Process one arrival day of the raw zone (default: yesterday)."""
    day = args.day or runs.yesterday()
    warehouse = _create_warehouse(spark, args)
    files = raw_zone.read_days(spark, args.raw, day, day)
    provider = _create_provider(spark, args)
    result = runs.daily_run(
        warehouse, files, provider, day, require_files=not args.allow_empty
    )
    return _exit_code(result.failed_checks)


def _backfill(spark: SparkSession, args: Namespace) -> int:
    """Backfill a range of arrival days (default: all days)."""
    files = _read_raw_files(spark, args)
    provider = _create_provider(spark, args)
    result = runs.backfill(
        _create_warehouse(spark, args), files, provider, args.first, args.last
    )
    return _exit_code(result.failed_checks)


def _catch_up(spark: SparkSession, args: Namespace) -> int:
    """Process the days in a range whose loads are missing or incomplete."""
    files = _read_raw_files(spark, args)
    provider = _create_provider(spark, args)
    result = runs.catch_up(
        _create_warehouse(spark, args), files, provider, args.first, args.last
    )
    exit_code = _exit_code(result.failed_checks)
    if not args.allow_empty:
        result.require_files()
    return exit_code


def _process_requests(spark: SparkSession, args: Namespace) -> int:
    """Run the end-to-end pipeline from posted requests to the marts."""
    requests = spark.read.schema(schemas.PLAY_REQUESTS).parquet(args.requests)
    result = runs.run_requests(
        _create_warehouse(spark, args),
        requests,
        _create_provider(spark, args),
        args.batch,
    )
    return _exit_code(result.failed_checks)


def _process_signals(spark: SparkSession, args: Namespace) -> int:
    """Run the end-to-end pipeline from player observations and GPS fixes to the marts."""
    signals = _read_phone_signals(spark, args)
    provider = _create_provider(spark, args)
    result = runs.run_signals(
        _create_warehouse(spark, args), *signals, provider, args.batch
    )
    return _exit_code(result.failed_checks)


def _replay_signals(spark: SparkSession, args: Namespace) -> None:
    """Ingest phone signals regardless of lateness and correct the affected devices' plays."""
    CapturedHistory(_create_warehouse(spark, args)).replay(
        *_read_phone_signals(spark, args)
    )


def _build_listener_marts(spark: SparkSession, args: Namespace) -> None:
    """Build per-listener marts and metrics from phone signals."""
    dashboards = ListenerDashboards(_create_warehouse(spark, args))
    dashboards.build(*_read_phone_signals(spark, args), _create_provider(spark, args))


def _show_listener(spark: SparkSession, args: Namespace) -> None:
    """Show the marts and metrics for one listener."""
    for name, df in (
        ListenerDashboards(_create_warehouse(spark, args))
        .of_device(args.device)
        .items()
    ):
        print(name)
        df.show()


def _load_plays(spark: SparkSession, args: Namespace) -> None:
    """Load raw play files into the plays table."""
    warehouse = _create_warehouse(spark, args)
    with loads.scanned_plays(warehouse, *_read_play_files(spark, args)) as plays:
        loads.load_plays(warehouse, plays, args.mode)


def _load_weather(spark: SparkSession, args: Namespace) -> None:
    """Insert missing hours from raw weather files into the weather table."""
    warehouse = _create_warehouse(spark, args)
    files = raw_zone.read_files(spark, args.raw_weather)
    weather.load_weather(
        warehouse, weather.scan_weather_files(warehouse, files, args.command)
    )


def _revise_weather(spark: SparkSession, args: Namespace) -> None:
    """Upsert the provider's latest responses into the weather table."""
    responses = spark.read.schema(schemas.WEATHER_RESPONSES).parquet(args.responses)
    weather.upsert_revisions(_create_warehouse(spark, args), responses)


def _merge_plays(spark: SparkSession, args: Namespace) -> None:
    """Merge raw plays into the table that stores one record per id."""
    warehouse = _create_warehouse(spark, args)
    with loads.scanned_plays(warehouse, *_read_play_files(spark, args)) as plays:
        incremental.merge_staged_plays(warehouse, plays)


def _refresh_artists(spark: SparkSession, args: Namespace) -> None:
    """Load raw plays and weather, and refresh only the affected artists."""
    warehouse = _create_warehouse(spark, args)
    files = raw_zone.read_files(spark, args.raw_weather)
    hourly_weather = weather.scan_weather_files(warehouse, files, args.command)
    with loads.scanned_plays(warehouse, *_read_play_files(spark, args)) as plays:
        incremental.refresh_artist_mart(warehouse, plays, hourly_weather)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Write a compacted copy of the raw zone's small files."""
    loads.compact_raw_zone(
        _create_warehouse(spark, args), *_read_play_files(spark, args)
    )


def _build(spark: SparkSession, args: Namespace) -> int:
    """Rebuild the marts and dashboard reports from warehouse tables and run data quality checks."""
    warehouse = _create_warehouse(spark, args)
    with models.published(
        warehouse, models.read_silver_models(warehouse)
    ) as published_models:
        refresh_dashboard(warehouse, published_models)
        return _exit_code(failed_checks(run_checks(published_models)))


def _fill_weather(spark: SparkSession, args: Namespace) -> int:
    """Fetch missing weather for stored plays and rebuild the models."""
    weather.fill_weather_gaps(
        _create_warehouse(spark, args), _create_provider(spark, args), args.command
    )
    return _build(spark, args)


def _check(spark: SparkSession, args: Namespace) -> int:
    """Run data quality checks on the existing models."""
    return _exit_code(
        failed_checks(run_checks(models.attach_models(_create_warehouse(spark, args))))
    )


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming job that watches a directory of input tables."""
    timeouts = (
        timedelta(hours=args.max_lateness_hours),
        timedelta(hours=args.max_silence_hours),
    )
    settings = StreamSettings(args.every, args.max_batch_bytes, *timeouts)
    run_job(StreamJob(args.job), _create_warehouse(spark, args), args.input, settings)


_COMMANDS = {
    "query": (_run_query, ("name", "--input", "--output")),
    "init": (_init, (*_WAREHOUSE, "--codes")),
    "daily": (_run_daily, (*_WAREHOUSE, *_PROVIDER, "--raw", "--day", "--allow-empty")),
    "backfill": (_backfill, (*_WAREHOUSE, *_PROVIDER, "--raw", "--first", "--last")),
    "catch-up": (
        _catch_up,
        (*_WAREHOUSE, *_PROVIDER, "--raw", "--first", "--last", "--allow-empty"),
    ),
    "requests": (_process_requests, (*_WAREHOUSE, *_PROVIDER, "--requests", "--batch")),
    "signals": (_process_signals, (*_WAREHOUSE, *_PROVIDER, *_SIGNALS, "--batch")),
    "replay-signals": (_replay_signals, (*_WAREHOUSE, *_SIGNALS)),
    "listeners": (_build_listener_marts, (*_WAREHOUSE, *_PROVIDER, *_SIGNALS)),
    "listener": (_show_listener, (*_WAREHOUSE, "--device")),
    "load-plays": (_load_plays, (*_WAREHOUSE, "--raw", "--day", "--mode")),
    "load-weather": (_load_weather, (*_WAREHOUSE, "--raw-weather")),
    "revise-weather": (_revise_weather, (*_WAREHOUSE, "--responses")),
    "fill-weather": (_fill_weather, (*_WAREHOUSE, *_PROVIDER)),
    "merge-plays": (_merge_plays, (*_WAREHOUSE, "--raw", "--day")),
    "refresh-artists": (
        _refresh_artists,
        (*_WAREHOUSE, "--raw", "--day", "--raw-weather"),
    ),
    "compact": (_compact, (*_WAREHOUSE, "--raw", "--day")),
    "build": (_build, _WAREHOUSE),
    "check": (_check, _WAREHOUSE),
    "stream": (_run_stream, ("job", *_WAREHOUSE, "--input", *_STREAM)),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="playcast", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="Show the ready-made queries.")
    for name, (job, arguments) in _COMMANDS.items():
        command = commands.add_parser(
            name, help=_docstring_summary(job), description=_docstring_summary(job)
        )
        for argument in arguments:
            command.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in queries.discover_queries().items():
            print(f"{name:30}{_docstring_summary(query)}")
        return 0
    if args.command == "query" and args.name not in queries.discover_queries():
        parser.error(
            f"there is no query {args.name!r}; the command 'list' shows them all"
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("playcast").setLevel(logging.INFO)
    job, _ = _COMMANDS[args.command]
    return job(SparkSession.getActiveSession() or build_session(), args) or 0
