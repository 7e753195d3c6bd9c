"""Executor-side client for remote weather lookups. Imports nothing from this package."""

from __future__ import annotations

import json
import threading
import time
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import suppress
from dataclasses import dataclass
from datetime import date
from functools import partial
from urllib.error import URLError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa

# Hourly variables to request. The units must match the weather table's column names.
REQUEST_OPTIONS = {
    "hourly": "temperature_2m,apparent_temperature,precipitation,weather_code,wind_speed_10m",
    "temperature_unit": "fahrenheit",
    "wind_speed_unit": "mph",
    "precipitation_unit": "inch",
}

# (latitude, longitude, day, timeout in seconds) -> response like {"hourly": {"time": [...], ...}}.
Fetch = Callable[[float, float, date, float], Mapping]


@dataclass(frozen=True)
class HttpFetch:
    """A ``Fetch`` that requests hourly weather for one grid cell and day from ``url``."""

    url: str

    def __call__(
        self, latitude: float, longitude: float, day: date, timeout_s: float
    ) -> Mapping:
        location_params = {"latitude": latitude, "longitude": longitude}
        date_params = {"start_date": day.isoformat(), "end_date": day.isoformat()}
        query = ("&" if "?" in self.url else "?") + urlencode(
            location_params | date_params | REQUEST_OPTIONS
        )
        try:
            with urlopen(self.url + query, timeout=timeout_s) as response:
                return json.load(response)
        except URLError as error:
            # Connection timeouts are wrapped in URLError. Unwrap them so they are retried too.
            if isinstance(error.reason, TimeoutError):
                raise error.reason from error
            raise


@dataclass(frozen=True)
class LookupClient:
    """Runs one task's lookups with at most ``slots`` concurrent requests.

    Only timeouts are retried. A request that exceeds its timeout holds its slot until it
    completes. An attempt also counts as timed out if no slot becomes available in time, or if
    the previous request for the same lookup is still running.
    """

    fetch: Fetch
    slots: int
    attempts: int
    timeout_s: float
    retry_pause_s: float
    reply_schema: pa.Schema

    def replies(self, keys: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield key batches with ``reply_schema`` columns holding each result or ``error``."""
        get_response = partial(self._reply, threading.Semaphore(self.slots))
        with ThreadPoolExecutor(self.slots) as pool:
            for batch in filter(len, keys):
                key_rows = (batch.slice(index, 1) for index in range(batch.num_rows))
                responses = pa.concat_batches(list(pool.map(get_response, key_rows)))
                column_names = [*batch.schema.names, *self.reply_schema.names]
                yield pa.record_batch(
                    [*batch.columns, *responses.columns], column_names
                )

    def _reply(
        self, semaphore: threading.Semaphore, key: pa.RecordBatch
    ) -> pa.RecordBatch:
        try:
            result = self._look_up(semaphore, *key.to_pylist())
            return pa.RecordBatch.from_pylist([result], self.reply_schema)
        except Exception as error:
            # An invalid date, rejected request or malformed response fails only this lookup.
            return pa.RecordBatch.from_pylist(
                [{"error": repr(error)}], self.reply_schema
            )

    def _look_up(self, semaphore: threading.Semaphore, key: dict) -> dict:
        future = None
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.retry_pause_s)
            still_running = (
                future is not None and wait([future], self.timeout_s).not_done
            )
            if still_running or not semaphore.acquire(timeout=self.timeout_s):
                continue
            future = self._start(semaphore, key)
            with suppress(TimeoutError):
                return {
                    "timed_out": False,
                    "hourly": future.result(self.timeout_s).get("hourly"),
                }
        return {"timed_out": True}

    def _start(self, semaphore: threading.Semaphore, key: dict) -> Future:
        """Run ``fetch`` in a daemon thread the task need not wait for, then release its slot."""
        future = Future()

        def run_fetch() -> None:
            try:
                future.set_result(
                    self.fetch(
                        key["lat_bucket"],
                        key["lon_bucket"],
                        key["date"],
                        self.timeout_s,
                    )
                )
            except Exception as error:
                future.set_exception(error)
            finally:
                semaphore.release()

        threading.Thread(target=run_fetch, daemon=True).start()
        return future
