"""Record the outcome of each run in the run log."""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from playcast import schemas
from playcast.operators.quality import row_counts
from playcast.operators.run_log import FAILURE, SUCCESS
from playcast.plans.warehouse import Warehouse
from playcast.session import create_literal_df

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """A single run of the scheduled job ``dag_id``. The run log is append-only."""

    warehouse: Warehouse
    dag_id: str
    run_id: str

    @contextmanager
    def task(self, name: str) -> Iterator[None]:
        """Log a failure for task ``name`` if the block raises or is interrupted."""
        start_time = time.monotonic()
        try:
            yield
        except BaseException:
            self.log_failure(name)
            raise
        logger.info(
            "%s: %s took %.1f s", self.run_id, name, time.monotonic() - start_time
        )

    def log_failure(self, task: str) -> None:
        """Log that the run failed in ``task``."""
        log_runs(self.warehouse, {self: task})

    def log_success(self) -> None:
        """Log that the run succeeded."""
        log_runs(self.warehouse, {self: None})


def log_runs(warehouse: Warehouse, failed_tasks: Mapping[Run, str | None]) -> None:
    """Append one log entry per run: a failure if it has a failed task, otherwise a success.

    Success entries include the mart row counts, or the error message if counting fails.
    """
    counts = (
        json.dumps(_mart_counts(warehouse)) if None in failed_tasks.values() else None
    )
    entries = [
        (
            (run.dag_id, run.run_id, FAILURE, task, "{}", datetime.now(UTC))
            if task
            else (run.dag_id, run.run_id, SUCCESS, None, counts, datetime.now(UTC))
        )
        for run, task in failed_tasks.items()
    ]
    warehouse.run_log.append(
        create_literal_df(warehouse.spark, entries, schemas.RUN_LOG)
    )


def _mart_counts(warehouse: Warehouse) -> dict:
    try:
        marts = {name: table.read() for name, table in warehouse.marts.items()}
        return dict(row_counts(marts).collect())
    except Exception as error:
        logger.warning("the marts could not be counted: %s", error)
        return {"error": str(error)}
