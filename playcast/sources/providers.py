"""Weather providers.

A provider maps a DataFrame of distinct cell-day keys to one response per key: the key, the
``hourly`` arrays, and a ``reason`` that is null if the lookup succeeded. A failed lookup never
aborts the others.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playcast import schemas
from playcast.operators.ranking import first_per_group, top_n_per_group
from playcast.operators.weather import (
    CELL_DAY_KEYS,
    validate_responses,
    invalid_response_reason,
)
from playcast.sources import remote_calls

# Serialize the module with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(remote_calls)

MAX_ATTEMPTS = 3
TIMEOUT_S = 30.0
RETRY_DELAY_S = 5.0

_CALLS_PER_TASK = 4

Provider = Callable[[DataFrame], DataFrame]

_RESPONSE_SCHEMA = (
    StructType()
    .add("timed_out", "boolean")
    .add("hourly", schemas.HOURLY)
    .add("error", "string")
)


@dataclass(frozen=True, eq=False)
class RecordedProvider:
    """Replays responses from a table of recorded calls with one row per lookup attempt."""

    responses: DataFrame
    attempts: int = MAX_ATTEMPTS

    def __call__(self, keys: DataFrame) -> DataFrame:
        order_by = ["fetched_at", "response_id"]
        attempts_df = top_n_per_group(
            validate_responses(self.responses), CELL_DAY_KEYS, order_by, self.attempts
        )
        # Only timeouts are retried: the first response is final, even if it is invalid.
        final_attempts = first_per_group(
            attempts_df, CELL_DAY_KEYS, ["timed_out", "position"]
        )
        reason = F.when(F.col("response_id").isNull(), "no response").otherwise(
            F.col("reason")
        )
        results = keys.join(final_attempts, CELL_DAY_KEYS, "left")
        return results.select(*CELL_DAY_KEYS, "hourly", reason.alias("reason"))


@dataclass(frozen=True)
class RemoteProvider:
    """Calls ``fetch`` from the executors, with at most ``concurrency`` calls in flight.

    The calls are side effects that Spark repeats whenever it computes the result, so checkpoint
    the result before reusing it.
    """

    fetch: remote_calls.Fetch
    concurrency: int = 8
    attempts: int = MAX_ATTEMPTS
    timeout_s: float = TIMEOUT_S
    retry_pause_s: float = RETRY_DELAY_S

    def __call__(self, keys: DataFrame) -> DataFrame:
        # Distribute the calls across tasks; each task runs several concurrently on its one core.
        num_tasks = math.ceil(self.concurrency / _CALLS_PER_TASK)
        retry_settings = self.attempts, self.timeout_s, self.retry_pause_s
        task_concurrency = self.concurrency // num_tasks
        client = remote_calls.LookupClient(
            self.fetch,
            task_concurrency,
            *retry_settings,
            to_arrow_schema(_RESPONSE_SCHEMA),
        )
        partitioned_keys = keys.select(*CELL_DAY_KEYS).repartition(
            num_tasks, *CELL_DAY_KEYS
        )
        responses = partitioned_keys.mapInArrow(
            client.replies, StructType([*schemas.CELL_DAY, *_RESPONSE_SCHEMA])
        )
        reason = F.coalesce("error", invalid_response_reason())
        return responses.select(*CELL_DAY_KEYS, "hourly", reason.alias("reason"))
