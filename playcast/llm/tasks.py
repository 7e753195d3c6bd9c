"""Helpers for passing texts and models to Python workers with bounded memory use."""

from __future__ import annotations

import ctypes
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playcast.llm.arrays import block_slices

# Bytes of text that a task processes at a time. It needs about 20 times as much memory.
BLOCK_BYTES = 2 << 20

# Block size for operations that benefit from repeated words within a block.
LARGE_BLOCK_BYTES = 4 << 20

# Assumes narrow rows (a few numbers or a short string), which total tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000

_WORKER_LIMITS = {
    # Two large blocks, minus headroom for the row that exceeds the limit.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(LARGE_BLOCK_BYTES * 15 // 8),
    # A block takes seconds to process, so a worker with no I/O for this long has hung.
    "spark.sql.execution.pyspark.udf.idleTimeoutSeconds": "180",
    "spark.sql.execution.pyspark.udf.killOnIdleTimeout": "true",
}

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def in_small_batches(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate ``job`` to first apply any Python worker limits not already set on its session.

    By default, the JVM and every worker buffer a few batches of 64 MiB each, and a hung worker
    blocks its job indefinitely instead of failing a task that Spark would retry. The limits are
    read at execution time, so they must remain set after ``job`` returns.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args: object, **kwargs: object) -> DataFrame:
        for key, value in _WORKER_LIMITS.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
        return job(spark, *args, **kwargs)

    return wrapper


def sanitized_text(col_name: str = "text") -> Column:
    """Return the column ``col_name`` as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and sanitized ``text``, to avoid collisions with internal columns."""
    return docs.select("doc_id", sanitized_text().alias("text"))


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the texts in bytes, plus one byte per document."""
    return docs.agg(F.sum(F.octet_length(sanitized_text()) + 1)).first()[0] or 0


def _release_memory() -> None:
    """Release freed memory to the OS, since allocators retain it and idle workers stay alive."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into blocks with about ``block_bytes`` in the ``text`` column."""
    for batch in batches:
        for block in block_slices(
            pc.binary_length(batch["text"]).to_numpy(), block_bytes
        ):
            yield batch[block]
    _release_memory()


def apply_text_udf(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, one block at a time."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            slices = block_slices(pc.binary_length(texts).to_numpy(), BLOCK_BYTES) or [
                slice(0)
            ]
            yield pa.concat_arrays([func(texts[block]) for block in slices])
        _release_memory()

    # Marked nondeterministic so the optimiser does not copy the UDF into each filter on its result.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()(
        sanitized_text()
    )


def leaving_no_memory(func: BatchFunction) -> BatchFunction:
    """Wrap ``func`` to free memory when done, like ``iter_text_blocks`` and ``apply_text_udf``."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        _release_memory()

    return wrapper


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast ``value`` with cloudpickle, as a plain broadcast omits this package's classes."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to avoid a shuffle if ``df`` has at most ``MAX_BROADCAST_ROWS`` rows.

    This triggers a count and ignores row size, so ``df`` should be materialized and narrow.
    """
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df
