"""Spark session setup and helpers for sharing and reusing intermediate results."""

from __future__ import annotations

import atexit
import os
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playcast.sources.folders import get_file_system

CHECKPOINT_DIR = "spark.checkpoint.dir"

_SCRATCH_FOLDER = f"playcast-{uuid.uuid4().hex}"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join, which needs no sort, when every partition of one side fits this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "128m",
    # Unlike the default encoding, this one has min/max statistics, so time filters skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streams write small checkpoints in every micro-batch; let Spark clean up unreferenced ones.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Micro-batches and iterations repeat the same plans: cache their generated code, and do not
    # record a Python call site for every expression.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session with the recommended settings, overridden by ``settings``."""
    config = {**SESSION_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("playcast").config(map=config).getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` in a form that Spark's writers and catalog resolve to the same location.

    They resolve relative paths against different directories, so these are rejected on a cluster.
    """
    if path.startswith("/") or urlsplit(path).scheme:
        return path
    if not _is_local(spark):
        raise ValueError(f"{path!r} must be an absolute path or a URI")
    return os.path.abspath(path)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory for checkpoints and scratch tables, accessible to every executor.

    On a cluster it must be set in ``spark.checkpoint.dir``. Only a local session without that
    setting falls back to a temporary directory, which is removed on process exit.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="playcast-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in a per-process directory on shared storage, deleted on exit."""
    scratch_dir = f"{get_shared_dir(spark).rstrip('/')}/{_SCRATCH_FOLDER}"
    fs, hadoop_path = get_file_system(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return f"{scratch_dir}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_to_disk(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back; use instead of ``checkpoint`` in self-join loops.

    A checkpoint retains its plan's size estimate, which each iteration squares until query
    planning hangs. Files report their actual size.
    """
    path = scratch_path(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame, *, fill: bool = False) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the block; partitions an executor loses are recomputed.

    With ``fill`` the cache is populated eagerly, so that parallel actions do not race to do it.
    """
    df.persist()
    try:
        if fill:
            df.count()
        yield df
    finally:
        df.unpersist()


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> None:
    """Run independent Spark actions concurrently, wait for all, and raise the first failure."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Embed a few constant rows in the query plan. Reading a list would need Python workers."""
    nullable_schema = schema.toNullable()
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(nullable_schema)), nullable_schema
    )
