"""Helpers for reading selected partitions of a large table without listing all of its files."""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import date, timedelta

from py4j.java_gateway import JavaObject
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

_SAFE_PARTITION_VALUE = re.compile(r"[\w.+-]+", re.ASCII)


def date_range(start: date, end: date) -> list[date]:
    """Return the dates from ``start`` to ``end``, inclusive."""
    if start > end:
        raise ValueError(f"the first day, {start}, is after the last, {end}")
    return [start + timedelta(days=n) for n in range((end - start).days + 1)]


def partition_dir_name(column: str, value: object) -> str:
    """Return ``column=value``, rejecting values that could resolve to another directory."""
    if not _SAFE_PARTITION_VALUE.fullmatch(str(value)):
        raise ValueError(
            f"{column} {value!r} may hold only letters, digits and the signs _.+-"
        )
    return f"{column}={value}"


def partition_glob(path: str, column: str, values: Iterable[object]) -> str:
    """Return a glob matching the partition directories for ``values`` directly under ``path``."""
    dir_names = sorted(partition_dir_name(column, value) for value in values)
    return f"{path}/{{{','.join(dir_names)}}}"


def load_if_present(reader: DataFrameReader, pattern: str) -> DataFrame | None:
    """Load ``pattern`` with ``reader``, or return ``None`` if no path matches."""
    try:
        return reader.load(pattern)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def get_file_system(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_file_system(spark, path)
    return fs.exists(hadoop_path)
