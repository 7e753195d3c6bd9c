"""Read and write binary files and bucketed tables on any file system that Spark supports.

All writes use Spark's output committer, so failed or retried tasks leave no orphaned files.
The output folder must not already exist.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playcast.sources.folders import get_file_system


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def write_binary(df: DataFrame, folder: str, suffix: str, **options: object) -> None:
    """Write the single binary column of ``df`` to files that end in ``suffix``.

    Spark has no binary writer, so this uses the text writer, which copies bytes unchanged and
    appends ``lineSep`` to each value. ``options`` are passed to the text writer.
    """
    (column,) = df.columns
    df.select(F.col(column).cast("string")).write.options(**options).text(folder)

    fs, location = get_file_system(df.sparkSession, folder)
    for status in fs.listStatus(location):
        stem, txt_extension, _ = status.getPath().getName().partition(".txt")
        if txt_extension and not fs.rename(
            status.getPath(), location.suffix(f"/{stem}{suffix}")
        ):
            raise OSError(f"could not name {folder}/{stem}{suffix}")


def read_binary(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Read the ``file`` name and ``content`` of each non-empty file that matches ``pattern``."""
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    )
    return files.where(F.col("length") > 0).select(
        F.col("_metadata.file_name").alias("file"), "content"
    )


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Bucketing requires a catalog table. The table is external, so dropping it keeps its files.
    """
    table_name = f"playcast_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(df: DataFrame, folder: str, key: str, num_buckets: int) -> None:
    """Write ``df`` as bucketed Parquet, so that joins on ``key`` do not need to shuffle it."""
    with _temporary_table(df.sparkSession) as table_name:
        writer = df.write.format("parquet").options(path=folder, compression="zstd")
        writer.bucketBy(num_buckets, key).saveAsTable(table_name)


def read_bucketed(
    spark: SparkSession, folder: str, schema: str, key: str, num_buckets: int
) -> DataFrame:
    """Read a table written by ``write_bucketed`` with the same ``key`` and ``num_buckets``."""
    location = folder.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet "
            f"CLUSTERED BY ({key}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)
