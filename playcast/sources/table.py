"""File-based tables: directories of Parquet, JSON Lines or text files with a declared schema."""

from __future__ import annotations

import dataclasses
import math
import secrets
from collections.abc import Collection, Sequence
from functools import partial
from typing import Literal, NamedTuple
from urllib.parse import unquote

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playcast.schemas import extend
from playcast.session import run_in_parallel, create_literal_df
from playcast.sources.folders import (
    exists,
    get_file_system,
    partition_dir_name,
    partition_glob,
    load_if_present,
)

_FORMAT_OPTIONS = {
    # Random ids make up most of a play record, and Spark's default codec cannot compress them.
    "parquet": {"compression": "zstd"},
    "text": {},
    # Spark's JSON defaults truncate timestamps to milliseconds and read corrupt records as nulls.
    "json": {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timeZone": "UTC",
        "mode": "FAILFAST",
    },
}

# Names the directory where Hadoop's committer stages a job's files until the job succeeds.
_ATTEMPT_NUMBER = "mapreduce.job.application.attempt.id"

# Dynamic overwrite only swaps key=value directories, so unpartitioned tables are stored in one.
_UNPARTITIONED_DIR = "version=current"

# Target rows per task for a bulk write, and the files-per-task limit above which it shuffles.
_ROWS_PER_TASK = 1_000_000
_MAX_FILES_PER_TASK = 100


class SchemaMismatchError(ValueError):
    """A DataFrame is missing a column of the target table, or the column has the wrong type."""


class Partition(NamedTuple):
    """A partition column. It must exist in the input unless ``value`` is given to derive it."""

    name: str
    type: str
    value: Column | None = None


def shards(num_shards: int, *keys: str) -> Partition:
    """Partition by a hash of ``keys``, so that an upsert rewrites only the affected shards."""
    return Partition("shard", "long", F.pmod(F.xxhash64(*keys), num_shards))


@dataclasses.dataclass(frozen=True, eq=False)
class Table:
    """Reads and writes a table directory on any file system that Spark supports.

    Every write is validated against ``schema``. New files are staged and committed only after
    all tasks have succeeded, so a rejected or interrupted write leaves the table unchanged.
    """

    spark: SparkSession
    path: str
    schema: StructType
    layout: Sequence[Partition] = ()
    format: Literal["parquet", "json", "text"] = "parquet"
    # Files are sorted by these columns, so that selective filters can skip most pages.
    order: Sequence[str] = ()
    bulk: bool = False

    def __post_init__(self) -> None:
        if not self.layout and "=" not in self.path.rpartition("/")[2]:
            object.__setattr__(self, "path", f"{self.path}/{_UNPARTITIONED_DIR}")

    def create(self) -> Table:
        """Create an empty table if it does not exist."""
        fs, hadoop_path = get_file_system(self.spark, self.path)
        fs.mkdirs(hadoop_path)
        return self

    def files(self) -> set[str]:
        """Return the table's current data files. Every write produces new file names."""
        table_exists = exists(self.spark, self.path)
        return (
            set(self._reader().load(self.path).inputFiles()) if table_exists else set()
        )

    def stored_partitions(self) -> set[str]:
        """Return the values of the top-level partitions that contain data files."""
        partition_dirs = (
            file.split("/")[-1 - len(self.layout)] for file in self.files()
        )
        return {unquote(dir_name).partition("=")[2] for dir_name in partition_dirs}

    def no_rows(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return create_literal_df(self.spark, [], self.schema)

    def read(self, where: Column | None = None) -> DataFrame:
        """Read the table. ``where`` may reference partition columns for partition pruning."""
        df = self._reader().load(self.path)
        return (df if where is None else df.where(where)).selectExpr(*self.schema.names)

    def read_partitions(
        self, values: Collection[object], where: Column | None = None
    ) -> DataFrame:
        """Read the given top-level partitions, if they exist, without listing any others."""
        if not values:
            return self.no_rows()
        path_glob = partition_glob(self.path, self.layout[0].name, values)
        df = load_if_present(self._reader().option("basePath", self.path), path_glob)
        if df is None:
            return self.no_rows()
        return (df if where is None else df.where(where)).selectExpr(*self.schema.names)

    def partition(self, value: object) -> Table:
        """Return one top-level partition as its own table."""
        top_level, *sub_levels = self.layout
        path = f"{self.path}/{partition_dir_name(top_level.name, value)}"
        return dataclasses.replace(self, path=path, layout=sub_levels)

    def in_bulk(self) -> Table:
        """Return this table in bulk-write mode, for input that is cheap to scan twice, like files.

        Rows are counted per partition first, and shuffled only to avoid many small files.
        """
        return dataclasses.replace(self, bulk=True)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        # With the default attempt id of 0, the commit would also publish a killed job's files.
        attempt_options = {_ATTEMPT_NUMBER: 1 + secrets.randbits(30)}
        self._writer(df).options(**attempt_options).mode("append").save(self.path)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table: replace the partitions present in ``df``, then clear the rest."""
        old_files = self.files()
        if not old_files:
            self._overwrite(df, "static")
            return
        self.replace_partitions(df)
        stale_dirs = {
            unquote(file.rpartition("/")[0]) for file in old_files & self.files()
        }
        run_in_parallel(self.spark, [partial(self._empty, path) for path in stale_dirs])

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``, once all new files are written."""
        table = self
        if not self.layout:
            parent, _, dir_name = self.path.rpartition("/")
            name, _, value = dir_name.partition("=")
            level = Partition(name, "string", F.lit(value))
            table = dataclasses.replace(self, path=parent, layout=[level])
        table._overwrite(df, "dynamic", by_folder=bool(self.layout))

    def clear(self) -> None:
        """Delete all rows. Needed because ``replace_partitions`` cannot empty a partition."""
        self._empty(self.path)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], stale: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` into the table, matching on the non-null ``keys``.

        Only the partitions that ``df`` maps to are read and rewritten. Use ``stale`` to delete
        rows that are in other partitions or have no replacement. Both inputs are evaluated
        several times and must not depend on this table: checkpoint or cache them.
        """
        target_partitions = self.partitions_of(df)
        stale_partitions = (
            set() if stale is None else self.partitions_of(stale) - target_partitions
        )
        if not target_partitions and not stale_partitions:
            return
        delete_keys = df.select(*keys)
        if stale is not None:
            delete_keys = delete_keys.unionByName(stale.select(*keys))

        def read_retained_rows(partitions: set[str]) -> DataFrame:
            return self.read_partitions(partitions).join(
                delete_keys, list(keys), "left_anti"
            )

        empty_partitions = (
            stale_partitions - self.partitions_of(read_retained_rows(stale_partitions))
            if stale_partitions
            else ()
        )
        merged = read_retained_rows(target_partitions | stale_partitions).unionByName(
            df.select(*self.schema.names)
        )
        self.replace_partitions(merged)
        for value in empty_partitions:
            self.partition(value).clear()

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the top-level partition values of ``df``: days or shards, so the set is small."""
        level = self.layout[0]
        partition_col = F.col(level.name) if level.value is None else level.value
        return {
            row[0]
            for row in df.select(partition_col.cast("string")).distinct().collect()
        }

    def conform(self, df: DataFrame) -> DataFrame:
        """Project ``df`` onto the storage schema. A null in a non-nullable column fails the job.

        Raises ``SchemaMismatchError`` immediately if a column is missing or has the wrong type.
        """
        derived_columns = {
            level.name: level.value for level in self.layout if level.value is not None
        }
        expected_fields = [
            field
            for field in self._stored_schema()
            if field.name not in derived_columns
        ]
        actual_types = dict(df.dtypes)
        mismatches = [
            f"{field.name} must be {field.dataType.simpleString()}, not {actual_types.get(field.name)}"
            for field in expected_fields
            if actual_types.get(field.name) != field.dataType.simpleString()
        ]
        if mismatches:
            raise SchemaMismatchError(f"{self.path}: {'; '.join(mismatches)}")

        def build_not_null_expr(name: str) -> str:
            return f"coalesce({name}, raise_error('{name} must not be null')) AS {name}"

        columns = [
            field.name if field.nullable else build_not_null_expr(field.name)
            for field in expected_fields
        ]
        return df.selectExpr(*columns).withColumns(derived_columns)

    def _empty(self, path: str) -> None:
        # A partitioned write of an empty DataFrame produces no data files.
        empty_writer = (
            self.spark.range(0)
            .withColumn("part", F.col("id"))
            .write.partitionBy("part")
        )
        empty_writer.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).parquet(path)

    def _stored_schema(self) -> StructType:
        stored_schema = extend(self.schema)
        for level in self.layout:
            if level.name not in stored_schema.names:
                stored_schema.add(level.name, level.type)
        return stored_schema

    def _reader(self) -> DataFrameReader:
        reader = self.spark.read.format(self.format).options(
            **_FORMAT_OPTIONS[self.format]
        )
        return reader.schema(self._stored_schema())

    def _overwrite(self, df: DataFrame, mode: str, by_folder: bool = True) -> None:
        writer = self._writer(df, by_folder).mode("overwrite")
        writer.option("partitionOverwriteMode", mode).save(self.path)

    def _gathered(self, df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        if self.bulk:
            row_counts = [
                row[-1] for row in df.groupBy(*partition_cols).count().collect()
            ]
            estimated_tasks = sum(row_counts) / _ROWS_PER_TASK
            parallelism = self.spark.sparkContext.defaultParallelism
            num_tasks = math.ceil(
                max(
                    1,
                    estimated_tasks,
                    min(parallelism, estimated_tasks * _MAX_FILES_PER_TASK),
                )
            )
            if (
                sum(min(count, num_tasks) for count in row_counts)
                <= num_tasks * _MAX_FILES_PER_TASK
            ):
                return df.coalesce(num_tasks)
        # Rebalance to avoid small files. Unlike repartition, it also splits skewed partitions.
        return df.hint("rebalance", *partition_cols)

    def _writer(self, df: DataFrame, by_folder: bool = True) -> DataFrameWriter:
        df = self.conform(df)
        partition_cols = [level.name for level in self.layout]
        if partition_cols and by_folder:
            df = self._gathered(df, partition_cols)
        if self.order:
            df = df.sortWithinPartitions(*partition_cols, *self.order)
        writer = df.write.format(self.format).options(**_FORMAT_OPTIONS[self.format])
        return writer.partitionBy(*partition_cols)
