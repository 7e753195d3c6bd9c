"""A keyed table for batch upserts whose write cost scales with the batch size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playcast.operators.ranking import first_per_group
from playcast.schemas import extend
from playcast.sources.table import Partition, Table

# Filters stored rows by key before the latest version of each row is selected.
RowFilter = Callable[[DataFrame], DataFrame]


class KeyedTable:
    """Merge-on-read table: batches write only changed rows; reads take the latest version per key.

    Pages (partitions) are compacted like carries in a binary counter: every second batch merges in
    the previous batch, every fourth the previous three, and so on. After ``n`` batches there are
    ``log2(n)`` pages, and each row has been rewritten at most that many times. A batch never
    overwrites a page that it reads, so it is safe to retry. Batch IDs are consecutive from 0.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        self.schema = schema.toNullable()
        self.keys = keys
        versioned_schema = (
            extend(self.schema).add("number", "long").add("removed", "boolean")
        )
        self._pages = Table(
            spark, path, versioned_schema, [Partition("page", "long")], order=keys
        )

    def create(self) -> KeyedTable:
        """Create an empty table if it does not exist."""
        self._pages.create()
        return self

    def clear(self) -> None:
        """Delete all rows. The next batch ID must be 0."""
        self._pages.clear()

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._current(self._pages.read())

    def before(self, batch_id: int, row_filter: RowFilter = lambda df: df) -> DataFrame:
        """Return the snapshot before ``batch_id``, which must be the latest or the next batch."""
        pages = [page for page in range(batch_id.bit_length()) if batch_id >> page & 1]
        stored = self._pages.read_partitions(pages)
        return self._current(row_filter(stored) if pages else stored)

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Upsert a batch of changes, deleting rows whose optional ``removed`` column is true."""
        page = _compaction_level(batch_id)
        self._write(page, self._versions(df, batch_id), range(page))

    def amend(self, batch_id: int, df: DataFrame) -> None:
        """Add changes to the latest batch, ``batch_id``, which must not be retried afterwards."""
        page = _compaction_level(batch_id)
        self._write(page, self._versions(df, batch_id), [page])

    def _versions(self, df: DataFrame, batch_id: int) -> DataFrame:
        is_removed = F.col("removed") if "removed" in df.columns else F.lit(False)
        return df.select(
            *self.schema.names,
            F.lit(batch_id).cast("long").alias("number"),
            is_removed.alias("removed"),
        )

    def _write(self, page: int, df: DataFrame, pages_to_merge: Sequence[int]) -> None:
        if pages_to_merge:
            existing = self._pages.read_partitions(pages_to_merge).withColumn(
                "_older", F.lit(True)
            )
            combined = df.withColumn("_older", F.lit(False)).unionByName(existing)
            df = first_per_group(combined, self.keys, ["_older", F.desc("number")])
        self._pages.partition(page).replace(df)

    def _current(self, versions: DataFrame) -> DataFrame:
        latest = first_per_group(versions, self.keys, [F.desc("number")])
        return latest.where(~F.col("removed")).select(*self.schema.names)


def _compaction_level(batch_id: int) -> int:
    """Return the page a batch writes to: the number of trailing 1 bits in ``batch_id``."""
    return (batch_id ^ (batch_id + 1)).bit_length() - 1
