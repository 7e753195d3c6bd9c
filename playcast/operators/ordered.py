"""Skew-tolerant window functions over ordered groups of any size.

A window function processes each group in a single task, which does not scale when one device or
ranking holds a large share of the rows. ``build_ordered_groups`` checks group sizes first and uses
plain windows if there is no skew. Otherwise it range-partitions the skewed groups into blocks,
evaluates the window within each block, and joins each block to a one-row summary of the
surrounding blocks. Block boundaries affect load balancing only, never the result.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from playcast.session import checkpoint

# Session config that sets the rows per block instead of deriving it from the input size.
BLOCK_ROWS_CONF = "spark.playcast.blockRows"

# Bounds the list of skewed groups and the block summaries, which are sent to every executor.
MAX_BLOCKS = 20_000

_MIN_BLOCK_ROWS = 5_000
_BLOCKS_PER_PARTITION = 4
_BLOCK, _TIE = "_block", "_tie"


def _cumulative_window(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


class RunningFunction(ABC):
    """A window function that can be computed block by block."""

    def __init__(self, value: Column):
        self.value = value

    @abstractmethod
    def within(self, window: WindowSpec) -> Column:
        """Compute the partial result using only the rows of one block."""

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Aggregate a block, ordered by ``sort_key``, into the summary that other blocks need."""

    @abstractmethod
    def carried(self, summary: Column, block_window: WindowSpec) -> Column:
        """Compute the value carried into a block from its group's block summaries."""

    def combine(self, partial: Column, carry: Column) -> Column:
        """Merge the partial result and the carried value into the result for the whole group."""
        return F.coalesce(partial, carry)


class RunningSum(RunningFunction):
    """The cumulative sum of a non-null value, including the current row."""

    def within(self, window: WindowSpec) -> Column:
        return F.sum(self.value).over(_cumulative_window(window, 0))

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carried(self, summary: Column, block_window: WindowSpec) -> Column:
        return F.sum(summary).over(_cumulative_window(block_window, -1))

    def combine(self, partial: Column, carry: Column) -> Column:
        return partial + F.coalesce(carry, F.lit(0))


class LastNonNull(RunningFunction):
    """The last non-null value up to and including the current row (forward fill)."""

    def within(self, window: WindowSpec) -> Column:
        return F.last(self.value, ignorenulls=True).over(_cumulative_window(window, 0))

    def summary(self, sort_key: Column) -> Column:
        return F.max_by(self.value, F.when(self.value.isNotNull(), sort_key))

    def carried(self, summary: Column, block_window: WindowSpec) -> Column:
        return F.last(summary, ignorenulls=True).over(
            _cumulative_window(block_window, -1)
        )


class PreviousNonNull(LastNonNull):
    """The last non-null value before the current row."""

    def within(self, window: WindowSpec) -> Column:
        return F.last(self.value, ignorenulls=True).over(_cumulative_window(window, -1))


class Lead(RunningFunction):
    """The next row's value of a non-null column, or null for the group's last row."""

    def within(self, window: WindowSpec) -> Column:
        return F.lead(self.value).over(window)

    def summary(self, sort_key: Column) -> Column:
        return F.min_by(self.value, sort_key)

    def carried(self, summary: Column, block_window: WindowSpec) -> Column:
        return F.lead(summary).over(block_window)


@dataclass(frozen=True)
class OrderedGroups:
    """A grouped, ordered DataFrame. Chained ``running`` calls share one shuffle and one sort."""

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @property
    def is_split(self) -> bool:
        """Whether any group is split into blocks."""
        return _BLOCK in self.frame.columns

    @property
    def rows(self) -> DataFrame:
        """The rows with the running values added so far, excluding internal columns."""
        return self.frame.drop(_BLOCK, _TIE)

    def with_columns(self, **columns: Column) -> OrderedGroups:
        """Add columns that depend only on the current row."""
        return replace(self, frame=self.frame.withColumns(columns))

    def where(self, condition: Column) -> OrderedGroups:
        """Filter rows; later steps see only those that match ``condition``."""
        return replace(self, frame=self.frame.where(condition))

    def running(self, **funcs: RunningFunction) -> OrderedGroups:
        """Add one column per running function. Later calls can reference these columns."""
        if not self.is_split:
            window = Window.partitionBy(*self.keys).orderBy(*self.order)
            new_columns = {name: func.within(window) for name, func in funcs.items()}
            return replace(self, frame=self.frame.withColumns(new_columns))
        window = Window.partitionBy(*self.keys, _BLOCK).orderBy(*self.order)
        new_columns = {
            name: func.combine(func.within(window), F.col("_carried")[name])
            for name, func in funcs.items()
        }
        summaries = F.broadcast(self._carried(funcs))
        joined = self.frame.join(summaries, self._block_key() == F.col("_key"), "left")
        return replace(
            self, frame=joined.withColumns(new_columns).drop("_key", "_carried")
        )

    def _block_key(self) -> Column:
        """Return a join key unique to each group and block. Using a struct makes it null-safe."""
        return F.struct(*self.keys, _BLOCK)

    def _carried(self, funcs: dict[str, RunningFunction]) -> DataFrame:
        sort_key = F.struct(*self.order)
        summaries = (
            self.frame.where(F.col(_BLOCK).isNotNull())
            .groupBy(*self.keys, _BLOCK)
            .agg(*[func.summary(sort_key).alias(name) for name, func in funcs.items()])
        )
        block_window = Window.partitionBy(*self.keys).orderBy(_BLOCK)
        carry_cols = [
            func.carried(F.col(name), block_window).alias(name)
            for name, func in funcs.items()
        ]
        return checkpoint(
            summaries.select(
                self._block_key().alias("_key"), F.struct(*carry_cols).alias("_carried")
            )
        )


def build_ordered_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> OrderedGroups:
    """Group ``df`` by ``keys`` and sort each group by ``order_by``, ascending with nulls first.

    ``df`` is evaluated eagerly to get group sizes and again later, so checkpoint it if it is
    expensive. Rows tied on ``order_by`` have no guaranteed order, and large sets of ties are also
    split across blocks.
    """
    group_hash = F.xxhash64(F.struct(*keys))
    group_sizes = df.groupBy(group_hash).count()
    total_rows, max_group_size = group_sizes.agg(F.sum("count"), F.max("count")).first()
    block_rows = _get_rows_per_block(df.sparkSession, total_rows or 0)
    if not total_rows or max_group_size <= 2 * block_rows:
        return OrderedGroups(df, keys, order_by)

    skewed_sizes = dict(group_sizes.where(F.col("count") > 2 * block_rows).collect())
    is_skewed = group_hash.isin(*skewed_sizes)
    skewed_df = checkpoint(
        df.where(is_skewed).withColumn(_TIE, F.monotonically_increasing_id())
    )
    order_by = [*order_by, _TIE]
    partitioned = skewed_df.repartitionByRange(
        sum(skewed_sizes.values()) // block_rows, *keys, *order_by
    )
    # Range boundaries are sampled, so checkpoint to give every step the same blocks.
    blocks = checkpoint(partitioned.withColumn(_BLOCK, F.spark_partition_id()))
    combined = blocks.unionByName(df.where(~is_skewed), allowMissingColumns=True)
    return OrderedGroups(combined, keys, order_by)


def _get_rows_per_block(spark: SparkSession, total_rows: int) -> int:
    num_blocks = _BLOCKS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    target_rows = int(
        spark.conf.get(BLOCK_ROWS_CONF, None)
        or max(_MIN_BLOCK_ROWS, total_rows // num_blocks)
    )
    return max(target_rows, math.ceil(total_rows / MAX_BLOCKS))
