"""Top-N selection and row numbering that avoid processing a large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playcast.operators.ordered import RunningSum, build_ordered_groups
from playcast.session import checkpoint

Order = Sequence[Column | str]


def top_n(df: DataFrame, order_by: Order, n: int) -> DataFrame:
    """Return the top ``n`` rows with their ``position``. Each task emits only its local top n."""
    position = F.row_number().over(Window.orderBy(*order_by)).cast("long")
    return df.orderBy(*order_by).limit(n).withColumn("position", position)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with their ``position``.

    For ``n`` up to 1,000 Spark also applies the limit before the shuffle (``WindowGroupLimit``),
    so even a skewed group shuffles at most ``n`` rows per input task.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = df.withColumn("position", position).where(F.col("position") <= n)
    return top_rows.withColumn("position", F.col("position").cast("long"))


def first_per_group(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return each group's first row, limiting before the shuffle as in ``top_n_per_group``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).where(F.col("_place") == 1).drop("_place")
    )


def with_row_number(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Add ``position``, a consecutive 1-based row number within each group.

    ``order_by`` sorts ascending with nulls first; negate a numeric column to sort descending.
    """
    sort_keys = {
        f"_by_{i}": F.col(col) if isinstance(col, str) else col
        for i, col in enumerate(order_by)
    }
    groups = build_ordered_groups(
        checkpoint(df).withColumns(sort_keys), keys, list(sort_keys)
    )
    return groups.running(position=RunningSum(F.lit(1))).rows.drop(*sort_keys)
