"""Measures and aggregate expressions for the marts.

Sums use decimals so that results do not depend on partitioning and exact halves round without
floating-point error.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_MINUTE = 60_000


def nan_to_null(number: Column | str) -> Column:
    """Replace NaN with null so that it does not propagate through sums."""
    return F.nanvl(number, F.lit(None).cast("double"))


def sum_duration() -> Column:
    """Sum ``duration_ms`` as a decimal to avoid overflow on extreme durations."""
    return F.sum(F.col("duration_ms").cast("decimal(19,0)"))


def to_minutes(total_ms: Column) -> Column:
    """Convert decimal milliseconds to minutes, rounded to two decimal places."""
    return F.round(total_ms / MS_PER_MINUTE, 2).cast("double")


def exact_temperature() -> Column:
    """Cast ``temperature_f`` to the decimal matching its printed value, or null on overflow."""
    return F.col("temperature_f").try_cast("decimal(28,18)")


def temperature_sums() -> list[Column]:
    """Return partial aggregates over ``exact_temperature`` and ``temperature_f``.

    The aggregates can be added and subtracted. Values that overflow the decimal type are summed
    as doubles, and infinities are counted.
    """
    value = F.col("temperature_f")
    exact = F.col("exact_temperature")
    return [
        F.sum(exact).alias("temperature"),
        F.count(value).alias("readings"),
        F.sum(F.when(exact.isNull() & (F.abs(value) < math.inf), value)).alias(
            "outsized"
        ),
        F.count_if(value == math.inf).alias("infinitely_hot"),
        F.count_if(value == -math.inf).alias("infinitely_cold"),
    ]


def mean_temperature(agg_fn: Callable[[str], Column] = F.sum) -> Column:
    """Combine ``temperature_sums`` into a mean with one decimal place, or null if no readings."""
    exact_sum = agg_fn("temperature")
    overflow_sum = agg_fn("outsized")
    count = agg_fn("readings")
    has_pos_inf = agg_fn("infinitely_hot") > 0
    has_neg_inf = agg_fn("infinitely_cold") > 0
    return (
        F.when(has_pos_inf, F.when(has_neg_inf, math.nan).otherwise(math.inf))
        .when(has_neg_inf, -math.inf)
        .when(
            overflow_sum != 0,
            F.round(F.try_divide(F.zeroifnull(exact_sum) + overflow_sum, count), 1),
        )
        .otherwise(
            F.round(F.try_divide(F.zeroifnull(exact_sum), count), 1).cast("double")
        )
    )


def temperature_band(temperature: Column | str) -> Column:
    """Round to the nearest ten degrees: 44.9 becomes 40, 45 becomes 50 and -5 becomes -10."""
    return F.round(temperature, -1)


def frequency_sort_key(value: Column, count: Column) -> Column:
    """Build a sort key ordering by descending count, then ascending value with nulls first."""
    return F.when(
        count.isNotNull(), F.struct((-count).alias("rarity"), value.alias("value"))
    )


def most_frequent(value: Column, count: Column) -> Column:
    """Aggregate value counts into the most frequent value, treating null as a value.

    Unlike ``mode``, this buffers only one candidate per group regardless of cardinality. Rows
    with a null count are ignored.
    """
    return F.min(frequency_sort_key(value, count))["value"]
