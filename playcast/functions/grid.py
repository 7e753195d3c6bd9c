"""A 0.1-degree grid for matching plays to nearby weather with an equi-join."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CELL_KEYS = ("lat_bucket", "lon_bucket")
CELL_DECIMALS = 1


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < float("inf"), number)


def grid_cell(coordinate: Column) -> Column:
    """Snap a coordinate to the grid, rounding half away from zero: 42.25 becomes 42.3."""
    return F.round(finite_or_null(coordinate), CELL_DECIMALS)


def grid_cell_half_even(coordinate: Column) -> Column:
    """Snap a coordinate to the grid, matching tools that round half to even: 42.25 becomes 42.2."""
    return F.bround(finite_or_null(coordinate), CELL_DECIMALS)


def cell_columns(*, half_even: bool = False) -> list[Column]:
    """Derive ``lat_bucket`` and ``lon_bucket`` from ``latitude`` and ``longitude``."""
    snap_to_grid = grid_cell_half_even if half_even else grid_cell
    return [
        snap_to_grid(F.col("latitude")).alias("lat_bucket"),
        snap_to_grid(F.col("longitude")).alias("lon_bucket"),
    ]


def has_coordinates() -> Column:
    """Return whether ``latitude`` and ``longitude`` are both finite and so map to a grid cell."""
    return (
        finite_or_null(F.col("latitude")).isNotNull()
        & finite_or_null(F.col("longitude")).isNotNull()
    )
