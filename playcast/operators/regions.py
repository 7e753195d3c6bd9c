"""Connected components (regions) of adjacent grid cells, such as towns and commuting routes.

Label propagation would take one shuffle per cell of the longest route. Instead, the grid is
partitioned into tiles and the edges within each tile are resolved by union-find in a single task.
The remaining edges all cross tile borders and are resolved in tiles nine times as wide. Three
such levels cover the globe, and the tile size bounds the work per task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcast.functions.grid import (
    CELL_KEYS,
    CELL_DECIMALS,
    cell_columns,
    has_coordinates,
)
from playcast.operators.joins import join_summary
from playcast.session import checkpoint

INITIAL_TILE_CELLS = 81
TILE_GROWTH_FACTOR = 9

# Adjacency is symmetric, so four of the eight neighbours are enough to find every edge.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def listening_regions(
    plays: DataFrame, tile_cells: int = INITIAL_TILE_CELLS
) -> DataFrame:
    """Assign each cell with plays to a region, identified by the region's south-western cell."""
    cells = checkpoint(
        plays.where(has_coordinates())
        .groupBy(*cell_columns())
        .agg(F.count("*").alias("play_count"))
    )
    labelled = cells.selectExpr(
        "*", "lat_bucket AS region_lat", "lon_bucket AS region_lon"
    )
    edges = checkpoint(_build_adjacency_edges(cells))
    while not edges.isEmpty():
        label_mapping = checkpoint(_merge_within_tiles(edges, tile_cells))
        labelled = _relabel(labelled, label_mapping, "region")
        relabelled_edges = _relabel(
            _relabel(edges, label_mapping, "one"), label_mapping, "other"
        )
        edges = checkpoint(
            relabelled_edges.where("one_lat != other_lat OR one_lon != other_lon")
        )
        tile_cells *= TILE_GROWTH_FACTOR
    region_keys = ["region_lat", "region_lon"]
    region_totals = labelled.groupBy(*region_keys).agg(
        F.count("*").alias("region_cells"), F.sum("play_count").alias("region_plays")
    )
    return join_summary(labelled, region_totals, region_keys).select(
        *cells.columns, *region_totals.columns
    )


def _build_adjacency_edges(cells: DataFrame) -> DataFrame:
    """Return one edge per pair of adjacent cells, with their grid positions and initial labels."""
    y, x = (
        F.rint(F.col(name) * 10**CELL_DECIMALS).try_cast("long") for name in CELL_KEYS
    )
    offsets = [
        F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx"))
        for dy, dx in _NEIGHBOUR_OFFSETS
    ]
    src_cells = cells.select(y, x, *CELL_KEYS).toDF(
        "one_y", "one_x", "one_lat", "one_lon"
    )
    dst_cells = src_cells.toDF("other_y", "other_x", "other_lat", "other_lon")
    return (
        src_cells.select("*", F.inline(F.array(*offsets)))
        .withColumns(
            {"other_y": F.try_add("one_y", "dy"), "other_x": F.try_add("one_x", "dx")}
        )
        .join(dst_cells, ["other_y", "other_x"])
        .drop("dy", "dx")
    )


def _merge_within_tiles(edges: DataFrame, tile_cells: int) -> DataFrame:
    """Map labels connected by edges within a tile to the smallest label in their component."""

    def get_tile_key(endpoint: str):
        return F.array(
            *[F.rint(F.col(f"{endpoint}_{axis}") / float(tile_cells)) for axis in "yx"]
        )

    def union_find(tile_edges: pd.DataFrame) -> pd.DataFrame:
        parent = {}

        def find_root(label):
            while parent.setdefault(label, label) != label:
                parent[label] = parent[parent[label]]
                label = parent[label]
            return label

        for edge in tile_edges.itertuples():
            roots = find_root((edge.one_lat, edge.one_lon)), find_root(
                (edge.other_lat, edge.other_lon)
            )
            parent[max(roots)] = min(roots)
        mapping_rows = [(*label, *find_root(label)) for label in parent]
        return pd.DataFrame(
            mapping_rows, columns=["lat", "lon", "into_lat", "into_lon"]
        )

    return (
        edges.where(get_tile_key("one") == get_tile_key("other"))
        .groupBy(get_tile_key("one").cast("array<long>"))
        .applyInPandas(
            union_find, "lat double, lon double, into_lat double, into_lon double"
        )
    )


def _relabel(df: DataFrame, label_mapping: DataFrame, prefix: str) -> DataFrame:
    lat, lon = f"{prefix}_lat", f"{prefix}_lon"
    return (
        df.join(
            label_mapping.withColumnsRenamed({"lat": lat, "lon": lon}),
            [lat, lon],
            "left",
        )
        .withColumns(
            {lat: F.coalesce("into_lat", lat), lon: F.coalesce("into_lon", lon)}
        )
        .drop("into_lat", "into_lon")
    )
