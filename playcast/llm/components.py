"""In-memory and distributed connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcast.operators.joins import join_summary
from playcast.session import materialize_to_disk


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each ``left``, ``right`` pair and return the updated ``roots``.

    ``roots`` maps each node to the smallest node in its component.
    """
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce ``edges`` to one edge per non-root node, pointing to its component's smallest node.

    Input edges must point from a ``node`` to a smaller ``root``. Alternates the large-star and
    small-star steps of Kiveris et al. (2014), which halve long chains and never increase the edge
    count. Nodes are combined only in ``min`` aggregations and in joins whose skewed partitions
    Spark can split, so a single component may be arbitrarily large.
    """
    edges = materialize_to_disk(edges.where(F.col("node") > F.col("root")).distinct())
    while not _is_star_forest(edges):
        edges = materialize_to_disk(_small_star(_large_star(edges)))
    return edges


def _min_roots(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(join_key)).agg(
        F.min("root").alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Repoint each edge to its root's minimum root, if there is one."""
    joined = join_summary(edges, _min_roots(edges, "root"), ["root"])
    return joined.select("node", F.coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum root and connect its other roots to that minimum."""
    joined = join_summary(edges, _min_roots(edges, "node"), ["node"], "inner")
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(node.alias("node"), F.col("least").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, has_root)")
    violation_flags = endpoints.groupBy("id").agg(
        (F.bool_or("has_root") & (F.count("*") > 1)).alias("tangled")
    )
    return not violation_flags.where("tangled").count()
