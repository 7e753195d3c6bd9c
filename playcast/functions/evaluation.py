"""Helpers to avoid re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def pushdown_barrier(expr: Column) -> Column:
    """Block predicate pushdown so that downstream filters do not recompute ``expr``.

    Spark pushes a filter below a projection by inlining the projected expressions at every
    reference. It cannot push a filter below the generator that produces the filtered column.
    """
    return F.explode(F.array(expr))
