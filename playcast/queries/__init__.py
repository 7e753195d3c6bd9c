"""Ready-made queries, each a function of a session and a folder of input tables.

A query that stores something does so in a new warehouse in the session's shared folder, and
returns what it reads back from there. The input folder is only ever read.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playcast.queries import (
    audits,
    estimates,
    ingest,
    listening,
    reports,
    runs,
    streams,
    weather,
)

_QUERY_MODULES = (listening, ingest, weather, runs, reports, audits, streams, estimates)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """All queries: the public functions that the modules of this package define."""
    return {
        name: function
        for topic in _QUERY_MODULES
        for name, function in inspect.getmembers(topic, inspect.isfunction)
        if function.__module__ == topic.__name__ and not name.startswith("_")
    }
