"""Discovery of built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from termatlas.queries import (
    cleaning,
    estimates,
    grouping,
    history,
    ingestion,
    leaderboard,
    maps,
    quality,
    regional,
    streams,
    warehouse,
)

_QUERY_MODULES = (
    ingestion,
    cleaning,
    quality,
    warehouse,
    maps,
    leaderboard,
    regional,
    history,
    grouping,
    streams,
    estimates,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query modules' public functions that take (spark, data_dir), keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
