"""Registry of the named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from mainstreet.plans import (
    analysis,
    dependencies,
    documents,
    estimates,
    friends,
    loading,
    merging,
    mining,
    predictions,
    quality,
    streams,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    loading,
    merging,
    documents,
    upkeep,
    quality,
    analysis,
    dependencies,
    mining,
    friends,
    streams,
    estimates,
    predictions,
)


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
