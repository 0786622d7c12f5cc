"""Registry for looking up built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from runlens.queries import (
    analysis,
    incidents,
    learning,
    quality,
    refresh,
    reports,
    search,
    staging,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    staging,
    incidents,
    refresh,
    streams,
    search,
    reports,
    quality,
    analysis,
    learning,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
