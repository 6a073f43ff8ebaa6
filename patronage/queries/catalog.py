"""Look up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from patronage.queries import (
    audits,
    customers,
    loading,
    models,
    quality,
    reports,
    scores,
    segments,
    streams,
    trends,
)

_QUERY_MODULES = (
    loading,
    quality,
    audits,
    customers,
    scores,
    reports,
    trends,
    segments,
    models,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
