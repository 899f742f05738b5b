"""Look up the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from staylens.queries import (
    activity,
    churn,
    dashboard,
    estimates,
    funnels,
    models,
    retention,
    streams,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    dashboard,
    activity,
    retention,
    churn,
    funnels,
    upkeep,
    streams,
    estimates,
    models,
)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name and in module order."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
