"""Look up the queries of this package by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spokeflow.plans import fleet, ingest, live, maps, models, storage

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name and in definition order."""
    return {
        name: function
        for module in (ingest, storage, live, maps, fleet, models)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
