"""Registry of predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfcast.plans import (
    demand,
    evaluation,
    features,
    forecasting,
    gate,
    ingestion,
    reports,
    stockouts,
    streams,
    training,
    yardsticks,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingestion,
    demand,
    features,
    stockouts,
    yardsticks,
    training,
    forecasting,
    gate,
    evaluation,
    reports,
    streams,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
