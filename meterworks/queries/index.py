"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from meterworks.queries import (
    document_jobs,
    document_reports,
    landing,
    predictions,
    quality,
    sensor_reports,
    streams,
    summary,
    trip_reports,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    landing,
    trip_reports,
    summary,
    quality,
    document_jobs,
    document_reports,
    streams,
    sensor_reports,
    predictions,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
