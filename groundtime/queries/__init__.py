"""Predefined queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

The directory contains the input tables defined in `sources.inputs` and is treated as read-only.
Queries that exercise a job run it in a temporary lake and return its persisted output.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from groundtime.queries import (
    deliveries,
    feed,
    flights,
    ground_time,
    operations,
    predictions,
    profile,
)

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in (
            profile,
            deliveries,
            flights,
            ground_time,
            feed,
            operations,
            predictions,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
