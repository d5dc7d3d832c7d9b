"""Look up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickerloom.queries import (
    features,
    gold,
    ingest,
    market,
    monitoring,
    news,
    prediction,
    sentiment,
    streams,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = [
    ingest,
    market,
    news,
    gold,
    sentiment,
    features,
    training,
    prediction,
    monitoring,
    streams,
]


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
