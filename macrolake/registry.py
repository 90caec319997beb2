"""Registry for looking up built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from macrolake.analytics import queries as analytics
from macrolake.operators import queries as operators
from macrolake.plans import queries as plans
from macrolake.quality import queries as quality
from macrolake.reports import queries as reports
from macrolake.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def available_queries() -> dict[str, Query]:
    """Return the public functions defined in each package's `queries` module, keyed by name."""
    return {
        name: function
        for module in (operators, plans, quality, reports, analytics, streaming)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
