"""Registry of queries by name. A query takes a SparkSession and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from touchline.analytics import queries as analytics
from touchline.models import queries as models
from touchline.operators import queries as operators
from touchline.plans import queries as jobs
from touchline.quality import queries as quality
from touchline.steps import reports, requests, schedules, storing
from touchline.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    jobs,
    operators,
    quality,
    analytics,
    models,
    streaming,
    requests,
    schedules,
    reports,
    storing,
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in ``QUERY_MODULES`` by name, excluding the shared ``read_`` helpers."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith(("_", "read_"))
    }
