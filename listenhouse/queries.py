"""Registry of named queries from all packages. Each takes a SparkSession and a dataset folder."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from listenhouse.audits import queries as audits
from listenhouse.models import queries as models
from listenhouse.plans import queries as plans
from listenhouse.reports import queries as reports
from listenhouse.sketches import queries as sketches
from listenhouse.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: query
    for module in (plans, audits, reports, streaming, sketches, models)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
