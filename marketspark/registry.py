"""Registry of the public ``(spark, data_dir)`` functions in the queries modules, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from marketspark.jobs import queries as job_queries
from marketspark.models import queries as model_queries
from marketspark.plans import queries as plan_queries
from marketspark.reports import queries as report_queries
from marketspark.streaming import queries as stream_queries

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        plan_queries,
        report_queries,
        model_queries,
        job_queries,
        stream_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
