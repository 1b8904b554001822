"""Registry of all queries that can be run by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shoptrail.analytics import queries as analyses
from shoptrail.learning import queries as models
from shoptrail.plans import queries as jobs
from shoptrail.streaming import queries as streams

# Each query takes a SparkSession and a data directory. Those that write tables also take an optional `output_dir`.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (analyses, jobs, streams, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
