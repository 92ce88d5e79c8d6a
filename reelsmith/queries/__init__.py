"""Predefined queries. Each takes ``(spark, data_dir)``, reads source tables from ``data_dir`` and returns a DataFrame.

Queries that write Parquet tables use a scratch directory; to retain the output, call the underlying job
with your own target. The ``sql`` directory holds DuckDB reference implementations of the queries with
exact results, and the tests compare the two.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelsmith.queries import (
    analytics,
    cleaning,
    deliveries,
    learning,
    matching,
    profiling,
    table_steps,
    text_steps,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    return {
        name: query
        for module in (
            cleaning,
            deliveries,
            profiling,
            matching,
            analytics,
            learning,
            table_steps,
            text_steps,
        )
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
