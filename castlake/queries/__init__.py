"""Predefined queries: each job as a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` contains the catalog's tables as ``NAME.parquet`` and is never modified. Jobs that write
tables use a scratch warehouse, and the query reads its result back from there. To persist the
tables, call the job directly with your own warehouse.

Where a result can be expressed in plain SQL, the ``sql`` directory has a reference query in DuckDB's
dialect, written for clarity rather than scale. The tests validate each query against its reference.
"""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from castlake.queries import (
    changes,
    estimates,
    models,
    network,
    quality,
    reports,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    models,
    quality,
    changes,
    streams,
    reports,
    network,
    estimates,
)


def all_queries() -> dict[str, Query]:
    """Return all queries, keyed by function name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_query_sql(name: str) -> str:
    """Return a query's reference SQL, which expects views named after the tables."""
    return (
        resources.files(__name__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )
