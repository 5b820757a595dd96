"""Predefined queries over a data folder: functions of (spark, data_dir) that return a DataFrame.

A data folder holds the input tables as ``NAME.parquet``. Queries that run a job publish into a new
folder under ``spark.checkpoint.dir`` and return the published output. Each module has a companion
``_sql`` module with equivalent DuckDB SQL, which the tests use as the reference implementation.
"""

from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from ebbline.errors import InvalidInputError

QUERY_MODULES = (
    "ingest names masters customers concentration lifecycle reports runs streams predictions"
).split()


def find_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """Look up a query function by name across `QUERY_MODULES`."""
    for module_name in QUERY_MODULES:
        module = import_module(f"{__name__}.{module_name}")
        query = getattr(module, name, None)
        if getattr(
            query, "__module__", None
        ) == module.__name__ and not name.startswith("_"):
            return query
    raise InvalidInputError(f"There is no query called {name}")
