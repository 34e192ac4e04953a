"""Registry of built-in queries, keyed by name for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohortlab.plans import (
    assessment,
    exploration,
    history,
    loading,
    modelling,
    preparation,
    scoring,
    statistics,
    streams,
)
from cohortlab.sources.tables import write_table

_QUERY_MODULES = (
    loading,
    exploration,
    statistics,
    preparation,
    modelling,
    scoring,
    assessment,
    history,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in _QUERY_MODULES
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}


def format_query_list() -> str:
    """Format each query's name and docstring for display."""
    return "\n".join(
        f"{name}\n    {inspect.getdoc(query)}" for name, query in QUERIES.items()
    )


def run(spark: SparkSession, name: str, data: str, output: str) -> DataFrame:
    """Run a built-in query on a data directory and write the result to a table of the same name."""
    return write_table(QUERIES[name](spark, data), output, name)
