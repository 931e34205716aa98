"""Discover the built-in queries and run them from the command line."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from datalathe import plans
from datalathe.jobs.output import Output, Report


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions in :mod:`datalathe.plans`, keyed by name."""
    modules = (
        importlib.import_module(info.name)
        for info in pkgutil.iter_modules(plans.__path__, "datalathe.plans.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def run_query(spark: SparkSession, out: Output, *, name: str, data_dir: str) -> Report:
    """Run a query, such as subject_correlation_matrix, on a directory of Parquet tables and write its result."""
    queries = available_queries()
    if name not in queries:
        raise ValueError(
            f"unknown query {name!r}; choose from {', '.join(sorted(queries))}"
        )
    result_df = out.table(name, queries[name](spark, data_dir))
    return {"rows": result_df.count(), "columns": result_df.columns}
