"""Predefined queries over a data directory. Each is a function ``(spark, data_dir) -> DataFrame``.

Queries that fit a model save it to ``output_path``, which defaults to the application's scratch space.

Where a query can be expressed in SQL, a ``*_SQL`` constant in the same module holds the DuckDB equivalent, and the
tests compare the two results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_SUPPORT_MODULES = ("common_sql", "inputs")


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    module_names = (
        info.name
        for info in pkgutil.iter_modules(__path__)
        if info.name not in _SUPPORT_MODULES
    )
    return {
        name: function
        for module in (
            importlib.import_module(f"{__name__}.{name}") for name in module_names
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
