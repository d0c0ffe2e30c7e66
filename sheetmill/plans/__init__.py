"""Predefined queries over a folder of the standard tables. Each is a function that takes `(spark, folder)`.

Queries that maintain a table run their job from an empty state in the run's scratch folder and return the final
table contents. To persist the table, call the job in `sheetmill.jobs` or `sheetmill.streaming` with a path.

Where a query can be expressed in SQL, a constant with the equivalent DuckDB statement follows the function. It
is a straightforward row-level reference implementation that the tests compare the Spark job against.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "pricing",
    "matching",
    "fees",
    "rate_audits",
    "plan_audits",
    "history",
    "sheets",
    "inspection",
    "files",
    "loads",
    "documents",
    "streams",
    "models",
)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions defined in the topic modules, keyed by name."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
