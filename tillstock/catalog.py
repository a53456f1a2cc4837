"""Query registry built from the public functions of each package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "fact",
    "plans",
    "landing",
    "quality",
    "sales",
    "stock",
    "products",
    "models",
    "streaming",
)


def discover_queries() -> dict[str, Query]:
    """Return all queries keyed by name. Each takes a SparkSession and the warehouse directory."""
    queries = {}
    for package in PACKAGES:
        module = import_module(f"tillstock.{package}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries
