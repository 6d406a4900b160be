"""The ready-made queries by name, for the command line."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

PACKAGES = ("streaming", "plans", "models", "operators", "analytics", "quality", "ml")


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of every package's ``queries`` module. Each takes a session and a dataset's folder."""
    modules = [import_module(f"tallyhouse.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
