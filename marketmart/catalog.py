"""The ready-made queries by name. Each is a public function in a package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "bronze",
    "silver",
    "gold",
    "measures",
    "reports",
    "quality",
    "geo",
    "plans",
    "streaming",
    "models",
)


def all_queries() -> dict[str, Query]:
    """Every query, as a function of a session and a folder of raw tables."""
    modules = [import_module(f"marketmart.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
