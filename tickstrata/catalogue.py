"""Registry of the named queries that run against a data directory."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

PACKAGES = ("plans", "streaming", "monitoring", "analytics", "models")

Query = Callable[[SparkSession, str], DataFrame]


def import_package_module(package: str, module_name: str) -> ModuleType:
    """Import a package's ``queries`` or ``sql`` module."""
    return importlib.import_module(f"tickstrata.{package}.{module_name}")


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    return {
        name: function
        for module in (
            import_package_module(package, "queries") for package in PACKAGES
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
