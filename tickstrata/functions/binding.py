"""Helpers that make Spark evaluate an expensive expression only once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prevent_pushdown(value: Column) -> Column:
    """Block predicate pushdown so that downstream filters read the column instead of re-evaluating ``value``."""
    return F.explode(F.array(value))
