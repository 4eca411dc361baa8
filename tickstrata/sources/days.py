"""Date filters for partition pruning in reads and merges."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps a date column to a predicate that matches the selected days.
DayFilter = Callable[[Column], Column]


def days_since(start_date: date | Column) -> DayFilter:
    """Return a filter for days on or after ``start_date``."""
    return lambda day: day >= start_date


def days_between(start_date: date, end_date: date) -> DayFilter:
    """Return a filter for days from ``start_date`` to ``end_date``, inclusive."""
    if start_date > end_date:
        raise ValueError(
            f"the range starts on {start_date}, after its end on {end_date}"
        )
    return lambda day: day.between(start_date, end_date)


def days_in(df: DataFrame, date_col: Column) -> DayFilter:
    """Return a filter for exactly the days in ``df``, including null, so an outlier date does not widen the scan.

    The number of distinct dates collected to the driver is bounded by the calendar, not the row count.
    """
    date_strings = {
        s
        for (s,) in df.select(date_col.alias("day"))
        .distinct()
        .selectExpr("string(day)")
        .collect()
    }
    dates = [F.expr(f"DATE '{s}'") for s in sorted(date_strings - {None})]
    return lambda day: (
        (day.isin(dates) | day.isNull()) if None in date_strings else day.isin(dates)
    )
