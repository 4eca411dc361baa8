"""Timestamp arithmetic that is independent of the session time zone.

Instants use ``timestamp`` and wall-clock times use ``timestamp_ntz``. Both ``date_trunc`` and casts between
these types depend on the session time zone, so these functions operate on epoch microseconds instead.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_NTZ_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_ONE_MICROSECOND = "INTERVAL '0.000001' SECOND"


def epoch_micros(dt: datetime) -> int:
    """Convert a timezone-aware ``datetime`` to epoch microseconds."""
    return (dt - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(microseconds=1)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / SECOND


def ntz_to_micros(timestamp_ntz: Column | str) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since 1970-01-01 00:00, with no time zone adjustment."""
    elapsed = (
        F.col(timestamp_ntz) if isinstance(timestamp_ntz, str) else timestamp_ntz
    ) - F.expr(_NTZ_EPOCH)
    return F.call_function("div", elapsed, F.expr(_ONE_MICROSECOND))


def micros_to_ntz(micros: Column) -> Column:
    """Convert microseconds to a ``timestamp_ntz``. Inverse of :func:`ntz_to_micros`."""
    return F.expr(_NTZ_EPOCH) + F.expr(_ONE_MICROSECOND) * micros


def floor_to(micros: Column, step: Column | int) -> Column:
    """Round down to a multiple of ``step``. Handles negative (pre-1970) values."""
    return micros - F.pmod(micros, F.lit(step))


def ceil_to(micros: Column, step: Column | int) -> Column:
    """Round up to a multiple of ``step``. Handles negative (pre-1970) values."""
    return micros + F.pmod(-micros, F.lit(step))


def floor_timestamp_ntz(timestamp_ntz: Column | str, step: Column | int) -> Column:
    """Truncate a ``timestamp_ntz`` to the start of its ``step``-microsecond bucket."""
    return micros_to_ntz(floor_to(ntz_to_micros(timestamp_ntz), step))


def floor_timestamp(timestamp: Column | str, step: int) -> Column:
    """Truncate a timestamp to the start of its UTC-aligned ``step``-microsecond bucket."""
    return F.timestamp_micros(floor_to(F.unix_micros(timestamp), step))


def to_local_time(timestamp: Column | str, zone: Column | str) -> Column:
    """Convert a timestamp to local time in ``zone``, accounting for daylight saving time."""
    return micros_to_ntz(F.unix_micros(F.from_utc_timestamp(timestamp, zone)))


def local_date(timestamp: Column | str, zone: Column | str) -> Column:
    """Return the date of a timestamp in ``zone``."""
    return to_local_time(timestamp, zone).cast("date")


def utc_date(timestamp: Column | str) -> Column:
    """Return the date of a timestamp in UTC."""
    return micros_to_ntz(F.unix_micros(timestamp)).cast("date")


def hours_in_day(day: Column | str, zone: Column | str) -> Column:
    """Return the number of hours in ``day`` in ``zone``: 23 or 25 on daylight saving transitions."""
    midnight = F.unix_date(day).cast("long") * DAY
    start, end = (
        F.unix_micros(F.to_utc_timestamp(F.timestamp_micros(micros), zone))
        for micros in (midnight, midnight + DAY)
    )
    return ((end - start) / HOUR).cast("int")


def iso_utc(timestamp: Column | str) -> Column:
    """Format a timestamp as an ISO-8601 string in UTC, with microsecond precision."""
    options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"}
    return F.to_csv(F.struct(timestamp), options)
