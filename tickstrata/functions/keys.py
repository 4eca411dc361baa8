"""Surrogate key generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator and null placeholder for hashed keys. Changing either invalidates existing keys.
KEY_SEPARATOR = "-"
KEY_NULL = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*columns: str) -> Column:
    """Return a non-null MD5 hex digest of the columns cast to strings. Nulls and empty strings hash differently."""
    parts = [
        F.coalesce(F.col(name).cast("string"), F.lit(KEY_NULL)) for name in columns
    ]
    return F.md5(F.concat_ws(KEY_SEPARATOR, *parts))
