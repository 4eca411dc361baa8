"""Test helpers for comparing results and building small input datasets."""

import json
import math
from contextlib import contextmanager
from datetime import UTC, datetime
from unittest import mock

import duckdb
import pyarrow as pa
import pytest

from tickstrata.sources import schemas
from tickstrata.sources.literal import literal_table
from tickstrata.sources.manifest import Manifest

DATASETS = (
    "api_responses",
    "topic_messages",
    "bronze_messages",
    "price_ticks",
    "listed_assets",
    "events",
)


def utc(*parts):
    return datetime(*parts, tzinfo=UTC)


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for name in DATASETS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def records(data):
    """Convert a DataFrame or Arrow table to a list of dicts, with timezone-aware timestamps in UTC."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    utc_type = pa.timestamp("us", "UTC")
    utc_fields = [
        field.with_type(utc_type) if getattr(field.type, "tz", None) else field
        for field in table.schema
    ]
    return table.cast(pa.schema(utc_fields)).to_pylist()


def to_sorted_tuples(data):
    """Convert a DataFrame or Arrow table to a list of tuples in a deterministic order."""
    return sorted((tuple(row.values()) for row in records(data)), key=_sort_key)


def _sort_key(row):
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(actual, expected, absolute):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=absolute) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def _get_column_types(table):
    return [
        (field.name, "instant" if getattr(field.type, "tz", None) else str(field.type))
        for field in table.schema
    ]


def assert_tables_equal(actual, expected, absolute=0.0):
    """Assert that columns, types and rows match, ignoring row order and comparing floats within a tolerance."""
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected)
    ):
        assert all(
            _values_match(*pair, absolute) for pair in zip(actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def payload(
    asset="bitcoin",
    aud=150.0,
    usd=100.0,
    seconds=1772111752,
    environment="prd",
    **extra_fields,
):
    data = {
        "asset": asset,
        "price_aud": aud,
        "price_usd": usd,
        "volume_aud": 15.0,
        "volume_usd": 10.0,
    }
    metadata = {
        "source": "quotefeed",
        "ingested_at": "2026-02-26T13:16:00+00:00",
        "environment": environment,
    }
    return json.dumps(
        {
            "metadata": metadata,
            "data": {**data, "source_timestamp": seconds, **extra_fields},
        }
    )


def make_bronze_df(spark, *deliveries):
    """Build a bronze DataFrame from (message ID, payload, ingestion time) tuples."""
    return literal_table(
        spark,
        [
            (message_id, raw_payload, ingested_at, ingested_at)
            for message_id, raw_payload, ingested_at in deliveries
        ],
        schemas.BRONZE,
    )


def tick(
    message_id,
    time,
    price,
    asset="bitcoin",
    currency="USD",
    volume=1.0,
    landed=utc(2026, 3, 1),
):
    return (
        f"{message_id}{currency}",
        str(message_id),
        landed,
        asset,
        time,
        currency,
        price,
        volume,
    )


def make_silver_df(spark, *ticks):
    return literal_table(spark, ticks, schemas.SILVER)


@contextmanager
def crash_at_commit(table, after=False):
    """Simulate a crash just before or after the first commit to ``<layer>/<name>`` and assert that the block raises."""
    original_publish = Manifest.publish

    def publish_with_crash(manifest, *args, **kwargs):
        is_target_table = manifest.data.path.endswith(f"/{table}/data")
        if after or not is_target_table:
            original_publish(manifest, *args, **kwargs)
        if is_target_table:
            raise RuntimeError("simulated crash")

    with mock.patch.object(Manifest, "publish", publish_with_crash), pytest.raises(
        Exception, match="simulated crash"
    ):
        yield
