"""Helpers for building small DataFrames from literal values."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickstrata.functions.clock import epoch_micros


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: str
) -> DataFrame:
    """Build a local relation, which needs no Python worker, from rows such as model weights or check results."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def time_grid(
    spark: SparkSession, start: datetime, end: datetime, step_micros: int, col_name: str
) -> DataFrame:
    """Generate epoch microseconds from ``start`` to ``end``, inclusive, at intervals of ``step_micros``."""
    return spark.range(
        epoch_micros(start), epoch_micros(end) + 1, step_micros, numPartitions=1
    ).toDF(col_name)
