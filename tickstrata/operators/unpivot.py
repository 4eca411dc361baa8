"""Unpivoting of column groups from wide to long format."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot_groups(
    df: DataFrame,
    groups: Mapping[str, Sequence[str]],
    label_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Unpivot to one row per input row and column group, including all-null groups.

    ``groups`` maps each label to the source columns that become ``value_cols``. ``DataFrame.unpivot`` cannot
    be used because it supports only a single value column.
    """
    source_cols = {column for columns in groups.values() for column in columns}
    stack_args = [
        expr
        for label, columns in groups.items()
        for expr in (F.lit(label), *map(F.col, columns))
    ]
    stack_expr = F.stack(F.lit(len(groups)), *stack_args).alias(label_col, *value_cols)
    return df.select(
        *[column for column in df.columns if column not in source_cols], stack_expr
    )
