"""As-of join that matches each row to the most recent quote with the same join key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstrata.functions.clock import floor_to, ntz_to_micros
from tickstrata.operators.blocks import split_into_blocks


def asof_join(
    df: DataFrame,
    quotes: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    tolerance: int,
    into: str,
) -> DataFrame:
    """Add a struct column ``into`` with the key's latest quote, by ``order_by``, at or before each row's timestamp.

    Both inputs must have the ``order_by`` columns, the first of which is a timestamp without time zone. The
    struct is null if there is no quote within the preceding ``tolerance`` microseconds.

    To avoid generating row-quote pairs, the inputs are unioned and sorted in time buckets of width ``tolerance``.
    Each bucket also receives the previous bucket's quotes. Large buckets are split into blocks to limit skew.
    """
    time_col = order_by[0]
    quote = F.struct(
        *order_by, *[name for name in quotes.columns if name not in (*keys, *order_by)]
    )
    bucket = floor_to(ntz_to_micros(time_col), tolerance)
    quote_buckets = F.explode(F.array(bucket, bucket + tolerance))
    right = quotes.select(
        *keys,
        *order_by,
        quote.alias(into),
        quote_buckets.alias("_bucket"),
        F.lit(False).alias("_asks"),
    )
    left = df.withColumns({"_bucket": bucket, "_asks": F.lit(True)})
    timeline = right.unionByName(left, allowMissingColumns=True)
    within_tolerance = (
        ntz_to_micros(time_col) - ntz_to_micros(F.col(into)[time_col]) <= tolerance
    )
    return (
        split_into_blocks(
            timeline, ["_bucket", *keys], [time_col, "_asks", *order_by[1:]]
        )
        .with_greatest_before(into, F.col(into))
        .filter(F.col("_asks"))
        .select(*df.columns, F.when(within_tolerance, F.col(into)).alias(into))
    )
