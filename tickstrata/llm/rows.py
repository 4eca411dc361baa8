"""Column expressions and DataFrame transformations shared by the corpus operators. None runs Python on executors."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstrata import tuning

# Split words on ASCII whitespace only, matching ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MIN_BUCKET_BITS, _MAX_BUCKET_BITS = 8, 16


def document_id() -> Column:
    """Return ``doc_id`` cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def document_text() -> Column:
    """Return ``text``, replacing nulls with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def hash_to_uniform(column: str) -> Column:
    """Hash a column to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(column), 11) / 2.0**53


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def filter_by_computed_value(
    df: DataFrame, value: Column, predicate: Callable[[Column], Column]
) -> DataFrame:
    """Filter rows by applying ``predicate`` to the expensive expression ``value``, preserving the input columns."""
    temp_col = get_unused_column_name(df, "judged")
    return (
        df.withColumn(temp_col, value).filter(predicate(F.col(temp_col))).drop(temp_col)
    )


def row_key(*content_cols: str) -> Column:
    """Build a compact, non-null key that distinguishes rows with the same ``doc_id`` by hashing ``content_cols``."""
    return F.struct(
        document_id(),
        *[F.xxhash64(name).alias(f"{name}_hash") for name in content_cols],
    )


def replicate_rows(df: DataFrame, key: Column, counts_df: DataFrame) -> DataFrame:
    """Repeat each row by the ``times`` value for its ``key`` in ``counts_df``, dropping unmatched rows.

    Rows are first deduplicated by key, using a hash of their columns as the tiebreaker. Both tables grow
    with the corpus, so neither is broadcast.
    """
    key_col, times_col, ordinal_col = (
        get_unused_column_name(df, name) for name in ("key", "times", "number")
    )
    dedup_window = Window.partitionBy(key_col).orderBy(ordinal_col)
    # Cast up front so the join reuses the window's partitioning and the text is shuffled only once.
    key = key.cast(counts_df.schema["key"].dataType)
    keyed_df = df.withColumns(
        {key_col: key, ordinal_col: F.xxhash64(F.struct("*").cast("string"))}
    )
    return (
        keyed_df.withColumn(ordinal_col, F.row_number().over(dedup_window))
        .filter(F.col(ordinal_col) == 1)
        .join(
            counts_df.filter(F.col("times") > 0)
            .select("key", "times")
            .toDF(key_col, times_col)
            .hint("merge"),
            key_col,
        )
        .withColumn(ordinal_col, F.explode(F.sequence(F.lit(1), times_col)))
        .drop(key_col, times_col, ordinal_col)
    )


def with_prefix_sum(
    df: DataFrame,
    key_col: str,
    order_cols: Sequence[str],
    amount: Column,
    output_col: str,
    per_key: DataFrame | None = None,
) -> DataFrame:
    """Add the exclusive prefix sum of ``amount`` for each non-null key in ``key_col``, and join ``per_key`` if given.

    ``order_cols`` must start with a 64-bit hash. Its leading bits split each key into evenly sized buckets, and
    only the bucket totals go to a single task, which avoids skew from hot keys. ``df`` is scanned three times.
    """
    required_bits = (df.count() // tuning.block_rows(df.sparkSession)).bit_length()
    bucket_bits = min(max(required_bits, _MIN_BUCKET_BITS), _MAX_BUCKET_BITS)
    bucketed_df = df.withColumn(
        "_bucket", F.shiftright(order_cols[0], 64 - bucket_bits)
    )
    bucket_window = Window.partitionBy(key_col).orderBy("_bucket")
    row_window = (
        Window.partitionBy(key_col, "_bucket")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets_df = (
        bucketed_df.groupBy(key_col, "_bucket")
        .agg(F.sum(amount).alias("_sum"))
        .select(
            key_col,
            "_bucket",
            (F.sum("_sum").over(bucket_window) - F.col("_sum")).alias("_carried"),
        )
    )
    return (
        bucketed_df.withColumn(output_col, F.sum(amount).over(row_window) - amount)
        .join(
            offsets_df if per_key is None else offsets_df.join(per_key, key_col),
            [key_col, "_bucket"],
        )
        .withColumn(output_col, F.col(output_col) + F.col("_carried"))
        .drop("_bucket", "_carried")
    )
