"""Null-safe joins that tolerate heavily skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstrata import tuning
from tickstrata.sources.scratch import materialize

SALTS = 64
# Hash table overhead per row, on top of the row's values.
_ROW_OVERHEAD_BYTES = 64
# The Bloom filter is a table of 64-bit words: broadcast size per word, and number of bits set per key.
_FILTER_WORD_BYTES, _BITS_PER_KEY = 32, 3
_MIN_FILTER_WORDS = 4096


def estimate_row_bytes(columns: Sequence[str]) -> Column:
    """Estimate the in-memory size of a broadcast row of ``columns``. Compressed size is a poor proxy for this."""
    return (
        F.octet_length(F.struct(*columns).cast("string"))
        + 8 * len(columns)
        + _ROW_OVERHEAD_BYTES
    )


def _join_on_key(
    rows: DataFrame, right_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {name: f"_other_{name}" for name in key}
    join_condition = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return rows.join(
        right_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def semi_join(rows: DataFrame, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose ``key`` has a null-safe match in ``keys_df``."""
    return _join_on_key(rows, keys_df.select(*key), key, "left_semi")


def anti_join(rows: DataFrame, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose ``key`` has no null-safe match in ``keys_df``."""
    return _join_on_key(rows, keys_df.select(*key), key, "left_anti")


class Lookup:
    """A materialized lookup table with one row per key, for joining to a much larger table.

    The lookup is broadcast if its measured size is within ``tuning.broadcast_bytes``, which avoids shuffling
    the large side. Otherwise the join is salted to distribute hot keys across tasks.
    """

    def __init__(self, rows: DataFrame, key: Sequence[str]) -> None:
        self.key = list(key)
        self.rows = materialize(rows)
        self.bytes = (
            self.rows.agg(F.sum(estimate_row_bytes(rows.columns))).collect()[0][0] or 0
        )

    def join_to(
        self, large_df: DataFrame, salt_by: str, how: str = "inner"
    ) -> DataFrame:
        """Join with ``large_df`` on the left, deriving any salt from ``salt_by``, which should vary within a key."""
        if self.bytes <= tuning.broadcast_bytes(large_df.sparkSession):
            return _join_on_key(large_df, F.broadcast(self.rows), self.key, how)
        salted_df = large_df.withColumn("_salt", F.pmod(F.hash(salt_by), F.lit(SALTS)))
        replicated_df = self.rows.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
        )
        return _join_on_key(
            salted_df, replicated_df.hint("merge"), [*self.key, "_salt"], how
        ).drop("_salt")


class KeyBatch:
    """A batch of rows to look up by key in a much larger table, at a cost that scales with the batch size.

    If the first key column is a string, its min/max range is pushed down to the table scan. The batch is
    broadcast if its measured size is within ``tuning.broadcast_bytes``. Otherwise a Bloom filter sized to that
    limit is broadcast, and only the table rows that pass it are shuffled. ``rows`` is read several times.

    With ``unique``, only the key columns are kept and the lookup fails if the batch has duplicate keys.
    """

    def __init__(
        self, rows: DataFrame, key: Sequence[str], unique: bool = False
    ) -> None:
        self._rows = _assert_unique_keys(rows, key) if unique else rows
        self._key = list(key)
        first_key = F.col(key[0])
        self._in_range = F.lit(True)
        is_string = dict(rows.dtypes)[key[0]] == "string"
        bound_exprs = [
            agg_fn(first_key).cast("binary") for agg_fn in (F.min, F.max) if is_string
        ]
        size_bytes, has_null, *bounds = rows.agg(
            F.sum(estimate_row_bytes(rows.columns)),
            F.some(first_key.isNull()),
            *bound_exprs,
        ).first()
        self._is_small = (size_bytes or 0) <= tuning.broadcast_bytes(rows.sparkSession)
        if is_string:
            self._in_range = first_key.between(
                *[F.lit(bound).cast("string") for bound in bounds]
            )
        if has_null:
            self._in_range |= first_key.isNull()

    def find_in(self, large_df: DataFrame, how: str = "left_semi") -> DataFrame:
        """Return the rows of ``large_df`` that match a batch key. ``how="inner"`` adds the batch's other columns."""
        candidates_df = large_df.filter(self._in_range)
        if self._is_small:
            return _join_on_key(candidates_df, F.broadcast(self._rows), self._key, how)
        # Use an inner join, because Spark would push a semi-join below the Bloom filter.
        batch_df = (
            self._rows.select(*self._key).distinct()
            if how == "left_semi"
            else self._rows
        )
        return _join_on_key(
            self._through_bloom_filter(candidates_df), batch_df, self._key, "inner"
        )

    def _through_bloom_filter(self, large_df: DataFrame) -> DataFrame:
        num_words = max(
            tuning.broadcast_bytes(large_df.sparkSession) // _FILTER_WORD_BYTES,
            _MIN_FILTER_WORDS,
        )
        key_hash = F.xxhash64(*self._key)
        bit_positions = [
            F.shiftrightunsigned(key_hash, 58 - 6 * i).bitwiseAND(63).cast("int")
            for i in range(_BITS_PER_KEY)
        ]
        bit_masks = [
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
            for position in bit_positions
        ]
        bloom_cols = {
            "_word": F.pmod(key_hash, F.lit(num_words)),
            "_bits": reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks),
        }
        bloom_df = (
            self._rows.withColumns(bloom_cols)
            .groupBy("_word")
            .agg(F.bit_or("_bits").alias("_set"))
        )
        probed_df = large_df.withColumns(bloom_cols).join(
            F.broadcast(bloom_df), "_word"
        )
        return probed_df.filter(
            F.col("_set").bitwiseAND(F.col("_bits")) == F.col("_bits")
        ).drop(*bloom_cols, "_set")


def _assert_unique_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    error_message = F.concat(
        F.lit("more than one incoming row for key "), F.to_json(F.struct(*key))
    )
    key_counts_df = rows.groupBy(*key).agg(F.count("*").alias("_rows"))
    return key_counts_df.filter(
        F.assert_true(F.col("_rows") == 1, error_message).isNull()
    ).select(*key)
