"""Skew detection and salting for keys with too many rows for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstrata import tuning
from tickstrata.operators.matching import Lookup

SALT = "_piece"
# Splits grow beyond the configured size rather than exceed this count, which keeps every list of splits bounded.
MAX_PIECES = 65_536


class GroupStats:
    """Size statistics for ``rows`` grouped by non-null ``keys``, computed in one pass over the key columns.

    ``largest`` is the row count of the largest group. Groups with more than ``piece_size`` rows need splitting.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        self._rows, self._keys = rows, list(keys)
        self._sizes = rows.groupBy(*keys).agg(F.count("*").alias("_rows"))
        max_group_rows, total_rows = self._sizes.agg(
            F.max("_rows"), F.sum("_rows")
        ).collect()[0]
        self.largest = max_group_rows or 0
        self.piece_size = max(
            tuning.block_rows(rows.sparkSession), (total_rows or 0) // MAX_PIECES
        )

    @property
    def any_hot(self) -> bool:
        """Whether any group is too large for one task."""
        return self.largest > self.piece_size

    def salted(self, partners: DataFrame, row_id: str) -> tuple[DataFrame, DataFrame]:
        """Add a ``SALT`` column to both sides of a join. ``partners`` must have a bounded number of rows per key.

        A hot key's rows are hashed by ``row_id`` into a number of salts proportional to its row count, and its
        rows in ``partners`` are replicated for each salt. Other keys get one salt and are not replicated.
        """
        if not self.any_hot:
            return self._rows.withColumn(SALT, F.lit(0)), partners.withColumn(
                SALT, F.lit(0)
            )
        required_salts = F.ceil(F.col("_rows") / self.piece_size).cast("int")
        hot_keys = Lookup(
            self._sizes.filter(required_salts > 1).select(
                *self._keys, required_salts.alias("_salts")
            ),
            self._keys,
        )
        num_salts = F.coalesce("_salts", F.lit(1))
        salted_df = hot_keys.join_to(self._rows, row_id, "left").withColumn(
            SALT, F.pmod(F.hash(row_id), num_salts)
        )
        all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
        replicated_df = hot_keys.join_to(partners, self._keys[0], "left").withColumn(
            SALT, all_salts
        )
        return salted_df.drop("_salts"), replicated_df.drop("_salts")


def salted_join(
    rows: DataFrame,
    partners: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows``, which may be arbitrarily skewed, to ``partners``, which has few rows per key.

    ``rows`` is read more than once; materialize it if it is expensive to compute. If any key is hot, a sort-merge
    join is used and only the hot keys are broadcast: a hint on ``partners`` does not propagate past the salt
    lookup join, so Spark could otherwise broadcast either side.
    """
    group_stats = GroupStats(rows, keys)
    salted_df, replicated_df = group_stats.salted(partners, row_id)
    return salted_df.join(
        replicated_df.hint("merge") if group_stats.any_hot else replicated_df,
        [*keys, SALT],
        how,
    ).drop(SALT)
