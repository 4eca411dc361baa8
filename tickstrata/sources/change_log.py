"""An append-only change data capture (CDC) log of a table, for streaming consumers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstrata.sources.files import Folder
from tickstrata.sources.manifest import Version
from tickstrata.sources.table import Change, Observer, Table

NEW_ROW_CHANGE_TYPES = ("insert", "update_after")
_PENDING = "_pending"


class ChangeLog(Observer):
    """Logs each changed row with its ``change_type``, in one folder per table ``version``.

    Entries are staged in a hidden folder before the table commits, named after the change's last data
    path, and moved into the log once the committed version references that path. A failed change is
    therefore never logged, and if a run stops right after the commit, the next run logs its change.
    """

    def __init__(
        self, spark: SparkSession, location: str, row_schema: str, key: Sequence[str]
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, location)
        self._key = list(key)
        self._schema = f"version bigint, change_type string, {row_schema}"

    def read(self) -> DataFrame:
        """Read all log entries as a batch DataFrame."""
        self._folder.make()
        return self._spark.read.schema(self._schema).parquet(
            self._folder.path, recursiveFileLookup=True
        )

    def stream(self) -> DataFrame:
        """Read the log as a stream. All entries of a version arrive in the same micro-batch."""
        self._folder.make()
        return self._spark.readStream.schema(self._schema).parquet(
            self._folder.path, recursiveFileLookup=True
        )

    def before_commit(self, base: Version, change: Change) -> None:
        self._release(base)
        if change.removed is not None or change.added is not None:
            changes_df = compute_changes(change.removed, change.added, self._key)
            versioned_df = changes_df.select(
                F.lit(base.number + 1).cast("bigint").alias("version"), "*"
            )
            versioned_df.write.parquet(
                f"{self._folder.path}/{_PENDING}/{change.paths[-1]}"
            )

    def after_commit(self, table: Table) -> None:
        self._release(table.manifest.current())

    def _release(self, version: Version) -> None:
        for name in set(version.paths[-1:]).intersection(self._folder.names(_PENDING)):
            self._folder.move(f"{_PENDING}/{name}", f"{version.number:012d}")


def compute_changes(
    old_df: DataFrame | None, new_df: DataFrame | None, key: Sequence[str]
) -> DataFrame:
    """Diff ``old_df`` and ``new_df``, returning an insert, a delete or a before/after update pair per changed key."""
    if old_df is None or new_df is None:
        change_type, df = ("insert", new_df) if old_df is None else ("delete", old_df)
        return df.select(F.lit(change_type).alias("change_type"), "*")

    def to_keyed_structs(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            F.struct(*key).alias("key"), F.struct(*new_df.columns).alias(alias)
        )

    def build_entry(side: str, other_side: str, unmatched_type: str) -> Column:
        change_type = F.when(F.isnull(other_side), unmatched_type).otherwise(
            f"update_{side}"
        )
        return F.struct(change_type.alias("change_type"), F.col(side).alias("row"))

    return (
        to_keyed_structs(old_df, "before")
        .join(to_keyed_structs(new_df, "after"), "key", "full")
        .filter(~F.col("before").eqNullSafe(F.col("after")))
        .select(
            F.inline(
                F.array(
                    build_entry("before", "after", "delete"),
                    build_entry("after", "before", "insert"),
                )
            )
        )
        .filter(F.isnotnull("row"))
        .select("change_type", "row.*")
    )
