"""Parquet tables with upsert support, since plain Spark cannot run ``MERGE INTO`` on them.

Changes are copy-on-write Spark jobs: a semi-join finds the files containing affected rows, only those
are rewritten, and the manifest commits the result. Shuffle and write volume scale with the size of the
change, not of the table.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickstrata import tuning
from tickstrata.operators.matching import (
    KeyBatch,
    estimate_row_bytes,
    semi_join,
    anti_join,
)
from tickstrata.sources.days import DayFilter, days_in
from tickstrata.sources.manifest import Manifest, Step, Version
from tickstrata.sources.scratch import materialize, scratch_scope

_DAY = "_day"
_FILE = "_file"


class Change(NamedTuple):
    """The ``paths`` of a table's next version and the rows it removes and adds. ``None`` means no rows."""

    paths: Sequence[str]
    removed: DataFrame | None = None
    added: DataFrame | None = None


class Observer:
    """Base class for commit hooks that keep derived state in sync with a table."""

    def before_commit(self, base: Version, change: Change) -> None:
        """Called once the files for a change to ``base`` are written. The commit may still fail."""

    def after_commit(self, table: Table) -> None:
        """Called after a new table version is committed."""


class Table:
    """A versioned Parquet table. Every change is atomic, and one with a ``step`` is applied at most once.

    ``day`` computes each row's date. Files are clustered by it, with large days split across files. The date
    is stored with the rows, so reads filtered by ``days`` can skip row groups using Parquet statistics.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        day: Column | None = None,
        observers: Sequence[Observer] = (),
    ) -> None:
        self.spark = spark
        self.location = location
        self.day = day
        self.observers = list(observers)
        self.manifest = Manifest(spark, location)

    def exists(self) -> bool:
        """Return whether the table has at least one committed version."""
        return self.manifest.current().number > 0

    def has_applied(self, step: Step) -> bool:
        """Return whether ``step`` has already been committed to the table."""
        return self.manifest.current().includes(step)

    def read(self, days: DayFilter | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered by ``days``. Later changes do not affect the result."""
        version = self.manifest.current()
        if not version.number:
            raise FileNotFoundError(f"no table at {self.location}")
        return self._located(version, version.paths, days).drop(_FILE)

    def last_written(self) -> DataFrame:
        """Return the rows added by the latest ``replace``, ``append``, ``upsert`` or ``replace_days``."""
        version = self.manifest.current()
        return self._scan(version, version.paths[-1:])

    def greatest(self, column: str) -> object | None:
        """Return the maximum of ``column``, or ``None`` if the table is missing or the column has no values.

        The latest write is scanned first, so Parquet statistics can skip older row groups with no greater value.
        """

        def get_max(df: DataFrame) -> object | None:
            return df.agg(F.max(column)).toArrow()[0][0].as_py()

        version = self.manifest.current()
        recent_max = (
            get_max(self._scan(version, version.paths[-1:])) if version.paths else None
        )
        if len(version.paths) < 2:
            return recent_max
        older_df = self._scan(version, version.paths[:-1])
        older_max = get_max(
            older_df
            if recent_max is None
            else older_df.filter(F.col(column) > recent_max)
        )
        return recent_max if older_max is None else older_max

    def adopt(self, source_df: DataFrame) -> None:
        """Initialize the table as a shallow clone of ``source_df``, which must be a plain read of Parquet files.

        The source files are never modified: later changes write replacement files in the table's own location.
        """
        self._commit(
            self.manifest.current(),
            Change(sorted(map(unquote, source_df.inputFiles()))),
            source_df.schema,
        )

    def replace(self, rows: DataFrame, step: Step | None = None) -> None:
        """Create or overwrite the table with ``rows``."""
        base = self.manifest.current()
        if base.includes(step):
            self._notify()
        else:
            path, added_df = self._write(rows)
            removed_df = (
                self._scan(base, base.paths) if base.paths and self.observers else None
            )
            self._commit(base, Change([path], removed_df, added_df), rows.schema, step)

    def compact(self) -> None:
        """Rewrite the table into well-sized files in its own location, after many small changes or :meth:`adopt`."""
        self._commit(self.manifest.current(), Change([self._write(self.read()).path]))

    def clear(self) -> None:
        """Truncate the table, keeping its schema."""
        self.replace(self.read().limit(0))

    def append(self, rows: DataFrame, step: Step | None = None) -> None:
        """Append ``rows``. Like the methods below that add rows, this creates the table if it does not exist."""

        def prepare_change(base: Version) -> Change:
            path, added_df = self._write(rows)
            return Change([*base.paths, path], added=added_df)

        self._change(rows, step, prepare_change)

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        *,
        deletes: DataFrame | None = None,
        days: DayFilter | None = None,
        step: Step | None = None,
    ) -> None:
        """Update existing rows that match on ``key``, insert the rest and delete the keys in ``deletes``.

        Duplicate incoming keys raise an error. Pass ``days`` to prune the scan when all matches fall within them.
        """

        def prepare_change(base: Version) -> Change:
            path, added_df = self._write(rows)
            keys_df = (
                added_df.select(*key)
                if deletes is None
                else added_df.select(*key).union(deletes.select(*key))
            )
            target_df = self._located(base, base.paths, days).select(*key, _FILE)
            paths, removed_df = self._remove(
                base,
                materialize(KeyBatch(keys_df, key, unique=True).find_in(target_df)),
                key,
            )
            return Change([*paths, path], removed_df, added_df)

        self._change(rows, step, prepare_change)

    def upsert_newer(
        self,
        rows: DataFrame,
        key: Sequence[str],
        time_col: str,
        gone: Column | None = None,
    ) -> None:
        """Upsert rows that are new or have a later ``time_col`` than the existing row, regardless of arrival order.

        Rows matching ``gone`` are delete markers: they remove an older row and are not stored themselves.
        """

        def drop_delete_markers(df: DataFrame) -> DataFrame:
            return df if gone is None else df.filter(~gone)

        def prepare_change(base: Version) -> Change:
            staged_df = materialize(rows)
            is_newer = F.col("_offered") > F.col(time_col)
            source_keys = KeyBatch(
                staged_df.select(*key, F.col(time_col).alias("_offered")), key
            )
            matched_df = materialize(
                source_keys.find_in(
                    self._located(base, base.paths).select(*key, time_col, _FILE),
                    "inner",
                )
            )
            path, added_df = self._write(
                drop_delete_markers(
                    anti_join(staged_df, matched_df.filter(~is_newer), key)
                )
            )
            paths, removed_df = self._remove(base, matched_df.filter(is_newer), key)
            return Change([*paths, path], removed_df, added_df)

        self._change(drop_delete_markers(rows), None, prepare_change)

    def fold(
        self,
        rows: DataFrame,
        key: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        *,
        days: DayFilter | None = None,
        step: Step | None = None,
    ) -> None:
        """Merge partial aggregates into the table on ``key``, within ``days`` (by default, the dates in ``rows``).

        ``combine`` reduces the union of existing and incoming rows, and must leave unmatched rows unchanged.
        """

        def prepare_change(base: Version) -> Change:
            staged_df = materialize(rows)
            day_filter = (
                days_in(staged_df, self.day)
                if days is None and self.day is not None
                else days
            )
            unchanged_paths, affected_paths = self._split(
                base,
                _files(
                    semi_join(
                        self._located(base, base.paths, day_filter), staged_df, key
                    )
                ),
            )
            removed_df = self._scan(base, affected_paths)
            path, added_df = self._write(combine(removed_df.unionByName(staged_df)))
            return Change([*unchanged_paths, path], removed_df, added_df)

        self._change(rows, step, prepare_change)

    def replace_days(self, rows: DataFrame, days: DayFilter) -> None:
        """Overwrite the dates selected by ``days`` with ``rows``, ignoring incoming rows for other dates."""
        in_selected_days = days(self.day)

        def prepare_change(base: Version) -> Change:
            paths, removed_df = self._remove_where(base, in_selected_days, days)
            path, added_df = self._write(rows.filter(in_selected_days))
            return Change([*paths, path], removed_df, added_df)

        self._change(rows.filter(in_selected_days), None, prepare_change)

    def delete_where(self, condition: Column) -> None:
        """Delete the rows matching ``condition``. Nothing is written if no rows match."""
        base = self.manifest.current()
        paths, removed_df = (
            self._remove_where(base, condition) if base.paths else ([], None)
        )
        if removed_df is None:
            self._notify()
        else:
            self._commit(base, Change(paths, removed_df))

    def _change(
        self,
        rows: DataFrame,
        step: Step | None,
        prepare_change: Callable[[Version], Change],
    ) -> None:
        base = self.manifest.current()
        if not base.number:
            self.replace(rows, step)
        elif base.includes(step):
            self._notify()
        else:
            table_schema = StructType.fromJson(base.schema)
            if _column_types(table_schema) != _column_types(rows.schema):
                raise ValueError(
                    f"{self.location} holds {table_schema.simpleString()}, not {rows.schema.simpleString()}"
                )
            with scratch_scope():
                self._commit(base, prepare_change(base), step=step)

    def _commit(
        self,
        base: Version,
        change: Change,
        schema: StructType | None = None,
        step: Step | None = None,
    ) -> None:
        for observer in self.observers:
            observer.before_commit(base, change)
        self.manifest.publish(base, change.paths, schema and schema.jsonValue(), step)
        self._notify()

    def _notify(self) -> None:
        """Also due when a change is found to be done already: its run may have stopped right after the commit."""
        for observer in self.observers:
            observer.after_commit(self)

    def _write(self, rows: DataFrame, clustered: bool = False) -> _WriteResult:
        """Write a new data folder. Set ``clustered`` to skip the shuffle for rows that retain the table's layout."""
        output_df = rows if self.day is None else rows.withColumn(_DAY, self.day)
        if not clustered:
            output_df = (
                output_df.hint("rebalance")
                if self.day is None
                else _cluster_by_day(output_df)
            )
        path = self.manifest.new_path()
        output_df.write.parquet(self.manifest.resolve(path))
        return _WriteResult(
            path,
            self.spark.read.schema(rows.schema).parquet(self.manifest.resolve(path)),
        )

    def _scan(self, version: Version, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(version.schema)).parquet(
            *map(self.manifest.resolve, paths)
        )

    def _located(
        self, version: Version, paths: Sequence[str], days: DayFilter | None = None
    ) -> DataFrame:
        """Read ``paths``, adding a column with each row's source folder and file name."""
        schema = StructType.fromJson(version.schema).add(_DAY, "date")
        df = self.spark.read.schema(schema).parquet(*map(self.manifest.resolve, paths))
        if days is not None:
            # Only the first filter can be pushed down to Parquet. The second covers adopted files, which lack _DAY.
            df = df.filter(days(F.col(_DAY)) | F.isnull(_DAY)).filter(days(self.day))
        return df.withColumn(
            _FILE, F.substring_index("_metadata.file_path", "/", -2)
        ).drop(_DAY)

    def _split(
        self, base: Version, files: Collection[str]
    ) -> tuple[list[str], list[str]]:
        """Split ``base.paths`` into unchanged paths and those of ``files``, expanding only the affected folders."""
        affected_files = set(map(unquote, files))
        affected_folders = {file.split("/")[0] for file in affected_files}.intersection(
            base.paths
        )
        paths = [path for path in base.paths if path not in affected_folders]
        paths += [
            f"{folder}/{name}"
            for folder in sorted(affected_folders)
            for name in self.manifest.data.names(folder)
        ]
        affected_paths = {
            path for path in paths if "/".join(path.split("/")[-2:]) in affected_files
        }
        return [path for path in paths if path not in affected_paths], sorted(
            affected_paths
        )

    def _remove(
        self, base: Version, matched_df: DataFrame, key: Sequence[str]
    ) -> tuple[list[str], DataFrame | None]:
        """Rewrite the affected files without the rows in ``matched_df``. Return the updated paths and removed rows."""
        key_bytes_by_file = dict(
            matched_df.groupBy(_FILE).agg(F.sum(estimate_row_bytes(key))).collect()
        )
        unchanged_paths, affected_paths = self._split(base, key_bytes_by_file)
        if not affected_paths:
            return unchanged_paths, None
        can_broadcast = sum(key_bytes_by_file.values()) <= tuning.broadcast_bytes(
            self.spark
        )
        target_df = self._scan(base, affected_paths)
        keys_df = F.broadcast(matched_df) if can_broadcast else matched_df
        return [
            *unchanged_paths,
            self._write(
                anti_join(target_df, keys_df, key), clustered=can_broadcast
            ).path,
        ], semi_join(target_df, keys_df, key)

    def _remove_where(
        self, base: Version, condition: Column, days: DayFilter | None = None
    ) -> tuple[list[str], DataFrame | None]:
        """Like :meth:`_remove`, but for the rows matching ``condition``."""
        unchanged_paths, affected_paths = self._split(
            base, _files(self._located(base, base.paths, days).filter(condition))
        )
        if not affected_paths:
            return unchanged_paths, None
        target_df = self._scan(base, affected_paths)
        write_result = self._write(
            target_df.filter(~condition.eqNullSafe(True)), clustered=True
        )
        return [*unchanged_paths, write_result.path], target_df.filter(condition)


class _WriteResult(NamedTuple):
    path: str
    rows: DataFrame


def _cluster_by_day(rows: DataFrame) -> DataFrame:
    return rows.hint("rebalance", _DAY).sortWithinPartitions(_DAY)


def _files(located: DataFrame) -> list[str]:
    """Return the distinct source files. Only file names are collected to the driver, never keys or rows."""
    return [file for (file,) in located.select(_FILE).distinct().collect()]


def _column_types(schema: StructType) -> dict[str, str]:
    return {column.name: column.dataType.simpleString() for column in schema}
