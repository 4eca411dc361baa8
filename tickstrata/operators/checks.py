"""Declarative data quality checks for any table. Null values fail only the ``not_null`` check."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstrata.sources.literal import literal_table
from tickstrata.sources.scratch import materialize


@dataclass(frozen=True)
class Check:
    """A named data quality check. If ``severity`` is ``warn``, failures are reported but non-blocking."""

    name: str
    severity: str = field(default="fail", kw_only=True)

    def status(self, failure_count: int) -> str:
        """Return ``pass``, ``warn`` or ``fail`` for the given failure count."""
        return self.severity if failure_count else "pass"


@dataclass(frozen=True)
class RowCheck(Check):
    """Counts one failure for each row where ``condition`` is false."""

    condition: Column

    @property
    def failures(self) -> Column:
        """The aggregate expression that counts failures."""
        return F.count_if(~self.condition)


@dataclass(frozen=True)
class RecencyCheck(Check):
    """Counts one failure if the latest ``column`` value is more than ``max_age`` before ``as_of``.

    An empty table passes.
    """

    column: str
    max_age: timedelta
    as_of: datetime

    @property
    def failures(self) -> Column:
        """The aggregate expression that counts failures."""
        return (
            F.when(F.max(self.column) < F.lit(self.as_of - self.max_age), 1)
            .otherwise(0)
            .cast("bigint")
        )


@dataclass(frozen=True)
class FreshnessCheck(Check):
    """Warns if the latest ``column`` value is older than ``warn_after``, and fails if older than ``fail_after``.

    Age is measured relative to ``as_of``. An empty table fails.
    """

    column: str
    warn_after: timedelta
    fail_after: timedelta
    as_of: datetime

    @property
    def failures(self) -> Column:
        """The aggregate expression that counts exceeded thresholds."""
        latest = F.max(self.column)
        should_fail = latest.isNull() | (latest < F.lit(self.as_of - self.fail_after))
        return (
            F.when(should_fail, 2)
            .when(latest < F.lit(self.as_of - self.warn_after), 1)
            .otherwise(0)
            .cast("bigint")
        )

    def status(self, failure_count: int) -> str:
        return ("pass", "warn", self.severity)[failure_count]


@dataclass(frozen=True)
class UniqueCheck(Check):
    """Counts one failure for each non-null value of ``column`` that has duplicates."""

    column: str

    def offenders(self, df: DataFrame) -> DataFrame:
        """Return the duplicated values of ``column``, each with a ``failures`` count of 1."""
        return (
            _count_values(df, self.column)
            .filter(F.col("_rows") > 1)
            .withColumn("failures", F.lit(1))
        )


@dataclass(frozen=True)
class AcceptedValuesCheck(Check):
    """Counts one failure for each row whose ``column`` is not in the single-column lookup table ``values``."""

    column: str
    values: DataFrame

    def offenders(self, df: DataFrame) -> DataFrame:
        """Return the values of ``column`` missing from the lookup table, with their row counts as ``failures``."""
        unmatched_df = _count_values(df, self.column).join(
            self.values.toDF(self.column), self.column, "left_anti"
        )
        return unmatched_df.withColumn("failures", F.col("_rows"))


# Checks evaluated on a column's distinct values rather than on a single row or aggregate.
ValueCheck = UniqueCheck | AcceptedValuesCheck


def not_null(name: str, column: str) -> RowCheck:
    """Build a check that ``column`` contains no nulls."""
    return RowCheck(name, F.col(column).isNotNull())


def accepted_values(name: str, column: str, values: Sequence[object]) -> RowCheck:
    """Build a check that every non-null value of ``column`` exactly matches one of ``values``."""
    if isinstance(values, str):
        raise TypeError("values must be a list")
    return RowCheck(name, F.isnull(column) | F.col(column).isin(*values))


def between(
    name: str, column: str, low: float | None = None, high: float | None = None
) -> RowCheck:
    """Build a range check on ``column``. Both bounds are inclusive and optional, and NaN fails."""
    meets_lower_bound = F.lit(True) if low is None else F.col(column) >= low
    meets_upper_bound = F.lit(True) if high is None else F.col(column) <= high
    return RowCheck(name, meets_lower_bound & meets_upper_bound & ~F.isnan(column))


def expression_is_true(name: str, condition: str) -> RowCheck:
    """Build a check from a SQL predicate over any of the row's columns."""
    return RowCheck(name, F.expr(condition))


@dataclass(frozen=True)
class CheckReport:
    """The failure count and status of each check."""

    failures: dict[str, int]
    statuses: dict[str, str]

    @property
    def failed(self) -> list[str]:
        """The names of the failed checks, excluding warnings."""
        return [name for name, status in self.statuses.items() if status == "fail"]

    @property
    def passed(self) -> bool:
        """True if no check failed."""
        return not self.failed

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per check, containing its name, failure count and status."""
        rows = [
            (name, count, self.statuses[name]) for name, count in self.failures.items()
        ]
        return literal_table(
            spark, rows, "check_name string, failures bigint, status string"
        )


def count_failures(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Build a single query that counts the failures of one or more checks.

    The query needs one scan, plus a single-column shuffle for each ``ValueCheck``.
    """

    def count_value_failures(check: ValueCheck) -> DataFrame:
        total = F.coalesce(F.sum("failures"), F.lit(0))
        return check.offenders(df).agg(
            F.lit(check.name).alias("check_name"), total.alias("failures")
        )

    result_dfs = [
        count_value_failures(check) for check in checks if isinstance(check, ValueCheck)
    ]
    agg_exprs = [
        check.failures.alias(check.name)
        for check in checks
        if not isinstance(check, ValueCheck)
    ]
    if agg_exprs:
        result_dfs.append(
            df.agg(*agg_exprs).unpivot([], None, "check_name", "failures")
        )
    return reduce(DataFrame.union, result_dfs)


def run_checks(df: DataFrame, checks: Sequence[Check]) -> CheckReport:
    """Run all checks without stopping at the first failure, and return a report."""
    if len({check.name for check in checks}) != len(checks):
        raise ValueError("checks need distinct names")
    counts_by_name = dict(count_failures(df, checks).collect()) if checks else {}
    failures = {check.name: counts_by_name[check.name] for check in checks}
    return CheckReport(
        failures,
        {check.name: check.status(counts_by_name[check.name]) for check in checks},
    )


def get_passing_rows(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return the rows that pass every ``RowCheck`` and ``AcceptedValuesCheck``. Warnings do not filter rows."""
    for check in checks:
        if check.severity == "fail" and isinstance(check, RowCheck):
            df = df.filter(F.coalesce(check.condition, F.lit(True)))
        elif check.severity == "fail" and isinstance(check, AcceptedValuesCheck):
            lookup_df = (
                check.values.toDF(check.column)
                .distinct()
                .withColumn("_listed", F.lit(True))
            )
            joined_df = df.join(lookup_df, check.column, "left")
            df = joined_df.filter(F.isnull(check.column) | F.col("_listed")).select(
                *df.columns
            )
    return df


def get_failing_rows(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return each row once per ``RowCheck`` or ``ValueCheck`` it fails, with the check in ``check_name``."""
    failed_names = [
        F.when(~check.condition, check.name)
        for check in checks
        if isinstance(check, RowCheck)
    ]
    failing_df = df.withColumn(
        "check_name", F.explode(F.array(*failed_names).cast("array<string>"))
    ).dropna(subset="check_name")
    for check in checks:
        if isinstance(check, ValueCheck):
            violations_df = df.join(
                materialize(check.offenders(df).select(check.column)),
                check.column,
                "left_semi",
            )
            failing_df = failing_df.unionByName(
                violations_df.withColumn("check_name", F.lit(check.name))
            )
    return failing_df


def _count_values(df: DataFrame, column: str) -> DataFrame:
    return (
        df.filter(F.isnotnull(column)).groupBy(column).agg(F.count("*").alias("_rows"))
    )
