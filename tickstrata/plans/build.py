"""The scheduled build pipeline: source check, silver, silver checks, gold and gold checks."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tickstrata.operators.checks import (
    Check,
    FreshnessCheck,
    RecencyCheck,
    get_failing_rows,
    run_checks,
)
from tickstrata.plans.check_file import load_checks
from tickstrata.plans.expectations import Expectations, build_expectations
from tickstrata.plans.gold import run_gold
from tickstrata.plans.silver import run_silver, silver_scope
from tickstrata.sources.literal import literal_table
from tickstrata.sources.streams import StreamSource
from tickstrata.sources.table import Table
from tickstrata.sources.warehouse import SILVER_KEY, Warehouse
from tickstrata.streaming.ingest import run_bronze


class StageResult(NamedTuple):
    """A stage's status (pass, fail or skipped), with its number of rows written or failed checks."""

    status: str
    row_count: int | None = None
    failed_checks: int | None = None


class CheckResult(NamedTuple):
    """A check's failure count and status (pass, warn, fail or skipped). Skipped checks have no count."""

    failures: int | None = None
    status: str = "skipped"


@dataclass(frozen=True)
class BuildResult:
    """Stage results in execution order, and check results keyed by layer and check name."""

    stages: dict[str, StageResult]
    findings: dict[tuple[str, str], CheckResult]

    @property
    def failed(self) -> bool:
        """Whether a check failed in any stage."""
        return any(
            stage_result.status == "fail" for stage_result in self.stages.values()
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per stage."""
        rows = [(stage, *stage_result) for stage, stage_result in self.stages.items()]
        return literal_table(
            spark,
            rows,
            "stage string, status string, row_count bigint, failed_checks int",
        )

    def findings_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per check."""
        rows = [
            (*check_key, *check_result)
            for check_key, check_result in self.findings.items()
        ]
        return literal_table(
            spark,
            rows,
            "layer string, check_name string, failures bigint, status string",
        )


def resolve_checks(
    warehouse: Warehouse,
    as_of: datetime,
    check_file: str | None = None,
    tables: Mapping[str, DataFrame] | None = None,
) -> Expectations:
    """Load the checks in ``check_file``, which may reference ``tables``, or default to the feed's checks."""
    if check_file is None:
        return build_expectations(silver_scope(warehouse)[0], as_of)
    return load_checks(warehouse.spark, check_file, as_of, tables)


def run_build(
    warehouse: Warehouse,
    as_of: datetime,
    bronze: DataFrame | None = None,
    *,
    check_file: str | None = None,
    tables: Mapping[str, DataFrame] | None = None,
    full_refresh: bool = False,
    screened: bool = False,
    stop_on_failure: bool = True,
) -> BuildResult:
    """Run the stages in order. By default a failed check skips later stages, but writes are not rolled back.

    An invalid ``check_file`` is rejected before anything is written. ``screened`` excludes rows that would fail a
    check from silver. The result of every check that ran is appended to ``audit.check_results``.
    """
    checks_by_layer = resolve_checks(warehouse, as_of, check_file, tables)._asdict()
    screening_checks = checks_by_layer["silver"] if screened else ()
    result = BuildResult(
        {},
        {
            (layer, check.name): CheckResult()
            for layer, checks in checks_by_layer.items()
            for check in checks
        },
    )

    def run_layer_checks(layer: str, df: DataFrame) -> StageResult:
        report = run_checks(df, checks_by_layer[layer])
        for name, failures in report.failures.items():
            result.findings[layer, name] = CheckResult(failures, report.statuses[name])
        return StageResult(
            "pass" if report.passed else "fail", failed_checks=len(report.failed)
        )

    def summarize_write(table: Table) -> StageResult:
        return StageResult("pass", row_count=table.last_written().count())

    source_df = (
        read_bronze_for_checks(warehouse, checks_by_layer["bronze"])
        if bronze is None
        else bronze
    )
    stages: dict[str, Callable[[], StageResult]] = {
        "source_check": lambda: run_layer_checks("bronze", source_df),
        "silver": lambda: summarize_write(
            run_silver(
                warehouse, bronze, full_refresh=full_refresh, screen=screening_checks
            )
        ),
        "silver_checks": lambda: run_layer_checks("silver", warehouse.silver.read()),
        "gold": lambda: summarize_write(run_gold(warehouse, full_refresh=full_refresh)),
        "gold_checks": lambda: run_layer_checks("gold", warehouse.gold.read()),
    }
    try:
        for stage, run_stage in stages.items():
            result.stages[stage] = (
                StageResult("skipped")
                if stop_on_failure and result.failed
                else run_stage()
            )
    finally:
        _write_check_results(warehouse, result, as_of)
    return result


def read_bronze_for_checks(warehouse: Warehouse, checks: Sequence[Check]) -> DataFrame:
    """Read bronze, limited to its latest day if ``checks`` only need the latest ingestion time."""
    bronze = warehouse.bronze
    only_freshness_checks = all(
        isinstance(check, RecencyCheck | FreshnessCheck) and check.column == bronze.time
        for check in checks
    )
    return bronze.last_day() if only_freshness_checks else bronze.read()


def _write_check_results(
    warehouse: Warehouse, result: BuildResult, as_of: datetime
) -> None:
    rows = [
        (name, *check_result, warehouse.table_name(layer), as_of)
        for (layer, name), check_result in result.findings.items()
        if check_result.status != "skipped"
    ]
    if rows:
        schema = "check_name string, failures bigint, status string, table_name string, as_of timestamp"
        warehouse.table("audit", "check_results").append(
            literal_table(warehouse.spark, rows, schema)
        )


def store_silver_failures(
    warehouse: Warehouse, checks: Sequence[Check] | None = None
) -> DataFrame:
    """Write the check name and row key of each silver check failure to ``audit.silver_failures`` for debugging."""
    checks = (
        resolve_checks(warehouse, datetime.now(UTC)).silver
        if checks is None
        else checks
    )
    failures_df = get_failing_rows(warehouse.silver.read(), checks)
    return warehouse.store(
        "audit", "silver_failures", failures_df.select("check_name", *SILVER_KEY)
    )


def run_all_layers(warehouse: Warehouse, source: StreamSource) -> BuildResult:
    """Drain the topic into bronze, then build silver and gold. Checks are recorded but are non-blocking.

    Each layer reads the persisted upstream layer, so a run interrupted between layers can safely be retried.
    """
    run_bronze(warehouse, source)
    return run_build(warehouse, datetime.now(UTC), stop_on_failure=False)
