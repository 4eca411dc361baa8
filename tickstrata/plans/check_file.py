"""Data quality checks declared in a TOML file. See ``config/standard_checks.toml`` for the format."""

from __future__ import annotations

import tomllib
from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tickstrata.operators import checks
from tickstrata.operators.checks import Check
from tickstrata.plans.expectations import Expectations
from tickstrata.sources import schemas
from tickstrata.sources.literal import literal_table

_SCHEMAS = {"bronze": schemas.BRONZE, "silver": schemas.SILVER, "gold": schemas.GOLD}


class CheckFileError(ValueError):
    """Raised when a check file has an invalid reference or is missing a required setting."""


def load_checks(
    spark: SparkSession,
    path: str,
    as_of: datetime,
    tables: Mapping[str, DataFrame] | None = None,
) -> Expectations:
    """Load checks from a file and validate each against its layer's schema, so errors surface before any run.

    A ``listed_in`` check resolves its reference table from ``tables`` first, then from the catalog.
    """
    config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    if unknown_layers := config.keys() - _SCHEMAS.keys():
        raise CheckFileError(f"{path}: unknown layers {sorted(unknown_layers)}")
    factories = _check_factories(spark, as_of, tables or {})
    checks_by_layer = {layer: [] for layer in _SCHEMAS}
    for layer, layer_config in config.items():
        empty_df = literal_table(spark, [], _SCHEMAS[layer])
        for name, settings in layer_config.items():
            try:
                check = _build_check(factories, name, **settings)
                checks.count_failures(empty_df, [check])
            except (AnalysisException, TypeError, ValueError) as error:
                raise CheckFileError(
                    f"{path}: {layer}.{name}: {str(error).strip().splitlines()[0]}"
                ) from error
            checks_by_layer[layer].append(check)
    return Expectations(**checks_by_layer)


def _build_check(
    factories: Mapping[str, Callable[..., Check]],
    name: str,
    /,
    kind: str,
    severity: str = "fail",
    **settings: object,
) -> Check:
    if kind not in factories:
        raise ValueError(
            f"unknown kind of check {kind!r}; there are {', '.join(factories)}"
        )
    if severity not in ("warn", "fail"):
        raise ValueError(f"unknown severity {severity!r}; there are warn and fail")
    return replace(factories[kind](name, **settings), severity=severity)


def _check_factories(
    spark: SparkSession, as_of: datetime, tables: Mapping[str, DataFrame]
) -> dict[str, Callable[..., Check]]:
    def listed_in(name: str, column: str, table: str, field: str) -> Check:
        return checks.AcceptedValuesCheck(
            name,
            column,
            (tables[table] if table in tables else spark.table(table)).select(field),
        )

    def recency(name: str, column: str, fail_after_hours: float) -> Check:
        return checks.RecencyCheck(
            name, column, timedelta(hours=fail_after_hours), as_of
        )

    def freshness(
        name: str, column: str, warn_after_hours: float, fail_after_hours: float
    ) -> Check:
        thresholds = timedelta(hours=warn_after_hours), timedelta(
            hours=fail_after_hours
        )
        return checks.FreshnessCheck(name, column, *thresholds, as_of)

    return {
        "unique": checks.UniqueCheck,
        "not_null": checks.not_null,
        "accepted_values": checks.accepted_values,
        "listed_in": listed_in,
        "between": checks.between,
        "expression": checks.expression_is_true,
        "recency": recency,
        "freshness": freshness,
    }
