"""Publish warehouse layers as documented Spark catalog views, so any tool can query their current rows by name."""

from __future__ import annotations

import re
import tomllib
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickstrata.sources.table import Observer, Table

MOST_SEPARATE_READS = 16


@dataclass(frozen=True)
class CatalogView(Observer):
    """The persistent view ``name`` (``schema.view``), with comments from the ``layer`` section of a TOML file.

    ``schema_location`` is the location used to create the schema if it does not exist yet.
    """

    spark: SparkSession
    name: str
    schema_location: str
    descriptions_file: str
    layer: str

    def after_commit(self, table: Table) -> None:
        version = table.manifest.current()
        if version.number:
            managed_paths = [
                path for path in version.paths if table.manifest.resolve(path) != path
            ]
            names_by_folder = defaultdict(
                list, {table.manifest.data.uri: managed_paths} if managed_paths else {}
            )
            for folder, _, name in (
                path.rpartition("/")
                for path in set(version.paths).difference(managed_paths)
            ):
                names_by_folder[folder].append(name)
            locations = [
                uri
                for folder in sorted(names_by_folder)
                for uri in _locations(folder, names_by_folder[folder])
            ]
            self.publish(locations, StructType.fromJson(version.schema))

    def publish(self, locations: Sequence[str], schema: StructType) -> None:
        """Create or replace the view over the given Parquet paths or globs, using the current descriptions."""
        layer_docs = tomllib.loads(
            Path(self.descriptions_file).read_text(encoding="utf-8")
        ).get(self.layer, {})
        column_docs = layer_docs.get("columns", {})
        columns = ", ".join(
            f"{_quote_identifier(name)}{_comment_clause(column_docs.get(name))}"
            for name in schema.names
        )
        select_list = ", ".join(map(_quote_identifier, schema.names))
        subqueries = [
            f"SELECT {select_list} FROM parquet.{_quote_identifier(location)}"
            for location in locations
        ]
        typed_nulls = ", ".join(
            f"CAST(NULL AS {field.dataType.simpleString()}) {_quote_identifier(field.name)}"
            for field in schema
        )
        query = " UNION ALL ".join(subqueries) or f"SELECT {typed_nulls} WHERE false"
        database, view = map(_quote_identifier, self.name.split("."))
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {database} LOCATION {_quote_literal(self.schema_location)}"
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {database}.{view} ({columns}){_comment_clause(layer_docs.get('description'))} AS {query}"
        )


def describe_by_name(spark: SparkSession, name: str) -> DataFrame:
    """Profile each column of a catalog table: position, row and non-null counts, and table and column comments."""
    description = spark.catalog.getTable(name).description
    column_profiles = [
        F.struct(
            F.lit(column.name).alias("column_name"),
            F.lit(position).alias("position"),
            F.count("*").alias("row_count"),
            F.count(_quote_identifier(column.name)).alias("value_count"),
            F.lit(name).alias("table_name"),
            F.lit(description).cast("string").alias("table_description"),
            F.lit(column.description).cast("string").alias("column_description"),
        )
        for position, column in enumerate(spark.catalog.listColumns(name), start=1)
    ]
    return (
        spark.table(name)
        .agg(F.array(*column_profiles).alias("columns"))
        .select(F.inline("columns"))
    )


def _locations(folder: str, names: Sequence[str]) -> list[str]:
    """Return escaped paths, combined into one glob only if there are many, as Spark logs a warning for every glob."""
    folder, *names = (
        re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", text) for text in (folder, *sorted(names))
    )
    if len(names) > MOST_SEPARATE_READS:
        return [f"{folder}/{{{','.join(names)}}}"]
    return [f"{folder}/{name}" for name in names]


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    """Quote ``text`` as a SQL literal. ``$`` is also escaped to prevent Spark's ``${...}`` variable substitution."""
    return "'" + re.sub(r"[\\'$]", lambda match: f"\\u{ord(match[0]):04x}", text) + "'"


def _comment_clause(text: str | None) -> str:
    return f" COMMENT {_quote_literal(text)}" if text else ""
