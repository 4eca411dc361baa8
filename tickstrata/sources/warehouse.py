"""Table locations and naming conventions for each environment."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstrata import config
from tickstrata.feed import DEFAULT_FEED, Feed
from tickstrata.sources import schemas
from tickstrata.sources.change_log import ChangeLog
from tickstrata.sources.files import Folder
from tickstrata.sources.scratch import scratch_folder
from tickstrata.sources.streams import LandingTable
from tickstrata.sources.table import Table
from tickstrata.sources.views import CatalogView

ENVIRONMENTS = ("dev", "test", "prd")
DEFAULT_ENVIRONMENT = "dev"
DEFAULT_SCHEMA = "default"
LAYERS = ("bronze", "silver", "gold", "audit", "reports", "models", "sandbox")
PRICES = "prices"
SILVER_KEY = ["primary_key"]


def schema_name(layer: str | None) -> str:
    """Return the trimmed layer name, or the default schema for ``None``. The default is never used as a prefix."""
    return DEFAULT_SCHEMA if layer is None else layer.strip()


@dataclass(frozen=True)
class Warehouse:
    """The tables of one environment, stored at ``<root>/<environment>/<layer>/<name>``.

    Every change to bronze, silver or gold refreshes that layer's Spark catalog view, with comments from the
    ``descriptions`` file. ``catalog_prefix`` namespaces warehouses that share a catalog; ``None`` disables
    publishing. ``logs_changes`` enables the change log for silver.
    """

    spark: SparkSession
    root: str
    environment: str = DEFAULT_ENVIRONMENT
    feed: Feed = DEFAULT_FEED
    catalog_prefix: str | None = ""
    descriptions: str = config.DESCRIPTIONS_PATH
    logs_changes: bool = True

    def __post_init__(self) -> None:
        if self.environment not in ENVIRONMENTS:
            raise ValueError(
                f"environment must be one of {ENVIRONMENTS}, not {self.environment!r}"
            )

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in scratch storage for a one-off run, without catalog views or a change log."""
        return cls(
            spark, scratch_folder(spark).path, catalog_prefix=None, logs_changes=False
        )

    def table_name(self, layer: str | None, name: str = PRICES) -> str:
        """Return a table's fully qualified logical name."""
        return f"{self.environment}.{schema_name(layer)}.{name}"

    def catalog_name(self, layer: str) -> str:
        """Return a layer's view name. Spark's catalog has one schema level, so the schema includes the environment."""
        return f"{self.catalog_prefix or ''}{self.environment}_{schema_name(layer)}.{PRICES}"

    def location(self, layer: str | None, name: str = PRICES) -> str:
        """Return a table's storage path."""
        return f"{self.root}/{self.environment}/{schema_name(layer)}/{name}"

    def folder(self, layer: str) -> Folder:
        """Return the folder containing a layer's tables."""
        return Folder(self.spark, self.location(layer, ""))

    def checkpoint(self, layer: str | None, name: str = PRICES) -> str:
        """Return the checkpoint location of the stream that writes a table."""
        return f"{self.root}/{self.environment}/checkpoints/{schema_name(layer)}/{name}"

    def table(
        self, layer: str | None, name: str = PRICES, day: Column | None = None
    ) -> Table:
        """Return a handle to a table in this environment. The table need not exist yet."""
        return Table(self.spark, self.location(layer, name), day)

    def store(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Create or overwrite a table with ``df`` and read it back."""
        table = self.table(layer, name)
        table.replace(df)
        return table.read()

    @property
    def bronze(self) -> LandingTable:
        """The append-only table of raw deliveries, partitioned by UTC ingestion date."""
        locations = self.location("bronze"), self.checkpoint("bronze")
        return LandingTable(
            self.spark,
            *locations,
            schemas.BRONZE,
            "_ingested_at",
            *self._views("bronze"),
        )

    @property
    def silver(self) -> Table:
        """The silver table, with one row per message and currency, clustered by the quote's local date."""
        change_logs = [self.silver_changes] if self.logs_changes else []
        event_date = F.col("event_time_aest").cast("date")
        return Table(
            self.spark,
            self.location("silver"),
            event_date,
            [*change_logs, *self._views("silver")],
        )

    @property
    def silver_changes(self) -> ChangeLog:
        """The change log of rows inserted, updated and deleted in silver."""
        return ChangeLog(
            self.spark, self.location("changes", "silver"), schemas.SILVER, SILVER_KEY
        )

    @property
    def gold(self) -> Table:
        """The gold table, with one row per trade date, asset and currency."""
        return Table(
            self.spark, self.location("gold"), F.col("trade_date"), self._views("gold")
        )

    def _views(self, layer: str) -> list[CatalogView]:
        if self.catalog_prefix is None:
            return []
        name = self.catalog_name(layer)
        schema_location = self.location("views", layer)
        return [
            CatalogView(self.spark, name, schema_location, self.descriptions, layer)
        ]

    def publish_layers(self) -> None:
        """Refresh the views of existing layers, for a new catalog or after editing the descriptions."""
        self.bronze.publish()
        for layer, table in (("silver", self.silver), ("gold", self.gold)):
            for view in self._views(layer):
                view.after_commit(table)

    def register_views(self) -> list[str]:
        """Register each table's current snapshot as a temp view ``<layer>_<name>`` and return the view names."""
        environment_folder = Folder(self.spark, f"{self.root}/{self.environment}")
        tables = {
            f"{layer}_{name}": self.table(layer, name)
            for layer in LAYERS
            for name in environment_folder.names(layer)
        } | {f"bronze_{PRICES}": self.bronze}
        views = {
            view_name: table.read()
            for view_name, table in sorted(tables.items())
            if table.exists()
        }
        for view_name, df in views.items():
            df.createOrReplaceTempView(view_name)
        return list(views)
