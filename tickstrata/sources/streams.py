"""Streaming sources, ``availableNow`` query helpers and the append-only landing table."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tickstrata import tuning
from tickstrata.functions.clock import utc_date
from tickstrata.sources import schemas
from tickstrata.sources.days import DayFilter, days_between
from tickstrata.sources.files import Folder
from tickstrata.sources.literal import literal_table
from tickstrata.sources.manifest import Step
from tickstrata.sources.scratch import scratch_scope
from tickstrata.sources.views import CatalogView

_PARTITION = "ingest_date"


@dataclass(frozen=True)
class StreamSource:
    """A streaming source: a folder of files, or any connector on the classpath.

    A connector provides its own schema (pass ``schema=None``); ``columns`` then holds SQL expressions that
    map it to the expected schema, for example ``{"message_id": "messageId", ...}``.
    """

    path: str | None = None
    schema: str | None = schemas.TOPIC
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, str] = field(default_factory=dict)

    def open(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame. File sources get a default per-trigger limit unless ``options`` sets one."""
        reader = spark.readStream.format(self.format).options(**self.options)
        if self.path and not any(
            name.lower().endswith("pertrigger") for name in self.options
        ):
            reader = reader.option("maxBytesPerTrigger", tuning.batch_bytes(spark))
        stream_df = (reader.schema(self.schema) if self.schema else reader).load(
            self.path
        )
        return stream_df.selectExpr(
            *[f"{expr} AS {name}" for name, expr in self.columns.items()] or "*"
        )


def _run_until_drained(writer: DataStreamWriter, checkpoint: str) -> None:
    writer.option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start().awaitTermination()


def drain(
    stream_df: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, Step], None],
    output_mode: str = "append",
) -> None:
    """Pass every available micro-batch to ``process_batch``, then stop.

    A batch retried after a crash gets the same step. Steps include the query ID, so a query with a new
    checkpoint is not mistaken for a retry of the old one. If no batch has been committed yet, an empty
    batch is processed so that the output tables exist after the first run.
    """
    checkpoint_folder = Folder(stream_df.sparkSession, checkpoint)

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(
                batch_df,
                Step(
                    json.loads(checkpoint_folder.read_text("metadata"))["id"], batch_id
                ),
            )

    _run_until_drained(
        stream_df.writeStream.outputMode(output_mode).foreachBatch(run_batch),
        checkpoint,
    )
    if checkpoint_folder.last_match("commits/[0-9]*") is None:
        run_batch(
            literal_table(stream_df.sparkSession, [], stream_df.schema.toDDL()), -1
        )


@dataclass(frozen=True)
class LandingTable:
    """An append-only table backed by Spark's file sink, whose log commits each batch atomically and exactly once.

    It is partitioned by the UTC date of the ``time`` column, so reads of recent days prune older partitions.
    """

    spark: SparkSession
    location: str
    checkpoint: str
    schema: str
    time: str
    view: CatalogView | None = None

    def exists(self) -> bool:
        """Return whether a streaming write to the table has ever been started."""
        return Folder(self.spark, self.location).exists()

    def land(self, stream_df: DataFrame) -> None:
        """Append all data available in the stream since the checkpoint, then stop."""
        writer = stream_df.withColumn(
            _PARTITION, utc_date(self.time)
        ).writeStream.partitionBy(_PARTITION)
        _run_until_drained(
            writer.format("parquet").outputMode("append").option("path", self.location),
            self.checkpoint,
        )
        self.publish()

    def publish(self) -> None:
        """Create or refresh the table's view, if configured. Reads through the view also respect the sink's log."""
        if self.view is not None:
            locations = (
                [] if self.read().isEmpty() else [Folder(self.spark, self.location).uri]
            )
            self.view.publish(locations, StructType.fromDDL(self.schema))

    def read(self, days: DayFilter | None = None) -> DataFrame:
        """Read the committed rows, optionally filtered by ``days``. The result is empty before the first batch."""
        if not self.exists():
            return literal_table(self.spark, [], self.schema)
        df = self.spark.read.schema(f"{self.schema}, {_PARTITION} date").parquet(
            self.location
        )
        return (df if days is None else df.filter(days(F.col(_PARTITION)))).drop(
            _PARTITION
        )

    def last_day(self, as_of: datetime | None = None) -> DataFrame:
        """Read the latest non-empty date partition, ignoring rows later than ``as_of`` if given."""
        for partition_name in reversed(Folder(self.spark, self.location).names()):
            day = date.fromisoformat(partition_name.removeprefix(f"{_PARTITION}="))
            if as_of is None or day <= as_of.astimezone(UTC).date():
                df = self.read(days_between(day, day))
                df = df if as_of is None else df.filter(F.col(self.time) <= as_of)
                if not df.isEmpty():
                    return df
        return literal_table(self.spark, [], self.schema)

    def stream(self) -> DataFrame:
        """Return the table as a streaming DataFrame for the next layer."""
        return (
            StreamSource(self.location, f"{self.schema}, {_PARTITION} date")
            .open(self.spark)
            .drop(_PARTITION)
        )
