"""Deduplicate an at-least-once topic for exactly-once processing, with no limit on redelivery delay."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from tickstrata.functions.clock import utc_date
from tickstrata.operators.matching import KeyBatch
from tickstrata.plans.messages import decode_deliveries, parse_messages
from tickstrata.sources.days import days_in
from tickstrata.sources.manifest import Step
from tickstrata.sources.scratch import materialize
from tickstrata.sources.streams import drain
from tickstrata.sources.table import Table
from tickstrata.sources.warehouse import Warehouse


def prepare_ids(landed: DataFrame) -> DataFrame:
    """Materialize a static table's distinct message IDs, sorted so that each batch scans only its own ID range."""
    return materialize(landed.select("message_id").distinct().orderBy("message_id"))


def _drop_seen_messages(
    messages: DataFrame,
    batch: DataFrame,
    seen_table: Table,
    *extra_id_sources: DataFrame,
) -> DataFrame:
    """Return the batch's ``messages`` whose IDs are not in ``seen_table`` or any of ``extra_id_sources``.

    Redeliveries keep their original publish time, so only the batch's publish dates are read from ``seen_table``.
    """
    id_sources = (
        [*extra_id_sources, seen_table.read(days_in(batch, seen_table.day))]
        if seen_table.exists()
        else extra_id_sources
    )
    if not id_sources:
        return messages
    seen_ids = reduce(DataFrame.union, [df.select("message_id") for df in id_sources])
    duplicate_ids = (
        KeyBatch(batch.select("message_id"), ["message_id"])
        .find_in(seen_ids)
        .distinct()
    )
    return messages.join(duplicate_ids, "message_id", "left_anti")


def stream_unique(warehouse: Warehouse, topic: DataFrame, landed: DataFrame) -> Table:
    """Append deduplicated topic messages to ``bronze.unique_messages``, skipping those already in ``landed``."""
    output_table = warehouse.table(
        "bronze", "unique_messages", utc_date("source_published_at")
    )

    def process_batch(batch: DataFrame, step: Step) -> None:
        output_table.append(
            _drop_seen_messages(
                batch.dropDuplicates(["message_id"]), batch, output_table, landed
            ),
            step,
        )

    drain(
        decode_deliveries(topic),
        warehouse.checkpoint("bronze", "unique_messages"),
        process_batch,
    )
    return output_table


def drain_deduplicated_messages(
    warehouse: Warehouse,
    job_name: str,
    topic: DataFrame,
    process_batch: Callable[[DataFrame, Step], None],
    numeric_fields: Sequence[str] = (),
) -> None:
    """Parse each batch with ``numeric_fields`` and call ``process_batch`` on the messages the job has not yet seen.

    Message IDs are recorded only after ``process_batch`` completes. A batch retried after a crash therefore
    yields the same messages with the same step, and tables that already committed that step skip it.
    """
    seen_table = warehouse.table(
        "audit", f"{job_name}_seen", utc_date("source_published_at")
    )

    def process_new_messages(batch: DataFrame, step: Step) -> None:
        if not seen_table.has_applied(step):
            messages = (
                parse_messages(batch, numeric_fields)
                .drop("raw_payload")
                .dropDuplicates(["message_id"])
            )
            new_messages = materialize(_drop_seen_messages(messages, batch, seen_table))
            process_batch(new_messages, step)
            seen_table.append(
                new_messages.select("message_id", "source_published_at"), step
            )

    drain(
        decode_deliveries(topic),
        warehouse.checkpoint("audit", f"{job_name}_seen"),
        process_new_messages,
    )
