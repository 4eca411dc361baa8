"""Publish a stream of responses to the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickstrata.plans.responses import publish_timestamped_responses, with_publish_time
from tickstrata.sources.manifest import Step
from tickstrata.sources.streams import drain
from tickstrata.sources.warehouse import Warehouse


def stream_messages(warehouse: Warehouse, responses: DataFrame, topic_dir: str) -> None:
    """Publish the responses that have arrived since the last run, then stop.

    Delivery is at-least-once. Each batch's timestamp is stored in the checkpoint, so a batch retried
    after a crash publishes exact duplicates, which downstream layers drop like any other redelivery.
    """

    def process_batch(batch: DataFrame, step: Step) -> None:
        publish_timestamped_responses(warehouse, batch, topic_dir, step)

    drain(with_publish_time(responses), warehouse.checkpoint("topic"), process_batch)
