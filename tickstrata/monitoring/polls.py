"""Availability and response completeness reports for the price service."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstrata.feed import DEFAULT_FEED, Feed
from tickstrata.functions.clock import seconds_between, utc_date
from tickstrata.functions.json_text import is_json_object
from tickstrata.operators.parallelism import repartition_small_scan
from tickstrata.operators.runs import equal_value_runs
from tickstrata.plans.responses import HTTP_OK, body_entries, entry_values
from tickstrata.sources.scratch import materialize
from tickstrata.sources.warehouse import DEFAULT_ENVIRONMENT

POLL_OUTCOMES = ("failed", "absent", "incomplete", "complete")
# Maximum number of attempts the poller makes per request.
MAX_ATTEMPTS = 5


def count_poll_outcomes(responses: DataFrame, feed: Feed = DEFAULT_FEED) -> DataFrame:
    """Count polls per UTC date and requested asset by outcome: poll failed, asset absent, entry incomplete or complete."""
    entries, asset = F.col("entries"), F.col("asset")
    has_all_values = reduce(
        and_, map(F.isnotnull, entry_values(F.col("entry"), feed).values())
    )
    outcome = (
        F.when(entries.isNull(), "failed")
        .when(has_all_values, "complete")
        .when(F.map_contains_key(entries, asset), "incomplete")
        .otherwise("absent")
    )
    counts = [
        F.count_if(F.col("outcome") == name).alias(name) for name in POLL_OUTCOMES
    ]
    return (
        repartition_small_scan(responses, splits_per_core=1)
        .withColumns(
            {"poll_date": utc_date("polled_at"), "entries": body_entries(feed)}
        )
        .withColumn(
            "asset",
            F.explode(
                F.array_distinct(F.array_remove(F.split("requested_assets", ","), ""))
            ),
        )
        .withColumn("entry", entries[asset])
        .withColumn("outcome", outcome)
        .groupBy("poll_date", "asset")
        .agg(F.count("*").alias("requests"), *counts)
    )


def find_outages(responses: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Find runs of consecutive failed polls per environment, with the time to recovery.

    A poll succeeds only if it returns HTTP 200 and a JSON object. ``retries_exhausted`` flags runs that
    reached the poller's ``max_attempts``, meaning quotes were lost rather than just delayed.
    """
    polls = repartition_small_scan(responses).select(
        F.coalesce("environment", F.lit(DEFAULT_ENVIRONMENT)).alias("environment"),
        "polled_at",
        "poll_id",
        (
            F.col("http_status").eqNullSafe(HTTP_OK) & is_json_object(F.col("body"))
        ).alias("answered"),
    )
    runs = equal_value_runs(
        materialize(polls), ["environment"], ["polled_at", "poll_id"], "answered"
    )
    return runs.filter(~F.col("answered")).select(
        "environment",
        # Success and failure runs alternate, so every second run is an outage.
        F.ceil(F.col("run_no") / 2).alias("outage_no"),
        F.col("valid_from").alias("first_failure"),
        F.col("last_seen").alias("last_failure"),
        F.col("length").alias("failed_polls"),
        seconds_between("valid_from", "valid_to").alias("seconds_to_recover"),
        (F.col("length") >= max_attempts).alias("retries_exhausted"),
    )
