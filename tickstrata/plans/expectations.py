"""Default data quality checks for each layer, used when a build has no check file."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from tickstrata.feed import DEFAULT_FEED, Feed
from tickstrata.operators.checks import (
    Check,
    RecencyCheck,
    UniqueCheck,
    accepted_values,
    between,
    expression_is_true,
    not_null,
)

# Freshness thresholds: maximum age of the latest message for a build to start, before a warning, and before an error.
RECENCY_LIMIT = timedelta(hours=1)
WARN_AFTER = timedelta(hours=12)
ERROR_AFTER = timedelta(hours=24)


class Expectations(NamedTuple):
    """A build's data quality checks, grouped by layer."""

    bronze: Sequence[Check]
    silver: Sequence[Check]
    gold: Sequence[Check]


def build_expectations(feed: Feed, as_of: datetime) -> Expectations:
    """Return the default checks for all layers."""
    return Expectations(
        build_bronze_checks(as_of), build_silver_checks(feed), build_gold_checks(feed)
    )


def build_bronze_checks(as_of: datetime) -> list[Check]:
    """Return the ingestion freshness check."""
    return [RecencyCheck("ingested_recently", "_ingested_at", RECENCY_LIMIT, as_of)]


def build_silver_checks(feed: Feed = DEFAULT_FEED) -> list[Check]:
    """Return checks for the primary key, non-null timestamps, accepted assets and currencies, and price range."""
    return [
        UniqueCheck("primary_key_unique", "primary_key"),
        not_null("primary_key_not_null", "primary_key"),
        not_null("event_time_not_null", "event_time_aest"),
        not_null("ingested_at_not_null", "_ingested_at_utc"),
        accepted_values("asset_accepted", "asset", feed.accepted_assets),
        accepted_values("currency_accepted", "currency", feed.currency_codes),
        between("price_between", "price", 0, feed.max_price),
    ]


def build_gold_checks(feed: Feed = DEFAULT_FEED) -> list[Check]:
    """Return checks for the primary key, non-null trade date, accepted assets and currencies, and valid measures."""
    return [
        UniqueCheck("key_unique", "daily_summary_pk"),
        not_null("key_not_null", "daily_summary_pk"),
        not_null("trade_date_not_null", "trade_date"),
        not_null("open_not_null", "daily_open"),
        not_null("close_not_null", "daily_close"),
        accepted_values("asset_accepted", "asset", feed.accepted_assets),
        accepted_values("currency_accepted", "currency", feed.currency_codes),
        expression_is_true("high_not_below_low", "daily_high >= daily_low"),
        between("tick_count_min", "tick_count", low=1),
    ]
