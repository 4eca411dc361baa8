"""Explicit schemas for the feed's datasets. Schema inference is never used."""

RESPONSES = (
    "poll_id bigint, polled_at timestamp, environment string, requested_assets string, "
    "requested_currencies string, http_status int, body string"
)
TOPIC = "message_id string, payload binary, publish_timestamp_in_millis bigint"
BRONZE = "message_id string, raw_payload string, source_published_at timestamp, _ingested_at timestamp"
SILVER = (
    "primary_key string, message_id string, _ingested_at_utc timestamp, asset string, "
    "event_time_aest timestamp_ntz, currency string, price double, volume double"
)
GOLD = (
    "daily_summary_pk string, trade_date date, asset string, currency string, daily_open double, daily_high double, "
    "daily_low double, daily_close double, daily_avg double, peak_24h_volume double, tick_count bigint, "
    "_transformed_at_utc timestamp"
)
TICK_HISTORY = "tick_id bigint, message_id string, asset string, event_time_aest timestamp_ntz, currency string, price double"
LISTED_ASSETS = "asset string, display_name string"
