"""DuckDB reference queries that compute each streaming job's final output from the full input."""

from tickstrata.sources.sql import (
    DECODED_TOPIC,
    TICKS,
    silver_rows_sql,
    parsed_deliveries_sql,
    prices,
    quote_ticks_sql,
    gold_rows_sql,
    upsert_sql,
)

_MESSAGES = f"(SELECT DISTINCT * FROM {DECODED_TOPIC})"

BRONZE_INGEST = f"SELECT * FROM {DECODED_TOPIC}"

STREAM_SILVER_MERGE = f"""
WITH newer AS (
    SELECT incoming.* FROM {silver_rows_sql("bronze_messages")} incoming LEFT JOIN price_ticks stored USING (primary_key)
    WHERE stored._ingested_at_utc IS NULL OR incoming._ingested_at_utc > stored._ingested_at_utc)
SELECT * FROM {upsert_sql("price_ticks", "newer", "primary_key")}
"""

STREAM_GOLD_REFRESH = f"SELECT * FROM {gold_rows_sql('price_ticks')}"

STREAM_UNIQUE_MESSAGES = (
    f"SELECT * FROM {_MESSAGES} ANTI JOIN bronze_messages USING (message_id)"
)

STREAM_HOURLY_CANDLES = f"""
SELECT * EXCLUDE (avg_price) FROM (
    SELECT asset, currency, to_timestamp(floor(epoch(quote_time) / 3600) * 3600) AS hour_start,
           {prices("{}_price", "quote_time, message_id")}, count(*) AS tick_count
    FROM {quote_ticks_sql(_MESSAGES)}
    WHERE epoch_ms(source_published_at) - epoch_ms(quote_time) <= 3600000 GROUP BY ALL)
"""

STREAM_LATEST_PRICE = f"""
SELECT asset, currency, message_id, quote_time, price, volume FROM {quote_ticks_sql(_MESSAGES)}
QUALIFY row_number() OVER (PARTITION BY asset, currency ORDER BY quote_time DESC, message_id DESC) = 1
"""

STREAM_MOVE_ALERTS = f"""
WITH accepted AS (
    SELECT * FROM {TICKS}
    QUALIFY coalesce(event_time_aest > max(event_time_aest) OVER (
        PARTITION BY asset, currency ORDER BY _ingested_at_utc, event_time_aest, message_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))
SELECT primary_key, asset, currency, event_time_aest,
       lag(price) OVER (PARTITION BY asset, currency ORDER BY event_time_aest) AS previous_price,
       price, price / previous_price AS change_ratio
FROM accepted QUALIFY change_ratio > 1.05 OR change_ratio < 0.95
"""

STREAM_FEED_SESSIONS = f"""
WITH paused AS (
    SELECT asset, message_id, source_published_at AS published,
           epoch_ms(published)
           - lag(epoch_ms(published)) OVER (PARTITION BY asset ORDER BY published, message_id) AS pause
    FROM {parsed_deliveries_sql(_MESSAGES)} WHERE asset IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (pause > 300000) OVER (PARTITION BY asset ORDER BY published) AS session FROM paused)
SELECT asset, min(published) AS session_start, max(published) AS session_end, count(*) AS messages
FROM numbered GROUP BY asset, session
"""

STREAM_QUALITY_MONITOR = f"""
WITH judged AS (
    SELECT to_timestamp((floor(epoch(_ingested_at) / 900) - unnest([0, 1, 2, 3])) * 900) AS window_start,
           CASE WHEN asset IS NULL OR price_aud IS NULL OR price_usd IS NULL OR quote_time IS NULL THEN 'unreadable'
                WHEN asset NOT IN (SELECT asset FROM listed_assets) THEN 'unlisted'
                WHEN least(price_aud, price_usd) < 0 OR greatest(price_aud, price_usd) > 500000 THEN 'out_of_range'
           END AS fault
    FROM {parsed_deliveries_sql("bronze_messages")})
SELECT window_start, count(*) AS deliveries, count(*) FILTER (fault = 'unreadable') AS unreadable,
       count(*) FILTER (fault = 'unlisted') AS unlisted, count(*) FILTER (fault = 'out_of_range') AS out_of_range,
       20 * count(fault) > count(*) AS alarm
FROM judged GROUP BY window_start
"""

STREAM_PAIR_RATIO = f"""
WITH closes AS (
    SELECT asset, date_trunc('minute', event_time_aest) AS minute_start,
           last(price ORDER BY event_time_aest, message_id) AS close_price
    FROM {TICKS} WHERE currency = 'USD' GROUP BY ALL)
SELECT other.*, leader.close_price AS lead_close, other.close_price / leader.close_price AS ratio
FROM closes other JOIN closes leader USING (minute_start)
WHERE other.asset <> 'bitcoin' AND leader.asset = 'bitcoin'
"""
