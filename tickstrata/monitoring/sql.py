"""DuckDB SQL reference implementations of the monitoring queries."""

from tickstrata.plans.sql import GOLD_FULL_REFRESH, GOLD_INCREMENTAL_MERGE
from tickstrata.sources.sql import (
    DECODED_TOPIC,
    RESPONSE_ENTRIES,
    TICKS,
    VALID_ENTRIES,
    json_number,
    json_object,
    json_string,
    parsed_deliveries_sql,
    utc_date,
)


def _build_time_grid_sql(end_date: str, unit: str) -> str:
    series_sql = f"generate_series(TIMESTAMP '2026-03-07', TIMESTAMP '{end_date}', INTERVAL 1 {unit})"
    return (
        f"(SELECT point AT TIME ZONE 'UTC' AS as_of FROM {series_sql} points (point))"
    )


SOURCE_FRESHNESS = f"""
SELECT as_of, newest, (epoch_us(as_of) - epoch_us(newest)) / 1e6 AS age_seconds,
       CASE WHEN age_seconds > 3600 THEN 'fail' ELSE 'pass' END AS recency,
       CASE WHEN age_seconds <= 43200 THEN 'pass' WHEN age_seconds <= 86400 THEN 'warn' ELSE 'error' END AS freshness
FROM (SELECT as_of, max(_ingested_at) AS newest
      FROM {_build_time_grid_sql("2026-04-09", "HOUR")}
      LEFT JOIN (SELECT DISTINCT _ingested_at FROM bronze_messages) ON _ingested_at <= as_of
      GROUP BY as_of)
"""

_FIRST_DELIVERIES = """(
    SELECT * FROM bronze_messages QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY _ingested_at) = 1)"""

INGEST_LATENCY = f"""
SELECT publish_hour, len(waits) AS messages, waits[(messages * 50 + 99) // 100] AS p50_seconds,
       waits[(messages * 95 + 99) // 100] AS p95_seconds, waits[(messages * 99 + 99) // 100] AS p99_seconds,
       waits[-1] AS max_seconds, len([wait for wait in waits if wait > 3600]) AS over_one_hour
FROM (SELECT date_trunc('hour', source_published_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS publish_hour,
             list_sort(list((epoch_us(_ingested_at) - epoch_us(source_published_at)) / 1e6)) AS waits
      FROM {_FIRST_DELIVERIES} GROUP BY ALL)
"""

SUBSCRIPTION_BACKLOG = f"""
SELECT as_of, count(message_id) AS waiting, min(source_published_at) AS oldest_published_at
FROM {_build_time_grid_sql("2026-04-07", "MINUTE")}
LEFT JOIN {_FIRST_DELIVERIES} ON source_published_at <= as_of AND as_of < _ingested_at
GROUP BY as_of
"""

_ISO_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[-+]\d\d:\d\d)"

QUOTE_AGE_BY_STAGE = f"""
WITH timed AS (
    SELECT {utc_date("_ingested_at")} AS ingest_date,
           CASE WHEN regexp_full_match(ingested_at, '{_ISO_TIMESTAMP_PATTERN}')
                THEN TRY_CAST(ingested_at AS TIMESTAMPTZ) END AS polled_at,
           unnest(['service', 'publisher', 'subscription']) AS stage,
           (epoch_us(unnest([polled_at, source_published_at, _ingested_at]))
            - epoch_us(unnest([quote_time, polled_at, source_published_at]))) / 1e6 AS took
    FROM {parsed_deliveries_sql(_FIRST_DELIVERIES)})
SELECT ingest_date, stage, count(took) AS messages, avg(took) AS mean_seconds, max(took) AS max_seconds,
       count(*) FILTER (took > 60) AS over_one_minute, count(*) FILTER (took > 3600) AS over_one_hour
FROM timed GROUP BY ALL
"""

PROBE_ROUND_TRIPS = f"""
WITH probes AS (
    SELECT *, {json_string("id")} AS probe_id, {json_number("timestamp")} AS sent
    FROM {parsed_deliveries_sql("bronze_messages")} WHERE (doc -> '$.smoke_test')::VARCHAR = 'true'
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY _ingested_at) = 1)
SELECT message_id, probe_id,
       CASE WHEN sent BETWEEN 0 AND 4102444800 THEN make_timestamptz(floor(sent * 1e6 + 0.5)::BIGINT) END AS sent_at,
       (epoch_us(source_published_at) - epoch_us(sent_at)) / 1e6 AS seconds_to_publish,
       (epoch_us(_ingested_at) - epoch_us(sent_at)) / 1e6 AS seconds_to_land
FROM probes
"""

DUPLICATE_DELIVERIES = """
SELECT message_id, count(*) AS deliveries, count(DISTINCT _ingested_at) AS batches,
       count(DISTINCT [raw_payload]) AS payload_versions,
       min(_ingested_at) AS first_ingested_at, max(_ingested_at) AS last_ingested_at
FROM bronze_messages GROUP BY message_id HAVING count(*) > 1
"""

LAYER_RECONCILIATION = """
WITH ids AS (
    SELECT *, (SELECT max(_ingested_at_utc) FROM price_ticks) AS mark
    FROM (SELECT DISTINCT message_id, true AS published FROM topic_messages)
    FULL JOIN (SELECT message_id, max(_ingested_at) AS landed FROM bronze_messages GROUP BY ALL) USING (message_id)
    FULL JOIN (SELECT message_id, max(_ingested_at_utc) AS merged FROM price_ticks GROUP BY ALL) USING (message_id))
SELECT CASE WHEN landed IS NULL AND merged IS NULL THEN 'not_landed'
            WHEN merged IS NOT NULL AND NOT coalesce(landed > merged, false) THEN 'current'
            WHEN landed > mark OR mark IS NULL THEN 'pending' ELSE 'missed' END AS status,
       published IS NOT NULL AS in_topic, landed IS NOT NULL AS in_bronze, merged IS NOT NULL AS in_silver,
       count(*) AS messages, min(message_id) AS least_id, max(message_id) AS greatest_id
FROM ids GROUP BY ALL
"""

LOOK_BACK_SIZING = """
WITH used AS (
    SELECT asset, currency, event_time_aest::DATE AS trade_date,
           ((_ingested_at_utc AT TIME ZONE 'Australia/Melbourne')::DATE - trade_date)::INT AS days_late
    FROM price_ticks WHERE event_time_aest IS NOT NULL),
completions AS (SELECT max(days_late) AS days_late FROM used GROUP BY asset, currency, trade_date)
SELECT days_late, ticks, sum(ticks) OVER (ORDER BY days_late) / sum(ticks) OVER () AS covered_share,
       coalesce(completed, 0) AS groups_completed
FROM (SELECT days_late, count(*) AS ticks FROM used GROUP BY ALL)
LEFT JOIN (SELECT days_late, count(*) AS completed FROM completions GROUP BY ALL) USING (days_late)
"""

GOLD_DRIFT_AUDIT = f"""
SELECT daily_summary_pk, rebuilt.trade_date, rebuilt.asset, rebuilt.currency,
       CASE WHEN kept.tick_count IS NULL THEN 'missing' ELSE 'stale' END AS problem,
       kept.tick_count AS stored_tick_count, rebuilt.tick_count AS full_tick_count,
       kept.daily_close AS stored_close, rebuilt.daily_close AS full_close
FROM ({GOLD_FULL_REFRESH}) rebuilt LEFT JOIN ({GOLD_INCREMENTAL_MERGE}) kept USING (daily_summary_pk)
WHERE kept.tick_count IS DISTINCT FROM rebuilt.tick_count
"""

MESSAGE_PREVIEW = f"""
SELECT (row_number() OVER (ORDER BY source_published_at DESC, message_id DESC))::INT AS rank_no,
       message_id, upper(asset) AS asset, price_aud, source, environment, ingested_at
FROM {parsed_deliveries_sql(f"(SELECT DISTINCT * FROM {DECODED_TOPIC})")} WHERE asset IS NOT NULL QUALIFY rank_no <= 5
"""

PAYLOAD_SCHEMA_DRIFT = f"""
WITH deliveries AS MATERIALIZED (
    SELECT row_number() OVER () AS delivery, source_published_at, {json_object("raw_payload")} AS doc
    FROM bronze_messages),
outer_fields AS (
    SELECT delivery, '$.' || member.key AS field, member.type AS kind, member.value AS content
    FROM deliveries, json_each(doc) member
    QUALIFY row_number() OVER (PARTITION BY delivery, member.key ORDER BY member.id DESC) = 1),
fields AS (
    SELECT delivery, field, kind FROM outer_fields
    UNION ALL SELECT delivery, '$', 'UNREADABLE' FROM deliveries WHERE doc IS NULL
    UNION ALL SELECT delivery, field || '.' || member.key, member.type
    FROM (FROM outer_fields WHERE kind = 'OBJECT'), json_each(content) member
    QUALIFY row_number() OVER (PARTITION BY delivery, field, member.key ORDER BY member.id DESC) = 1)
SELECT field AS path,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind = 'DOUBLE' THEN 'float'
            WHEN kind IN ('BIGINT', 'UBIGINT') THEN 'integer' ELSE lower(kind) END AS json_type,
       count(DISTINCT delivery) AS deliveries,
       min(source_published_at) AS first_seen, max(source_published_at) AS last_seen
FROM fields JOIN deliveries USING (delivery) GROUP BY ALL
"""

POLL_HEALTH = f"""
WITH requests AS (
    SELECT poll_id, {utc_date("polled_at")} AS poll_date,
           unnest(list_distinct(string_split(requested_assets, ','))) AS asset,
           http_status IS DISTINCT FROM 200 OR {json_object("body")} IS NULL AS has_failed
    FROM api_responses)
SELECT poll_date, asset, count(*) AS requests, count(*) FILTER (has_failed) AS failed,
       count(*) FILTER (NOT has_failed) - count(is_present) AS absent,
       count(is_present) - count(source_timestamp) AS incomplete, count(source_timestamp) AS complete
FROM requests
LEFT JOIN (SELECT poll_id, asset, true AS is_present FROM {RESPONSE_ENTRIES}) USING (poll_id, asset)
LEFT JOIN {VALID_ENTRIES} USING (poll_id, asset)
WHERE asset <> '' GROUP BY poll_date, asset
"""

POLL_OUTAGES = f"""
WITH polls AS (
    SELECT coalesce(environment, 'dev') AS environment, polled_at, poll_id,
           http_status IS NOT DISTINCT FROM 200 AND {json_object("body")} IS NOT NULL AS answered
    FROM api_responses),
placed AS (
    SELECT *, count(*) FILTER (answered) OVER history AS successes, lead(polled_at) OVER history AS next_poll
    FROM polls WINDOW history AS (PARTITION BY environment ORDER BY polled_at, poll_id))
SELECT environment, row_number() OVER (PARTITION BY environment ORDER BY successes) AS outage_no,
       min(polled_at) AS first_failure, max(polled_at) AS last_failure, count(*) AS failed_polls,
       (epoch_us(last(next_poll ORDER BY polled_at, poll_id)) - epoch_us(first_failure)) / 1e6 AS seconds_to_recover,
       failed_polls >= 5 AS retries_exhausted
FROM placed WHERE NOT answered GROUP BY environment, successes
"""


def _build_column_profile_sql(column: str, number: str = "NULL::DOUBLE") -> str:
    return f"""
    SELECT ingest_month, '{column}' AS column_name, sum(times)::BIGINT AS row_count,
           coalesce(sum(times) FILTER (content IS NULL), 0)::BIGINT AS null_count, count(content) AS distinct_count,
           coalesce(max(times) FILTER (content IS NOT NULL), 0) AS top_count,
           min({number}) AS min_number, max({number}) AS max_number
    FROM (SELECT date_trunc('month', {utc_date("_ingested_at_utc")})::DATE AS ingest_month, {column} AS content,
                 count(*) AS times FROM price_ticks GROUP BY ALL)
    GROUP BY ingest_month"""


_NON_NUMERIC_COLUMNS = (
    "primary_key",
    "message_id",
    "_ingested_at_utc",
    "asset",
    "event_time_aest",
    "currency",
)

SILVER_COLUMN_PROFILE = " UNION ALL ".join(
    [_build_column_profile_sql(column) for column in _NON_NUMERIC_COLUMNS]
    + [
        _build_column_profile_sql(
            column, "CASE WHEN NOT isnan(content) THEN content END"
        )
        for column in ("price", "volume")
    ]
)

ROW_COUNT_ANOMALIES = f"""
WITH counts AS (
    SELECT asset, {utc_date("_ingested_at_utc")} AS ingest_date, count(*) AS landed FROM price_ticks GROUP BY ALL),
calendar AS (
    SELECT asset, unnest(generate_series(min(ingest_date), (SELECT max(ingest_date) FROM counts), INTERVAL 1 DAY))::DATE
           AS ingest_date
    FROM counts WHERE asset IS NOT NULL GROUP BY asset),
weeks AS (
    SELECT asset, ingest_date, coalesce(landed, 0) AS row_count,
           (sum(landed) OVER (PARTITION BY asset ORDER BY ingest_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))::BIGINT
           AS prior_week_rows
    FROM calendar LEFT JOIN counts USING (asset, ingest_date))
SELECT *, CASE WHEN 28 * row_count < prior_week_rows THEN 'drop'
               WHEN 7 * row_count > 4 * prior_week_rows THEN 'surge' END AS kind
FROM weeks WHERE prior_week_rows >= 14 AND kind IS NOT NULL
"""

FEED_GAPS = f"""
SELECT asset, lag(event_time_aest) OVER (PARTITION BY asset ORDER BY event_time_aest) AS gap_start,
       event_time_aest AS gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM (SELECT DISTINCT asset, event_time_aest FROM {TICKS}) QUALIFY gap_seconds > 3600
"""

PRICE_SPIKES = f"""
SELECT primary_key, asset, currency, event_time_aest, price,
       (around[(len(around) + 1) // 2] + around[len(around) // 2 + 1]) / 2 AS neighbour_median,
       CASE WHEN price > 1.2 * neighbour_median THEN 'up'
            WHEN 1.2 * price < neighbour_median THEN 'down' END AS direction
FROM (SELECT *, list_sort(list(price) OVER (PARTITION BY asset, currency ORDER BY event_time_aest, message_id
                                            ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW)) AS around
      FROM {TICKS})
WHERE len(around) >= 4 AND direction IS NOT NULL
"""

CURRENCY_MISMATCHES = f"""
SELECT message_id, usd.asset, usd.event_time_aest, aud.price / usd.price AS implied_rate,
       median(implied_rate) OVER (PARTITION BY date_trunc('hour', usd.event_time_aest)) AS market_rate
FROM {TICKS} usd JOIN {TICKS} aud USING (message_id)
WHERE usd.currency = 'USD' AND aud.currency = 'AUD'
QUALIFY abs(implied_rate - market_rate) > 0.01 * market_rate
"""
