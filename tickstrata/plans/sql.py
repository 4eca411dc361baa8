"""DuckDB SQL equivalents of the batch jobs. Run timestamp columns are omitted."""

from tickstrata.sources.sql import (
    DAILY_KEY,
    DECODED_TOPIC,
    RESPONSE_ENTRIES,
    TICKS,
    VALID_ENTRIES,
    entry_number,
    silver_rows_sql,
    json_number,
    json_string,
    latest_deliveries_sql,
    parsed_deliveries_sql,
    quotes_sql,
    gold_rows_sql,
    upsert_sql,
)

PRICE_MESSAGE_VALUES = f"SELECT * FROM {VALID_ENTRIES}"

ALL_CURRENCY_QUOTES = f"""
SELECT poll_id, asset, upper(code) AS currency, {entry_number("code")} AS price,
       {entry_number("code || '_24h_vol'")} AS volume,
       TRY_CAST(trunc({entry_number("'last_updated_at'")}) AS BIGINT) AS source_timestamp
FROM (SELECT *, unnest([key for key in list_distinct(json_keys(entry)) if regexp_full_match(key, '[a-z]{{3}}')]) AS code
      FROM {RESPONSE_ENTRIES})
WHERE price IS NOT NULL
"""

SILVER_FULL_REFRESH = f"SELECT * FROM {silver_rows_sql('bronze_messages')}"

_PAST_HIGH_WATER_MARK = """(
    SELECT * FROM bronze_messages
    WHERE coalesce(_ingested_at > (SELECT max(_ingested_at_utc) FROM price_ticks), true))"""

SILVER_INCREMENTAL_MERGE = f"""
WITH incoming AS {silver_rows_sql(_PAST_HIGH_WATER_MARK)} SELECT * FROM {upsert_sql("price_ticks", "incoming", "primary_key")}
"""

_QUARANTINE_REASON = """CASE WHEN doc IS NULL THEN 'bad_json'
            WHEN json_type(doc, '$.data') IS DISTINCT FROM 'OBJECT' THEN 'no_data'
            WHEN asset IS NULL OR asset NOT IN (SELECT asset FROM listed_assets) THEN 'bad_asset'
            WHEN quote_time IS NULL THEN 'bad_time'
            WHEN price IS NULL OR price NOT BETWEEN 0 AND 500000 THEN 'bad_price' END"""

SILVER_QUARANTINE = f"""
SELECT message_id || currency AS primary_key, message_id, currency, {_QUARANTINE_REASON} AS reason, raw_payload
FROM {quotes_sql(latest_deliveries_sql("bronze_messages"))}
WHERE reason IS NOT NULL
"""

QUARANTINE_REPLAY = f"""
WITH held AS (
    SELECT *, {_QUARANTINE_REASON} AS old_reason, {json_number("data.source_timestamp")} AS given,
           trunc(CASE WHEN given > 4102444800 THEN given / 1000 ELSE given END) AS whole_seconds,
           CASE currency WHEN 'AUD' THEN {json_string("data.price_aud")}
                ELSE {json_string("data.price_usd")} END AS text
    FROM {quotes_sql(latest_deliveries_sql("bronze_messages"))} WHERE old_reason IS NOT NULL),
repaired AS (
    SELECT * REPLACE (
        lower(trim(asset, ' ')) AS asset,
        CASE WHEN whole_seconds BETWEEN 0 AND 4102444800 THEN to_timestamp(whole_seconds) END AS quote_time,
        CASE WHEN regexp_full_match(text, '-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][-+]?[0-9]+)?') THEN text::DOUBLE
             ELSE price END AS price)
    FROM held),
judged AS (SELECT message_id || currency AS primary_key, {_QUARANTINE_REASON} AS new_reason, * FROM repaired)
SELECT primary_key, old_reason, new_reason, moved.* EXCLUDE (primary_key)
FROM judged LEFT JOIN (
    SELECT primary_key, _ingested_at AS _ingested_at_utc, asset,
           quote_time AT TIME ZONE 'Australia/Melbourne' AS event_time_aest, currency, price, volume
    FROM judged WHERE new_reason IS NULL) moved USING (primary_key)
"""


def _change_log_run_sql(number: int, before: str) -> str:
    old = f"silver_{number - 1}"
    new = f"silver_{number}"
    new_deliveries = f"""(
        SELECT * FROM bronze_messages WHERE _ingested_at < TIMESTAMPTZ '{before}'
        AND coalesce(_ingested_at > (SELECT max(_ingested_at_utc) FROM {old}), true))"""

    def diff_sql(left: str, right: str, matched_type: str, unmatched_type: str) -> str:
        return f"""
        SELECT {number} AS run_no, CASE WHEN primary_key IN (SELECT primary_key FROM {right}) THEN '{matched_type}'
                                        ELSE '{unmatched_type}' END AS change_type, *
        FROM (FROM {left} EXCEPT FROM {right})"""

    return f"""
    incoming_{number} AS MATERIALIZED {silver_rows_sql(new_deliveries, ("AUD", "USD", "EUR"))},
    {new} AS MATERIALIZED (
        FROM incoming_{number} WHERE currency <> 'EUR' OR price IS NOT NULL
        UNION ALL FROM {old} ANTI JOIN incoming_{number} USING (primary_key)),
    log_{number} AS ({diff_sql(new, old, "update_after", "insert")}
                     UNION ALL {diff_sql(old, new, "update_before", "delete")})"""


SILVER_CHANGE_LOG = f"""
WITH silver_0 AS (FROM price_ticks),
{_change_log_run_sql(1, "2026-03-25 00:00:00+00")}, {_change_log_run_sql(2, "2026-04-05 00:00:00+00")}, {_change_log_run_sql(3, "infinity")}
FROM log_1 UNION ALL FROM log_2 UNION ALL FROM log_3
"""

SILVER_ERASE_ASSET = f"""
WITH remaining AS (FROM price_ticks WHERE asset IS DISTINCT FROM 'brulumrild-token')
SELECT 'silver' AS layer, primary_key AS row_key, asset, currency, event_time_aest::DATE AS trade_date, price,
       NULL::BIGINT AS tick_count
FROM remaining
UNION ALL
SELECT 'gold', daily_summary_pk, asset, currency, trade_date, daily_close, tick_count FROM {gold_rows_sql("remaining")}
"""

_PAST_REMAINING_HIGH_WATER_MARK = """(
    FROM bronze_messages WHERE coalesce(_ingested_at > (SELECT max(_ingested_at_utc) FROM remaining), true))"""

SILVER_DELIST_ASSET = f"""
WITH remaining AS (FROM price_ticks WHERE asset IS DISTINCT FROM 'ethereum'), incoming AS {silver_rows_sql(_PAST_REMAINING_HIGH_WATER_MARK)}
SELECT * FROM {upsert_sql("remaining", "incoming", "primary_key")} WHERE asset IS DISTINCT FROM 'ethereum'
"""

SILVER_ADD_CURRENCY = f"""
SELECT * FROM {silver_rows_sql("bronze_messages", ("AUD", "USD", "EUR"))} WHERE currency <> 'EUR' OR price IS NOT NULL
"""

_ACCEPTED_VALUES = {
    "asset_accepted": "asset NOT IN ('bitcoin', 'ethereum')",
    "currency_accepted": "currency NOT IN ('AUD', 'USD')",
}
_SILVER_FAILURES = {
    "primary_key_not_null": "primary_key IS NULL",
    "event_time_not_null": "event_time_aest IS NULL",
    "ingested_at_not_null": "_ingested_at_utc IS NULL",
    "price_between": "price < 0 OR price > 500000 OR isnan(price)",
    **_ACCEPTED_VALUES,
}
_GOLD_FAILURES = {
    "key_not_null": "daily_summary_pk IS NULL",
    "trade_date_not_null": "trade_date IS NULL",
    "open_not_null": "daily_open IS NULL",
    "close_not_null": "daily_close IS NULL",
    "high_not_below_low": "daily_high < daily_low",
    "tick_count_min": "tick_count < 1",
    **_ACCEPTED_VALUES,
}


def _checks_sql(
    table: str, unique_check_name: str, key: str, failure_conditions: dict[str, str]
) -> str:
    counts = [
        f"SELECT '{name}', count(*) FROM {table} WHERE {condition}"
        for name, condition in failure_conditions.items()
    ]
    return f"""(
    SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (
        SELECT '{unique_check_name}' AS check_name, count({key}) AS failures
        FROM (SELECT {key} FROM {table} GROUP BY ALL HAVING count(*) > 1)
        UNION ALL {" UNION ALL ".join(counts)}))"""


def _silver_checks_sql(table: str) -> str:
    return _checks_sql(table, "primary_key_unique", "primary_key", _SILVER_FAILURES)


def _gold_checks_sql(table: str) -> str:
    return _checks_sql(table, "key_unique", "daily_summary_pk", _GOLD_FAILURES)


SILVER_CHECKS = f"SELECT * FROM {_silver_checks_sql('price_ticks')}"

_DUPLICATE_KEY = "primary_key IN (SELECT primary_key FROM price_ticks GROUP BY ALL HAVING count(*) > 1)"

SILVER_CHECK_FAILURES = " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, primary_key FROM price_ticks WHERE {condition}"
    for name, condition in {
        "primary_key_unique": _DUPLICATE_KEY,
        **_SILVER_FAILURES,
    }.items()
)

GOLD_CHECKS = f"WITH gold AS {gold_rows_sql('price_ticks')} SELECT * FROM {_gold_checks_sql('gold')}"

GOLD_FULL_REFRESH = f"SELECT * FROM {gold_rows_sql('price_ticks')}"

_EARLIER_GOLD = gold_rows_sql(
    "(SELECT * FROM price_ticks WHERE _ingested_at_utc < TIMESTAMPTZ '2026-02-10 00:00:00+00')"
)


def _look_back_sql(silver: str, gold: str) -> str:
    max_trade_date = f"(SELECT max(trade_date) FROM {gold})"
    return f"(SELECT * FROM {gold_rows_sql(silver)} WHERE {max_trade_date} IS NULL OR trade_date >= {max_trade_date} - 1)"


GOLD_INCREMENTAL_MERGE = f"""
WITH earlier AS {_EARLIER_GOLD}, recomputed AS {_look_back_sql("price_ticks", "earlier")}
SELECT * FROM {upsert_sql("earlier", "recomputed", "daily_summary_pk")}
"""

_CLEAN_TICKS = "(SELECT * FROM price_ticks SEMI JOIN listed_assets USING (asset) WHERE price BETWEEN 0 AND 500000)"

GOLD_RESTATE_RANGE = f"""
SELECT * FROM (SELECT *, false AS restated FROM {_EARLIER_GOLD}
               UNION ALL SELECT *, true FROM {gold_rows_sql(_CLEAN_TICKS)})
WHERE restated = coalesce(trade_date BETWEEN DATE '2026-01-26' AND DATE '2026-02-08', false)
"""

GOLD_CHANGE_FEED = f"""
WITH incoming AS {silver_rows_sql(_PAST_HIGH_WATER_MARK)},
touched AS (
    SELECT DISTINCT {DAILY_KEY} AS daily_summary_pk, trade_date, asset, currency
    FROM (SELECT *, event_time_aest::DATE AS trade_date
          FROM (FROM incoming UNION ALL FROM price_ticks SEMI JOIN incoming USING (primary_key)))),
earlier AS {gold_rows_sql("price_ticks")},
later AS {gold_rows_sql(upsert_sql("price_ticks", "incoming", "primary_key"))}
SELECT CASE WHEN earlier.tick_count IS NULL THEN 'insert' WHEN later.tick_count IS NULL THEN 'delete'
            ELSE 'update' END AS change_type,
       touched.*, later.* EXCLUDE (daily_summary_pk, trade_date, asset, currency, tick_count),
       coalesce(later.tick_count, 0) AS tick_count, coalesce(earlier.tick_count, 0) AS old_tick_count
FROM touched
LEFT JOIN earlier ON earlier.daily_summary_pk = touched.daily_summary_pk
LEFT JOIN later ON later.daily_summary_pk = touched.daily_summary_pk
"""


def _build_stages_sql(build_name: str, exclude_condition: str) -> str:
    return f"""(
    WITH silver AS (SELECT * FROM {silver_rows_sql("bronze_messages")} WHERE ({exclude_condition}) IS NOT TRUE),
    gold AS {gold_rows_sql("silver")},
    stages (place, stage, row_count, failed_checks) AS (
        SELECT 1, 'source_check', NULL,
               coalesce(max(_ingested_at) < TIMESTAMPTZ '2026-04-06 23:00:00+00', false)::INT FROM bronze_messages
        UNION ALL SELECT 2, 'silver', count(*), NULL FROM silver
        UNION ALL SELECT 3, 'silver_checks', NULL, count(*)::INT FROM {_silver_checks_sql("silver")} WHERE failures > 0
        UNION ALL SELECT 4, 'gold', count(*), NULL FROM gold
        UNION ALL SELECT 5, 'gold_checks', NULL, count(*)::INT FROM {_gold_checks_sql("gold")} WHERE failures > 0)
    SELECT '{build_name}' AS build, stage,
           CASE WHEN skipped THEN 'skipped' WHEN failed_checks > 0 THEN 'fail' ELSE 'pass' END AS status,
           CASE WHEN NOT skipped THEN row_count END AS row_count,
           CASE WHEN NOT skipped THEN failed_checks END AS failed_checks
    FROM (SELECT *, place > ANY (SELECT place FROM stages WHERE failed_checks > 0) AS skipped FROM stages))"""


DAILY_BUILD = f"""
SELECT * FROM {_build_stages_sql("raw", "false")}
UNION ALL SELECT * FROM {_build_stages_sql("screened", " OR ".join(_SILVER_FAILURES.values()))}
"""

_LISTED = {
    "asset_accepted": "asset IS NOT NULL AND asset NOT IN (SELECT asset FROM listed_assets)"
}


def _check_results_sql(
    check_file: str,
    max_age_hours: tuple[int, int, int],
    severity: str,
    overrides: dict,
    extra_checks: dict,
) -> str:
    recency, warn, fail = (
        f"max(_ingested_at) < TIMESTAMPTZ '2026-04-07 14:00:00+00' - to_hours({n})"
        for n in max_age_hours
    )
    silver_checks = _checks_sql(
        "silver", "primary_key_unique", "primary_key", _SILVER_FAILURES | overrides
    )
    gold_checks = _checks_sql(
        "gold",
        "key_unique",
        "daily_summary_pk",
        _GOLD_FAILURES | overrides | extra_checks,
    )
    status = f"CASE WHEN failures = 0 OR list_contains({list(extra_checks)}, check_name) THEN status ELSE '{severity}' END"
    return f"""(
    WITH silver AS {silver_rows_sql("bronze_messages")}, gold AS {gold_rows_sql("silver")},
    findings (place, layer, check_name, failures, status) AS (
        SELECT 1, 'bronze', 'recency', NULL, CASE WHEN {recency} THEN 'fail' ELSE 'pass' END FROM bronze_messages
        UNION ALL SELECT 1, 'bronze', 'freshness', NULL,
            CASE WHEN count(*) = 0 OR {fail} THEN 'fail' WHEN {warn} THEN 'warn' ELSE 'pass' END FROM bronze_messages
        UNION ALL SELECT 2, 'silver', check_name, failures, {status} FROM {silver_checks}
        UNION ALL SELECT 3, 'gold', check_name, failures, {status} FROM {gold_checks})
    SELECT '{check_file}' AS check_file, layer, check_name, CASE WHEN NOT skipped THEN failures END AS failures,
           CASE WHEN skipped THEN 'skipped' ELSE status END AS status
    FROM (SELECT *, place > ANY (SELECT place FROM findings WHERE status = 'fail') AS skipped FROM findings))"""


CHECK_FILE_BUILD = " UNION ALL ".join(
    [
        _check_results_sql("standard", (1, 12, 24), "fail", {}, {}),
        _check_results_sql(
            "edited",
            (16, 18, 36),
            "warn",
            _LISTED,
            {"range_plausible": "daily_high > 2 * daily_low"},
        ),
    ]
)

TOPIC_TO_GOLD = f"SELECT * FROM {gold_rows_sql(silver_rows_sql(f'(SELECT *, now() AS _ingested_at FROM {DECODED_TOPIC})'))}"

# 02:00 Melbourne time on five nights spanning the end of daylight saving time.
_NIGHTLY_RUN_TIMES = {
    "2026-04-04": "2026-04-03 15:00:00+00",
    "2026-04-05": "2026-04-04 15:00:00+00",
    "2026-04-06": "2026-04-05 16:00:00+00",
    "2026-04-07": "2026-04-06 16:00:00+00",
    "2026-04-08": "2026-04-07 16:00:00+00",
}


def _nightly_run_sql(number: int, run_date: str, run_time: str) -> str:
    silver = silver_rows_sql(
        f"(SELECT * FROM bronze_messages WHERE _ingested_at < TIMESTAMPTZ '{run_time}')"
    )
    return f"""
    run_{number} AS MATERIALIZED (SELECT *, DATE '{run_date}' AS last_run FROM {_look_back_sql(silver, f"gold_{number}")}),
    gold_{number + 1} AS MATERIALIZED {upsert_sql(f"gold_{number}", f"run_{number}", "daily_summary_pk")}"""


NIGHTLY_SCHEDULE_REPLAY = f"""
WITH gold_0 AS (SELECT *, NULL::DATE AS last_run FROM {gold_rows_sql("price_ticks")} WHERE false),
{",".join(_nightly_run_sql(number, *run) for number, run in enumerate(_NIGHTLY_RUN_TIMES.items()))}
SELECT * FROM gold_{len(_NIGHTLY_RUN_TIMES)}
"""


def _layer_row_counts_sql(environment: str) -> str:
    return f"""(
    WITH bronze AS (
        SELECT message_id, raw_payload, _ingested_at FROM {parsed_deliveries_sql("bronze_messages")}
        WHERE CASE WHEN environment IN ('prd', 'test') THEN environment ELSE 'dev' END = '{environment}'),
    silver AS {silver_rows_sql("bronze")}
    SELECT '{environment}' AS environment, layer, '{environment}.' || layer || '.prices' AS table_name, row_count
    FROM (SELECT 'bronze' AS layer, count(*) AS row_count FROM bronze
          UNION ALL SELECT 'silver', count(*) FROM silver
          UNION ALL SELECT 'gold', count(*) FROM {gold_rows_sql("silver")}))"""


ENVIRONMENT_BUILDS = " UNION ALL ".join(
    f"SELECT * FROM {_layer_row_counts_sql(env)}" for env in ("dev", "test", "prd")
)


def _response_quotes_sql(tiebreaker: str) -> str:
    return f"""(
    SELECT {tiebreaker} AS message_id, asset,
           CASE WHEN source_timestamp BETWEEN 0 AND 4102444800
                THEN to_timestamp(source_timestamp) AT TIME ZONE 'Australia/Melbourne' END AS event_time_aest,
           unnest(['AUD', 'USD']) AS currency, unnest([price_aud, price_usd]) AS price,
           unnest([volume_aud, volume_usd]) AS volume
    FROM {VALID_ENTRIES})"""


RESPONSE_BACKFILL = f"SELECT * FROM {gold_rows_sql(_response_quotes_sql('poll_id'))} WHERE trade_date IS NOT NULL"

# Published message IDs contain the poll ID followed by a hyphen, and are compared as strings.
RESPONSES_TO_GOLD = "SELECT * FROM " + gold_rows_sql(
    _response_quotes_sql("poll_id || '-'")
)

BRONZE_DAILY_ARCHIVE = """
SELECT (_ingested_at AT TIME ZONE 'UTC')::DATE AS ingest_date, count(*) AS deliveries,
       count(DISTINCT message_id) AS messages, count(*) - count(raw_payload) AS null_payloads,
       coalesce(sum(strlen(raw_payload)), 0)::BIGINT AS payload_bytes,
       min(_ingested_at) AS first_ingested_at, max(_ingested_at) AS last_ingested_at
FROM bronze_messages GROUP BY ALL
"""

REPORT_EXTRACT = f"""
SELECT trade_date, asset, display_name,
       last(price ORDER BY event_time_aest, message_id) FILTER (currency = 'AUD') AS close_aud,
       last(price ORDER BY event_time_aest, message_id) FILTER (currency = 'USD') AS close_usd,
       avg(price) FILTER (currency = 'AUD') AS avg_aud, avg(price) FILTER (currency = 'USD') AS avg_usd
FROM {TICKS} LEFT JOIN listed_assets USING (asset)
WHERE currency IN ('AUD', 'USD') GROUP BY ALL
"""

ASSET_DIMENSION = """
WITH assets AS (
    SELECT asset, bool_or(listed_assets.asset IS NOT NULL) AS listed, any_value(display_name) AS display_name,
           count(primary_key) AS tick_count, count(DISTINCT event_time_aest::DATE) AS trade_days,
           min(event_time_aest) AS first_event, max(event_time_aest) AS last_event,
           ((SELECT epoch_us(max(_ingested_at_utc)) FROM price_ticks)
            - epoch_us(max(_ingested_at_utc))) / 3600e6 AS hours
    FROM price_ticks FULL JOIN listed_assets USING (asset) WHERE asset IS NOT NULL GROUP BY asset)
SELECT asset, listed, display_name,
       CASE WHEN NOT listed AND lower(trim(asset, ' ')) IN (SELECT asset FROM listed_assets)
            THEN lower(trim(asset, ' ')) END AS likely_asset,
       tick_count, trade_days, first_event, last_event,
       CASE WHEN tick_count = 0 THEN 'never' WHEN hours > 24 THEN 'error' WHEN hours > 12 THEN 'warn'
            ELSE 'pass' END AS freshness
FROM assets
"""
