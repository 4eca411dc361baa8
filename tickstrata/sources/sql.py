"""DuckDB SQL fragments shared by the packages' ``sql`` modules.

Those modules provide a reference implementation of each query, written for clarity rather than
scale, over the datasets registered as views. The tests compare the Spark jobs against them.
"""

# Matches a hex-encoded UTF-8 sequence, complete or truncated, and falls back to a single byte.
_UTF8_SEQUENCE = "[CD].[89AB].|E.(?:[89AB].){1,2}|F[0-4](?:[89AB].){1,3}|.."

DECODED_TOPIC = f"""(
    SELECT message_id,
           CASE WHEN payload IS NOT NULL THEN coalesce(try(decode(payload)), array_to_string(
               [coalesce(try(decode(unhex(each))), chr(65533))
                for each in regexp_extract_all(hex(payload), '{_UTF8_SEQUENCE}')], '')) END AS raw_payload,
           make_timestamptz(publish_timestamp_in_millis * 1000) AS source_published_at
    FROM topic_messages)"""

TICKS = """(
    SELECT *, event_time_aest::DATE AS trade_date FROM price_ticks
    WHERE asset IS NOT NULL AND event_time_aest IS NOT NULL AND price > 0 AND price <= 500000)"""

DAILY_RETURNS = f"""(
    WITH closes AS (
        SELECT asset, currency, trade_date, last(price ORDER BY event_time_aest, message_id) AS daily_close
        FROM {TICKS} GROUP BY ALL)
    SELECT today.*, before.daily_close AS previous_close, ln(today.daily_close / before.daily_close) AS log_return
    FROM closes today LEFT JOIN closes before
      ON (before.asset, before.currency, before.trade_date + 1) = (today.asset, today.currency, today.trade_date))"""

USD_RETURNS = f"""(
    SELECT asset, trade_date, log_return FROM {DAILY_RETURNS} WHERE currency = 'USD' AND log_return IS NOT NULL)"""


def json_object(expr: str) -> str:
    """Return SQL that parses ``expr`` as JSON, yielding null unless it is a JSON object."""
    return f"CASE WHEN json_type(TRY_CAST({expr} AS JSON)) = 'OBJECT' THEN TRY_CAST({expr} AS JSON) END"


def _json_field(path: str, json_types: str, sql_type: str) -> str:
    cast_expr = f"TRY_CAST(doc ->> '$.{path}' AS {sql_type})"
    return (
        f"CASE WHEN json_type(doc, '$.{path}') IN ({json_types}) THEN {cast_expr} END"
    )


def json_string(path: str) -> str:
    """Return SQL that extracts the string at ``path`` in ``doc``, yielding null for other types."""
    return _json_field(path, "'VARCHAR'", "VARCHAR")


def json_number(path: str) -> str:
    """Return SQL that extracts the number at ``path`` in ``doc``, yielding null for other types."""
    return _json_field(path, "'DOUBLE', 'BIGINT', 'UBIGINT'", "DOUBLE")


def parsed_deliveries_sql(deliveries: str) -> str:
    """Return SQL that parses each payload in ``deliveries`` as ``doc`` and extracts its fields as typed columns."""
    string_paths = [
        "data.asset",
        "metadata.source",
        "metadata.environment",
        "metadata.ingested_at",
    ]
    number_paths = [
        f"data.{measure}_{code}"
        for measure in ("price", "volume")
        for code in ("aud", "usd", "eur")
    ]
    fields = {path: json_string(path) for path in string_paths} | {
        path: json_number(path) for path in number_paths
    }
    columns = ", ".join(
        f"{expr} AS {path.split('.')[1]}" for path, expr in fields.items()
    )
    epoch_seconds = _json_field(
        "data.source_timestamp", "'BIGINT', 'UBIGINT'", "BIGINT"
    )
    return f"""(
    SELECT *, {columns}, CASE WHEN {epoch_seconds} BETWEEN 0 AND 4102444800 THEN to_timestamp({epoch_seconds}) END AS quote_time
    FROM (SELECT *, {json_object("raw_payload")} AS doc FROM {deliveries}))"""


def quotes_sql(deliveries: str, currencies: tuple[str, ...] = ("AUD", "USD")) -> str:
    """Return SQL that parses ``deliveries`` and unpivots each one to a row per currency."""
    union_sql = " UNION ALL ".join(
        f"SELECT *, '{code}' AS currency, price_{code} AS price, volume_{code} AS volume FROM messages"
        for code in currencies
    )
    return f"(WITH messages AS {parsed_deliveries_sql(deliveries)} {union_sql})"


def quote_ticks_sql(deliveries: str) -> str:
    """Return SQL that selects the valid quotes from ``deliveries``."""
    is_valid = (
        "asset IS NOT NULL AND quote_time IS NOT NULL AND price > 0 AND price <= 500000"
    )
    return f"(SELECT * FROM {quotes_sql(deliveries)} WHERE {is_valid})"


def latest_deliveries_sql(bronze: str) -> str:
    """Return SQL that deduplicates ``bronze`` by message ID, keeping the most recently ingested row."""
    return f"(SELECT DISTINCT ON (message_id) * FROM {bronze} ORDER BY message_id, _ingested_at DESC)"


def silver_rows_sql(bronze: str, currencies: tuple[str, ...] = ("AUD", "USD")) -> str:
    """Return SQL that transforms ``bronze`` into silver rows."""
    return f"""(
    SELECT message_id || currency AS primary_key, message_id, _ingested_at AS _ingested_at_utc, asset,
           quote_time AT TIME ZONE 'Australia/Melbourne' AS event_time_aest, currency, price, volume
    FROM {quotes_sql(latest_deliveries_sql(bronze), currencies)})"""


def prices(alias_template: str, order_by: str = "event_time_aest, message_id") -> str:
    """Return SQL aggregates for the open, high, low, close and mean price, named using ``alias_template``."""
    measures = {
        "open": f"first(price ORDER BY {order_by})",
        "high": "max(price)",
        "low": "min(price)",
        "close": f"last(price ORDER BY {order_by})",
        "avg": "avg(price)",
    }
    return ", ".join(
        f"{expr} AS {alias_template.format(name)}" for name, expr in measures.items()
    )


DAILY_KEY = """md5(array_to_string([coalesce(part, '_dbt_utils_surrogate_key_null_')
                                    for part in [trade_date::VARCHAR, asset, currency]], '-'))"""


def gold_rows_sql(silver: str) -> str:
    """Return SQL that aggregates ``silver`` into gold rows, without the audit column."""
    return f"""(
    SELECT {DAILY_KEY} AS daily_summary_pk,
           * REPLACE (CASE WHEN trade_date IS NOT NULL THEN daily_open END AS daily_open,
                      CASE WHEN trade_date IS NOT NULL THEN daily_close END AS daily_close)
    FROM (SELECT event_time_aest::DATE AS trade_date, asset, currency, {prices("daily_{}")},
                 max(volume) AS peak_24h_volume, count(*) AS tick_count
          FROM {silver} GROUP BY ALL))"""


def upsert_sql(target: str, source: str, key: str) -> str:
    """Return SQL that selects the result of upserting ``source`` into ``target`` on ``key``."""
    return f"(SELECT * FROM {source} UNION ALL SELECT * FROM {target} ANTI JOIN {source} USING ({key}))"


RESPONSE_ENTRIES = f"""(
    SELECT poll_id, member.key AS asset, member.value AS entry
    FROM (SELECT poll_id, {json_object("body")} AS doc FROM api_responses WHERE http_status = 200),
         json_each(doc) member
    QUALIFY row_number() OVER (PARTITION BY poll_id, member.key ORDER BY member.id DESC) = 1)"""


def entry_number(key: str) -> str:
    """Return SQL that extracts a numeric field from ``entry``. ``key`` is a SQL expression for the field name."""
    return f"""CASE WHEN json_type(entry -> ({key})) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                      OR regexp_full_match(entry ->> ({key}), '-?[0-9]+([.][0-9]+)?')
                    THEN nullif(nullif(TRY_CAST(entry ->> ({key}) AS DOUBLE), 'inf'::DOUBLE), '-inf'::DOUBLE) END"""


VALID_ENTRIES = f"""(
    SELECT * FROM (
        SELECT poll_id, asset, {entry_number("'aud'")} AS price_aud, {entry_number("'usd'")} AS price_usd,
               {entry_number("'aud_24h_vol'")} AS volume_aud, {entry_number("'usd_24h_vol'")} AS volume_usd,
               TRY_CAST(trunc({entry_number("'last_updated_at'")}) AS BIGINT) AS source_timestamp
        FROM {RESPONSE_ENTRIES})
    WHERE COLUMNS(*) IS NOT NULL)"""


def utc_date(timestamp_expr: str) -> str:
    """Return SQL for the UTC date of ``timestamp_expr``."""
    return f"({timestamp_expr} AT TIME ZONE 'UTC')::DATE"
