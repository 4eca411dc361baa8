"""DuckDB SQL equivalents of the price analytics queries. Sequential logic uses recursive CTEs."""

from tickstrata.sources.sql import (
    DAILY_RETURNS,
    TICKS,
    USD_RETURNS,
    latest_deliveries_sql,
    prices,
    quote_ticks_sql,
)

_SERIES_WINDOW = "PARTITION BY asset, currency ORDER BY event_time_aest, message_id"

INTRADAY_CANDLES = f"""
SELECT width_minutes, asset, currency, time_bucket(to_minutes(width_minutes), event_time_aest) AS bar_start,
       {prices("{}_price")}, max(volume) AS peak_24h_volume, count(*) AS tick_count
FROM (SELECT *, unnest([5, 60, 240]) AS width_minutes FROM {TICKS}) GROUP BY ALL
"""

PERIOD_SUMMARY = f"""
SELECT grain, date_trunc(grain, trade_date)::DATE AS period_start, asset, currency, {prices("{}_price")},
       max(volume) AS peak_24h_volume, count(*) AS tick_count, count(DISTINCT trade_date) AS trade_days
FROM (SELECT *, unnest(['week', 'month', 'quarter']) AS grain FROM {TICKS}) GROUP BY ALL
"""

DAILY_SUMMARY_BY_ZONE = f"""
SELECT *, ((epoch(timezone(time_zone, (trade_date + 1)::TIMESTAMP))
            - epoch(timezone(time_zone, trade_date::TIMESTAMP))) / 3600)::INT AS day_hours
FROM (SELECT time_zone, timezone(time_zone, quote_time)::DATE AS trade_date, asset, currency,
             {prices("daily_{}", "quote_time, message_id")}, count(*) AS tick_count
      FROM (SELECT *, unnest(['Australia/Melbourne', 'UTC', 'America/New_York']) AS time_zone
            FROM {quote_ticks_sql(latest_deliveries_sql("bronze_messages"))})
      GROUP BY ALL)
"""

EVENTS_DAILY_SUMMARY = f"""
SELECT (ts AT TIME ZONE 'UTC' AT TIME ZONE 'Australia/Melbourne')::DATE AS local_date, event_type,
       {prices("{}_value", "ts, event_id")}, count(*) AS event_count
FROM (SELECT *, value AS price FROM events
      QUALIFY row_number() OVER (
          PARTITION BY event_id ORDER BY ts DESC NULLS LAST, value DESC NULLS LAST, event_type DESC NULLS LAST) = 1)
WHERE ts IS NOT NULL GROUP BY ALL
"""

DISTINCT_QUOTES = """
SELECT asset, currency, event_time_aest, last(message_id ORDER BY _ingested_at_utc, message_id) AS message_id,
       last(price ORDER BY _ingested_at_utc, message_id) AS price,
       last(volume ORDER BY _ingested_at_utc, message_id) AS volume,
       count(*) AS copies, count(DISTINCT price) AS price_versions
FROM price_ticks WHERE asset IS NOT NULL AND event_time_aest IS NOT NULL GROUP BY asset, currency, event_time_aest
"""

UNCHANGED_PRICE_RUNS = f"""
WITH changes AS (SELECT *, price IS DISTINCT FROM lag(price) OVER ({_SERIES_WINDOW}) AS changed FROM {TICKS}),
numbered AS (SELECT *, count(*) FILTER (changed) OVER ({_SERIES_WINDOW}) AS run_no FROM changes)
SELECT asset, currency, run_no, price, min(event_time_aest) AS valid_from, max(event_time_aest) AS last_seen,
       lead(valid_from) OVER (PARTITION BY asset, currency ORDER BY run_no) AS valid_to, count(*) AS ticks
FROM numbered GROUP BY asset, currency, run_no, price
"""

SIGNIFICANT_MOVES = f"""
WITH RECURSIVE numbered AS MATERIALIZED (SELECT *, row_number() OVER ({_SERIES_WINDOW}) AS place FROM {TICKS}),
walk (asset, currency, place, is_kept, last_kept) AS (
    SELECT asset, currency, place, true, price FROM numbered WHERE place = 1
    UNION ALL
    SELECT tick.asset, tick.currency, tick.place, price / last_kept NOT BETWEEN 0.99 AND 1.01,
           CASE WHEN price / last_kept BETWEEN 0.99 AND 1.01 THEN last_kept ELSE price END
    FROM walk JOIN numbered tick
      ON tick.asset = walk.asset AND tick.currency = walk.currency AND tick.place = walk.place + 1)
SELECT primary_key, asset, currency, row_number() OVER ({_SERIES_WINDOW}) AS move_no, event_time_aest, price
FROM numbered JOIN walk USING (asset, currency, place) WHERE is_kept
"""

DAILY_CLOSE_REVISIONS = f"""
WITH known AS (
    SELECT asset, currency, trade_date, known_from, last(price ORDER BY event_time_aest, message_id) AS daily_close
    FROM (SELECT DISTINCT asset, currency, trade_date, _ingested_at_utc AS known_from FROM {TICKS})
    JOIN {TICKS} USING (asset, currency, trade_date)
    WHERE _ingested_at_utc <= known_from GROUP BY ALL),
revised AS (
    FROM known
    QUALIFY daily_close IS DISTINCT FROM lag(daily_close)
            OVER (PARTITION BY asset, currency, trade_date ORDER BY known_from))
SELECT asset, currency, trade_date, (row_number() OVER history)::INT AS version, daily_close, known_from,
       lead(known_from) OVER history AS known_to
FROM revised WINDOW history AS (PARTITION BY asset, currency, trade_date ORDER BY known_from)
"""

FILLED_PRICE_GRID = f"""
SELECT asset, currency, grid_time, last(price ORDER BY event_time_aest, message_id) AS price,
       max(event_time_aest) AS quote_time
FROM (SELECT *, date_trunc('hour', event_time_aest) + to_hours(unnest(range(25))) AS grid_time FROM {TICKS})
WHERE event_time_aest <= grid_time AND event_time_aest > grid_time - INTERVAL 24 HOUR
GROUP BY asset, currency, grid_time
"""

LATEST_PRICES = f"""
WITH latest AS (
    SELECT asset, currency, event_time_aest, price, volume FROM {TICKS}
    QUALIFY lead(message_id) OVER ({_SERIES_WINDOW}) IS NULL)
SELECT *, price / price_24h_ago AS change_ratio FROM (
    SELECT latest.*, last(earlier.price ORDER BY earlier.event_time_aest, earlier.message_id) AS price_24h_ago
    FROM latest LEFT JOIN {TICKS} earlier
      ON earlier.asset = latest.asset AND earlier.currency = latest.currency
     AND earlier.event_time_aest <= latest.event_time_aest - INTERVAL 24 HOUR
    GROUP BY ALL)
"""

ROLLING_24H_RANGE = f"""
SELECT primary_key, asset, currency, event_time_aest,
       max(price) OVER last_day AS high_24h, min(price) OVER last_day AS low_24h, count(*) OVER last_day AS ticks_24h
FROM {TICKS}
WINDOW last_day AS (PARTITION BY asset, currency ORDER BY epoch_us(event_time_aest) RANGE 86399999999 PRECEDING)
"""

_LAST_PRICE_PER_TIMESTAMP = f"""(
    SELECT asset, currency, event_time_aest, last(price ORDER BY message_id) AS price
    FROM {TICKS} GROUP BY asset, currency, event_time_aest)"""

CROSS_RATES = f"""
SELECT primary_key, tick.asset, tick.currency, tick.event_time_aest,
       CASE WHEN leader.event_time_aest >= tick.event_time_aest - INTERVAL 1 HOUR
            THEN leader.event_time_aest END AS lead_time,
       CASE WHEN lead_time IS NOT NULL THEN leader.price END AS lead_price, tick.price / lead_price AS cross_rate
FROM {TICKS} tick ASOF LEFT JOIN (FROM {_LAST_PRICE_PER_TIMESTAMP} WHERE asset = 'bitcoin') leader
  ON tick.currency = leader.currency AND tick.event_time_aest >= leader.event_time_aest
WHERE tick.asset <> 'bitcoin'
"""

TIME_WEIGHTED_AVERAGE = f"""
SELECT asset, currency, trade_date, sum(price * held) / sum(held) AS weighted_avg, sum(held) / 1e6 AS covered_seconds
FROM (SELECT *, epoch_us(least(lead(event_time_aest) OVER ({_SERIES_WINDOW}), (trade_date + 1)::TIMESTAMP))
                - epoch_us(event_time_aest) AS held
      FROM {TICKS})
GROUP BY ALL
"""

EXPONENTIAL_AVERAGES = f"""
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER series AS place, epoch(event_time_aest - lag(event_time_aest) OVER series) AS elapsed
    FROM {_LAST_PRICE_PER_TIMESTAMP} WINDOW series AS (PARTITION BY asset, currency ORDER BY event_time_aest)),
walk AS (
    SELECT *, price AS fast_avg, price AS slow_avg FROM numbered WHERE place = 1
    UNION ALL
    SELECT tick.*,
           pow(0.5, tick.elapsed / 3600) * fast_avg + (1 - pow(0.5, tick.elapsed / 3600)) * tick.price,
           pow(0.5, tick.elapsed / 86400) * slow_avg + (1 - pow(0.5, tick.elapsed / 86400)) * tick.price
    FROM walk JOIN numbered tick
      ON tick.asset = walk.asset AND tick.currency = walk.currency AND tick.place = walk.place + 1)
SELECT * EXCLUDE (place, elapsed) FROM walk
"""

CLIPPED_DAILY_AVERAGE = f"""
WITH RECURSIVE clipping AS (
    SELECT trade_date, asset, currency, count(*) AS ticks, 0 AS rounds, list(price) AS remaining
    FROM {TICKS} GROUP BY ALL
    UNION ALL
    SELECT trade_date, asset, currency, ticks, rounds + 1, survivors
    FROM (SELECT *, [price for price in remaining if abs(price - mean) <= 3 * deviation + 1e-9 * mean] AS survivors
          FROM (SELECT *, list_avg(remaining) AS mean, list_stddev_pop(remaining) AS deviation FROM clipping))
    WHERE len(survivors) < len(remaining))
SELECT trade_date, asset, currency, rounds, len(remaining) AS kept, ticks - kept AS removed,
       list_max(remaining) AS clipped_high, list_min(remaining) AS clipped_low, list_avg(remaining) AS clipped_avg
FROM clipping QUALIFY rounds = max(rounds) OVER (PARTITION BY trade_date, asset, currency)
"""

TOP_MOVERS = f"""
WITH moves AS (SELECT *, daily_close / previous_close AS change_ratio FROM {DAILY_RETURNS})
SELECT trade_date, currency, 'gainer' AS side,
       (row_number() OVER (PARTITION BY trade_date, currency ORDER BY change_ratio DESC, asset))::INT AS rank_no,
       asset, daily_close, change_ratio
FROM moves WHERE change_ratio > 1 QUALIFY rank_no <= 5
UNION ALL
SELECT trade_date, currency, 'loser',
       (row_number() OVER (PARTITION BY trade_date, currency ORDER BY change_ratio, asset))::INT AS rank_no,
       asset, daily_close, change_ratio
FROM moves WHERE change_ratio < 1 QUALIFY rank_no <= 5
"""

ROLLING_DAILY_STATISTICS = f"""
SELECT asset, currency, trade_date, daily_close, log_return, avg(daily_close) OVER last_7 AS avg_7d,
       avg(daily_close) OVER last_30 AS avg_30d, stddev_samp(log_return) OVER last_30 AS volatility_30d
FROM {DAILY_RETURNS}
WINDOW last_7 AS (PARTITION BY asset, currency ORDER BY trade_date RANGE INTERVAL 6 DAY PRECEDING),
       last_30 AS (PARTITION BY asset, currency ORDER BY trade_date RANGE INTERVAL 29 DAY PRECEDING)
"""

REALIZED_VOLATILITY = f"""
WITH bars AS (
    SELECT asset, currency, trade_date, time_bucket(INTERVAL 5 MINUTE, event_time_aest) AS bar,
           last(price ORDER BY event_time_aest, message_id) AS bar_close
    FROM {TICKS} GROUP BY ALL),
moves AS (
    SELECT *, ln(bar_close / lag(bar_close) OVER (PARTITION BY asset, currency, trade_date ORDER BY bar)) AS move
    FROM bars)
SELECT asset, currency, trade_date, count(*) AS return_count, sqrt(sum(move * move)) AS volatility,
       max(abs(move)) AS largest_move
FROM moves WHERE move IS NOT NULL GROUP BY ALL
"""

MAX_DRAWDOWN = f"""
WITH numbered AS (SELECT *, row_number() OVER ({_SERIES_WINDOW}) AS place, max(price) OVER ({_SERIES_WINDOW}) AS peak FROM {TICKS}),
troughs AS (FROM numbered QUALIFY row_number() OVER (PARTITION BY asset, currency ORDER BY price / peak, place) = 1)
SELECT asset, currency, min(tick.event_time_aest) FILTER (tick.price = trough.peak) AS peak_time,
       trough.peak AS peak_price,
       trough.event_time_aest AS trough_time, trough.price AS trough_price, 1 - trough.price / trough.peak AS drawdown,
       min(tick.event_time_aest) FILTER (
           tick.place > trough.place AND tick.price >= trough.peak AND trough.price < trough.peak) AS recovered_time
FROM troughs trough JOIN numbered tick USING (asset, currency) GROUP BY ALL
"""

MARKET_INDEX = f"""
WITH weights AS (
    SELECT asset, currency, trade_date + 1 AS trade_date, max(volume) AS weight
    FROM {TICKS} SEMI JOIN listed_assets USING (asset) WHERE isfinite(volume) AND volume > 0 GROUP BY ALL)
SELECT currency, trade_date, count(*) AS members, count(*) FILTER (daily_close > previous_close) AS rising,
       count(*) FILTER (daily_close < previous_close) AS falling,
       100 * exp(sum(sum(weight * log_return) / sum(weight))
                 OVER (PARTITION BY currency ORDER BY trade_date)) AS index_level
FROM {DAILY_RETURNS} JOIN weights USING (asset, currency, trade_date) GROUP BY currency, trade_date
"""

RETURN_CORRELATIONS = f"""
WITH moves AS {USD_RETURNS}
SELECT a.asset AS asset_a, b.asset AS asset_b, count(*) AS common_days,
       CASE WHEN least(stddev_pop(a.log_return), stddev_pop(b.log_return)) >= 1e-9
            THEN corr(a.log_return, b.log_return) END AS correlation
FROM moves a JOIN moves b ON a.trade_date = b.trade_date AND a.asset < b.asset
GROUP BY a.asset, b.asset HAVING count(*) >= 5
"""

CORRELATED_ASSET_GROUPS = f"""
WITH RECURSIVE strong AS MATERIALIZED (
    SELECT unnest([asset_a, asset_b]) AS asset, unnest([asset_b, asset_a]) AS other
    FROM ({RETURN_CORRELATIONS}) WHERE common_days >= 20 AND correlation > 0.8),
reach (origin, asset) AS (
    SELECT asset, asset FROM {TICKS} WHERE currency = 'USD'
    UNION SELECT origin, other FROM reach JOIN strong USING (asset))
SELECT origin AS asset, min(reach.asset) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM strong WHERE strong.asset = origin) AS links
FROM reach GROUP BY origin
"""
