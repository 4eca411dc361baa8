"""DuckDB SQL for the model inputs and the closed-form daily range regression."""

from tickstrata.sources.sql import TICKS, USD_RETURNS

DAILY_RANGE_FORECAST = f"""
WITH ranges AS (
    SELECT asset, trade_date, least(ln(max(price) / min(price)), 0.2) AS y
    FROM {TICKS} WHERE currency = 'USD' GROUP BY ALL),
examples AS (
    SELECT *, max(y) OVER (series RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS a,
           avg(y) OVER (series RANGE BETWEEN INTERVAL 14 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS b
    FROM ranges WINDOW series AS (PARTITION BY asset ORDER BY trade_date) QUALIFY a IS NOT NULL),
moments AS (
    SELECT avg(a) AS mean_a, avg(b) AS mean_b, avg(y) AS mean_y, var_pop(a) AS aa, var_pop(b) AS bb,
           covar_pop(a, b) AS ab, covar_pop(a, y) AS ay, covar_pop(b, y) AS "by", aa * bb - ab * ab AS determinant
    FROM examples WHERE trade_date < DATE '2026-02-15')
SELECT asset, trade_date, y AS actual_range,
       mean_y + ((a - mean_a) * (ay * bb - "by" * ab) + (b - mean_b) * ("by" * aa - ay * ab)) / determinant
       AS predicted_range
FROM examples LEFT JOIN moments ON determinant > 1e-12 * aa * bb
WHERE trade_date >= DATE '2026-02-15'
"""

DIRECTION_EXAMPLES = f"""
WITH moves AS (SELECT *, avg(log_return) OVER (PARTITION BY trade_date) AS market FROM {USD_RETURNS})
SELECT today.asset, today.trade_date, today.log_return > 0 AS went_up,
       10 * greatest(least(before.log_return, 0.2), -0.2) AS own_move,
       10 * greatest(least(before.market, 0.2), -0.2) AS market_move
FROM moves today JOIN moves before ON before.asset = today.asset AND before.trade_date = today.trade_date - 1
"""

ASSET_TRAITS = f"""
SELECT * FROM (SELECT asset, avg(abs(log_return)) AS typical_move FROM {USD_RETURNS}
               GROUP BY asset HAVING count(*) >= 3)
JOIN (SELECT asset, avg(ln(volume)) AS log_volume FROM {TICKS}
      WHERE currency = 'USD' AND isfinite(volume) AND volume > 0 GROUP BY asset) USING (asset)
"""
