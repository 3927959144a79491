"""Reference SQL (DuckDB dialect) for queries that set trades against quotes."""

from __future__ import annotations

from ticklake.plans.tick_sql import VALID_TICKS_CTE

SIGNED_CTE = f"""
{VALID_TICKS_CTE},
standing AS (
    SELECT symbol, trade_date, quote_us, arg_max(bid, quote_id) AS bid, arg_max(ask, quote_id) AS ask
    FROM quotes WHERE bid > 0 AND bid <= ask GROUP BY ALL
),
matched AS (
    SELECT t.*, q.bid, q.ask, (q.bid + q.ask) / 2 AS mid
    FROM numbered t ASOF LEFT JOIN standing q
        ON t.symbol = q.symbol AND t.trade_date = q.trade_date AND t.time_us > q.quote_us
),
moves AS (
    SELECT *, nullif(sign(price - lag(price) OVER (PARTITION BY symbol ORDER BY tick_no)), 0) AS move FROM matched
),
signed AS (
    SELECT *, coalesce(abs(price - mid) >= 0.00001, false) AS apart,
        coalesce(last_value(move IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY tick_no), 0) AS last_move
    FROM moves
)
"""

LEE_READY_SIGN = f"""
WITH {SIGNED_CTE}
SELECT symbol, trade_date, transaction_id, time_us, price, volume, mid,
    CAST(CASE WHEN apart THEN sign(price - mid) ELSE last_move END AS INT) AS sign,
    CASE WHEN apart THEN 'quote' ELSE 'tick' END AS rule
FROM signed
"""

SPREAD_COST_REPORT = f"""
WITH {SIGNED_CTE}, sides AS (SELECT *, CASE WHEN apart THEN sign(price - mid) ELSE last_move END AS side FROM signed)
SELECT symbol, trade_date, count(*) AS n_ticks, count(mid) AS n_quoted,
    sum((ask - bid) / mid * volume) / nullif(sum(volume) FILTER (mid IS NOT NULL), 0) AS quoted_spread,
    sum(abs(price - mid) / mid * volume) / nullif(sum(volume) FILTER (mid IS NOT NULL), 0) AS half_spread,
    CAST(coalesce(sum(volume) FILTER (side = 1), 0) AS BIGINT) AS buy_volume,
    CAST(coalesce(sum(volume) FILTER (side = -1), 0) AS BIGINT) AS sell_volume
FROM sides GROUP BY symbol, trade_date
"""
