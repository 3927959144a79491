"""Reference SQL (DuckDB dialect) for queries that set symbols against the rest of the market."""

from __future__ import annotations

from ticklake.plans.tick_sql import VALID_TICKS_CTE

MARKET_LEAD_LAG = f"""
WITH {VALID_TICKS_CTE},
prices AS (
    SELECT symbol, trade_date, time_us // 300000000 AS slot, arg_max(price, (time_us, transaction_id, price, volume)) AS price
    FROM valid GROUP BY ALL
),
returns AS (
    SELECT p.symbol, p.trade_date, p.slot, p.price / b.price - 1 AS r
    FROM prices p JOIN prices b ON p.symbol = b.symbol AND p.trade_date = b.trade_date AND p.slot = b.slot + 1
),
markets AS (
    SELECT own.symbol, r.trade_date, r.slot, avg(r.r) AS market
    FROM (SELECT DISTINCT symbol FROM prices) own JOIN returns r ON own.symbol != r.symbol GROUP BY ALL
),
pairs AS (
    SELECT r.symbol, r.slot - m.slot AS lag, r.r, m.market
    FROM returns r JOIN markets m ON r.symbol = m.symbol AND r.trade_date = m.trade_date AND r.slot - m.slot BETWEEN 0 AND 3
),
found AS (
    SELECT symbol, lag, count(*) AS n, count(*) >= 10 AND min(r) < max(r) AND min(market) < max(market) AS told,
        corr(r, market) AS corr, regr_slope(r, market) AS beta
    FROM pairs GROUP BY ALL
)
SELECT s.symbol, CAST(l.lag AS INT) AS lag, coalesce(n, 0) AS n, CASE WHEN told THEN corr END AS corr, CASE WHEN told THEN beta END AS beta
FROM (SELECT DISTINCT symbol FROM prices) s CROSS JOIN range(4) l(lag) LEFT JOIN found f ON s.symbol = f.symbol AND l.lag = f.lag
"""
