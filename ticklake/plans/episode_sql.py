"""Reference SQL (DuckDB dialect) stating what the episode replay queries return.

The replay is a recursive walk step by step through each episode, starting
from a flat position with 1,000,000 in cash; everything else (rewards, the
ledger, statistics) is derived from the walked steps. Tables: ``episodes``,
``actions`` and ``bar_archive`` as views over the data folder's files.
"""

from __future__ import annotations

EPISODES_CTE = """
bars AS (SELECT DISTINCT symbol, bar_idx, close FROM bar_archive),
sizes AS (SELECT symbol, count(*) AS n FROM bars GROUP BY 1),
ep AS (
    SELECT e.episode_id, e.symbol, e.start_idx, e.max_steps, coalesce(z.n, 0) AS n,
        CASE WHEN e.start_idx <= coalesce(z.n, 0) - 1
             THEN least(e.max_steps, greatest(1, coalesce(z.n, 0) - 1 - e.start_idx)) ELSE 0 END AS k_steps
    FROM episodes e LEFT JOIN sizes z USING (symbol)
),
steps AS (
    SELECT episode_id, symbol, start_idx, n, k_steps, unnest(range(k_steps)) AS step FROM ep WHERE k_steps > 0
)
"""

REPLAY_CTE = f"""
{EPISODES_CTE},
acts AS (SELECT DISTINCT episode_id, bar_idx, action FROM actions),
sx AS (
    SELECT s.episode_id, s.symbol, s.step, s.start_idx + s.step AS bar_idx, s.k_steps, s.n, s.start_idx,
        b.close AS p, coalesce(nx.close - b.close, 0) AS dp,
        CAST(CASE WHEN a.action IN (0, 1, 2) THEN a.action ELSE 0 END AS INT) AS act
    FROM steps s
    JOIN bars b ON b.symbol = s.symbol AND b.bar_idx = s.start_idx + s.step
    LEFT JOIN bars nx ON nx.symbol = s.symbol AND nx.bar_idx = s.start_idx + s.step + 1
    LEFT JOIN acts a ON a.episode_id = s.episode_id AND a.bar_idx = s.start_idx + s.step
),
walk AS (
    SELECT episode_id, CAST(-1 AS BIGINT) AS step, 0 AS act, 0 AS prev_position, 0 AS position,
        CAST(1000000 AS DOUBLE) AS cash, CAST(NULL AS DOUBLE) AS entry_price, CAST(0 AS BIGINT) AS held,
        CAST(0 AS DOUBLE) AS cost, CAST(0 AS DOUBLE) AS p, CAST(0 AS DOUBLE) AS dp, false AS executed
    FROM ep WHERE k_steps > 0
    UNION ALL
    SELECT x.episode_id, x.step, x.act, w.position,
        w.position + CASE WHEN x.act = 1 AND w.position < 1 THEN 1 WHEN x.act = 2 AND w.position > -1 THEN -1 ELSE 0 END,
        w.cash + CASE WHEN x.act = 1 AND w.position < 1 THEN -x.p - 0.001 * x.p
                      WHEN x.act = 2 AND w.position > -1 THEN x.p - 0.001 * x.p ELSE 0 END,
        CASE WHEN (x.act = 1 AND w.position = -1) OR (x.act = 2 AND w.position = 1) THEN NULL
             WHEN (x.act = 1 AND w.position = 0) OR (x.act = 2 AND w.position = 0) THEN x.p
             ELSE w.entry_price END,
        CASE WHEN (x.act = 1 AND w.position = -1) OR (x.act = 2 AND w.position = 1) THEN 0
             WHEN (x.act = 1 AND w.position = 0) OR (x.act = 2 AND w.position = 0) THEN 1
             WHEN w.position = 0 THEN 0 ELSE w.held + 1 END,
        CASE WHEN (x.act = 1 AND w.position < 1) OR (x.act = 2 AND w.position > -1) THEN 0.001 * x.p ELSE 0 END,
        x.p, x.dp,
        (x.act = 1 AND w.position < 1) OR (x.act = 2 AND w.position > -1)
    FROM walk w JOIN sx x ON x.episode_id = w.episode_id AND x.step = w.step + 1
),
walked AS (
    SELECT w.*, x.bar_idx, x.symbol, x.k_steps, x.n, x.start_idx
    FROM walk w JOIN sx x USING (episode_id, step)
),
ends AS (
    SELECT w.episode_id, w.symbol, w.k_steps, w.position, w.cash, w.entry_price, b.close AS end_price
    FROM walked w
    JOIN bars b ON b.symbol = w.symbol AND b.bar_idx = least(w.start_idx + w.k_steps, w.n - 1)
    WHERE w.step = w.k_steps - 1
),
trades AS (
    SELECT episode_id, step, CASE WHEN act = 1 THEN 'BUY' ELSE 'SELL' END AS type, p AS price,
        CASE WHEN act = 2 AND prev_position = 1 THEN p - lag_entry
             WHEN act = 1 AND prev_position = -1 THEN lag_entry - p END AS pnl,
        cost
    FROM (
        SELECT *, lag(entry_price) OVER (PARTITION BY episode_id ORDER BY step) AS lag_entry FROM walked
    ) t
    WHERE executed
    UNION ALL
    SELECT episode_id, k_steps AS step, CASE WHEN position = 1 THEN 'CLOSE_LONG' ELSE 'CLOSE_SHORT' END,
        end_price, position * (end_price - entry_price), 0.001 * end_price
    FROM ends WHERE position <> 0
),
ledger AS (
    SELECT *, row_number() OVER (PARTITION BY episode_id ORDER BY step) - 1 AS seq FROM trades
),
stats AS (
    SELECT e.episode_id, e.symbol,
        (SELECT count(*) FROM ledger l WHERE l.episode_id = e.episode_id) AS num_trades,
        coalesce((SELECT sum(pnl) FROM ledger l WHERE l.episode_id = e.episode_id), 0) AS total_pnl,
        coalesce((SELECT count(*) FILTER (WHERE pnl > 0) / count(pnl) FROM ledger l
                  WHERE l.episode_id = e.episode_id AND pnl IS NOT NULL), 0) AS win_rate,
        (SELECT sum(cost) FROM walked w WHERE w.episode_id = e.episode_id)
            + CASE WHEN e.position <> 0 THEN 0.001 * e.end_price ELSE 0 END AS total_transaction_cost,
        (SELECT sum(prev_position * dp - cost) FROM walked w WHERE w.episode_id = e.episode_id) AS total_reward,
        e.cash + CASE WHEN e.position = 1 THEN e.end_price - 0.001 * e.end_price
                      WHEN e.position = -1 THEN -e.end_price - 0.001 * e.end_price ELSE 0 END AS final_cash
    FROM ends e
)
"""

EPISODE_BOUNDS = f"""
WITH {EPISODES_CTE}
SELECT episode_id, symbol, CAST(k_steps AS BIGINT) AS n_steps,
    CASE WHEN k_steps > 0 THEN start_idx + k_steps - 1 END AS last_bar_idx,
    k_steps > 0 AND k_steps >= max_steps AS truncated,
    k_steps > 0 AND start_idx + k_steps >= n - 1 AS terminated
FROM ep
"""

EPISODE_SLICES = f"""
WITH {EPISODES_CTE}
SELECT s.episode_id, CAST(s.step AS BIGINT) AS step, s.symbol, s.start_idx + s.step AS bar_idx, b.close
FROM steps s JOIN bars b ON b.symbol = s.symbol AND b.bar_idx = s.start_idx + s.step
"""

REPLAY_POSITIONS = f"""
WITH RECURSIVE {REPLAY_CTE}
SELECT episode_id, step, bar_idx, act AS action, position, cash, entry_price, held AS steps_in_position
FROM walked
"""

STEP_REWARD = f"""
WITH RECURSIVE {REPLAY_CTE}
SELECT episode_id, step, prev_position, cost, prev_position * dp - cost AS reward
FROM walked
"""

UNREALIZED_PNL = f"""
WITH RECURSIVE {REPLAY_CTE}
SELECT episode_id, step, position, CASE WHEN position = 0 THEN 0 ELSE position * (p - entry_price) END AS unrealized_pnl
FROM walked
"""

RETURN_PCT = f"""
WITH RECURSIVE {REPLAY_CTE}
SELECT episode_id, step,
    CASE WHEN position = 0 THEN 0 ELSE position * (p - entry_price) / entry_price * 100 END AS return_pct
FROM walked
"""

TRADE_LEDGER = f"""
WITH RECURSIVE {REPLAY_CTE}
SELECT episode_id, seq, CAST(step AS BIGINT) AS step, type, price, pnl FROM ledger
"""

EPISODE_STATS = f"""
WITH RECURSIVE {REPLAY_CTE}
SELECT episode_id, symbol, num_trades, total_pnl, CAST(win_rate AS DOUBLE) AS win_rate, total_transaction_cost,
    total_reward, final_cash
FROM stats
"""

EVALUATION_SUMMARY = f"""
WITH RECURSIVE {REPLAY_CTE}
SELECT symbol, count(*) AS n_episodes, avg(total_reward) AS mean_reward,
    coalesce(stddev_pop(total_reward), 0) AS std_reward, avg(num_trades) AS mean_trades
FROM stats GROUP BY 1
"""

ACTION_QUALITY = f"""
WITH {EPISODES_CTE},
rows_per AS (SELECT episode_id, count(*) AS n_rows FROM actions GROUP BY 1),
d AS (SELECT DISTINCT episode_id, bar_idx, action FROM actions),
q AS (
    SELECT ep.episode_id, CAST(ep.k_steps AS BIGINT) AS expected_steps,
        count(d.bar_idx) FILTER (WHERE d.bar_idx >= ep.start_idx AND d.bar_idx < ep.start_idx + ep.k_steps)
            AS present,
        count(d.bar_idx) FILTER (WHERE d.bar_idx >= ep.start_idx AND d.bar_idx < ep.start_idx + ep.k_steps
                                 AND d.action IS NULL) AS null_actions,
        count(d.bar_idx) FILTER (WHERE d.bar_idx >= ep.start_idx AND d.bar_idx < ep.start_idx + ep.k_steps
                                 AND d.action NOT IN (0, 1, 2)) AS invalid_actions,
        count(d.bar_idx) FILTER (WHERE NOT (d.bar_idx >= ep.start_idx AND d.bar_idx < ep.start_idx + ep.k_steps))
            AS out_of_range,
        count(d.bar_idx) AS n_distinct
    FROM ep LEFT JOIN d USING (episode_id)
    GROUP BY ep.episode_id, ep.k_steps
)
SELECT q.episode_id, q.expected_steps, q.expected_steps - q.present AS missing_steps, q.null_actions,
    q.invalid_actions, coalesce(r.n_rows, 0) - q.n_distinct AS repeated_rows, q.out_of_range
FROM q LEFT JOIN rows_per r USING (episode_id)
"""
