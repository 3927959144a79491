"""Reference SQL (DuckDB dialect) stating what the tick-level queries return.

Each constant reads the table ``raw_ticks`` (a view over the data folder's
file) and states one query of ``tick_queries`` declaratively, row by row,
without any of the partitioning tricks the Spark plans use. The tests run both
and compare them.
"""

from __future__ import annotations

# Valid distinct ticks: issue code stripped of spaces, tabs, CR and LF; date of
# 8 digits forming a calendar date; time of exactly 12 digits in range; price
# > 0 and volume >= 0, both present. Copies count once (a blank supervision
# flag reads as null, as the feed delivers both for the same meaning).
# Order of ticks inside one symbol-day: time, then transaction id; the further
# columns only settle exact ties of repeated keys, the same way the library does.
TIE_ORDER = "time_us, transaction_id, price, volume, session_int NULLS FIRST, isin_code NULLS FIRST, " \
    "supervision_flag NULLS FIRST"

VALID_TICKS_CTE = rf"""
stripped AS (
    SELECT *, trim(issue_code, ' ' || chr(9) || chr(13) || chr(10)) AS symbol
    FROM raw_ticks
),
checked AS (
    SELECT *,
        CASE
            WHEN NOT coalesce(regexp_full_match(date, '[0-9]{{8}}')
                              AND strftime(try_strptime(date, '%Y%m%d'), '%Y%m%d') = date, false)
                THEN 'bad_date'
            WHEN NOT coalesce(regexp_full_match(time, '[0-9]{{12}}')
                              AND CAST(substr(time, 1, 2) AS INT) < 24
                              AND CAST(substr(time, 3, 2) AS INT) < 60
                              AND CAST(substr(time, 5, 2) AS INT) < 60, false)
                THEN 'bad_time'
            WHEN price IS NULL OR NOT price > 0 THEN 'bad_price'
            WHEN volume IS NULL OR volume < 0 THEN 'bad_volume'
        END AS reason
    FROM stripped
),
valid AS (
    SELECT DISTINCT
        symbol,
        CAST(strptime(date, '%Y%m%d') AS DATE) AS trade_date,
        transaction_id,
        CAST(substr(time, 1, 2) AS BIGINT) * 3600000000
            + CAST(substr(time, 3, 2) AS BIGINT) * 60000000
            + CAST(substr(time, 5, 2) AS BIGINT) * 1000000
            + CAST(substr(time, 7, 6) AS BIGINT) AS time_us,
        CAST(substr(time, 1, 2) AS BIGINT) AS hour,
        CAST(substr(time, 3, 2) AS BIGINT) AS minute,
        CAST(substr(time, 5, 2) AS BIGINT) AS second,
        CAST(substr(time, 7, 6) AS BIGINT) AS microsecond,
        TRY_CAST(session AS INT) AS session_int,
        price,
        volume,
        isin_code,
        exchange_code,
        issue_classification,
        industry_code,
        nullif(trim(supervision_flag, ' ' || chr(9) || chr(13) || chr(10)), '') AS supervision_flag
    FROM checked
    WHERE reason IS NULL
),
numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY symbol ORDER BY trade_date, {TIE_ORDER}) - 1 AS tick_no
    FROM valid
)
"""

TICK_NORMALIZE = f"""
WITH {VALID_TICKS_CTE}
SELECT symbol, trade_date, transaction_id, time_us, hour, minute, second, microsecond,
       session_int, price, volume, isin_code
FROM valid
"""

TICK_QUARANTINE = f"""
WITH {VALID_TICKS_CTE}
SELECT symbol, date, time, price, volume, transaction_id, reason
FROM checked
WHERE reason IS NOT NULL
"""

TICK_NUMBER = f"""
WITH {VALID_TICKS_CTE}
SELECT symbol, trade_date, transaction_id, time_us, tick_no, tick_no // 100 AS bar_idx
FROM numbered
"""

TICK_BARS = f"""
WITH {VALID_TICKS_CTE},
bars AS (
    SELECT symbol, tick_no // 100 AS bar_idx,
        arg_min(price, tick_no) AS open,
        max(price) AS high,
        min(price) AS low,
        arg_max(price, tick_no) AS close,
        sum(volume)::BIGINT AS volume,
        count(*) AS tick_count,
        arg_min(trade_date, tick_no) AS date,
        arg_min(time_us, tick_no) AS time_start_us,
        arg_max(time_us, tick_no) AS time_end_us,
        arg_min_null(session_int, tick_no) AS session,
        avg(price) AS vwap_simple,
        stddev_samp(price) AS price_std,
        avg(volume) AS volume_mean,
        max(volume) AS volume_max,
        sum(price * volume) / nullif(sum(volume), 0) AS vwap
    FROM numbered
    GROUP BY 1, 2
)
SELECT symbol, bar_idx, open, high, low, close, volume, tick_count, date, time_start_us, time_end_us,
       session, vwap_simple, price_std, volume_mean, volume_max, vwap,
       high - low AS range,
       (close - open) / open AS bar_return,
       time_end_us - time_start_us AS duration_us,
       vwap * volume AS dollar_volume
FROM bars
"""

BAR_VWAP = f"""
WITH bars AS ({TICK_BARS})
SELECT symbol, bar_idx, volume, vwap, dollar_volume FROM bars
"""

TICK_BARS_SHORT = f"""
WITH {VALID_TICKS_CTE}
SELECT symbol, tick_no // 100 AS bar_idx,
    arg_min(price, tick_no) AS open,
    max(price) AS high,
    min(price) AS low,
    arg_max(price, tick_no) AS close,
    sum(volume)::BIGINT AS volume,
    count(*) AS tick_count,
    (arg_max(price, tick_no) - arg_min(price, tick_no)) / arg_min(price, tick_no) AS bar_return
FROM numbered
GROUP BY 1, 2
"""

TICK_BARS_DAILY = f"""
WITH {VALID_TICKS_CTE},
per_day AS (
    SELECT *,
        row_number() OVER (PARTITION BY symbol, trade_date ORDER BY {TIE_ORDER}) - 1 AS day_no
    FROM valid
)
SELECT symbol, trade_date, day_no // 100 AS day_bar,
    arg_min(price, day_no) AS open,
    max(price) AS high,
    min(price) AS low,
    arg_max(price, day_no) AS close,
    sum(volume)::BIGINT AS volume,
    count(*) AS tick_count,
    min(time_us) AS time_start_us,
    max(time_us) AS time_end_us,
    max(time_us) - min(time_us) AS duration_us,
    sum(price * volume) / nullif(sum(volume), 0) AS vwap
FROM per_day
GROUP BY 1, 2, 3
"""

TICK_BARS_BY_SESSION = f"""
WITH {VALID_TICKS_CTE},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, trade_date, session_int ORDER BY {TIE_ORDER}) - 1 AS place
    FROM valid
)
SELECT symbol, trade_date, session_int AS session, place // 100 AS day_bar,
    arg_min(price, place) AS open, max(price) AS high, min(price) AS low, arg_max(price, place) AS close,
    sum(volume)::BIGINT AS volume, count(*) AS tick_count,
    min(time_us) AS time_start_us, max(time_us) AS time_end_us, max(time_us) - min(time_us) AS duration_us,
    sum(price * volume) / nullif(sum(volume), 0) AS vwap
FROM placed
GROUP BY 1, 2, 3, 4
"""

TIME_BARS = f"""
WITH {VALID_TICKS_CTE},
ordered AS (
    SELECT *,
        time_us // 60000000 AS time_bar_idx,
        row_number() OVER (PARTITION BY symbol, trade_date ORDER BY {TIE_ORDER}) AS k
    FROM valid
)
SELECT symbol, trade_date, time_bar_idx,
    arg_min(price, k) AS open,
    max(price) AS high,
    min(price) AS low,
    arg_max(price, k) AS close,
    sum(volume)::BIGINT AS volume,
    count(*) AS tick_count,
    min(time_us) AS time_start_us,
    arg_min_null(session_int, k) AS session,
    (arg_max(price, k) - arg_min(price, k)) / arg_min(price, k) AS bar_return
FROM ordered
GROUP BY 1, 2, 3
"""

TICKS_PER_DAY = f"""
WITH {VALID_TICKS_CTE}
SELECT symbol, trade_date, count(*) AS tick_count, sum(volume)::BIGINT AS total_volume
FROM valid
GROUP BY 1, 2
"""

REDUCTION_RATIO = f"""
WITH {VALID_TICKS_CTE},
per AS (SELECT symbol, count(*) AS n_ticks FROM valid GROUP BY 1)
SELECT symbol, n_ticks, CAST(ceil(n_ticks / 100.0) AS BIGINT) AS n_bars,
       n_ticks / ceil(n_ticks / 100.0) AS ratio
FROM per
"""

# Profiling keeps null and zero prices: only the date and time rules apply.
DESCRIBE = f"""
WITH {VALID_TICKS_CTE},
kept AS (
    SELECT DISTINCT symbol, date, isin_code, exchange_code, issue_classification, industry_code,
        nullif(trim(supervision_flag, ' ' || chr(9) || chr(13) || chr(10)), '') AS supervision_flag,
        time, session, price, volume, transaction_id
    FROM checked
    WHERE reason IS NULL OR reason IN ('bad_price', 'bad_volume')
),
long AS (
    SELECT symbol, 'price' AS "column", price AS value FROM kept
    UNION ALL
    SELECT symbol, 'volume' AS "column", CAST(volume AS DOUBLE) AS value FROM kept
),
ranked AS (
    SELECT symbol, "column", value,
        row_number() OVER (PARTITION BY symbol, "column" ORDER BY value) - 1 AS pos,
        count(value) OVER (PARTITION BY symbol, "column") AS c
    FROM long
    WHERE value IS NOT NULL
),
quartiles AS (
    SELECT symbol, "column",
        max(CASE WHEN pos = floor(0.25 * (c - 1) + 0.5) THEN value END) AS p25,
        max(CASE WHEN pos = floor(0.5 * (c - 1) + 0.5) THEN value END) AS p50,
        max(CASE WHEN pos = floor(0.75 * (c - 1) + 0.5) THEN value END) AS p75
    FROM ranked
    GROUP BY 1, 2
),
stats AS (
    SELECT symbol, "column", count(value) AS count, count(*) - count(value) AS null_count,
        avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min, max(value) AS max
    FROM long
    GROUP BY 1, 2
)
SELECT s.symbol, s."column", s.count, s.null_count, s.mean, s.std, s.min, q.p25, q.p50, q.p75, s.max
FROM stats s LEFT JOIN quartiles q USING (symbol, "column")
"""


def _threshold_bars_sql(measure: str, threshold: int, idx: str, extra: str, tail: str) -> str:
    # The running counter with its reset is a recursive walk over each
    # symbol's ticks in order.
    return f"""
WITH RECURSIVE {VALID_TICKS_CTE},
measured AS (SELECT *, CAST({measure} AS DOUBLE) AS m FROM numbered),
walk AS (
    SELECT symbol, tick_no,
        CASE WHEN m >= {threshold} THEN 0.0 ELSE m END AS c,
        CASE WHEN m >= {threshold} THEN 1 ELSE 0 END AS b
    FROM measured WHERE tick_no = 0
    UNION ALL
    SELECT n.symbol, n.tick_no,
        CASE WHEN w.c + n.m >= {threshold} THEN 0.0 ELSE w.c + n.m END,
        CASE WHEN w.c + n.m >= {threshold} THEN w.b + 1 ELSE w.b END
    FROM walk w JOIN measured n ON n.symbol = w.symbol AND n.tick_no = w.tick_no + 1
),
assigned AS (
    SELECT n.*, CAST(w.b AS BIGINT) AS {idx}
    FROM numbered n JOIN walk w USING (symbol, tick_no)
)
SELECT symbol, {idx},
    arg_min(price, tick_no) AS open,
    max(price) AS high,
    min(price) AS low,
    arg_max(price, tick_no) AS close,
    sum(volume)::BIGINT AS volume,
    {extra}
    count(*) AS tick_count,
    {tail}
    arg_min(time_us, tick_no) AS time_start_us,
    arg_max(time_us, tick_no) AS time_end_us,
    (arg_max(price, tick_no) - arg_min(price, tick_no)) / arg_min(price, tick_no) AS bar_return
FROM assigned
GROUP BY 1, 2
"""


VOLUME_BARS = _threshold_bars_sql(
    "volume", 50000, "volume_bar_idx", "", "arg_min(trade_date, tick_no) AS date,"
).replace(
    "arg_max(time_us, tick_no) AS time_end_us,",
    "arg_max(time_us, tick_no) AS time_end_us,\n    arg_min_null(session_int, tick_no) AS session,",
)
DOLLAR_BARS = _threshold_bars_sql(
    "price * volume", 50000000, "dollar_bar_idx", "sum(price * volume) AS dollar_value,", ""
)

# The two stripped issue codes holding the most raw rows (ties by code).
_BUSIEST_CODES = r"""
busiest AS (
    SELECT symbol FROM stripped GROUP BY symbol ORDER BY count(*) DESC, symbol LIMIT 2
)
"""

TICK_FILTER_SYMBOL = f"""
WITH {VALID_TICKS_CTE}, {_BUSIEST_CODES}
SELECT symbol, date, issue_code, time, session, price, volume, transaction_id
FROM stripped WHERE symbol IN (SELECT symbol FROM busiest)
"""

SCAN_LIMIT = """
SELECT least(1000, count(*)) AS rows_read, least(1000, count(*)) AS rows_kept FROM raw_ticks
"""

INGEST_TICK_FILES = f"""
WITH {VALID_TICKS_CTE}
SELECT symbol, trade_date, transaction_id, time_us, session_int, price, volume, isin_code, exchange_code,
       issue_classification, industry_code, supervision_flag
FROM valid
"""

TICK_BAR_JOB = f"""
WITH bars AS ({TICK_BARS})
SELECT symbol, bar_idx, open, high, low, close, volume, tick_count, date, time_start_us, time_end_us, session,
       vwap, bar_return, duration_us, dollar_volume
FROM bars
"""

# One-minute bars of all valid distinct ticks (what the streaming and merge
# jobs maintain).
MINUTE_BARS = f"""
WITH {VALID_TICKS_CTE},
ordered AS (
    SELECT *,
        time_us // 60000000 AS minute_idx,
        row_number() OVER (PARTITION BY symbol, trade_date ORDER BY {TIE_ORDER}) AS k
    FROM valid
)
SELECT symbol, trade_date, minute_idx,
    arg_min(price, k) AS open,
    max(price) AS high,
    min(price) AS low,
    arg_max(price, k) AS close,
    sum(volume)::BIGINT AS volume,
    count(*) AS tick_count,
    sum(price * volume) / nullif(sum(volume), 0) AS vwap
FROM ordered
GROUP BY 1, 2, 3
"""
