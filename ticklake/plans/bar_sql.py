"""Reference SQL (DuckDB dialect) stating what the bar-feature queries return.

Each constant reads ``bar_archive`` (a view over the data folder's file),
removes repeated rows and computes one query of ``bar_queries`` with plain
window functions over each symbol's whole history in ``bar_idx`` order. The
exponential averages are a recursive walk bar by bar. The tests compare the
blocked Spark plans with these statements.
"""

from __future__ import annotations

EPS = "1e-10"

BARS_CTE = """
b AS (SELECT DISTINCT * FROM bar_archive),
l AS (
    SELECT *,
        row_number() OVER (PARTITION BY symbol ORDER BY bar_idx) - 1 AS rn,
        lag(close) OVER (PARTITION BY symbol ORDER BY bar_idx) AS prev_close
    FROM b
),
r AS (
    SELECT *,
        (close - prev_close) / nullif(prev_close, 0) AS return_1,
        CASE WHEN close / nullif(prev_close, 0) > 0 THEN ln(close / prev_close) END AS log_return_1,
        abs(close - prev_close) / nullif(prev_close, 0) AS abs_return,
        close - prev_close AS price_change,
        CASE WHEN close > prev_close THEN 1 WHEN close < prev_close THEN -1 ELSE 0 END AS raw_sign
    FROM l
),
s AS (
    SELECT *,
        CAST(coalesce(last_value(nullif(raw_sign, 0) IGNORE NULLS) OVER (
            PARTITION BY symbol ORDER BY bar_idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS INT)
            AS trade_sign
    FROM r
)
"""


# Distinct bars with their 0-based position in the symbol's bar order only
# (kept apart from the feature columns above).
ORDERED_CTE = """
b AS (SELECT DISTINCT * FROM bar_archive),
s AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bar_idx) - 1 AS rn FROM b)
"""


def _frame(w: int) -> str:
    return f"OVER (PARTITION BY symbol ORDER BY bar_idx ROWS BETWEEN {w - 1} PRECEDING AND CURRENT ROW)"


def roll(agg: str, x: str, w: int) -> str:
    """Rolling aggregate over the bar and its w-1 predecessors, null unless all w values are present."""
    return f"CASE WHEN count({x}) {_frame(w)} = {w} THEN {agg}({x}) {_frame(w)} END"


def clip(x: str, lo: int, hi: int) -> str:
    """``x`` limited to ``[lo, hi]``, null staying null (``least``/``greatest`` skip nulls)."""
    return f"CASE WHEN ({x}) IS NOT NULL THEN greatest({lo}, least({hi}, {x})) END"


def lag(x: str, p: int) -> str:
    return f"lag({x}, {p}) OVER (PARTITION BY symbol ORDER BY bar_idx)"


RETURNS = f"""
WITH {BARS_CTE}
SELECT symbol, bar_idx,
    {", ".join(f"(close - {lag('close', p)}) / nullif({lag('close', p)}, 0) AS return_{p}" for p in (1, 5, 20, 100))},
    {", ".join(
        f"CASE WHEN close / nullif({lag('close', p)}, 0) > 0 THEN ln(close / {lag('close', p)}) END AS log_return_{p}"
        for p in (1, 5, 20, 100))}
FROM s
"""

ROLLING_STATS = f"""
WITH {BARS_CTE}
SELECT symbol, bar_idx,
    {", ".join(
        f"{roll(agg, x, w)} AS {x}_{name}_{w}"
        for x in ("close", "return_1") for w in (20, 100)
        for name, agg in (("ma", "avg"), ("std", "stddev_samp"), ("min", "min"), ("max", "max")))}
FROM s
"""

PRICE_POSITION = f"""
WITH {BARS_CTE}
SELECT symbol, bar_idx,
    {", ".join(
        f"(close - {roll('min', 'close', w)}) / ({roll('max', 'close', w)} - {roll('min', 'close', w)} + {EPS})"
        f" AS price_position_{w}" for w in (20, 100))}
FROM s
"""

REALIZED_VOL = f"""
WITH {BARS_CTE}
SELECT symbol, bar_idx,
    {", ".join(f"sqrt({roll('sum', 'log_return_1 * log_return_1', w)}) AS realized_vol_{w}" for w in (20, 100))}
FROM s
"""

VOL_RATIO = f"""
WITH {BARS_CTE},
v AS (
    SELECT symbol, bar_idx,
        sqrt({roll('sum', 'log_return_1 * log_return_1', 20)}) AS rv20,
        sqrt({roll('sum', 'log_return_1 * log_return_1', 100)}) AS rv100
    FROM s
)
SELECT symbol, bar_idx, rv20 / (rv100 + {EPS}) AS vol_ratio FROM v
"""

# Population moments of the 20 returns, two-pass over the window's list.
ROLLING_MOMENTS = f"""
WITH {BARS_CTE},
win AS (
    SELECT symbol, bar_idx,
        CASE WHEN count(return_1) {_frame(20)} = 20 THEN list(return_1) {_frame(20)} END AS xs
    FROM s
),
m AS (
    SELECT symbol, bar_idx, xs, list_avg(xs) AS mu FROM win
),
c AS (
    SELECT symbol, bar_idx,
        list_avg(list_transform(xs, lambda x: (x - mu) * (x - mu))) AS m2,
        list_avg(list_transform(xs, lambda x: (x - mu) * (x - mu) * (x - mu))) AS m3,
        list_avg(list_transform(xs, lambda x: (x - mu) * (x - mu) * (x - mu) * (x - mu))) AS m4
    FROM m
)
SELECT symbol, bar_idx,
    CASE WHEN m2 <> 0 THEN m3 / pow(m2, 1.5) END AS return_skew_20,
    CASE WHEN m2 <> 0 THEN m4 / (m2 * m2) - 3 END AS return_kurt_20
FROM c
"""

VOLUME_MA = f"""
WITH {BARS_CTE}
SELECT symbol, bar_idx,
    {", ".join(
        f"{roll('avg', 'volume', w)} AS volume_ma_{w}, volume / ({roll('avg', 'volume', w)} + {EPS}) AS volume_ratio_{w}"
        for w in (20, 100))}
FROM s
"""

VOLUME_ZSCORE = f"""
WITH {BARS_CTE}
SELECT symbol, bar_idx,
    (volume - {roll('avg', 'volume', 100)}) / ({roll('stddev_samp', 'volume', 100)} + {EPS}) AS volume_zscore
FROM s
"""

VWAP_DEVIATION = f"""
WITH {BARS_CTE},
v AS (
    SELECT symbol, bar_idx, close,
        CASE WHEN count(dollar_volume) {_frame(20)} = 20
             THEN sum(dollar_volume) {_frame(20)} / (sum(volume) {_frame(20)} + {EPS}) END AS vwap_20,
        CASE WHEN count(dollar_volume) {_frame(100)} = 100
             THEN sum(dollar_volume) {_frame(100)} / (sum(volume) {_frame(100)} + {EPS}) END AS vwap_100
    FROM s
)
SELECT symbol, bar_idx,
    vwap_20, (close - vwap_20) / (vwap_20 + {EPS}) AS vwap_deviation_20,
    vwap_100, (close - vwap_100) / (vwap_100 + {EPS}) AS vwap_deviation_100
FROM v
"""

DOLLAR_VOLUME_FEATURES = f"""
WITH {BARS_CTE}
SELECT symbol, bar_idx,
    {roll('avg', 'dollar_volume', 100)} AS dollar_volume_ma,
    dollar_volume / ({roll('avg', 'dollar_volume', 100)} + {EPS}) AS dollar_volume_normalized
FROM s
"""

VOLUME_MOMENTUM = f"""
WITH {BARS_CTE}
SELECT symbol, bar_idx,
    {", ".join(f"(volume - {lag('volume', p)}) / ({lag('volume', p)} + {EPS}) AS volume_momentum_{p}" for p in (5, 20))}
FROM s
"""

TRADE_SIGN = f"""
WITH {BARS_CTE}
SELECT symbol, bar_idx, price_change, trade_sign FROM s
"""

ORDER_FLOW_IMBALANCE = f"""
WITH {BARS_CTE},
sv AS (SELECT *, CAST(trade_sign * volume AS BIGINT) AS signed_volume FROM s)
SELECT symbol, bar_idx, signed_volume,
    {", ".join(
        f"CAST({roll('sum', 'signed_volume', w)} AS BIGINT) AS ofi_{w}, "
        f"{roll('sum', 'signed_volume', w)} / ({roll('sum', 'volume', w)} + {EPS}) AS ofi_normalized_{w}"
        for w in (20, 100))}
FROM sv
"""

CUM_TRADE_SIGN = f"""
WITH {BARS_CTE}
SELECT symbol, bar_idx,
    {", ".join(
        f"CAST({roll('sum', 'trade_sign', w)} AS BIGINT) AS cum_sign_{w}, "
        f"{roll('sum', 'trade_sign', w)} / {w}.0 AS cum_sign_normalized_{w}"
        for w in (20, 100))}
FROM s
"""

TICK_INTENSITY = f"""
WITH {BARS_CTE},
t AS (SELECT *, 100 / (duration_us / 1000.0 + {EPS}) AS tick_intensity FROM s)
SELECT symbol, bar_idx, tick_intensity,
    {", ".join(f"{roll('avg', 'tick_intensity', w)} AS tick_intensity_ma_{w}" for w in (20, 100))}
FROM t
"""

PRICE_IMPACT = f"""
WITH {BARS_CTE},
t AS (SELECT *, abs_return / (volume + {EPS}) * 1000000 AS price_impact FROM s)
SELECT symbol, bar_idx, abs_return, price_impact,
    {", ".join(f"{roll('avg', 'price_impact', w)} AS price_impact_ma_{w}" for w in (20, 100))}
FROM t
"""

AMIHUD = f"""
WITH {BARS_CTE},
t AS (SELECT *, abs_return / (dollar_volume + {EPS}) * 1e9 AS amihud_illiq FROM s)
SELECT symbol, bar_idx, amihud_illiq, {roll('avg', 'amihud_illiq', 100)} AS amihud_illiq_ma
FROM t
"""

# Every exponential average of the technical features, walked bar by bar:
# y0 = x0, then y = (1 - a) * y_prev + a * x with a = 2 / (span + 1).
EMA_WALK_CTE = f"""
{BARS_CTE},
g AS (
    SELECT symbol, bar_idx, rn, close,
        CASE WHEN coalesce(price_change, 0) > 0 THEN price_change ELSE 0 END AS gain,
        CASE WHEN coalesce(price_change, 0) < 0 THEN -price_change ELSE 0 END AS loss
    FROM s
),
walk AS (
    SELECT symbol, rn, CAST(close AS DOUBLE) AS ema_12, CAST(close AS DOUBLE) AS ema_26, CAST(gain AS DOUBLE) AS ag_14, CAST(loss AS DOUBLE) AS al_14, CAST(gain AS DOUBLE) AS ag_20,
        CAST(loss AS DOUBLE) AS al_20, CAST(0 AS DOUBLE) AS macd_signal
    FROM g WHERE rn = 0
    UNION ALL
    SELECT g.symbol, g.rn,
        (1 - 2 / 13.0) * w.ema_12 + 2 / 13.0 * g.close,
        (1 - 2 / 27.0) * w.ema_26 + 2 / 27.0 * g.close,
        (1 - 2 / 15.0) * w.ag_14 + 2 / 15.0 * g.gain,
        (1 - 2 / 15.0) * w.al_14 + 2 / 15.0 * g.loss,
        (1 - 2 / 21.0) * w.ag_20 + 2 / 21.0 * g.gain,
        (1 - 2 / 21.0) * w.al_20 + 2 / 21.0 * g.loss,
        (1 - 2 / 10.0) * w.macd_signal + 2 / 10.0 * (
            ((1 - 2 / 13.0) * w.ema_12 + 2 / 13.0 * g.close) - ((1 - 2 / 27.0) * w.ema_26 + 2 / 27.0 * g.close))
    FROM walk w JOIN g ON g.symbol = w.symbol AND g.rn = w.rn + 1
),
e AS (SELECT g.symbol, g.bar_idx, g.close, walk.* EXCLUDE (symbol, rn) FROM g JOIN walk USING (symbol, rn))
"""

EMA = f"""
WITH RECURSIVE {EMA_WALK_CTE}
SELECT symbol, bar_idx, ema_12, ema_26 FROM e
"""

RSI = f"""
WITH RECURSIVE {EMA_WALK_CTE},
x AS (
    SELECT symbol, bar_idx,
        100 - 100 / (1 + ag_14 / (al_14 + {EPS})) AS rsi_14,
        100 - 100 / (1 + ag_20 / (al_20 + {EPS})) AS rsi_20
    FROM e
)
SELECT symbol, bar_idx, rsi_14, (rsi_14 - 50) / 50 AS rsi_14_normalized, rsi_20, (rsi_20 - 50) / 50 AS rsi_20_normalized
FROM x
"""

MACD = f"""
WITH RECURSIVE {EMA_WALK_CTE}
SELECT symbol, bar_idx,
    ema_12 - ema_26 AS macd_line,
    macd_signal,
    ema_12 - ema_26 - macd_signal AS macd_histogram,
    (ema_12 - ema_26) / (close + {EPS}) * 100 AS macd_line_normalized,
    (ema_12 - ema_26 - macd_signal) / (close + {EPS}) * 100 AS macd_histogram_normalized
FROM e
"""

BOLLINGER = f"""
WITH {BARS_CTE},
m AS (
    SELECT symbol, bar_idx, close,
        {roll('avg', 'close', 20)} AS bb_ma_20,
        {roll('stddev_samp', 'close', 20)} AS bb_std_20
    FROM s
),
u AS (SELECT *, bb_ma_20 + 2 * bb_std_20 AS bb_upper_20, bb_ma_20 - 2 * bb_std_20 AS bb_lower_20 FROM m)
SELECT symbol, bar_idx, bb_ma_20, bb_std_20, bb_upper_20, bb_lower_20,
    (close - bb_lower_20) / (bb_upper_20 - bb_lower_20 + {EPS}) AS bb_position_20,
    (bb_upper_20 - bb_lower_20) / (bb_ma_20 + {EPS}) AS bb_width_20
FROM u
"""

TIME_FEATURES = """
WITH b AS (SELECT DISTINCT symbol, bar_idx, time_start_us, session FROM bar_archive),
m AS (SELECT *, (time_start_us - 32400000000) / 60000000.0 AS minutes FROM b)
SELECT symbol, bar_idx,
    sin(2 * pi() * minutes / 300) AS time_sin,
    cos(2 * pi() * minutes / 300) AS time_cos,
    CAST(minutes < 5 AS INT) AS is_opening,
    CAST(minutes > 290 AS INT) AS is_closing,
    CAST(session AS INT) AS session_indicator
FROM m
"""

WARMUP_SKIP = f"""
WITH {ORDERED_CTE}
SELECT symbol, bar_idx, close, volume, date FROM s WHERE rn >= 100
"""

# Whole-sample normalisation per symbol and column, over the bar table's
# distinct rows.
NORM_FIT_CTE = f"""
b AS (SELECT DISTINCT * FROM bar_archive),
long AS (
    SELECT symbol, bar_idx, date, 'bar_return' AS feature, bar_return AS x FROM b
    UNION ALL SELECT symbol, bar_idx, date, 'range', "range" FROM b
    UNION ALL SELECT symbol, bar_idx, date, 'volume', CAST(volume AS DOUBLE) FROM b
    UNION ALL SELECT symbol, bar_idx, date, 'vwap', vwap FROM b
),
fit AS (
    SELECT symbol, feature,
        avg(x) AS mean, coalesce(nullif(stddev_samp(x), 0), 1) AS sd,
        min(x) AS mn, CASE WHEN max(x) = min(x) THEN min(x) + 1 ELSE max(x) END AS mx
    FROM long GROUP BY 1, 2
),
scaled AS (
    SELECT l.symbol, l.bar_idx, l.feature,
        {clip("(l.x - f.mean) / f.sd", -5, 5)} AS z,
        {clip("(l.x - f.mn) / (f.mx - f.mn)", 0, 1)} AS mm
    FROM long l JOIN fit f USING (symbol, feature)
)
"""

NORMALIZE_ZSCORE = f"""
WITH {NORM_FIT_CTE}
SELECT symbol, bar_idx,
    max(z) FILTER (WHERE feature = 'bar_return') AS bar_return_norm,
    max(z) FILTER (WHERE feature = 'range') AS range_norm,
    max(z) FILTER (WHERE feature = 'volume') AS volume_norm,
    max(z) FILTER (WHERE feature = 'vwap') AS vwap_norm
FROM scaled GROUP BY 1, 2
"""

NORMALIZE_MINMAX = f"""
WITH {NORM_FIT_CTE}
SELECT symbol, bar_idx,
    max(mm) FILTER (WHERE feature = 'bar_return') AS bar_return_norm,
    max(mm) FILTER (WHERE feature = 'range') AS range_norm,
    max(mm) FILTER (WHERE feature = 'volume') AS volume_norm,
    max(mm) FILTER (WHERE feature = 'vwap') AS vwap_norm
FROM scaled GROUP BY 1, 2
"""

NORM_PARAMS = f"""
WITH {NORM_FIT_CTE}
SELECT symbol, feature, 'zscore' AS method, mean AS a, sd AS b FROM fit
UNION ALL
SELECT symbol, feature, 'minmax' AS method, mn AS a, mx AS b FROM fit
"""

APPLY_NORM_PARAMS = f"""
WITH b AS (SELECT DISTINCT * FROM bar_archive),
fit AS (
    SELECT symbol,
        avg(bar_return) AS m1, coalesce(nullif(stddev_samp(bar_return), 0), 1) AS s1,
        avg(volume) AS m2, coalesce(nullif(stddev_samp(volume), 0), 1) AS s2
    FROM b WHERE date < DATE '2026-01-01' GROUP BY 1
)
SELECT symbol, bar_idx,
    {clip("(bar_return - m1) / s1", -5, 5)} AS bar_return_norm,
    {clip("(volume - m2) / s2", -5, 5)} AS volume_norm
FROM b JOIN fit USING (symbol)
WHERE date >= DATE '2026-01-01'
"""

RANK_NORMALIZE = """
WITH b AS (SELECT DISTINCT * FROM bar_archive),
r AS (
    SELECT symbol, bar_idx,
        CASE WHEN bar_return IS NOT NULL THEN
            rank() OVER (PARTITION BY symbol ORDER BY bar_return) END AS r1,
        count(bar_return) OVER (PARTITION BY symbol) AS n1,
        rank() OVER (PARTITION BY symbol ORDER BY volume) AS r2,
        count(volume) OVER (PARTITION BY symbol) AS n2,
        bar_return, volume
    FROM b
)
SELECT symbol, bar_idx,
    CASE WHEN bar_return IS NULL THEN NULL WHEN n1 = 1 THEN 0.0 ELSE (r1 - 1) / (n1 - 1.0) END AS bar_return_rank,
    CASE WHEN volume IS NULL THEN NULL WHEN n2 = 1 THEN 0.0 ELSE (r2 - 1) / (n2 - 1.0) END AS volume_rank
FROM r
"""

def _rolling_z(x: str) -> str:
    mean = roll("avg", x, 100)
    sd = f"coalesce(nullif({roll('stddev_samp', x, 100)}, 0), 1)"
    return f"CASE WHEN {mean} IS NOT NULL THEN {clip(f'({x} - {mean}) / {sd}', -5, 5)} END AS {x}_rz"


ROLLING_ZSCORE_NORMALIZE = f"""
WITH {BARS_CTE}
SELECT symbol, bar_idx, {", ".join(_rolling_z(x) for x in ("close", "volume", "bar_return"))}
FROM s
"""


def _state_sql(columns: list[str]) -> str:
    zs = ", ".join(
        f"coalesce({clip(f'({c} - avg({c}) OVER p) / coalesce(nullif(stddev_samp({c}) OVER p, 0), 1)', -5, 5)}, 0)"
        for c in columns
    )
    return f"""
WITH {ORDERED_CTE},
kept AS (SELECT * FROM s WHERE rn >= 100)
SELECT symbol, bar_idx, close, [{zs}] AS state
FROM kept
WINDOW p AS (PARTITION BY symbol)
"""


STATE_VECTOR = _state_sql(["bar_return", '"range"', "volume_mean", "vwap", "duration_us", "price_std"])
STATE_WITH_PRICE = _state_sql(["bar_return", "volume_mean"])

HISTOGRAM = """
WITH b AS (SELECT DISTINCT * FROM bar_archive),
x AS (SELECT symbol, bar_return AS x FROM b WHERE bar_return IS NOT NULL AND NOT isnan(bar_return)),
rng AS (SELECT symbol, min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 100.0 AS width FROM x GROUP BY 1),
binned AS (
    SELECT symbol,
        CAST(CASE WHEN width = 0 THEN 0 ELSE least(floor((x - lo) / width), 99) END AS INT) AS bin
    FROM x JOIN rng USING (symbol)
),
counts AS (SELECT symbol, bin, count(*) AS c FROM binned GROUP BY 1, 2),
grid AS (SELECT symbol, lo, width, CAST(bin AS INT) AS bin FROM rng, range(100) t(bin))
SELECT g.symbol, g.bin, g.lo + g.bin * g.width AS bin_lo, g.lo + (g.bin + 1) * g.width AS bin_hi,
    coalesce(c.c, 0) AS count
FROM grid g LEFT JOIN counts c USING (symbol, bin)
"""

RETURN_MOMENTS = """
WITH b AS (SELECT DISTINCT * FROM bar_archive),
x AS (SELECT symbol, bar_return AS x FROM b WHERE bar_return IS NOT NULL AND NOT isnan(bar_return)),
m AS (SELECT symbol, count(*) AS n, avg(x) AS mu FROM x GROUP BY 1),
c AS (
    SELECT symbol, n, mu,
        avg((x - mu) * (x - mu)) AS m2,
        avg((x - mu) * (x - mu) * (x - mu)) AS m3,
        avg((x - mu) * (x - mu) * (x - mu) * (x - mu)) AS m4
    FROM x JOIN m USING (symbol) GROUP BY 1, 2, 3
)
SELECT symbol, n, mu AS mean, sqrt(m2) AS std,
    CASE WHEN m2 <> 0 THEN m3 / pow(m2, 1.5) END AS skew,
    CASE WHEN m2 <> 0 THEN m4 / (m2 * m2) - 3 END AS kurtosis
FROM c
"""

HEAD_ROWS = f"""
WITH {ORDERED_CTE}
SELECT symbol, bar_idx, open, high, low, close, volume, date FROM s WHERE rn < 10
"""

CHART_SERIES = f"""
WITH {ORDERED_CTE}
SELECT symbol, bar_idx, rn AS pos, close, volume, bar_return FROM s
"""

BAR_ARCHIVE_UPSERT = """
SELECT DISTINCT symbol, bar_idx, open, high, low, close, volume, tick_count, date, vwap, bar_return, duration_us,
    dollar_volume
FROM bar_archive
"""

FEATURES_ROUNDTRIP = f"""
WITH {BARS_CTE}
SELECT symbol, bar_idx, close, volume, date, vwap, return_1 FROM s
"""

# Every stored row (copies kept) of the two symbols with the most rows.
BARS_ROUNDTRIP = """
WITH busiest AS (SELECT symbol FROM bar_archive GROUP BY 1 ORDER BY count(*) DESC, symbol LIMIT 2)
SELECT symbol, bar_idx, open, close, volume, date, price_std, vwap, duration_us
FROM bar_archive WHERE symbol IN (SELECT symbol FROM busiest)
"""

DESCRIBE_BAR_RETURNS = """
WITH b AS (SELECT DISTINCT * FROM bar_archive),
ranked AS (
    SELECT symbol, bar_return AS value,
        row_number() OVER (PARTITION BY symbol ORDER BY bar_return) - 1 AS pos,
        count(*) OVER (PARTITION BY symbol) AS c
    FROM b WHERE bar_return IS NOT NULL
),
quartiles AS (
    SELECT symbol,
        max(CASE WHEN pos = floor(0.25 * (c - 1) + 0.5) THEN value END) AS p25,
        max(CASE WHEN pos = floor(0.5 * (c - 1) + 0.5) THEN value END) AS p50,
        max(CASE WHEN pos = floor(0.75 * (c - 1) + 0.5) THEN value END) AS p75
    FROM ranked GROUP BY 1
),
stats AS (
    SELECT symbol, count(bar_return) AS count, count(*) - count(bar_return) AS null_count, avg(bar_return) AS mean,
        stddev_samp(bar_return) AS std, min(bar_return) AS min, max(bar_return) AS max
    FROM b GROUP BY 1
)
SELECT s.symbol, 'bar_return' AS "column", s.count, s.null_count, s.mean, s.std, s.min, q.p25, q.p50, q.p75, s.max
FROM stats s LEFT JOIN quartiles q USING (symbol)
"""
