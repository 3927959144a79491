"""Technical and time-of-day features: RSI, Bollinger bands, MACD, cyclic time encoding.

RSI and MACD use exponential averages with span ``p`` (alpha = 2/(p+1)),
started at the first value, computed by ``functions.blocks.with_windows``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.blocks import Average, lag, rolled
from ticklake.functions.expr import EPS
from ticklake.schema import US_PER_HOUR, US_PER_MINUTE


def with_gain_and_loss(fr: DataFrame) -> DataFrame:
    """``_gain`` and ``_loss`` of the close since the bar before (0 on a symbol's first bar)."""
    d = F.col("close") - lag("close", 1)
    return fr.withColumns(
        {
            "_gain": F.when(d > 0, d).otherwise(F.lit(0.0)),
            "_loss": F.when(d < 0, -d).otherwise(F.lit(0.0)),
        }
    )


def rsi_averages(periods=(14, 20)) -> list[Average]:
    return [a for p in periods for a in (Average(f"_ag_{p}", "_gain", p), Average(f"_al_{p}", "_loss", p))]


def macd_averages(fast: int = 12, slow: int = 26, signal: int = 9) -> list[Average]:
    return [Average("_fast", "close", fast), Average("_slow", "close", slow), Average("macd_signal", ("_fast", "_slow"), signal)]


def add_rsi(bars: DataFrame, periods=(14, 20)) -> DataFrame:
    """``rsi_p = 100 - 100/(1 + ag/(al + 1e-10))`` over the ``rsi_averages`` of gains and losses.

    Both are 0 on the first bar, so it gives RSI 0, normalised -1.
    """
    cols = {}
    for p in periods:
        rsi = F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + F.col(f"_ag_{p}") / (F.col(f"_al_{p}") + F.lit(EPS)))
        cols |= {f"rsi_{p}": rsi, f"rsi_{p}_normalized": (rsi - 50.0) / 50.0}
    return bars.withColumns(cols)


def add_macd(bars: DataFrame) -> DataFrame:
    """``macd_line`` (fast less slow average of closes), its signal average, and their difference, from ``macd_averages``."""
    line = F.col("_fast") - F.col("_slow")
    hist = line - F.col("macd_signal")
    close = F.col("close") + F.lit(EPS)
    return bars.withColumns(
        {
            "macd_line": line,
            "macd_histogram": hist,
            "macd_line_normalized": line / close * 100.0,
            "macd_histogram_normalized": hist / close * 100.0,
        }
    )


def add_bollinger_bands(fr: DataFrame, periods=(20,), num_std: float = 2.0) -> DataFrame:
    """``bb_ma/std/upper/lower/position/width_p`` over ``p`` closes (sample std)."""
    c = F.col("close")
    for p in periods:
        ma = rolled(fr, "avg", "close", p)
        sd = rolled(fr, "std", "close", p)
        fr = fr.withColumns({f"bb_ma_{p}": ma, f"bb_std_{p}": sd})
        up = F.col(f"bb_ma_{p}") + num_std * F.col(f"bb_std_{p}")
        lo = F.col(f"bb_ma_{p}") - num_std * F.col(f"bb_std_{p}")
        fr = fr.withColumns({f"bb_upper_{p}": up, f"bb_lower_{p}": lo})
        fr = fr.withColumns(
            {
                f"bb_position_{p}": (c - F.col(f"bb_lower_{p}")) / (F.col(f"bb_upper_{p}") - F.col(f"bb_lower_{p}") + F.lit(EPS)),
                f"bb_width_{p}": (F.col(f"bb_upper_{p}") - F.col(f"bb_lower_{p}")) / (F.col(f"bb_ma_{p}") + F.lit(EPS)),
            }
        )
    return fr


# Trading day as coded: minutes counted from 09:00 on a 300-minute cycle,
# opening before minute 5, closing after minute 290 (the lunch break is not removed).
DAY_START_US = 9 * US_PER_HOUR
DAY_MINUTES = 300
OPENING_MINUTES = 5
CLOSING_AFTER_MINUTE = 290


def add_time_features(df: DataFrame) -> DataFrame:
    """``time_sin``, ``time_cos``, ``is_opening``, ``is_closing``, ``session_indicator`` of the bar start."""
    if "time_start_us" not in df.columns:
        return df
    m = (F.col("time_start_us") - F.lit(DAY_START_US)) / F.lit(float(US_PER_MINUTE))
    angle = F.lit(2 * math.pi) * m / F.lit(float(DAY_MINUTES))
    cols = {
        "time_sin": F.sin(angle),
        "time_cos": F.cos(angle),
        "is_opening": (m < OPENING_MINUTES).cast("int"),
        "is_closing": (m > CLOSING_AFTER_MINUTE).cast("int"),
    }
    if "session" in df.columns:
        cols["session_indicator"] = F.col("session").cast("int")
    return df.withColumns(cols)


# Trading sessions by the documents: morning 09:00-11:30, afternoon 12:30-15:00.
MORNING = (9 * 60, 11 * 60 + 30)
AFTERNOON = (12 * 60 + 30, 15 * 60)


def add_time_features_lunch_adjusted(df: DataFrame, morning=MORNING, afternoon=AFTERNOON,
                                     opening_minutes: int = 5, closing_minutes: int = 10) -> DataFrame:
    """Time features in trading minutes: the lunch break is removed.

    ``t`` = minutes since the morning open, counting only session time (a bar
    starting during lunch sits at the end of the morning; after the close it
    stays at the total). The cycle is the total trading minutes; opening is the
    first ``opening_minutes`` of the day, closing the last ``closing_minutes``.
    """
    if "time_start_us" not in df.columns:
        return df
    clock = F.col("time_start_us") / F.lit(float(US_PER_MINUTE))
    am_len = float(morning[1] - morning[0])
    pm_len = float(afternoon[1] - afternoon[0])
    total = am_len + pm_len
    am = F.least(F.greatest(clock - morning[0], F.lit(0.0)), F.lit(am_len))
    pm = F.least(F.greatest(clock - afternoon[0], F.lit(0.0)), F.lit(pm_len))
    t = am + pm
    angle = F.lit(2 * math.pi) * t / F.lit(total)
    cols = {
        "trading_minute": t,
        "time_sin": F.sin(angle),
        "time_cos": F.cos(angle),
        "is_opening": (t < opening_minutes).cast("int"),
        "is_closing": ((t >= total - closing_minutes) & (clock < afternoon[1])).cast("int"),
    }
    if "session" in df.columns:
        cols["session_indicator"] = F.col("session").cast("int")
    return df.withColumns(cols)
