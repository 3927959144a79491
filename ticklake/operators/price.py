"""Price features of bars: returns, rolling statistics, range position, realised volatility.

Every ``add_*`` takes and returns a blocked bar frame (``functions.blocks``);
windows are per symbol in ``bar_idx`` order and null until complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.blocks import lag, rolled
from ticklake.functions.expr import EPS, div


def add_returns(fr: DataFrame, periods=(1, 5, 20, 100)) -> DataFrame:
    """``return_p = (close - close_p)/close_p`` and ``log_return_p = ln(close/close_p)``, unless they are there."""
    cols = {}
    for p in periods:
        if f"return_{p}" in fr.columns and f"log_return_{p}" in fr.columns:
            continue
        prev = lag("close", p)
        cols[f"return_{p}"] = div(F.col("close") - prev, prev)
        cols[f"log_return_{p}"] = F.ln(div(F.col("close"), prev))
    return fr.withColumns(cols)


def add_rolling_stats(fr: DataFrame, column: str = "close", windows=(20, 100)) -> DataFrame:
    """``{column}_ma_w``, ``_std_w`` (sample), ``_min_w``, ``_max_w``."""
    if column == "return_1" and column not in fr.columns:
        fr = add_returns(fr, [1])
    cols = {}
    for w in windows:
        for name, stat in (("ma", "avg"), ("std", "std"), ("min", "min"), ("max", "max")):
            cols[f"{column}_{name}_{w}"] = rolled(fr, stat, column, w)
    return fr.withColumns(cols)


def add_price_position(fr: DataFrame, windows=(20, 100)) -> DataFrame:
    """``(close - min_w)/(max_w - min_w + 1e-10)`` over the rolling close range."""
    cols = {}
    for w in windows:
        mn = f"close_min_{w}" if f"close_min_{w}" in fr.columns else None
        lo = F.col(mn) if mn else rolled(fr, "min", "close", w)
        hi = F.col(f"close_max_{w}") if mn else rolled(fr, "max", "close", w)
        cols[f"price_position_{w}"] = (F.col("close") - lo) / (hi - lo + F.lit(EPS))
    return fr.withColumns(cols)


def add_realized_volatility(fr: DataFrame, return_col: str = "log_return_1", windows=(20, 100)) -> DataFrame:
    """``sqrt(sum r^2)`` over the last ``w`` one-bar log returns."""
    if return_col not in fr.columns:
        fr = fr.withColumn(return_col, F.ln(div(F.col("close"), lag("close", 1))))
    fr = fr.withColumn("_r2", F.col(return_col) * F.col(return_col))
    return fr.withColumns({f"realized_vol_{w}": F.sqrt(rolled(fr, "sum", "_r2", w)) for w in windows}).drop("_r2")


def add_volatility_ratio(fr: DataFrame, short: int = 20, long: int = 100) -> DataFrame:
    """``rv_short / (rv_long + 1e-10)`` when both are present."""
    s, lg = f"realized_vol_{short}", f"realized_vol_{long}"
    if s not in fr.columns or lg not in fr.columns:
        return fr
    return fr.withColumn("vol_ratio", F.col(s) / (F.col(lg) + F.lit(EPS)))


def before_price_windows(fr: DataFrame, periods=(1, 5, 20, 100)) -> DataFrame:
    """What the price features take windows of, and all that looks back at single bars."""
    fr = add_returns(fr, sorted({1, *periods}))
    return fr.withColumn("_r2", F.col("log_return_1") * F.col("log_return_1"))


def price_windows(windows=(20, 100)) -> list[tuple[str, str, int]]:
    """The rolling statistics behind the price features, for ``functions.blocks.with_windows``."""
    stats = [(c, stat) for c in ("close", "return_1") for stat in ("avg", "std", "min", "max")]
    return [(c, stat, w) for c, stat in [*stats, ("_r2", "sum")] for w in windows]


def add_price_features(fr: DataFrame, periods=(1, 5, 20, 100), windows=(20, 100)) -> DataFrame:
    """All 29 price features."""
    fr = add_returns(fr, periods)
    fr = add_rolling_stats(fr, "close", windows)
    fr = add_rolling_stats(fr, "return_1", windows)
    fr = add_price_position(fr, windows)
    fr = add_realized_volatility(fr, "log_return_1", windows)
    return add_volatility_ratio(fr, min(windows), max(windows))


def add_rolling_moments(fr: DataFrame, window: int = 20) -> DataFrame:
    """Rolling population skewness and excess kurtosis of the one-bar return.

    Spark's central-moment aggregates over the frame; null when the second
    moment is 0 or the frame is incomplete.
    """
    if "return_1" not in fr.columns:
        fr = add_returns(fr, [1])
    return fr.withColumns(
        {
            f"return_skew_{window}": rolled(fr, "skew", "return_1", window),
            f"return_kurt_{window}": rolled(fr, "kurt", "return_1", window),
        }
    )
