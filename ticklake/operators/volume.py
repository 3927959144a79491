"""Volume features of bars: rolling volume, z-score, rolling VWAP, dollar volume, momentum."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.blocks import drop_running_sums, lag, rolled, roll_int_sum, with_running_sums
from ticklake.functions.expr import EPS


def _dollar_volume(fr: DataFrame) -> DataFrame:
    """Uses the bar's ``dollar_volume``; bars without one get ``close * volume``."""
    if "dollar_volume" in fr.columns:
        return fr
    return fr.withColumn("dollar_volume", F.col("close") * F.col("volume"))


def add_volume_ma(fr: DataFrame, windows=(20, 100)) -> DataFrame:
    """``volume_ma_w`` and ``volume_ratio_w = volume / (volume_ma_w + 1e-10)``."""
    fr = with_running_sums(fr, "volume")
    cols = {}
    for w in windows:
        ma = roll_int_sum(fr, "volume", w) / F.lit(float(w))
        cols[f"volume_ma_{w}"] = ma
        cols[f"volume_ratio_{w}"] = F.col("volume") / (ma + F.lit(EPS))
    return drop_running_sums(fr.withColumns(cols))


def add_volume_zscore(fr: DataFrame, window: int = 100) -> DataFrame:
    """``(volume - mean_w)/(sample std_w + 1e-10)``."""
    v = F.col("volume")
    fr = with_running_sums(fr, "volume")
    mean = roll_int_sum(fr, "volume", window) / F.lit(float(window))
    return drop_running_sums(fr.withColumn("volume_zscore", (v - mean) / (rolled(fr, "std", "volume", window) + F.lit(EPS))))


def add_vwap_deviation(fr: DataFrame, windows=(20, 100)) -> DataFrame:
    """Rolling ``vwap_w = sum(dollar_volume)/(sum(volume) + 1e-10)`` and the close's deviation from it."""
    fr = with_running_sums(_dollar_volume(fr), "volume")
    cols = {}
    for w in windows:
        vw = rolled(fr, "sum", "dollar_volume", w) / (roll_int_sum(fr, "volume", w) + F.lit(EPS))
        cols[f"vwap_{w}"] = vw
        cols[f"vwap_deviation_{w}"] = (F.col("close") - vw) / (vw + F.lit(EPS))
    return drop_running_sums(fr.withColumns(cols))


def add_dollar_volume_features(fr: DataFrame, window: int = 100) -> DataFrame:
    """``dollar_volume_ma`` and ``dollar_volume_normalized``."""
    fr = _dollar_volume(fr)
    ma = rolled(fr, "avg", "dollar_volume", window)
    return fr.withColumns(
        {"dollar_volume_ma": ma, "dollar_volume_normalized": F.col("dollar_volume") / (ma + F.lit(EPS))}
    )


def add_volume_momentum(fr: DataFrame, periods=(5, 20)) -> DataFrame:
    """``(volume - volume_p)/(volume_p + 1e-10)``."""
    return fr.withColumns(
        {
            f"volume_momentum_{p}": (F.col("volume") - lag("volume", p)) / (lag("volume", p) + F.lit(EPS))
            for p in periods
            if f"volume_momentum_{p}" not in fr.columns
        }
    )


def before_volume_windows(fr: DataFrame, momentum=(5, 20)) -> DataFrame:
    """What the volume features take windows of, and all that looks back at single bars."""
    return add_volume_momentum(_dollar_volume(fr), momentum)


def volume_windows(windows=(20, 100)) -> list[tuple[str, str, int]]:
    """The rolling statistics behind the volume features, for ``functions.blocks.with_windows``."""
    longest = max(windows)
    return [("volume", "std", longest), ("dollar_volume", "avg", longest),
            *[(c, "sum", w) for c in ("volume", "dollar_volume") for w in windows]]


def add_volume_features(fr: DataFrame, windows=(20, 100), momentum=(5, 20)) -> DataFrame:
    """All 13 volume features."""
    fr = add_volume_ma(fr, windows)
    fr = add_volume_zscore(fr, max(windows))
    fr = add_vwap_deviation(fr, windows)
    fr = add_dollar_volume_features(fr, max(windows))
    return add_volume_momentum(fr, momentum)
