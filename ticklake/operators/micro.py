"""Microstructure features of bars: tick-rule sign, order flow, intensity, impact, illiquidity.

The trade sign is the tick rule applied to bar closes (no quotes exist): the
sign of the close change, a flat bar keeping the last non-zero sign.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.blocks import BLOCK, HALO, carry_forward, drop_running_sums, lag, rolled, roll_int_sum, with_running_sums
from ticklake.functions.expr import EPS, div


def add_trade_sign(fr: DataFrame, block: int = BLOCK, halo: int = HALO) -> DataFrame:
    """``price_change`` and ``trade_sign`` (int: -1, 0, 1)."""
    fr = fr.withColumn("price_change", F.col("close") - lag("close", 1))
    pc = F.col("price_change")
    fr = fr.withColumn("_raw_sign", F.when(pc > 0, 1).when(pc < 0, -1).otherwise(0).cast("int"))
    return carry_forward(fr, "_raw_sign", "trade_sign", block, halo).drop("_raw_sign")


def _signed_volume(fr: DataFrame) -> DataFrame:
    return fr.withColumn("signed_volume", F.col("trade_sign").cast("long") * F.col("volume"))


def add_order_flow_imbalance(fr: DataFrame, windows=(20, 100)) -> DataFrame:
    """``signed_volume``, ``ofi_w`` and ``ofi_normalized_w = ofi_w/(sum volume_w + 1e-10)``."""
    if "trade_sign" not in fr.columns:
        fr = add_trade_sign(fr)
    fr = _signed_volume(fr)
    fr = with_running_sums(fr, "signed_volume", "volume")
    cols = {}
    for w in windows:
        ofi = roll_int_sum(fr, "signed_volume", w)
        cols[f"ofi_{w}"] = ofi
        cols[f"ofi_normalized_{w}"] = ofi / (roll_int_sum(fr, "volume", w) + F.lit(EPS))
    return drop_running_sums(fr.withColumns(cols))


def add_cumulative_trade_sign(fr: DataFrame, windows=(20, 100)) -> DataFrame:
    """``cum_sign_w`` (rolling sum of signs) and ``cum_sign_normalized_w = cum_sign_w / w``."""
    if "trade_sign" not in fr.columns:
        fr = add_trade_sign(fr)
    fr = with_running_sums(fr, "trade_sign")
    cols = {}
    for w in windows:
        cs = roll_int_sum(fr, "trade_sign", w)
        cols[f"cum_sign_{w}"] = cs
        cols[f"cum_sign_normalized_{w}"] = cs / F.lit(float(w))
    return drop_running_sums(fr.withColumns(cols))


def _intensity(fr: DataFrame, ticks: float = 100.0) -> DataFrame:
    if "duration_us" not in fr.columns:
        return fr
    return fr.withColumn("tick_intensity", F.lit(ticks) / (F.col("duration_us") / 1000.0 + F.lit(EPS)))


def add_tick_intensity(fr: DataFrame, windows=(20, 100), ticks: float = 100.0) -> DataFrame:
    """``tick_intensity = ticks/(duration_us/1000 + 1e-10)`` and its rolling means.

    The numerator is the constant ``ticks`` (100) whatever the bar's tick count;
    a bar spanning days has a negative duration and so a negative intensity.
    Skipped for bars without ``duration_us``.
    """
    if "duration_us" not in fr.columns:
        return fr
    fr = _intensity(fr, ticks)
    return fr.withColumns({f"tick_intensity_ma_{w}": rolled(fr, "avg", "tick_intensity", w) for w in windows})


def _abs_return(fr: DataFrame) -> DataFrame:
    if "abs_return" in fr.columns:
        return fr
    prev = lag("close", 1)
    return fr.withColumn("abs_return", F.abs(div(F.col("close") - prev, prev)))


def _impact(fr: DataFrame) -> DataFrame:
    return fr.withColumn("price_impact", F.col("abs_return") / (F.col("volume") + F.lit(EPS)) * 1e6)


def _amihud(fr: DataFrame) -> DataFrame:
    dv = F.col("dollar_volume") if "dollar_volume" in fr.columns else F.col("close") * F.col("volume")
    return fr.withColumn("amihud_illiq", F.col("abs_return") / (dv + F.lit(EPS)) * 1e9)


def add_price_impact(fr: DataFrame, windows=(20, 100)) -> DataFrame:
    """``abs_return``, ``price_impact = abs_return/(volume + 1e-10)*1e6`` and its rolling means."""
    fr = _impact(_abs_return(fr))
    return fr.withColumns({f"price_impact_ma_{w}": rolled(fr, "avg", "price_impact", w) for w in windows})


def add_amihud_illiquidity(fr: DataFrame, window: int = 100) -> DataFrame:
    """``amihud_illiq = abs_return/(dollar_volume + 1e-10)*1e9`` and its rolling mean."""
    fr = _amihud(_abs_return(fr))
    return fr.withColumn("amihud_illiq_ma", rolled(fr, "avg", "amihud_illiq", window))


def before_microstructure_windows(fr: DataFrame, block: int = BLOCK, halo: int = HALO) -> DataFrame:
    """What the microstructure features take windows of, and all that looks back at single bars."""
    fr = _signed_volume(_abs_return(add_trade_sign(fr, block, halo)))
    return _amihud(_impact(_intensity(fr)))


def microstructure_windows(columns: list[str], windows=(20, 100)) -> list[tuple[str, str, int]]:
    """The rolling statistics behind the microstructure features, for ``functions.blocks.with_windows``."""
    stats = [("signed_volume", "sum"), ("volume", "sum"), ("trade_sign", "sum"), ("tick_intensity", "avg"), ("price_impact", "avg")]
    return [("amihud_illiq", "avg", max(windows)), *[(c, stat, w) for c, stat in stats if c in columns for w in windows]]


def add_microstructure_features(fr: DataFrame, windows=(20, 100), block: int = BLOCK, halo: int = HALO) -> DataFrame:
    """All 20 microstructure features."""
    if "trade_sign" not in fr.columns:
        fr = add_trade_sign(fr, block, halo)
    fr = add_order_flow_imbalance(fr, windows)
    fr = add_cumulative_trade_sign(fr, windows)
    fr = add_tick_intensity(fr, windows)
    fr = add_price_impact(fr, windows)
    return add_amihud_illiquidity(fr, max(windows))
