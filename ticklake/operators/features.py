"""Feature table of bars: price, volume, microstructure and technical features in one plan.

All features share the blocked ``(symbol, _blk)`` partitioning and ``bar_idx``
order: one exchange of the bars, Spark's windows for what looks back at single
bars, and one pass over each block for all rolling statistics and averages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.blocks import BLOCK, HALO, block_bars, with_windows
from ticklake.functions.ranking import bar_positions
from ticklake.operators.micro import add_microstructure_features, before_microstructure_windows, microstructure_windows
from ticklake.operators.price import add_price_features, before_price_windows, price_windows
from ticklake.operators.technical import (
    add_bollinger_bands,
    add_macd,
    add_rsi,
    add_time_features,
    macd_averages,
    rsi_averages,
    with_gain_and_loss,
)
from ticklake.operators.volume import add_volume_features, before_volume_windows, volume_windows


@dataclass(frozen=True)
class FeatureConfig:
    """Window sizes and lag periods of the feature set."""

    periods: tuple = (1, 5, 20, 100)
    windows: tuple = (20, 100)
    momentum: tuple = (5, 20)
    rsi_periods: tuple = (14, 20)
    bollinger: tuple = (20,)
    block: int = BLOCK
    halo: int = HALO


def blocked(bars: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    return block_bars(bars, cfg.block, cfg.halo)


def price_features(bars: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    return _features(bars, cfg, price=True)


def volume_features(bars: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    return _features(bars, cfg, volume=True)


def microstructure_features(bars: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    return _features(bars, cfg, micro=True)


def technical_features(bars: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    return _features(bars, cfg, technical=True)


def all_features(bars: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Bars plus all 82 features."""
    return _features(bars, cfg, price=True, volume=True, micro=True, technical=True)


def _features(bars: DataFrame, cfg: FeatureConfig, price=False, volume=False, micro=False, technical=False) -> DataFrame:
    """The chosen groups of features: first what looks back at single bars, then every window and average in one
    pass over the blocks, then what follows from a bar's own values."""
    fr = blocked(bars, cfg)
    rolls, averages = [], []
    if price:
        fr = before_price_windows(fr, cfg.periods)
        rolls += price_windows(cfg.windows)
    if volume:
        fr = before_volume_windows(fr, cfg.momentum)
        rolls += volume_windows(cfg.windows)
    if micro:
        fr = before_microstructure_windows(fr, cfg.block, cfg.halo)
        rolls += microstructure_windows(fr.columns, cfg.windows)
    if technical:
        fr = with_gain_and_loss(fr)
        rolls += [("close", stat, p) for stat in ("avg", "std") for p in cfg.bollinger]
        averages = rsi_averages(cfg.rsi_periods) + macd_averages()
    out = with_windows(fr, rolls, averages)
    if price:
        out = add_price_features(out, cfg.periods, cfg.windows)
    if volume:
        out = add_volume_features(out, cfg.windows, cfg.momentum)
    if micro:
        out = add_microstructure_features(out, cfg.windows, cfg.block, cfg.halo)
    if technical:
        out = add_macd(add_rsi(add_time_features(add_bollinger_bands(out, cfg.bollinger)), cfg.rsi_periods))
    return out.select(*[c for c in out.columns if c in bars.columns or not c.startswith("_")])


def warmup_skip(bars: DataFrame, warmup: int = 100) -> DataFrame:
    """Drops each symbol's ``warmup`` bars with the smallest ``bar_idx``."""
    positioned = bar_positions(bars.dropDuplicates(["symbol", "bar_idx"]))
    return positioned.where(F.col("pos") >= warmup).drop("pos")
