"""Table-level queries over the bar archive: features, normalisation, profiling.

Each reads ``bar_archive`` of ``data_dir`` (projected to the columns it needs,
repeated rows removed inside the blocked exchange) and returns one row per
``(symbol, bar_idx)`` unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.blocks import Average, block_bars, unblock, with_windows
from ticklake.operators import features as FT
from ticklake.operators import micro as M
from ticklake.operators import normalize as N
from ticklake.operators import price as PR
from ticklake.operators import profile as P
from ticklake.operators import signals as SG
from ticklake.operators import technical as TE
from ticklake.operators import volume as V
from ticklake.schema import DEFAULT_STATE_COLUMNS
from ticklake.sources.tables import table

KEY = ["symbol", "bar_idx"]


def bars(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    df = table(spark, data_dir, "bar_archive")
    return df.select(*KEY, *cols) if cols else df


def _blocked(spark, data_dir, *cols):
    return block_bars(bars(spark, data_dir, *cols))


def _out(fr: DataFrame, cols: list[str]) -> DataFrame:
    return unblock(fr).select(*KEY, *cols)


def returns(spark: SparkSession, data_dir: str, periods=(1, 5, 20, 100)) -> DataFrame:
    fr = PR.add_returns(_blocked(spark, data_dir, "close"), periods)
    return _out(fr, [f"return_{p}" for p in periods] + [f"log_return_{p}" for p in periods])


def rolling_stats(spark: SparkSession, data_dir: str, windows=(20, 100)) -> DataFrame:
    fr = PR.add_rolling_stats(PR.add_rolling_stats(_blocked(spark, data_dir, "close"), "close", windows), "return_1", windows)
    cols = [f"{x}_{s}_{w}" for x in ("close", "return_1") for w in windows for s in ("ma", "std", "min", "max")]
    return _out(fr, cols)


def price_position(spark: SparkSession, data_dir: str, windows=(20, 100)) -> DataFrame:
    return _out(PR.add_price_position(_blocked(spark, data_dir, "close"), windows), [f"price_position_{w}" for w in windows])


def realized_vol(spark: SparkSession, data_dir: str, windows=(20, 100)) -> DataFrame:
    fr = PR.add_realized_volatility(_blocked(spark, data_dir, "close"), "log_return_1", windows)
    return _out(fr, [f"realized_vol_{w}" for w in windows])


def vol_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    fr = PR.add_volatility_ratio(PR.add_realized_volatility(_blocked(spark, data_dir, "close")))
    return _out(fr, ["vol_ratio"])


def price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.price_features(bars(spark, data_dir, "close"))


def rolling_moments(spark: SparkSession, data_dir: str, window: int = 20) -> DataFrame:
    fr = PR.add_rolling_moments(_blocked(spark, data_dir, "close"), window)
    return _out(fr, [f"return_skew_{window}", f"return_kurt_{window}"])


def volume_ma(spark: SparkSession, data_dir: str, windows=(20, 100)) -> DataFrame:
    fr = V.add_volume_ma(_blocked(spark, data_dir, "volume"), windows)
    return _out(fr, [c for w in windows for c in (f"volume_ma_{w}", f"volume_ratio_{w}")])


def volume_zscore(spark: SparkSession, data_dir: str, window: int = 100) -> DataFrame:
    return _out(V.add_volume_zscore(_blocked(spark, data_dir, "volume"), window), ["volume_zscore"])


def vwap_deviation(spark: SparkSession, data_dir: str, windows=(20, 100)) -> DataFrame:
    fr = V.add_vwap_deviation(_blocked(spark, data_dir, "close", "volume", "dollar_volume"), windows)
    return _out(fr, [c for w in windows for c in (f"vwap_{w}", f"vwap_deviation_{w}")])


def dollar_volume_features(spark: SparkSession, data_dir: str, window: int = 100) -> DataFrame:
    fr = V.add_dollar_volume_features(_blocked(spark, data_dir, "close", "volume", "dollar_volume"), window)
    return _out(fr, ["dollar_volume_ma", "dollar_volume_normalized"])


def volume_momentum(spark: SparkSession, data_dir: str, periods=(5, 20)) -> DataFrame:
    fr = V.add_volume_momentum(_blocked(spark, data_dir, "volume"), periods)
    return _out(fr, [f"volume_momentum_{p}" for p in periods])


def volume_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.volume_features(bars(spark, data_dir, "close", "volume", "dollar_volume"))


def trade_sign(spark: SparkSession, data_dir: str) -> DataFrame:
    return _out(M.add_trade_sign(_blocked(spark, data_dir, "close")), ["price_change", "trade_sign"])


def order_flow_imbalance(spark: SparkSession, data_dir: str, windows=(20, 100)) -> DataFrame:
    fr = M.add_order_flow_imbalance(_blocked(spark, data_dir, "close", "volume"), windows)
    return _out(fr, ["signed_volume"] + [c for w in windows for c in (f"ofi_{w}", f"ofi_normalized_{w}")])


def cum_trade_sign(spark: SparkSession, data_dir: str, windows=(20, 100)) -> DataFrame:
    fr = M.add_cumulative_trade_sign(_blocked(spark, data_dir, "close"), windows)
    return _out(fr, [c for w in windows for c in (f"cum_sign_{w}", f"cum_sign_normalized_{w}")])


def tick_intensity(spark: SparkSession, data_dir: str, windows=(20, 100)) -> DataFrame:
    fr = M.add_tick_intensity(_blocked(spark, data_dir, "duration_us"), windows)
    return _out(fr, ["tick_intensity"] + [f"tick_intensity_ma_{w}" for w in windows])


def price_impact(spark: SparkSession, data_dir: str, windows=(20, 100)) -> DataFrame:
    fr = M.add_price_impact(_blocked(spark, data_dir, "close", "volume"), windows)
    return _out(fr, ["abs_return", "price_impact"] + [f"price_impact_ma_{w}" for w in windows])


def amihud(spark: SparkSession, data_dir: str, window: int = 100) -> DataFrame:
    fr = M.add_amihud_illiquidity(_blocked(spark, data_dir, "close", "volume", "dollar_volume"), window)
    return _out(fr, ["amihud_illiq", "amihud_illiq_ma"])


def microstructure_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.microstructure_features(bars(spark, data_dir, "close", "volume", "duration_us", "dollar_volume"))


def ema(spark: SparkSession, data_dir: str, spans=(12, 26)) -> DataFrame:
    """EMA of closes per symbol for each span, started at the first close."""
    out = with_windows(_blocked(spark, data_dir, "close"), averages=[Average(f"ema_{p}", "close", p) for p in spans])
    return out.select(*KEY, *[f"ema_{p}" for p in spans])


def rsi(spark: SparkSession, data_dir: str, periods=(14, 20)) -> DataFrame:
    fr = TE.with_gain_and_loss(_blocked(spark, data_dir, "close"))
    out = TE.add_rsi(with_windows(fr, averages=TE.rsi_averages(periods)), periods)
    return out.select(*KEY, *[c for p in periods for c in (f"rsi_{p}", f"rsi_{p}_normalized")])


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    out = TE.add_macd(with_windows(_blocked(spark, data_dir, "close"), averages=TE.macd_averages()))
    return out.select(*KEY, "macd_line", "macd_signal", "macd_histogram", "macd_line_normalized",
                      "macd_histogram_normalized")


def bollinger(spark: SparkSession, data_dir: str, period: int = 20) -> DataFrame:
    fr = TE.add_bollinger_bands(_blocked(spark, data_dir, "close"), (period,))
    return _out(fr, [f"bb_{s}_{period}" for s in ("ma", "std", "upper", "lower", "position", "width")])


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    b = bars(spark, data_dir, "time_start_us", "session").dropDuplicates(KEY)
    return TE.add_time_features(b).select(*KEY, "time_sin", "time_cos", "is_opening", "is_closing", "session_indicator")


#: Afternoon session of the delivered ticks, in minutes of the day: 12:30 to 15:30.
DELIVERED_AFTERNOON = (12 * 60 + 30, 15 * 60 + 30)


def time_features_lunch_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    b = bars(spark, data_dir, "time_start_us", "session").dropDuplicates(KEY)
    return TE.add_time_features_lunch_adjusted(b, afternoon=DELIVERED_AFTERNOON).select(
        *KEY, "trading_minute", "time_sin", "time_cos", "is_opening", "is_closing", "session_indicator"
    )


def technical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.technical_features(bars(spark, data_dir, "close", "time_start_us", "session"))


def all_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.all_features(bars(spark, data_dir))


def warmup_skip(spark: SparkSession, data_dir: str, warmup: int = 100) -> DataFrame:
    return FT.warmup_skip(bars(spark, data_dir, "close", "volume", "date"), warmup)


NORM_COLUMNS = ["bar_return", "range", "volume", "vwap"]


def _distinct(spark, data_dir, *cols):
    return bars(spark, data_dir, *cols).dropDuplicates(KEY)


def normalize_zscore(spark: SparkSession, data_dir: str, columns=NORM_COLUMNS) -> DataFrame:
    out, _ = N.normalize(_distinct(spark, data_dir, *columns), list(columns), "zscore")
    return out.select(*KEY, *[f"{c}_norm" for c in columns])


def normalize_minmax(spark: SparkSession, data_dir: str, columns=NORM_COLUMNS) -> DataFrame:
    out, _ = N.normalize(_distinct(spark, data_dir, *columns), list(columns), "minmax")
    return out.select(*KEY, *[f"{c}_norm" for c in columns])


def norm_params(spark: SparkSession, data_dir: str, columns=NORM_COLUMNS) -> DataFrame:
    b = _distinct(spark, data_dir, *columns)
    return N.fit_params(b, list(columns), "zscore").unionByName(N.fit_params(b, list(columns), "minmax"))


def apply_norm_params(spark: SparkSession, data_dir: str, split: str = "2026-01-01",
                      columns=("bar_return", "volume")) -> DataFrame:
    """Fits z-score parameters on bars dated before ``split``, stores them, applies them to later bars."""
    from ticklake.session import scratch_path

    b = _distinct(spark, data_dir, "date", *columns)
    fit = b.where(F.col("date") < F.lit(split).cast("date"))
    path = scratch_path(spark, "norm-params")
    N.fit_params(fit, list(columns), "zscore").write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    out = N.apply_params(b.where(F.col("date") >= F.lit(split).cast("date")), stored, list(columns), "zscore")
    return out.select(*KEY, *[f"{c}_norm" for c in columns])


def rank_normalize(spark: SparkSession, data_dir: str, columns=("bar_return", "volume")) -> DataFrame:
    out = N.rank_normalize(_distinct(spark, data_dir, *columns), list(columns))
    return out.select(*KEY, *[f"{c}_rank" for c in columns])


def rolling_zscore_normalize(spark: SparkSession, data_dir: str, columns=("close", "volume", "bar_return"),
                             window: int = 100) -> DataFrame:
    out = N.rolling_zscore(bars(spark, data_dir, *columns), list(columns), window)
    return out.select(*KEY, *[f"{c}_rz" for c in columns])


STATE_TEST_COLUMNS = ["bar_return", "range", "volume_mean", "vwap", "duration_us", "price_std"]


def state_vector(spark: SparkSession, data_dir: str, columns=STATE_TEST_COLUMNS, warmup: int = 100) -> DataFrame:
    """State arrays of chosen bar columns after warm-up (missing columns skipped)."""
    table_cols = bars(spark, data_dir).columns
    present = [c for c in columns if c in table_cols]
    kept = FT.warmup_skip(bars(spark, data_dir, "close", *present), warmup)
    return N.state_vector(kept, list(columns)).select(*KEY, "close", "state")


def state_with_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """State rows with the close of the same key, ready for replay."""
    return state_vector(spark, data_dir, ["bar_return", "volume_mean"])


def feature_drift(spark: SparkSession, data_dir: str, fitted_before: str = "2026-01-01", warmup: int = 100) -> DataFrame:
    """How far each day's state features lie from the period that normalisation is fitted on."""
    every = bars(spark, data_dir)
    kept = FT.warmup_skip(every.select(*KEY), warmup)
    features = FT.all_features(every).join(kept, KEY, "left_semi").withColumn("trade_date", F.col("date").cast("date"))
    return N.feature_drift(features, DEFAULT_STATE_COLUMNS, fitted_before)


def feature_signal_strength(spark: SparkSession, data_dir: str, warmup: int = 100) -> DataFrame:
    """How well each state feature foretells the returns over the next 1, 5, 20 and 100 bars."""
    every = bars(spark, data_dir)
    kept = FT.warmup_skip(every.select(*KEY), warmup)
    return SG.feature_signals(FT.all_features(every).join(kept, KEY, "left_semi").join(SG.future_returns(every), KEY), DEFAULT_STATE_COLUMNS)


def training_state(features: DataFrame, warmup: int = 100, columns=DEFAULT_STATE_COLUMNS) -> DataFrame:
    """State vectors of the default 27 feature columns after warm-up."""
    return N.state_vector(FT.warmup_skip(features, warmup), list(columns))


def describe_bar_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol summary of bar returns: count, nulls, mean, std, min, quartiles, max."""
    return P.describe_values(_distinct(spark, data_dir, "bar_return"), "bar_return")


def histogram(spark: SparkSession, data_dir: str, bins: int = 100) -> DataFrame:
    return P.histogram(_distinct(spark, data_dir, "bar_return"), "bar_return", bins)


def qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.qq_fit(_distinct(spark, data_dir, "bar_return"))


def return_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.return_moments(_distinct(spark, data_dir, "bar_return"))


def head_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return P.head_rows(bars(spark, data_dir, "open", "high", "low", "close", "volume", "date"), n)


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.chart_series(bars(spark, data_dir, "close", "volume", "bar_return"))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.approx_quantiles(_distinct(spark, data_dir, "bar_return"))
