"""Reference SQL (DuckDB dialect) that states what some queries return.

Each statement reads the data folder's tables as views named after them; the
tests compare the Spark query with it. Queries whose result SQL cannot state
plainly (approximate quantiles, random samples, written tables) have none.
"""

from __future__ import annotations

from ticklake.plans import bar_sql, episode_sql, market_sql, quote_sql, tick_sql


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL text."""
    return {
        "tick_normalize": tick_sql.TICK_NORMALIZE,
        "tick_filter_symbol": tick_sql.TICK_FILTER_SYMBOL,
        "scan_limit": tick_sql.SCAN_LIMIT,
        "ingest_tick_files": tick_sql.INGEST_TICK_FILES,
        "tick_bar_job": tick_sql.TICK_BAR_JOB,
        "bar_archive_upsert": bar_sql.BAR_ARCHIVE_UPSERT,
        "features_roundtrip": bar_sql.FEATURES_ROUNDTRIP,
        "bars_roundtrip": bar_sql.BARS_ROUNDTRIP,
        "tick_quarantine": tick_sql.TICK_QUARANTINE,
        "tick_number": tick_sql.TICK_NUMBER,
        "tick_bars": tick_sql.TICK_BARS,
        "bar_vwap": tick_sql.BAR_VWAP,
        "tick_bars_short": tick_sql.TICK_BARS_SHORT,
        "tick_bars_daily": tick_sql.TICK_BARS_DAILY,
        "tick_bars_by_session": tick_sql.TICK_BARS_BY_SESSION,
        "time_bars": tick_sql.TIME_BARS,
        "volume_bars": tick_sql.VOLUME_BARS,
        "dollar_bars": tick_sql.DOLLAR_BARS,
        "lee_ready_sign": quote_sql.LEE_READY_SIGN,
        "spread_cost_report": quote_sql.SPREAD_COST_REPORT,
        "market_lead_lag": market_sql.MARKET_LEAD_LAG,
        "describe": tick_sql.DESCRIBE,
        "ticks_per_day": tick_sql.TICKS_PER_DAY,
        "reduction_ratio": tick_sql.REDUCTION_RATIO,
        "returns": bar_sql.RETURNS,
        "rolling_stats": bar_sql.ROLLING_STATS,
        "price_position": bar_sql.PRICE_POSITION,
        "realized_vol": bar_sql.REALIZED_VOL,
        "vol_ratio": bar_sql.VOL_RATIO,
        "rolling_moments": bar_sql.ROLLING_MOMENTS,
        "volume_ma": bar_sql.VOLUME_MA,
        "volume_zscore": bar_sql.VOLUME_ZSCORE,
        "vwap_deviation": bar_sql.VWAP_DEVIATION,
        "dollar_volume_features": bar_sql.DOLLAR_VOLUME_FEATURES,
        "volume_momentum": bar_sql.VOLUME_MOMENTUM,
        "trade_sign": bar_sql.TRADE_SIGN,
        "order_flow_imbalance": bar_sql.ORDER_FLOW_IMBALANCE,
        "cum_trade_sign": bar_sql.CUM_TRADE_SIGN,
        "tick_intensity": bar_sql.TICK_INTENSITY,
        "price_impact": bar_sql.PRICE_IMPACT,
        "amihud": bar_sql.AMIHUD,
        "ema": bar_sql.EMA,
        "rsi": bar_sql.RSI,
        "macd": bar_sql.MACD,
        "bollinger": bar_sql.BOLLINGER,
        "time_features": bar_sql.TIME_FEATURES,
        "warmup_skip": bar_sql.WARMUP_SKIP,
        "normalize_zscore": bar_sql.NORMALIZE_ZSCORE,
        "normalize_minmax": bar_sql.NORMALIZE_MINMAX,
        "norm_params": bar_sql.NORM_PARAMS,
        "apply_norm_params": bar_sql.APPLY_NORM_PARAMS,
        "rank_normalize": bar_sql.RANK_NORMALIZE,
        "rolling_zscore_normalize": bar_sql.ROLLING_ZSCORE_NORMALIZE,
        "state_vector": bar_sql.STATE_VECTOR,
        "state_with_price": bar_sql.STATE_WITH_PRICE,
        "histogram": bar_sql.HISTOGRAM,
        "return_moments": bar_sql.RETURN_MOMENTS,
        "head_rows": bar_sql.HEAD_ROWS,
        "chart_series": bar_sql.CHART_SERIES,
        "describe_bar_returns": bar_sql.DESCRIBE_BAR_RETURNS,
        "episode_bounds": episode_sql.EPISODE_BOUNDS,
        "episode_slices": episode_sql.EPISODE_SLICES,
        "replay_positions": episode_sql.REPLAY_POSITIONS,
        "step_reward": episode_sql.STEP_REWARD,
        "unrealized_pnl": episode_sql.UNREALIZED_PNL,
        "return_pct": episode_sql.RETURN_PCT,
        "trade_ledger": episode_sql.TRADE_LEDGER,
        "episode_stats": episode_sql.EPISODE_STATS,
        "evaluation_summary": episode_sql.EVALUATION_SUMMARY,
        "action_quality": episode_sql.ACTION_QUALITY,
    }
