"""Every query with a reference statement returns what the statement returns.

Both run over the same Parquet tables: the smallest scale and a small copy
with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest
from frames import assert_frames_match, duck

from ticklake.plans import bar_queries as bq
from ticklake.plans import episode_queries as eq
from ticklake.plans import jobs
from ticklake.plans import tick_queries as tq
from ticklake.plans.oracle import oracle_queries

QUERIES = {
    "tick_normalize": tq.tick_normalize,
    "tick_filter_symbol": tq.tick_filter_symbol,
    "scan_limit": tq.scan_limit,
    "tick_quarantine": tq.tick_quarantine,
    "tick_number": tq.tick_number,
    "tick_bars": tq.tick_bars,
    "bar_vwap": tq.bar_vwap,
    "tick_bars_short": tq.tick_bars_short,
    "tick_bars_daily": tq.tick_bars_daily,
    "tick_bars_by_session": tq.tick_bars_by_session,
    "time_bars": tq.time_bars,
    "volume_bars": tq.volume_bars,
    "dollar_bars": tq.dollar_bars,
    "lee_ready_sign": tq.lee_ready_sign,
    "spread_cost_report": tq.spread_cost_report,
    "market_lead_lag": tq.market_lead_lag,
    "describe": tq.describe,
    "ticks_per_day": tq.ticks_per_day,
    "reduction_ratio": tq.reduction_ratio,
    "returns": bq.returns,
    "rolling_stats": bq.rolling_stats,
    "price_position": bq.price_position,
    "realized_vol": bq.realized_vol,
    "vol_ratio": bq.vol_ratio,
    "rolling_moments": bq.rolling_moments,
    "volume_ma": bq.volume_ma,
    "volume_zscore": bq.volume_zscore,
    "vwap_deviation": bq.vwap_deviation,
    "dollar_volume_features": bq.dollar_volume_features,
    "volume_momentum": bq.volume_momentum,
    "trade_sign": bq.trade_sign,
    "order_flow_imbalance": bq.order_flow_imbalance,
    "cum_trade_sign": bq.cum_trade_sign,
    "tick_intensity": bq.tick_intensity,
    "price_impact": bq.price_impact,
    "amihud": bq.amihud,
    "ema": bq.ema,
    "rsi": bq.rsi,
    "macd": bq.macd,
    "bollinger": bq.bollinger,
    "time_features": bq.time_features,
    "warmup_skip": bq.warmup_skip,
    "normalize_zscore": bq.normalize_zscore,
    "normalize_minmax": bq.normalize_minmax,
    "norm_params": bq.norm_params,
    "apply_norm_params": bq.apply_norm_params,
    "rank_normalize": bq.rank_normalize,
    "rolling_zscore_normalize": bq.rolling_zscore_normalize,
    "state_vector": bq.state_vector,
    "state_with_price": bq.state_with_price,
    "describe_bar_returns": bq.describe_bar_returns,
    "histogram": bq.histogram,
    "return_moments": bq.return_moments,
    "head_rows": bq.head_rows,
    "chart_series": bq.chart_series,
    "episode_bounds": eq.episode_bounds,
    "episode_slices": eq.episode_slices,
    "replay_positions": eq.replay_positions,
    "step_reward": eq.step_reward,
    "unrealized_pnl": eq.unrealized_pnl,
    "return_pct": eq.return_pct,
    "trade_ledger": eq.trade_ledger,
    "episode_stats": eq.episode_stats,
    "evaluation_summary": eq.evaluation_summary,
    "action_quality": eq.action_quality,
    "ingest_tick_files": jobs.ingest_tick_files,
    "tick_bar_job": jobs.tick_bar_job_query,
    "features_roundtrip": jobs.features_roundtrip,
    "bars_roundtrip": jobs.bars_roundtrip,
    "bar_archive_upsert": jobs.bar_archive_upsert,
}


def test_every_statement_has_a_query():
    assert set(oracle_queries()) <= set(QUERIES)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, data_root, folder, name):
    sql = oracle_queries().get(name)
    if sql is None:
        pytest.skip("no reference statement")
    data_dir = f"{data_root}/{folder}"
    got = QUERIES[name](spark, data_dir)
    assert_frames_match(got, duck(data_dir, sql))
