"""Queries without a single exact statement: checked against their parts, identities and hand-worked values."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from frames import assert_frames_match

from ticklake.operators import features as FT
from ticklake.operators import technical as TE
from ticklake.plans import bar_queries as bq
from ticklake.operators import replay as R
from ticklake.plans import episode_queries as eq
from ticklake.sources.tables import table

KEY = ["symbol", "bar_idx"]


def test_all_features_equal_the_feature_groups(spark, odd_dir):
    bars = table(spark, odd_dir, "bar_archive")
    every = FT.all_features(bars).toPandas()
    assert len(every) == bars.dropDuplicates(KEY).count()
    for group in (FT.price_features, FT.volume_features, FT.microstructure_features, FT.technical_features):
        part = group(bars).toPandas()
        cols = [c for c in part.columns if c in every.columns]
        assert_frames_match(every[cols], part[cols], key=KEY)


def test_features_of_one_pass_equal_single_features(spark, odd_dir):
    # The single features use Spark's own window frames, the feature table one pass over arrays.
    every = bq.all_features(spark, odd_dir).toPandas()
    for single in (bq.rolling_stats, bq.price_position, bq.vol_ratio, bq.volume_ma, bq.volume_zscore, bq.vwap_deviation,
                   bq.dollar_volume_features, bq.volume_momentum, bq.order_flow_imbalance, bq.cum_trade_sign,
                   bq.tick_intensity, bq.price_impact, bq.amihud, bq.bollinger):
        part = single(spark, odd_dir).toPandas()
        assert_frames_match(every[part.columns], part, key=KEY)


def test_all_features_has_82_features(spark, sf_small):
    out = bq.all_features(spark, sf_small)
    bar_cols = set(table(spark, sf_small, "bar_archive").columns)
    added = [c for c in out.columns if c not in bar_cols]
    # The 82 features count the intermediate columns kept with them.
    assert len(added) == 82
    assert {"price_change", "signed_volume", "abs_return", "trade_sign", "macd_histogram_normalized"} <= set(added)


def test_lunch_adjusted_time_features(spark):
    minutes = [9 * 60, 9 * 60 + 4, 11 * 60 + 30, 12 * 60, 13 * 60, 14 * 60 + 50, 15 * 60]
    df = spark.createDataFrame([("1301", i, m * 60_000_000, 1) for i, m in enumerate(minutes)],
                               "symbol string, bar_idx long, time_start_us long, session int")
    got = TE.add_time_features_lunch_adjusted(df).orderBy("bar_idx").toPandas()
    assert got["trading_minute"].tolist() == [0, 4, 150, 150, 180, 290, 300]
    assert got["is_opening"].tolist() == [1, 1, 0, 0, 0, 0, 0]
    assert got["is_closing"].tolist() == [0, 0, 0, 0, 0, 1, 0]
    expect = [math.sin(2 * math.pi * t / 300) for t in got["trading_minute"]]
    assert np.allclose(got["time_sin"], expect)


def test_sized_replay_keeps_books_balanced(spark, sf_mid):
    steps = eq.sized_action_replay(spark, sf_mid).toPandas().sort_values(["episode_id", "step"])
    assert (steps["position"].abs() <= 1 + 1e-12).all()
    for _, g in steps.groupby("episode_id"):
        prev_pos = np.r_[0.0, g["position"].to_numpy()[:-1]]
        prev_cash = np.r_[1_000_000.0, g["cash"].to_numpy()[:-1]]
        p = g["close"].to_numpy()
        assert np.allclose(g["position"].to_numpy(), prev_pos + g["quantity"].to_numpy())
        # Marked at this bar, a trade changes value only by its cost.
        value_now = g["cash"].to_numpy() + g["position"].to_numpy() * p
        value_before = prev_cash + prev_pos * p
        assert np.allclose(value_now, value_before - g["cost"].to_numpy(), rtol=0, atol=1e-6)


def test_risk_adjusted_reward_never_exceeds_reward(spark, sf_mid):
    risk = eq.risk_adjusted_reward(spark, sf_mid).toPandas()
    base = eq.step_reward(spark, sf_mid).toPandas()
    m = risk.merge(base, on=["episode_id", "step"], suffixes=("", "_base"))
    assert len(m) == len(base)
    assert np.allclose(m["reward"], m["reward_base"])
    assert (m["reward_risk"] <= m["reward"] + 1e-9).all()
    flat = m["prev_position"] == 0
    assert np.allclose(m.loc[flat, "reward_risk"], m.loc[flat, "reward"])


def test_risk_adjusted_reward_of_a_worked_episode(spark):
    bars = spark.createDataFrame([("A", i, c) for i, c in enumerate([100.0, 104.0, 102.0, 102.0])], "symbol string, bar_idx long, close double")
    episodes = spark.createDataFrame([(1, "A", 0, 100)], "episode_id long, symbol string, start_idx long, max_steps int")
    actions = spark.createDataFrame([(1, "A", 0, 1)], "episode_id long, symbol string, bar_idx long, action int")
    found = R.risk_adjusted_reward(R.replay(episodes, actions, bars)).orderBy("step").collect()
    # Price changes are 4, -2 and 0. The first step only buys, for 0.1. The second holds through the loss of 2, with a spread of
    # the changes so far of sqrt(18); the third holds through no change, with one of sqrt(28 / 3).
    assert [round(r.volatility, 9) for r in found] == [0, round(18**0.5, 9), round((28 / 3) ** 0.5, 9)]
    assert [round(r.reward_risk, 9) for r in found] == [-0.1, round(-2 - 0.1 * 18**0.5 - 0.1 * 4, 9), round(-0.1 * (28 / 3) ** 0.5, 9)]


def test_observation_shows_the_position_before_the_action(spark):
    episodes = spark.createDataFrame([(1, "A", 0, 100)], "episode_id long, symbol string, start_idx long, max_steps int")
    closes = [10.0, 11.0, 12.0, 12.0, 12.0]
    bars = spark.createDataFrame([("A", i, c) for i, c in enumerate(closes)], "symbol string, bar_idx long, close double")
    actions = spark.createDataFrame([(1, "A", i, a) for i, a in enumerate([1, 0, 2, 0])],
                                    "episode_id long, symbol string, bar_idx long, action int")
    states = bars.selectExpr("symbol", "bar_idx", "array(close) state")
    seen = R.observation(R.replay(episodes, actions, bars), states).orderBy("step").limit(4).collect()
    assert [r.observation[1] for r in seen] == [0, 1, 1, 0]
    assert [round(r.observation[3], 9) for r in seen] == [0, 0.1, 0.2, 0]
    assert seen[0].observation[2] == 0 and seen[1].observation[2] < 0


@pytest.mark.parametrize("name", ["trade_ledger_legacy"])
def test_legacy_ledger_differs_only_in_profit_of_covers(spark, sf_mid, name):
    legacy = getattr(eq, name)(spark, sf_mid).toPandas()
    full = eq.trade_ledger(spark, sf_mid).toPandas()
    m = legacy.merge(full, on=["episode_id", "seq"], suffixes=("", "_full"))
    assert len(m) == len(full) == len(legacy)
    assert (m["type"] == m["type_full"]).all() and np.allclose(m["price"], m["price_full"])
    covers = m["type"].eq("BUY") & m["pnl_full"].notna()
    assert m.loc[covers, "pnl"].isna().all()
    assert isinstance(legacy, pd.DataFrame)


def test_feature_drift_equals_plain_groups(spark, odd_dir):
    got = bq.feature_drift(spark, odd_dir).toPandas().set_index(["symbol", "feature", "trade_date"]).sort_index()
    every = bq.all_features(spark, odd_dir).toPandas().sort_values(KEY)
    kept = every[every.groupby("symbol").cumcount() >= 100]
    assert len(got) == 27 * len(kept.groupby(["symbol", "date"]))
    for column in ("return_1", "is_opening", "rsi_20_normalized", "volume_zscore"):
        for symbol, rows in kept.groupby("symbol"):
            x = rows[column].astype(float)
            fit = x[pd.to_datetime(rows["date"]) < "2026-01-01"]
            mean, std = fit.mean(), fit.std()
            std = std if std > 0 else 1.0
            for day, values in x.groupby(rows["date"]):
                found = got.loc[(symbol, column, day)]
                assert found["n"] == values.count()
                assert np.allclose(found[["mean", "std", "fit_mean", "fit_std", "drift"]].astype(float),
                                   [values.mean(), values.std(), mean, std, (values.mean() - mean) / std], atol=1e-9, equal_nan=True)


def test_episode_risk_equals_account_walk(spark, sf_small):
    got = eq.episode_risk(spark, sf_small).toPandas().set_index("episode_id")
    steps = eq.replayed(spark, sf_small).toPandas().sort_values(["episode_id", "step"])
    assert set(got.index) == set(steps[~steps["is_end"]]["episode_id"])
    for episode, rows in steps.groupby("episode_id"):
        held = rows[~rows["is_end"]]
        v = np.r_[1_000_000.0, held["cash"] + held["position"] * held["close"], rows["cash"].iloc[-1]]
        changes = np.diff(v)
        std = changes.std(ddof=1)
        want = [v[-1] / 1e6 - 1, (np.maximum.accumulate(v) - v).max(), std, changes.mean() / std if std else np.nan, (held["position"] != 0).mean()]
        assert np.allclose(got.loc[episode, ["total_return", "max_drawdown", "value_std", "sharpe", "exposure"]].astype(float), want, atol=1e-6, equal_nan=True)
