"""Random agents, the log of policy steps and the strength of signals against brute-force versions."""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ticklake.functions import blocks
from ticklake.operators import replay as R
from ticklake.operators import signals
from ticklake.operators.agents import random_agents
from ticklake.plans import bar_queries as bq
from ticklake.plans import episode_queries as eq
from ticklake.schema import DEFAULT_STATE_COLUMNS


def _replayed(spark, closes, actions, cfg):
    bars = spark.createDataFrame([("s", i, float(p)) for i, p in enumerate(closes)], "symbol string, bar_idx long, close double")
    episodes = spark.createDataFrame([(7, "s", 0, len(actions))], "episode_id long, symbol string, start_idx long, max_steps int")
    acts = spark.createDataFrame([(7, i, a) for i, a in enumerate(actions)], "episode_id long, bar_idx long, action int")
    return R.replay(episodes, acts, bars, cfg)


def test_two_steps_at_one_price_cost_a_random_agent_one(spark):
    found = random_agents(_replayed(spark, [900, 900, 900], [0, 0], R.ReplayConfig())).first()
    assert found["random_reward"] == pytest.approx(-1.0) and found["total_reward"] == 0
    # No trade at all (chance 1/9) equals the policy that holds; every other agent pays.
    assert found["beaten_share"] == pytest.approx(1 - 1 / 18, abs=0.03)


@pytest.mark.parametrize("cfg", [R.ReplayConfig(), R.ReplayConfig(max_position=2, position_penalty=0.3, time_decay=0.1, reward_scale=2.0)])
def test_random_reward_is_the_mean_over_all_action_sequences(spark, cfg):
    closes, own = [100, 103, 99, 99, 110, 108], [1, 0, 2, 2, 1]
    rewards = []
    for actions in itertools.product((0, 1, -1), repeat=5):
        position = total = 0
        for t, a in enumerate(actions):
            after = int(np.clip(position + a, -cfg.max_position, cfg.max_position))
            gain = position * (closes[t + 1] - closes[t]) - abs(after - position) * closes[t] * cfg.cost_rate - cfg.position_penalty * abs(position)
            total, position = total + gain * cfg.reward_scale - cfg.time_decay, after
        rewards.append(total)
    found = random_agents(_replayed(spark, closes, own, cfg), cfg).first()
    assert found["random_reward"] == pytest.approx(np.mean(rewards))
    near = np.abs(np.array(rewards) - found["total_reward"]) < 1e-6
    assert found["beaten_share"] == pytest.approx(np.mean((np.array(rewards) < found["total_reward"]) & ~near) + near.mean() / 2, abs=0.05)


def test_signals_equal_correlations_of_whole_symbols(spark, monkeypatch):
    monkeypatch.setattr(blocks.block_bars, "__defaults__", (256, 128))
    draw = np.random.default_rng(4)
    rows = [(s, i, float(p)) for s, n in (("a", 900), ("b", 7), ("c", 2)) for i, p in enumerate(100 + draw.integers(-3, 4, n).cumsum() % 50)]
    bars = pd.DataFrame(rows, columns=["symbol", "bar_idx", "close"])
    bars["x"] = np.where(draw.random(len(bars)) < 0.1, np.nan, draw.integers(0, 20, len(bars)))
    bars["flat"] = 1.0
    table = spark.createDataFrame(bars[["symbol", "bar_idx", "close"]])
    features = spark.createDataFrame(bars).withColumn("x", F.nanvl("x", F.lit(None).cast("double")))
    joined = features.join(signals.future_returns(table).drop("close"), ["symbol", "bar_idx"])
    found = {tuple(r)[:3]: tuple(r)[3:] for r in signals.feature_signals(joined, ["x", "flat"]).collect()}
    assert len(found) == 3 * 2 * 4
    for (symbol, feature, horizon), (n, corr, rank_corr) in found.items():
        own = bars[bars.symbol == symbol].sort_values("bar_idx")
        both = pd.DataFrame({"x": own[feature], "y": own["close"].shift(-horizon) / own["close"] - 1}).dropna()
        assert n == len(both)
        if n < 3 or both.x.nunique() < 2 or both.y.nunique() < 2:
            assert corr is None and rank_corr is None
        else:
            assert corr == pytest.approx(both.x.corr(both.y)) and rank_corr == pytest.approx(both.x.rank().corr(both.y.round(12).rank()), abs=1e-9)


def test_policy_log_shows_the_account_before_the_action(spark, sf_small):
    log = eq.policy_step_log(spark, sf_small).toPandas().sort_values(["episode_id", "step"], ignore_index=True)
    after = eq.replay_positions(spark, sf_small).toPandas().sort_values(["episode_id", "step"], ignore_index=True)
    assert len(log) == len(after) and (log["action"] == after["action"]).all()
    first = log["step"] == 0
    assert (log.loc[first, ["position", "cash_ratio", "unrealized_return", "holding"]] == 0).all(axis=None)
    earlier = after.shift(1)
    assert (log["position"] == earlier["position"])[~first].all()
    assert np.allclose(log["cash_ratio"][~first], earlier["cash"][~first] / 1e6 - 1)
    assert np.allclose(log["holding"][~first], earlier["steps_in_position"][~first] / 100)
    ends = log.groupby("episode_id").tail(1)
    bounds = eq.episode_bounds(spark, sf_small).toPandas().set_index("episode_id")
    assert (bounds.loc[ends["episode_id"], ["truncated", "terminated"]].to_numpy() == ends[["truncated", "terminated"]].to_numpy()).all()
    assert not log.drop(ends.index)[["truncated", "terminated"]].any(axis=None)
    known = log["state"].dropna()
    assert log["state"].isna().equals(log["bar_idx"] < 100) and {len(s) for s in known} == {len(DEFAULT_STATE_COLUMNS)}
    states = bq.training_state(bq.all_features(spark, sf_small)).select("state").limit(1).first()
    assert len(states[0]) == len(DEFAULT_STATE_COLUMNS)


def test_each_setting_equals_its_own_replay(spark, sf_small):
    grid = eq.replay_settings_grid(spark, sf_small).toPandas().set_index(["cost_bp", "max_position", "symbol"])
    for cost, limit in ((10, 1), (20, 5), (0, 2)):
        stats = R.episode_stats(eq.replayed(spark, sf_small, R.ReplayConfig(cost_rate=cost / 10000, max_position=limit))).toPandas()
        for symbol, own in stats.groupby("symbol"):
            row = grid.loc[(cost, limit, symbol)]
            want = [len(own), own.total_reward.mean(), own.total_reward.std(ddof=0), own.final_cash.mean() - 1e6, own.num_trades.mean()]
            assert np.allclose(row[["n_episodes", "mean_reward", "std_reward", "mean_profit", "mean_trades"]].to_numpy(float), want, atol=1e-6)
