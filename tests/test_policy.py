"""Learned policies: their trades follow from their actions, they use what repeats, and they leave chance alone."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticklake.operators import policy as P
from ticklake.plans.jobs import train_policy, train_policy_job

BARS = "symbol string, bar_idx long, close double, future_1 double, x double"


def _rewards(rows, close_after):
    """Positions and rewards of actions, step by step."""
    position = 0
    for action, close, after in zip(rows["action"], rows["close"], close_after):
        step = {0: 0, 1: 1, 2: -1}[action]
        reward = position * (after - close) - abs(step) * 0.001 * close
        position += step
        yield position, reward


def test_positions_follow_the_wishes_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(P, "BLOCK", 7)
    rng = np.random.default_rng(5)
    wishes = rng.choice([-1.0, 0.0, 1.0], 400, p=[0.2, 0.6, 0.2])
    wishes[100:140] = 0
    closes = 100 + rng.normal(size=401).cumsum()
    rows = [("a", i, float(closes[i]), float(closes[i + 1] / closes[i] - 1), float(w)) for i, w in enumerate(wishes)]
    policy = {"intercept": 0.0, "weights": [1.0], "margin": 0.5}
    got = P.trade(spark.createDataFrame(rows, BARS), policy, ["x"]).orderBy("bar_idx").toPandas()
    position = np.array([p for p, _ in _rewards(got, closes[1:])])
    want, at = [], 0
    for w in wishes:
        at = int(np.clip(at + w, -1, 1))
        want.append(at)
    assert (got["position"] == want).all() and (position == want).all()
    assert np.allclose(got["reward"], [r for _, r in _rewards(got, closes[1:])])


def _best(closes: np.ndarray) -> float:
    """The largest sum of rewards that any actions reach."""
    best = {0: 0.0}
    for close, after in zip(closes[:-1], closes[1:]):
        step = {}
        for p, total in best.items():
            for q in {max(p - 1, -1), p, min(p + 1, 1)}:
                step[q] = max(step.get(q, -np.inf), total + p * (after - close) - abs(q - p) * 0.001 * close)
        best = step
    return max(best.values())


def test_a_wave_is_learned(spark, sf_mid, tmp_path):
    bars = spark.read.parquet(f"{sf_mid}/bar_archive.parquet").dropDuplicates(["symbol", "bar_idx"])
    bars = bars.withColumn("close", 1200.0 - 10 * F.abs(F.pmod("bar_idx", F.lit(40)) - 20))
    assert train_policy(spark, bars, str(tmp_path), "2026-01-01")["trading"]
    got = spark.read.parquet(f"{tmp_path}/trades").toPandas().sort_values(["symbol", "bar_idx"])
    best = 0.0
    for _, own in got.groupby("symbol"):
        i = np.append(own["bar_idx"], own["bar_idx"].iloc[-1] + 1)
        best += _best(1200.0 - 10 * np.abs(i % 40 - 20))
    assert got["reward"].sum() >= best / 2


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_does_no_worse_than_a_random_agent(spark, data_root, folder):
    got = train_policy_job(spark, f"{data_root}/{folder}").toPandas()
    # From position 0, an agent that acts at random holds as often long as short: it earns nothing and pays for its trades.
    assert not got.duplicated(["symbol", "bar_idx"]).any() and (got["position"].abs() <= 1).all()
    random = 0.0
    for _, own in got.sort_values("bar_idx").groupby("symbol"):
        chance = np.array([0.0, 1.0, 0.0])
        for close in own["close"]:
            random -= 0.001 * close * (2 - chance[0] - chance[2]) / 3
            chance = np.array([2 * chance[0] + chance[1], chance.sum(), chance[1] + 2 * chance[2]]) / 3
    assert got["reward"].sum() >= random


def test_nothing_to_learn_from_means_no_trades(spark, sf_mid, tmp_path):
    bars = spark.read.parquet(f"{sf_mid}/bar_archive.parquet").where("date >= '2026-01-01'")
    report = train_policy(spark, bars, str(tmp_path), "2026-01-01")
    assert report["trades"] > 0 and not report["trading"]
    assert spark.read.parquet(f"{tmp_path}/trades").where("action != 0 or position != 0 or reward != 0").isEmpty()
