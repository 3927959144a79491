"""What random trading earns on the bars of replayed episodes, to judge a policy by.

A random agent picks HOLD, BUY or SELL with equal chance at every step. Its positions do not depend on prices, so all
episodes share the same walks, and an episode's rewards are products of these walks with its price changes.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.operators.replay import TOGETHER, ReplayConfig

#: Random agents that the share of beaten ones is measured on: its standard error is at most 0.011.
AGENTS = 2000
#: Rewards this close, relative to the prices traded at, count as equal.
EQUAL = 1e-9


def chances(steps: int, limit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Exact expectation at each step of the position before it, of its size, and of the units traded."""
    places = np.arange(-limit, limit + 1)
    held = (places == 0).astype(float)
    out = np.zeros((3, steps))
    for t in range(steps):
        up, down = np.where(places < limit, held, 0) / 3, np.where(places > -limit, held, 0) / 3
        out[:, t] = held @ places, held @ np.abs(places), up.sum() + down.sum()
        held = held - up - down
        held[1:] += up[:-1]
        held[:-1] += down[1:]
    return tuple(out)


@lru_cache(maxsize=2)
def walks(steps: int, limit: int, agents: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions before each step and units traded there, by agent; the first steps are the same for any number of steps."""
    position, before, traded = np.zeros(agents), np.empty((agents, steps)), np.empty((agents, steps))
    for t in range(steps):
        after = np.clip(position + np.random.default_rng([seed, t]).integers(-1, 2, agents), -limit, limit)
        before[:, t], traded[:, t] = position, np.abs(after - position)
        position = after
    return before, traded


def random_agents(replayed: DataFrame, cfg: ReplayConfig = ReplayConfig(), agents: int = AGENTS, seed: int = 42) -> DataFrame:
    """``episode_id, symbol, total_reward, random_reward, beaten_share`` for every episode of ``replay``'s rows.

    ``random_reward`` is the exact expectation for a random agent under the same limit, costs and reward. ``beaten_share``
    is the share of ``agents`` random ones with a smaller reward than the episode's, equal ones counting half.
    """

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        longest = int(pdf["step"].max())  # the row after the last step holds the closing price
        before, traded = walks(-(-longest // 250) * 250, cfg.max_position, agents, seed)
        mean, size, trades = chances(longest, cfg.max_position)
        for (episode, symbol), own in pdf.sort_values("step").groupby(["episode_id", "symbol"]):
            close = own["close"].to_numpy(float)
            price, change, n = close[:-1], np.diff(close), len(close) - 1
            earned = lambda held, amount, units: (held @ change - cfg.cost_rate * (units @ price) - cfg.position_penalty * amount) * cfg.reward_scale - cfg.time_decay * n
            drawn = earned(before[:, :n], np.abs(before[:, :n]).sum(axis=1), traded[:, :n])
            total, near = own["reward"].sum(), EQUAL * (1 + np.abs(price).sum())
            beaten = np.mean((drawn < total - near) + 0.5 * (np.abs(drawn - total) <= near))
            rows.append((episode, symbol, total, earned(mean[:n], size[:n].sum(), trades[:n]), beaten))
        return pd.DataFrame(rows, columns=["episode_id", "symbol", "total_reward", "random_reward", "beaten_share"])

    return replayed.select("episode_id", "symbol", "step", "close", "reward").groupBy(F.floor(F.col("episode_id") / TOGETHER)).applyInPandas(
        run, "episode_id long, symbol string, total_reward double, random_reward double, beaten_share double")
