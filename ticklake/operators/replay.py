"""Replay of logged trading actions over bars: positions, cash, costs, rewards, ledger, statistics.

An episode starts at ``start_idx`` of its symbol's bars and runs
``K = min(max_steps, max(1, n - 1 - start_idx))`` steps (none when
``start_idx >= n``). Each step applies the logged action at that bar's close
(missing, null or unknown actions hold), and after the last step an open
position is closed at the close of bar ``min(start_idx + K, n - 1)``.

Episodes become rows with plain DataFrame operations (bounds, a ``sequence``
explode, key joins to bars and actions). Only the position fold is
sequential; it steps through a few dozen episodes at once as arrays, so groups
are bounded by the step limit and the blocks of episodes run in parallel.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.schema import ACTION_NAMES, BUY, HOLD, SELL


@dataclass(frozen=True)
class ReplayConfig:
    """Trading and reward settings of a replay.

    ``entry="legacy"`` and ``ledger="legacy"`` reproduce the legacy
    environment's bookkeeping: a short opened from flat averages its entry with
    the previous entry, and a BUY that covers a short logs no profit.
    """

    initial_cash: float = 1_000_000.0
    max_position: int = 1
    cost_rate: float = 0.001
    reward_scale: float = 1.0
    position_penalty: float = 0.0
    time_decay: float = 0.0
    entry: str = "trade_price"
    ledger: str = "full"


def distinct_bars(bars: DataFrame) -> DataFrame:
    return bars.select("symbol", "bar_idx", "close").dropDuplicates(["symbol", "bar_idx"])


def symbol_sizes(bars: DataFrame) -> DataFrame:
    """``n`` = distinct bars per symbol (one row per symbol)."""
    return distinct_bars(bars).groupBy("symbol").agg(F.count("*").alias("n"))


def episode_bounds(episodes: DataFrame, bars: DataFrame) -> DataFrame:
    """Per episode: ``n_steps``, ``last_bar_idx``, ``truncated`` and ``terminated``."""
    # One row per symbol: bounded by the listed issues, not by bars.
    sizes = F.broadcast(symbol_sizes(bars))
    e = episodes.join(sizes, "symbol", "left").withColumn("n", F.coalesce(F.col("n"), F.lit(0)))
    inside = F.col("start_idx") <= F.col("n") - 1
    k = F.when(inside, F.least(F.col("max_steps").cast("long"), F.greatest(F.lit(1), F.col("n") - 1 - F.col("start_idx"))))
    k = F.coalesce(k, F.lit(0)).cast("long")
    e = e.withColumn("n_steps", k)
    return e.select(
        "episode_id",
        "symbol",
        "start_idx",
        "max_steps",
        "n",
        "n_steps",
        F.when(inside, F.col("start_idx") + F.col("n_steps") - 1).alias("last_bar_idx"),
        F.when(inside, F.col("n_steps") >= F.col("max_steps")).otherwise(F.lit(False)).alias("truncated"),
        F.when(inside, F.col("start_idx") + F.col("n_steps") >= F.col("n") - 1).otherwise(F.lit(False)).alias("terminated"),
    )


def episode_slices(episodes: DataFrame, bars: DataFrame, with_end: bool = False) -> DataFrame:
    """One row per ``(episode_id, step)`` with the bar it trades at and its close.

    With ``with_end`` every episode gets one more row, ``step = K``, at the bar
    used for the final close.
    """
    b = episode_bounds(episodes, bars).where(F.col("n_steps") >= 1)
    last = F.col("n_steps") if with_end else F.col("n_steps") - 1
    steps = b.select(
        "episode_id", "symbol", "start_idx", "n", "n_steps", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("step")
    ).withColumn("bar_idx", F.least(F.col("start_idx") + F.col("step"), F.col("n") - 1))
    return steps.join(distinct_bars(bars), ["symbol", "bar_idx"]).select(
        "episode_id", "step", "symbol", "bar_idx", "close", "n_steps"
    )


def clean_actions(actions: DataFrame) -> DataFrame:
    """Actions with repeats removed and anything but 0, 1, 2 (or null) read as HOLD."""
    a = actions.dropDuplicates(["episode_id", "bar_idx"])
    act = F.when(F.col("action").isin(HOLD, BUY, SELL), F.col("action")).otherwise(F.lit(HOLD)).cast("int")
    return a.select("episode_id", "bar_idx", act.alias("action"))


#: Episodes with neighbouring ids that one task steps through together.
TOGETHER = 64

STEP_SCHEMA = (
    "episode_id long, symbol string, step long, bar_idx long, close double, is_end boolean, action int, "
    "prev_position double, quantity double, position double, cash double, entry_price double, "
    "steps_in_position double, cost double, reward double, trade_type string, trade_price double, "
    "trade_pnl double, trade_seq double"
)


def _walk(cfg: ReplayConfig, names_position: bool):
    """Positions, money and rewards after every row of whole episodes; an episode's last row closes what is open.

    ``order`` is the signed quantity to trade or, if it ``names_position``, the
    position to reach; null holds. The k-th steps of all episodes are one array step.
    """

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["episode_id", "step"], ignore_index=True)
        close, order = pdf["close"].to_numpy(dtype=float), pdf["order"].to_numpy(dtype=float)
        ids = pdf["episode_id"].to_numpy()
        first = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
        size = np.diff(np.append(first, len(ids)))
        longest = np.argsort(-size, kind="stable")
        first, size = first[longest], size[longest]
        is_end = np.zeros(len(pdf), bool)
        is_end[first + size - 1] = True
        after = np.append(close[1:], np.nan)
        columns = ["prev_position", "quantity", "position", "cash", "entry_price", "steps_in_position", "cost",
                   "trade_pnl", "trade_seq"]
        out = {c: np.full(len(pdf), np.nan) for c in columns}
        position, entry, held, trades = (np.zeros(len(first)) for _ in range(4))
        cash = np.full(len(first), cfg.initial_cash)
        for k in range(size[0]):
            n = np.searchsorted(-size, -k)  # the episodes that reach this step come first
            at = first[:n] + k
            p, wish, last, prev, paid = close[at], order[at], is_end[at], position[:n], entry[:n]
            wish = np.where(np.isnan(wish), prev, np.clip(wish if names_position else prev + wish, -cfg.max_position, cfg.max_position))
            new = np.where(last, 0.0, wish)
            quantity = new - prev
            traded, closing = quantity != 0, prev * quantity < 0
            cost = np.where(traded, np.abs(quantity) * p * cfg.cost_rate, 0.0)
            pnl = np.where(closing, np.minimum(np.abs(quantity), np.abs(prev)) * (p - paid) * np.sign(prev), np.nan)
            if cfg.ledger == "legacy":
                pnl[(quantity > 0) & ~last] = np.nan
            if cfg.entry == "legacy":
                fresh = np.where(quantity > 0, new == 1, prev == -1)
                average = np.where(fresh, p, np.where((quantity < 0) & (prev > 0), paid, (paid + p) / 2))
            else:
                grown = (paid * np.abs(prev) + p * np.abs(quantity)) / np.where(new == 0, 1.0, np.abs(new))
                average = np.where(prev * new < 0, p, np.where(closing, paid, grown))
            cash[:n] -= np.where(traded, quantity * p + cost, 0.0)
            entry[:n] = np.where(traded, average, paid)
            held[:n] = np.where(new == 0, 0, np.where(traded, 1, held[:n] + 1))
            values = (prev, quantity, new, cash[:n], np.where(new == 0, np.nan, entry[:n]), held[:n], cost, pnl,
                      np.where(traded, trades[:n], np.nan))
            for c, value in zip(columns, values):
                out[c][at] = value
            trades[:n] += traded
            position[:n] = new
        result = pdf[["episode_id", "symbol", "step", "bar_idx", "close", "action"]].assign(is_end=is_end, **out)
        prev, quantity = out["prev_position"], out["quantity"]
        gain = prev * (after - close) - out["cost"] - cfg.position_penalty * np.abs(prev)
        result["reward"] = np.where(is_end, np.nan, gain * cfg.reward_scale - cfg.time_decay)
        result["trade_price"] = np.where(quantity != 0, close, np.nan)
        side = np.where(is_end, np.where(quantity < 0, "CLOSE_LONG", "CLOSE_SHORT"), np.where(quantity > 0, "BUY", "SELL"))
        result["trade_type"] = np.where(quantity != 0, side.astype(object), None)
        result["action"] = result["action"].astype("Int32")
        return result[[c.split()[0] for c in STEP_SCHEMA.split(", ")]]

    return run


def _walked(steps: DataFrame, cfg: ReplayConfig, names_position: bool = False) -> DataFrame:
    block = F.floor(F.col("episode_id") / TOGETHER)
    walked = steps.groupBy(block).applyInPandas(_walk(cfg, names_position), STEP_SCHEMA)
    return walked.withColumns({c: F.col(c).cast("long") for c in ("steps_in_position", "trade_seq")})


def _logged(episodes: DataFrame, actions: DataFrame, bars: DataFrame) -> DataFrame:
    """Steps and end rows with their logged ``action`` and the unit it asks to trade (``order``)."""
    steps = episode_slices(episodes, bars, with_end=True).join(clean_actions(actions), ["episode_id", "bar_idx"], "left")
    action = F.when(F.col("step") < F.col("n_steps"), F.coalesce(F.col("action"), F.lit(HOLD)))
    return steps.withColumns({"action": action, "order": F.when(action == BUY, 1.0).when(action == SELL, -1.0)})


def replay(episodes: DataFrame, actions: DataFrame, bars: DataFrame, cfg: ReplayConfig = ReplayConfig()) -> DataFrame:
    """Step rows of every episode plus one end row (``is_end``) holding the final close.

    Each BUY or SELL trades one unit. The entry is the average price of the open units, and closing some realises
    their profit against it.
    """
    walked = _walked(_logged(episodes, actions, bars), cfg)
    return walked.withColumns({c: F.col(c).cast("int") for c in ("prev_position", "position")})


def sized_replay(episodes: DataFrame, orders: DataFrame, bars: DataFrame, cfg: ReplayConfig = ReplayConfig()) -> DataFrame:
    """Replay of orders of any size: ``orders`` has ``episode_id``, ``bar_idx`` and the signed ``quantity`` to trade.

    Orders are cut where the position would leave ``[-max_position, max_position]``; missing, null and NaN ones
    trade nothing. Returns the rows of ``replay`` with fractional positions.
    """
    return _ordered(episodes, orders, "quantity", bars, cfg)


def target_replay(episodes: DataFrame, targets: DataFrame, bars: DataFrame, cfg: ReplayConfig = ReplayConfig()) -> DataFrame:
    """As ``sized_replay``, but each order names the position to reach (``target``); missing, null and NaN ones keep it."""
    return _ordered(episodes, targets, "target", bars, cfg)


def _ordered(episodes: DataFrame, orders: DataFrame, size: str, bars: DataFrame, cfg: ReplayConfig) -> DataFrame:
    own = orders.dropDuplicates(["episode_id", "bar_idx"]).select("episode_id", "bar_idx", F.col(size).cast("double").alias("order"))
    steps = episode_slices(episodes, bars, with_end=True).join(own, ["episode_id", "bar_idx"], "left")
    return _walked(steps.withColumn("action", F.lit(None).cast("int")), cfg, names_position=size == "target")


def positions(replayed: DataFrame) -> DataFrame:
    return replayed.where(~F.col("is_end"))


def trade_ledger(replayed: DataFrame) -> DataFrame:
    """Executed trades and forced closes: ``episode_id, seq, step, type, price, pnl``."""
    return replayed.where(F.col("trade_type").isNotNull()).select(
        "episode_id",
        F.col("trade_seq").alias("seq"),
        "step",
        F.col("trade_type").alias("type"),
        F.col("trade_price").alias("price"),
        F.col("trade_pnl").alias("pnl"),
    )


def episode_stats(replayed: DataFrame) -> DataFrame:
    """One row per replayed episode: trades, realised profit, win rate, costs, reward, final cash."""
    pnl = F.col("trade_pnl")
    with_pnl = F.count(pnl)
    return replayed.groupBy("episode_id", "symbol").agg(
        F.count("trade_type").alias("num_trades"),
        F.coalesce(F.sum(pnl), F.lit(0.0)).alias("total_pnl"),
        F.when(with_pnl > 0, F.count_if(pnl > 0) / with_pnl).otherwise(F.lit(0.0)).alias("win_rate"),
        F.sum("cost").alias("total_transaction_cost"),
        F.coalesce(F.sum("reward"), F.lit(0.0)).alias("total_reward"),
        F.max_by("cash", "step").alias("final_cash"),
    )


def episode_risk(replayed: DataFrame, cfg: ReplayConfig = ReplayConfig()) -> DataFrame:
    """Return, deepest drawdown, volatility, return per unit of risk and time in the market of every episode.

    The account starts with the initial cash, is valued at each step's close
    after the action, and ends with the cash after a forced close. ``sharpe``
    is not annualised and null for an account that never changes.
    """
    steps = Window.partitionBy("episode_id").orderBy("step")  # at most the step limit and an end row
    start = F.lit(float(cfg.initial_cash))
    value = F.when(F.col("is_end"), F.col("cash")).otherwise(F.col("cash") + F.col("position") * F.col("close"))
    s = replayed.withColumn("_value", value).withColumns({
        "_change": F.col("_value") - F.lag("_value").over(steps),
        "_peak": F.greatest(F.max("_value").over(steps.rowsBetween(Window.unboundedPreceding, 0)), start),
    }).withColumn("_change", F.coalesce("_change", F.col("_value") - start))
    spread = F.stddev_samp("_change")
    return s.groupBy("episode_id", "symbol").agg(
        (F.max_by("_value", "step") / start - 1).alias("total_return"),
        F.max(F.col("_peak") - F.col("_value")).alias("max_drawdown"),
        spread.alias("value_std"),
        F.when(spread > 0, F.avg("_change") / spread).alias("sharpe"),
        F.avg(F.when(~F.col("is_end"), (F.col("position") != 0).cast("double"))).alias("exposure"),
    ).where(F.col("exposure").isNotNull())


def evaluation_summary(stats: DataFrame) -> DataFrame:
    """Per symbol: episodes, mean and population std of episode reward, mean trades."""
    return stats.groupBy("symbol").agg(
        F.count("*").alias("n_episodes"),
        F.avg("total_reward").alias("mean_reward"),
        F.coalesce(F.stddev_pop("total_reward"), F.lit(0.0)).alias("std_reward"),
        F.avg("num_trades").cast("double").alias("mean_trades"),
    )


def settings_grid(episodes: DataFrame, actions: DataFrame, bars: DataFrame, costs_bp: list[int], limits: list[int],
                  cfg: ReplayConfig = ReplayConfig()) -> DataFrame:
    """The evaluation of the logged actions under every trading cost (in 10,000ths of the price) and position limit.

    Steps are put together once and walked once for each limit, free of cost. Costs never change what is traded, so each
    rate takes its part of the value traded from the rewards and the final cash.
    """

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        limit = int(pdf["limit"].iloc[0])
        rows = _walk(replace(cfg, max_position=limit, cost_rate=0.0), names_position=False)(pdf)
        value = (rows["quantity"].abs() * rows["close"]).fillna(0.0)
        rows = rows.assign(value=value, step_value=value.where(~rows["is_end"], 0.0), traded=rows["quantity"] != 0)
        found = rows.groupby(["episode_id", "symbol"], as_index=False).agg(
            reward=("reward", "sum"), cash=("cash", "last"), value=("value", "sum"), step_value=("step_value", "sum"), trades=("traded", "sum"))
        return found.assign(limit=limit)[["symbol", "limit", "reward", "cash", "value", "step_value", "trades"]]

    steps = _logged(episodes, actions, bars).withColumn("limit", F.explode(F.array(*map(F.lit, limits))))
    ended = steps.groupBy(F.floor(F.col("episode_id") / TOGETHER), "limit").applyInPandas(
        run, "symbol string, limit int, reward double, cash double, value double, step_value double, trades long")
    ended = ended.withColumn("cost_bp", F.explode(F.array(*map(F.lit, costs_bp))))
    reward = F.col("reward") - F.col("cost_bp") / 10000 * cfg.reward_scale * F.col("step_value")
    profit = F.col("cash") - F.col("cost_bp") / 10000 * F.col("value") - cfg.initial_cash
    rounded = lambda c, name: F.round(c, 8).alias(name)
    return ended.groupBy("symbol", "cost_bp", F.col("limit").alias("max_position")).agg(
        F.count("*").alias("n_episodes"), rounded(F.avg(reward), "mean_reward"), rounded(F.stddev_pop(reward), "std_reward"),
        rounded(F.avg(profit), "mean_profit"), rounded(F.avg("trades"), "mean_trades"))


def unrealized(replayed: DataFrame) -> DataFrame:
    """Unrealised profit and percent return of the open position at each step's close."""
    s = positions(replayed)
    flat = (F.col("position") == 0) | F.col("entry_price").isNull() | (F.col("entry_price") == 0)
    pnl = F.when(flat, F.lit(0.0)).otherwise(F.col("position") * (F.col("close") - F.col("entry_price")))
    pct = F.when(flat, F.lit(0.0)).otherwise(
        (F.col("close") - F.col("entry_price")) / F.col("entry_price") * 100.0 * F.signum(F.col("position"))
    )
    return s.withColumns({"unrealized_pnl": pnl, "return_pct": pct})


def apply_action(states: DataFrame, cfg: ReplayConfig = ReplayConfig()) -> DataFrame:
    """One transition over a table of ``(action, position, cash, price)`` states.

    BUY raises a position below the limit, SELL lowers one above minus the
    limit, each costing ``cost_rate * price``; anything else holds.
    """
    a = F.when(F.col("action").isin(HOLD, BUY, SELL), F.col("action")).otherwise(F.lit(HOLD))
    p, pos, cash = F.col("price"), F.col("position"), F.col("cash")
    buy = (a == BUY) & (pos < cfg.max_position)
    sell = (a == SELL) & (pos > -cfg.max_position)
    cost = F.when(buy | sell, p * cfg.cost_rate).otherwise(F.lit(0.0))
    new_pos = F.when(buy, pos + 1).when(sell, pos - 1).otherwise(pos).cast("int")
    new_cash = F.when(buy, cash - p - cost).when(sell, cash + p - cost).otherwise(cash)
    name = F.element_at(F.create_map(*[x for k, v in ACTION_NAMES.items() for x in (F.lit(k), F.lit(v))]), a)
    return states.withColumns(
        {"action_name": name, "new_position": new_pos, "new_cash": new_cash, "cost": cost}
    ).withColumn("value", F.col("new_cash") + F.col("new_position") * p)


def before_action(replayed: DataFrame, cfg: ReplayConfig = ReplayConfig()) -> DataFrame:
    """Step rows with the account as the step before left it: ``position, cash, entry_price, steps_in_position``.

    ``unrealized_return`` values it at the step's close (sign by side, 0 when flat).
    """
    w = Window.partitionBy("episode_id").orderBy("step")
    start = {"position": 0, "cash": cfg.initial_cash, "entry_price": None, "steps_in_position": 0}
    s = positions(replayed)
    s = s.withColumns({c: F.lag(c, 1, first).over(w) for c, first in start.items()})
    gain = (F.col("close") - F.col("entry_price")) / F.col("entry_price") * F.signum(F.col("position"))
    return s.withColumn("unrealized_return", F.when((F.col("position") != 0) & (F.col("entry_price") != 0), gain).otherwise(F.lit(0.0)))


def observation(replayed: DataFrame, states: DataFrame, cfg: ReplayConfig = ReplayConfig()) -> DataFrame:
    """What the policy sees when it chooses a step's action: market state, then position information.

    ``state ++ [position/max_position, cash/initial_cash - 1, unrealised return
    (sign by side), steps_in_position/100]``, joined on ``(symbol, bar_idx)``. The
    position, cash, entry price and holding time are those before the action, valued at the bar's close.
    """
    extra = F.array(
        (F.col("position") / F.lit(float(max(cfg.max_position, 1)))).cast("double"),
        (F.col("cash") / F.lit(cfg.initial_cash) - 1.0).cast("double"),
        F.col("unrealized_return"),
        (F.col("steps_in_position") / 100.0).cast("double"),
    )
    joined = before_action(replayed, cfg).join(states.select("symbol", "bar_idx", "state"), ["symbol", "bar_idx"])
    return joined.select("episode_id", "step", "symbol", "bar_idx", F.concat("state", extra).alias("observation"))


def policy_steps(replayed: DataFrame, states: DataFrame, bounds: DataFrame, cfg: ReplayConfig = ReplayConfig()) -> DataFrame:
    """Every step as the policy met it: state and account before it acted, then action, reward and, on the last step, how the episode ended.

    ``state`` is null on bars that ``states`` lacks (the warm-up); ``bounds`` come from ``episode_bounds``.
    """
    steps = before_action(replayed, cfg).join(states.select("symbol", "bar_idx", "state"), ["symbol", "bar_idx"], "left")
    steps = steps.join(bounds.select("episode_id", "n_steps", "truncated", "terminated"), "episode_id")
    last = F.col("step") == F.col("n_steps") - 1
    return steps.select(
        "episode_id", "step", "bar_idx", "state", F.col("position").cast("int").alias("position"),
        (F.col("cash") / F.lit(cfg.initial_cash) - 1).alias("cash_ratio"), "unrealized_return",
        (F.col("steps_in_position") / 100).alias("holding"), "action", "reward",
        (last & F.col("truncated")).alias("truncated"), (last & F.col("terminated")).alias("terminated"))


def risk_adjusted_reward(replayed: DataFrame, vol_window: int = 20, vol_coef: float = 0.1,
                         dd_coef: float = 0.1) -> DataFrame:
    """Reward with a volatility and a drawdown penalty, as the design sketches it.

    ``pnl = prev_position * price change``; volatility is the sample std of the
    episode's last ``vol_window`` price changes; ``reward_risk = pnl - cost -
    vol_coef * volatility * |prev_position| - dd_coef * min(pnl, 0)^2``.
    """
    w = Window.partitionBy("episode_id").orderBy("step")
    s = replayed.withColumn("_dp", F.coalesce(F.lead("close").over(w) - F.col("close"), F.lit(0.0)))
    s = positions(s)
    vol = F.coalesce(F.stddev_samp("_dp").over(w.rowsBetween(-(vol_window - 1), 0)), F.lit(0.0))
    pnl = F.col("prev_position") * F.col("_dp")
    return s.select(
        "episode_id",
        "step",
        "reward",
        vol.alias("volatility"),
        (pnl - F.col("cost") - vol_coef * vol * F.abs(F.col("prev_position"))
         - dd_coef * F.pow(F.least(pnl, F.lit(0.0)), 2)).alias("reward_risk"),
    )


def ledger_by_day(replayed: DataFrame, bars: DataFrame) -> DataFrame:
    """Trades, realised profit and costs per symbol and trading day of the bar traded at, forced closes included."""
    days = bars.select("symbol", "bar_idx", F.col("date").alias("trade_date")).dropDuplicates(["symbol", "bar_idx"])
    trades = replayed.where(F.col("trade_type").isNotNull()).groupBy("symbol", "bar_idx").agg(
        F.count("*").alias("n"), F.sum("trade_pnl").alias("pnl"), F.sum("cost").alias("cost"))
    return trades.join(days, ["symbol", "bar_idx"]).groupBy("symbol", "trade_date").agg(
        F.sum("n").alias("num_trades"),
        F.round(F.coalesce(F.sum("pnl"), F.lit(0.0)), 4).alias("realized_pnl"),
        F.sum("cost").alias("total_cost"),
    )
