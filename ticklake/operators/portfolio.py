"""Day trading of many symbols from one shared cash account."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.schema import BUY, HOLD, SELL

KEY = ["symbol", "bar_idx"]


@dataclass(frozen=True)
class AccountConfig:
    """Cash at the start of each day, the most that one position may take of it, and the cost as a share of the price."""

    initial_cash: float = 1_000_000.0
    most_each: float = 500_000.0
    cost_rate: float = 0.001


@dataclass
class _Holding:
    shares: int = 0  # below zero: sold short
    entry: float = 0.0
    trades: int = 0
    refused: int = 0
    pnl: float = 0.0
    cost: float = 0.0


@dataclass
class _Account:
    """One day's account. ``held`` has an entry for each symbol traded that day."""

    cfg: AccountConfig
    cash: float = 0.0
    held: dict[str, _Holding] = field(default_factory=dict)

    def open(self, own: _Holding, price: float, side: int) -> None:
        each = (1 + self.cfg.cost_rate) * price
        shares = int(min(self.cfg.most_each, self.cash) // each) if each > 0 else 0
        if shares < 1:
            own.refused += 1
            return
        self.cash -= shares * each
        own.shares, own.entry = side * shares, price
        own.trades += 1
        own.cost += shares * self.cfg.cost_rate * price

    def close(self, own: _Holding, price: float) -> None:
        pnl, cost = own.shares * (price - own.entry), abs(own.shares) * self.cfg.cost_rate * price
        self.cash += abs(own.shares) * own.entry + pnl - cost
        own.shares = 0
        own.trades += 1
        own.pnl += pnl
        own.cost += cost


def _traded(cfg: AccountConfig) -> Callable:
    """Walks days of orders, each followed by the day's last close of every symbol (``action`` null)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        day, account = None, None
        for batch in batches:
            ended = []
            for date, symbol, price, action in zip(*(c.to_pylist() for c in batch.columns)):
                if date != day:
                    day, account = date, _Account(cfg, cfg.initial_cash)
                own = account.held.setdefault(symbol, _Holding())
                side = {BUY: 1, SELL: -1}.get(action, 0)
                if own.shares * side < 0 or (action is None and own.shares):
                    account.close(own, price)
                elif side and not own.shares:
                    account.open(own, price, side)
                if action is None:
                    ended.append((date, symbol, own.trades, own.refused, round(own.pnl, 4), own.cost))
            columns = zip(*ended) if ended else [()] * 6
            types = [pa.date32(), pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=["trade_date", "symbol", "trades", "refused", "pnl", "cost"])

    return run


def latest_actions(actions: DataFrame) -> DataFrame:
    """``symbol, bar_idx, action``: of several episodes that log a known action for a bar, the one with the greatest id counts."""
    known = actions.where(F.col("action").isin(HOLD, BUY, SELL))
    return known.groupBy(*KEY).agg(F.max_by("action", "episode_id").alias("action"))


def portfolio(bars: DataFrame, actions: DataFrame, cfg: AccountConfig = AccountConfig()) -> DataFrame:
    """What each symbol's trades bring on each day when all orders draw on one account.

    ``bars`` has ``symbol, bar_idx, trade_date, time_start_us, close``. Every day starts with the initial cash and without
    positions. A BUY or SELL opens a position in its direction with as many whole shares as the cash, or the most that one
    position may take, pays with cost; if that is none, the order is refused. The opposite order closes it. What is open
    at the end closes at the symbol's last close of the day.

    Only orders and last closes are shuffled. A day is one sequence, since each order depends on the cash that earlier ones
    left, so it is walked by one task: sorted on disk where needed, with one holding for each symbol in memory.
    """
    bars = bars.dropDuplicates(KEY)
    orders = bars.join(latest_actions(actions).where(F.col("action") != HOLD), KEY)
    last = bars.groupBy("trade_date", "symbol").agg(F.max_by("close", F.struct("time_start_us", "bar_idx")).alias("close"))
    ends = last.withColumns({"action": F.lit(None).cast("int"), "time_start_us": F.lit(None).cast("long"), "bar_idx": F.lit(None).cast("long")})
    rows = orders.select("trade_date", "symbol", "close", F.col("action").cast("int").alias("action"), "time_start_us", "bar_idx").unionByName(ends)
    days = rows.repartition("trade_date").sortWithinPartitions("trade_date", F.asc_nulls_last("time_start_us"), "symbol", "bar_idx")
    return days.select("trade_date", "symbol", "close", "action").mapInArrow(
        _traded(cfg), "trade_date date, symbol string, trades long, refused long, pnl double, cost double")
