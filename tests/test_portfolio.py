"""Trading from one shared account: a case worked by hand, and a plain walk over whole tables."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
import pytest
from frames import assert_frames_match

from ticklake.operators.portfolio import AccountConfig, portfolio
from ticklake.plans.episode_queries import portfolio_replay

DAY = dt.date(2026, 1, 5)
BARS = "symbol string, bar_idx long, trade_date date, time_start_us long, close double"


def test_orders_of_two_symbols_compete_for_the_same_cash(spark):
    bars = [("a", 0, DAY, 10, 100.0), ("b", 0, DAY, 20, 50.0), ("b", 1, DAY, 30, 50.0), ("a", 1, DAY, 40, 110.0), ("b", 2, DAY, 50, 40.0),
            ("c", 0, DAY, 60, 7.0), ("a", 2, DAY + dt.timedelta(1), 10, 10.0)]
    # An earlier episode's action and one that is unknown don't count.
    actions = [(1, "a", 0, 1), (0, "a", 0, 2), (3, "a", 0, 9), (1, "b", 0, 1), (1, "b", 1, 2), (1, "a", 1, 2), (1, "b", 2, 2), (1, "a", 2, 1)]
    found = portfolio(spark.createDataFrame(bars + bars[:1], BARS),
                      spark.createDataFrame(actions, "episode_id long, symbol string, bar_idx long, action int"),
                      AccountConfig(initial_cash=1000.0, most_each=1000.0, cost_rate=0.01))
    rows = {(r["symbol"], (r["trade_date"] - DAY).days): (r["trades"], r["refused"], r["pnl"], round(r["cost"], 6)) for r in found.collect()}
    # a buys 9 at 101, so 91 are left: b buys 1 at 50.5 and sells it at 50. a sells at 110. b then sells 24 short at 40.4, the most
    # that 1000 pays.
    assert rows == {
        ("a", 0): (2, 0, 90.0, round(9 * 1.0 + 9 * 1.1, 6)),
        ("b", 0): (4, 0, 0.0, round(0.5 + 0.5 + 2 * 0.4 * 24, 6)),
        ("c", 0): (0, 0, 0.0, 0.0),
        ("a", 1): (2, 0, 0.0, round(2 * 0.1 * 99, 6)),
    }


def test_orders_without_cash_are_refused(spark):
    bars = [("a", 0, DAY, 10, 100.0), ("b", 0, DAY, 20, 300.0)]
    actions = spark.createDataFrame([(1, "a", 0, 1), (1, "b", 0, 1)], "episode_id long, symbol string, bar_idx long, action int")
    found = portfolio(spark.createDataFrame(bars, BARS), actions, AccountConfig(initial_cash=350.0, most_each=300.0))
    assert {r["symbol"]: (r["trades"], r["refused"]) for r in found.collect()} == {"a": (2, 0), "b": (0, 1)}


def _walk(bars: pd.DataFrame, actions: pd.DataFrame) -> pd.DataFrame:
    known = actions[actions["action"].isin([0, 1, 2])].sort_values("episode_id").drop_duplicates(["symbol", "bar_idx"], keep="last")
    bars = bars.drop_duplicates(["symbol", "bar_idx"]).merge(known[["symbol", "bar_idx", "action"]], "left", ["symbol", "bar_idx"])
    out = []
    for date, day in bars.groupby("date"):
        cash, open_, total = 1e6, {}, {s: [0, 0, 0.0, 0.0] for s in day["symbol"]}
        day = day.sort_values(["time_start_us", "symbol", "bar_idx"])
        last = day.drop_duplicates("symbol", keep="last").assign(action=-1)
        for s, p, a in pd.concat([day, last])[["symbol", "close", "action"]].itertuples(index=False):
            if s in open_ and (a == -1 or (a == 2 and open_[s][0] > 0) or (a == 1 and open_[s][0] < 0)):
                shares, entry = open_.pop(s)
                pnl, cost = shares * (p - entry), abs(shares) * 0.001 * p
                cash += abs(shares) * entry + pnl - cost
                total[s] = [total[s][0] + 1, total[s][1], total[s][2] + pnl, total[s][3] + cost]
            elif s not in open_ and a in (1, 2):
                n = math.floor(min(500_000, cash) / (1.001 * p))
                if n:
                    open_[s] = (n if a == 1 else -n, p)
                    cash -= n * 1.001 * p
                    total[s][3] += n * 0.001 * p
                total[s][0 if n else 1] += 1
        out += [(date, s, *t) for s, t in total.items()]
    return pd.DataFrame(out, columns=["trade_date", "symbol", "trades", "refused", "pnl", "cost"]).round({"pnl": 4})


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_days_equal_a_plain_walk(spark, data_root, folder):
    tables = [pd.read_parquet(f"{data_root}/{folder}/{name}.parquet") for name in ("bar_archive", "actions")]
    assert_frames_match(portfolio_replay(spark, f"{data_root}/{folder}"), _walk(*tables), ["trade_date", "symbol"], atol=2e-4)
