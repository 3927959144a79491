"""Operators checked against brute-force versions on small inputs built here."""

from __future__ import annotations

import random
import statistics
from datetime import date

import numpy as np
import pandas as pd
import pytest
from frames import assert_frames_match
from pyspark.sql import functions as F

from ticklake.operators import features as FT
from ticklake.operators import threshold_bars as TB
from ticklake.operators import ticks as T
from ticklake.functions.blocks import block_bars
from ticklake.functions.ranking import exact_rank
from ticklake.operators.micro import add_trade_sign
from ticklake.operators.replay import ReplayConfig, replay, target_replay, trade_ledger
from ticklake.plans import episode_queries as eq
from ticklake.plans import tick_queries as tq
from ticklake.schema import RAW_TICK_SCHEMA
from ticklake.sources.tables import table


def _raw_ticks(spark, rows):
    """Raw tick rows (made up for the test) in the delivered 12-column layout."""
    full = [
        (d, code, "JP0000000000", "01", "11110", "3050", None, t, s, p, v, tid)
        for d, code, t, s, p, v, tid in rows
    ]
    return spark.createDataFrame(full, RAW_TICK_SCHEMA)


def _random_ticks(seed: int, n: int):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        day = rng.choice(["20260302", "20260303", "20260304"])
        sym = rng.choice(["1301 ", "7203", " 9984\t"])
        hh = rng.choice([9, 10, 13, 14])
        t = f"{hh:02d}{rng.randrange(60):02d}{rng.randrange(60):02d}{rng.randrange(1000000):06d}"
        vol = rng.choice([0, 100, 200, 500, 1000, 3000, 12000])
        rows.append((day, sym, t, "01" if hh < 12 else "02", float(rng.choice([100.0, 100.5, 101.0])), vol,
                     f"{i:010d}"))
    return rows


def test_large_tick_tables_are_dealt_among_more_tasks(spark, monkeypatch):
    raw = _raw_ticks(spark, _random_ticks(9, 900))
    few = T.valid_ticks(raw, counted=True)
    want = tq.tick_numbers(few).collect()
    monkeypatch.setattr(T, "TASK_ROWS", 50)
    many = T.valid_ticks(raw, counted=True)
    assert many.rdd.getNumPartitions() == 18 > few.rdd.getNumPartitions()
    assert sorted(tq.tick_numbers(many).collect()) == sorted(want)


def _walk(ticks: pd.DataFrame, threshold: float) -> pd.Series:
    """The sequential bar counter: add, and on reaching the threshold start the next bar at 0."""
    out = []
    for _, g in ticks.groupby("symbol", sort=False):
        c, b = 0.0, 0
        for m in g["m"]:
            c += m
            if c >= threshold:
                b, c = b + 1, 0.0
            out.append(b)
    return pd.Series(out, index=[i for _, g in ticks.groupby("symbol", sort=False) for i in g.index])


@pytest.mark.parametrize("seed", [1, 2])
def test_volume_bars_equal_sequential_walk(spark, seed):
    raw = _raw_ticks(spark, _random_ticks(seed, 3000))
    ticks = T.valid_ticks(raw)
    threshold = 5000.0
    got = (
        TB.threshold_bar_numbers(ticks, F.col("volume"), threshold)
        .select("symbol", "trade_date", "time_us", "price", "volume", "_bar")
        .toPandas()
    )
    want = ticks.select("symbol", "trade_date", "time_us", "transaction_id", "price", "volume").toPandas()
    want = want.sort_values(["symbol", "trade_date", "time_us", "transaction_id"]).reset_index(drop=True)
    want["m"] = want["volume"].astype(float)
    want["_bar"] = _walk(want, threshold).sort_index()
    key = ["symbol", "trade_date", "time_us", "price", "volume"]
    merged = got.merge(want[key + ["_bar"]], on=key, suffixes=("", "_want"))
    assert len(merged) == len(want) == len(got)
    assert (merged["_bar"] == merged["_bar_want"]).all()


def test_volume_bar_rule_example(spark):
    # Threshold 10000 and volumes 4000, 7000, 5000, 6000 give bars 0, 1, 1, 2.
    rows = [("20260302", "1301", f"0900000000{i:02d}", "01", 100.0, v, f"{i:010d}")
            for i, v in enumerate([4000, 7000, 5000, 6000])]
    ticks = T.valid_ticks(_raw_ticks(spark, rows))
    got = TB.threshold_bar_numbers(ticks, F.col("volume"), 10000).orderBy("time_us").select("_bar").toPandas()
    assert got["_bar"].tolist() == [0, 1, 1, 2]


def test_value_bars_with_exact_fractional_hits(spark):
    # Prices in tenths whose traded values reach the threshold of 3,003 exactly, over several minutes and days.
    rng = random.Random(7)
    rows = [(f"2026030{2 + i // 400}", "1301", f"09{i % 400 // 20:02d}{i % 20:02d}000000", "01", rng.choice([100.1, 200.2, 300.3]), 10, f"{i:010d}")
            for i in range(1200)]
    ticks = T.valid_ticks(_raw_ticks(spark, rows))
    got = TB.threshold_bar_numbers(ticks, F.col("price") * F.col("volume"), 3003).orderBy("trade_date", "time_us").toPandas()
    exact = pd.DataFrame({"symbol": "1301", "m": [round(r[4] * 10) for r in rows]})
    assert len(got) == len(rows)
    assert got["_bar"].tolist() == _walk(exact, 3003).tolist()


def test_groups_cut_by_batches_stay_whole():
    frame = pd.DataFrame({"k": [1] * 7 + [2] * 2 + [3] * 6 + [4], "x": range(16)})
    for size in (1, 2, 3, 5, 16):
        parts = list(TB._whole_groups((frame[i:i + size] for i in range(0, 16, size)), ["k"]))
        assert pd.concat(parts, ignore_index=True).equals(frame)
        assert sum(p["k"].nunique() for p in parts) == 4


def test_blocked_features_equal_single_block(spark, odd_dir):
    bars = table(spark, odd_dir, "bar_archive")
    small = FT.FeatureConfig(block=300, halo=128)
    got = FT.all_features(bars, small).toPandas()
    want = FT.all_features(bars).toPandas()
    assert_frames_match(got[want.columns], want, key=["symbol", "bar_idx"], rtol=1e-9)


def test_features_with_missing_bars_do_not_depend_on_blocks(spark, odd_dir):
    bars = table(spark, odd_dir, "bar_archive").where(F.xxhash64("symbol", "bar_idx") % 3 != 0)
    got = FT.all_features(bars, FT.FeatureConfig(block=512)).toPandas()
    want = FT.all_features(bars).toPandas()
    assert_frames_match(got[want.columns], want, key=["symbol", "bar_idx"], rtol=1e-9)


def test_filter_symbol_ignores_padding(spark):
    rows = [("20260302", c, "090000000000", "01", 100.0, 100, f"{i:010d}")
            for i, c in enumerate(["1301 ", "1301", "\t1301\r\n", " 1301", "7203 "])]
    raw = _raw_ticks(spark, rows)
    assert T.filter_symbols(raw, [" 1301\t"]).count() == 4
    assert T.filter_symbols(raw, ["7203"]).count() == 1
    assert T.filter_symbols(raw, []).count() == 0


def test_scan_limit_counts(spark, sf_small):
    n_rows = table(spark, sf_small, "raw_ticks").count()
    row = tq.scan_limit(spark, sf_small, 1000).first()
    assert (row["rows_read"], row["rows_kept"]) == (min(1000, n_rows), min(1000, n_rows))
    code = tq.busiest_codes(table(spark, sf_small, "raw_ticks"), 1)[0]
    row = tq.scan_limit(spark, sf_small, 1000, code).first()
    assert row["rows_read"] == min(1000, n_rows) and 0 <= row["rows_kept"] <= row["rows_read"]


def test_quarantine_reasons_in_rule_order(spark):
    rows = [
        ("20260230", "1301", "090000000000", "01", -1.0, -5, "0000000001"),  # no such day
        ("20260302", "1301", "90000000000", "01", -1.0, 100, "0000000002"),  # lost leading zero
        ("20260302", "1301", "096000000000", "01", 100.0, 100, "0000000003"),  # minute 60
        ("20260302", "1301", "090000000000", "01", 0.0, 100, "0000000004"),
        ("20260302", "1301", "090000000000", "01", None, 100, "0000000005"),
        ("20260302", "1301", "090000000000", "01", 100.0, None, "0000000006"),
        ("20260302", "1301", "090000000000", "01", 100.0, 0, "0000000007"),
    ]
    got = T.quarantine(_raw_ticks(spark, rows)).orderBy("transaction_id").select("reason").toPandas()
    assert got["reason"].tolist() == ["bad_date", "bad_time", "bad_time", "bad_price", "bad_price", "bad_volume"]


def test_random_episode_starts(spark, sf_mid):
    a = eq.random_episode_starts(spark, sf_mid, seed=7).toPandas()
    b = eq.random_episode_starts(spark, sf_mid, seed=7).toPandas()
    assert_frames_match(a, b, key=["symbol", "draw"])
    sizes = table(spark, sf_mid, "bar_archive").dropDuplicates(["symbol", "bar_idx"]).groupBy("symbol").count()
    for row in sizes.collect():
        s = a[a["symbol"] == row["symbol"]]["start_idx"].to_numpy()
        n = row["count"]
        assert len(s) == 1000
        hi = n - 101
        if hi > 0:
            assert s.min() >= 0 and s.max() < hi
        else:
            assert (s == 0).all()
        if n > 1101:
            assert abs(s.mean() - (n - 102) / 2) <= 0.1 * (n - 102) / 2
            counts = np.histogram(s, bins=4, range=(0, hi))[0]
            assert ((counts >= 150) & (counts <= 350)).all()


def _episode_tables(spark, closes, actions):
    bars = spark.createDataFrame(
        [("1301", i, float(c), date(2026, 3, 2)) for i, c in enumerate(closes)], "symbol string, bar_idx long, close double, date date"
    )
    episodes = spark.createDataFrame([(1, "1301", 0, 100)], "episode_id long, symbol string, start_idx long, max_steps int")
    acts = spark.createDataFrame([(1, "1301", i, a) for i, a in enumerate(actions)],
                                 "episode_id long, symbol string, bar_idx long, action int")
    return episodes, acts, bars


def test_ledger_modes(spark):
    # BUY at 10, SELL at 11 (closes the long), SELL at 12 (opens a short), BUY at 13 (covers).
    episodes, acts, bars = _episode_tables(spark, [10, 11, 12, 13, 14], [1, 2, 2, 1, 0])
    full = trade_ledger(replay(episodes, acts, bars)).orderBy("seq").toPandas()
    assert full["type"].tolist() == ["BUY", "SELL", "SELL", "BUY"]
    assert full["pnl"].tolist()[1] == pytest.approx(1.0)
    assert full["pnl"].tolist()[3] == pytest.approx(-1.0)
    ref_cfg = ReplayConfig(entry="legacy", ledger="legacy")
    ref = replay(episodes, acts, bars, ref_cfg)
    steps = ref.where(~F.col("is_end")).orderBy("step").toPandas()
    # The short's entry is averaged with the entry left from the closed long.
    assert steps["entry_price"].tolist()[2] == pytest.approx(11.0)
    ref_ledger = trade_ledger(ref).orderBy("seq").toPandas()
    assert pd.isna(ref_ledger["pnl"].tolist()[3])


def test_forced_close_at_episode_end(spark):
    episodes, acts, bars = _episode_tables(spark, [10, 11, 12, 13], [1, 0, 0, 0])
    ledger = trade_ledger(replay(episodes, acts, bars)).orderBy("seq").toPandas()
    # Three steps (n - 1 - start), then the long is closed at the last bar's close.
    assert ledger["type"].tolist() == ["BUY", "CLOSE_LONG"]
    assert ledger["step"].tolist() == [0, 3]
    assert ledger["pnl"].tolist()[1] == pytest.approx(3.0)


def test_two_units_close_at_their_average_cost(spark):
    episodes, acts, bars = _episode_tables(spark, [10, 20, 40, 40], [1, 1, 0, 0])
    ledger = trade_ledger(replay(episodes, acts, bars, ReplayConfig(max_position=2))).orderBy("seq").toPandas()
    assert ledger["type"].tolist() == ["BUY", "BUY", "CLOSE_LONG"]
    assert ledger["pnl"].tolist()[2] == pytest.approx(50.0)


def test_targets_trade_the_difference_at_average_cost(spark):
    episodes, _, bars = _episode_tables(spark, [10, 20, 40, 30, 30, 30], [])
    targets = spark.createDataFrame(
        [(1, 0, 0.5), (1, 1, 1.5), (1, 1, 1.5), (1, 2, 0.25), (1, 3, -1.0), (1, 4, None)], "episode_id long, bar_idx long, target double")
    rows = target_replay(episodes, targets, bars).orderBy("step").toPandas()
    assert rows["quantity"].tolist() == [0.5, 0.5, -0.75, -1.25, 0.0, 1.0]
    assert rows["entry_price"].tolist()[:5] == [10.0, 15.0, 15.0, 30.0, 30.0]
    assert rows["trade_pnl"].fillna(0).tolist() == pytest.approx([0, 0, 0.75 * 25, 0.25 * 15, 0, 0])
    assert rows["cash"].iloc[-1] == pytest.approx(1_000_000 + rows["trade_pnl"].sum() - rows["cost"].sum())


def test_daily_ledger_adds_up_to_the_episode_statistics(spark, sf_small):
    days = eq.ledger_by_day(spark, sf_small).groupBy("symbol").sum().toPandas().set_index("symbol").sort_index()
    stats = eq.episode_stats(spark, sf_small).where("num_trades > 0").groupBy("symbol").sum().toPandas().set_index("symbol").sort_index()
    assert days["sum(num_trades)"].tolist() == stats["sum(num_trades)"].tolist()
    assert days["sum(realized_pnl)"].to_numpy() == pytest.approx(stats["sum(total_pnl)"].to_numpy(), abs=0.01)
    assert days["sum(total_cost)"].to_numpy() == pytest.approx(stats["sum(total_transaction_cost)"].to_numpy())


def test_trade_sign_is_carried_over_missing_bars(spark):
    closes = [(i, 11.0 if i else 10.0) for i in range(700) if i not in (172, 173, 472)]
    bars = spark.createDataFrame([("1301", i, c) for i, c in closes], "symbol string, bar_idx long, close double")
    signs = add_trade_sign(block_bars(bars, 300, 128), 300, 128).where("not _halo").orderBy("bar_idx").toPandas()
    assert signs["trade_sign"].tolist() == [0] + [1] * (len(closes) - 1)


def test_ranks_with_many_equal_values_and_nulls(spark):
    values = [0.0] * 400 + [None] * 100 + [float(i % 37) - 18 for i in range(300)] + [1e12]
    frame = pd.DataFrame({"symbol": ["A"] * len(values) + ["B"], "id": range(len(values) + 1), "x": values + [5.0]})
    rows = spark.createDataFrame([tuple(None if c != c else c for c in r) for r in frame.itertuples(index=False)],
                                 "symbol string, id long, x double")
    got = exact_rank(rows, "symbol", "x", buckets=8).toPandas().set_index("id").sort_index()
    want = frame.set_index("id").groupby("symbol")["x"].rank(method="min")
    assert len(got) == len(frame)
    assert got["_rank"].astype(float).equals(want.rename("_rank"))
    assert (got["_n"].dropna() == frame.groupby("symbol")["x"].transform("count")[got["_n"].notna().to_numpy()].to_numpy()).all()


def test_summaries_of_threshold_bars_are_dealt_like_their_ticks(spark, sf_small):
    ticks = T.valid_ticks(spark.read.parquet(f"{sf_small}/raw_ticks.parquet"))
    plan = TB.volume_bars(ticks, 50_000, tasks=13)._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [symbol#" in plan and plan.count(", 13") >= 3
