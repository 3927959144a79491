"""Walk-forward tables against a plain version, and the promise that later bars change no earlier fold."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ticklake.operators.folds import fold_params, walk_forward, with_folds
from ticklake.plans.jobs import walk_forward_job, walk_forward_tables
from ticklake.schema import DEFAULT_STATE_COLUMNS

COLUMNS = ["x", "flat", "gone"]


def _bars(n: int = 60) -> pd.DataFrame:
    rng = np.random.default_rng(3)
    dates = pd.Timestamp("2025-11-20") + pd.to_timedelta(np.arange(n) * 2, "D")
    x = np.where(np.arange(n) % 7 == 3, np.nan, 1e6 + rng.normal(size=n).cumsum())
    long = pd.DataFrame({"symbol": "a", "bar_idx": np.arange(n) + 5, "pos": np.arange(n), "trade_date": dates.date, "close": 1.0, "x": x, "flat": 0.1})
    return pd.concat([long, long.head(8).assign(symbol="b")])  # b has no month with both parts


def _folds(spark, pdf: pd.DataFrame, gap: int) -> pd.DataFrame:
    rows = [tuple(None if v != v else v for v in r) for r in pdf.itertuples(index=False)]
    bars = spark.createDataFrame(rows, "symbol string, bar_idx long, pos long, trade_date date, close double, x double, flat double")
    folded = with_folds(bars.withColumn("gone", F.lit(None).cast("double")), gap)
    out = walk_forward(folded.where("fold is not null or size(trains) > 0"), fold_params(folded, COLUMNS), COLUMNS)
    return out.toPandas().sort_values(["fold", "symbol", "bar_idx"]).reset_index(drop=True)


def test_every_fold_is_normalised_on_its_past_only(spark):
    pdf, gap, want = _bars(), 6, []
    own = pdf[pdf["symbol"] == "a"]
    month = pd.to_datetime(own["trade_date"]).dt.to_period("M")
    for fold in sorted(month.unique()):
        train, test = own[month < fold].iloc[:-gap], own[month == fold]
        if len(train):
            for part, rows in (("train", train), ("test", test)):
                z = ((rows["x"] - train["x"].mean()) / train["x"].std()).clip(-5, 5).fillna(0)
                want += [(fold.start_time.date(), i, part, v) for i, v in zip(rows["bar_idx"], z)]
    got = _folds(spark, pdf, gap)
    assert set(got["symbol"]) == {"a"}
    want = pd.DataFrame(want, columns=["fold", "bar_idx", "part", "z"]).sort_values(["fold", "bar_idx"]).reset_index(drop=True)
    assert got[["fold", "bar_idx", "part"]].equals(want[["fold", "bar_idx", "part"]])
    states = np.stack(got["state"])
    assert np.allclose(states[:, 0], want["z"], atol=1e-7) and np.abs(states[:, 1:]).max() < 1e-12


def test_later_bars_change_no_earlier_fold(spark):
    pdf = _bars()
    later = pd.to_datetime(pdf["trade_date"]) >= "2026-02-01"
    before, after = _folds(spark, pdf, 6), _folds(spark, pdf.assign(x=pdf["x"].where(~later, -9.0)), 6)
    old = lambda df: df[pd.to_datetime(df["fold"]) < "2026-02-01"]
    assert len(old(before)) and len(old(before)) < len(before)
    pd.testing.assert_frame_equal(old(before), old(after))


@pytest.mark.parametrize("folder", ["odd"])
def test_job_writes_whole_folds(spark, data_root, folder):
    got = walk_forward_job(spark, f"{data_root}/{folder}").toPandas()
    assert not got.duplicated(["fold", "symbol", "bar_idx"]).any()
    assert got["state"].map(len).eq(len(DEFAULT_STATE_COLUMNS)).all() and np.abs(np.stack(got["state"])).max() <= 5
    bars = pd.read_parquet(f"{data_root}/{folder}/bar_archive.parquet").drop_duplicates(["symbol", "bar_idx"]).sort_values("bar_idx")
    kept = bars[bars.groupby("symbol").cumcount() >= 100]
    month, want = pd.to_datetime(kept["date"]).dt.to_period("M"), {}
    for (symbol, fold), n in kept.groupby(["symbol", month]).size().items():
        past = int(((kept["symbol"] == symbol) & (month < fold)).sum()) - 100
        if past > 0:
            want |= {(fold.start_time.date(), symbol, "train"): past, (fold.start_time.date(), symbol, "test"): n}
    assert got.groupby(["fold", "symbol", "part"]).size().to_dict() == want


def test_job_takes_an_empty_table(spark, sf_small, tmp_path):
    bars = spark.read.parquet(f"{sf_small}/bar_archive.parquet").limit(0)
    assert walk_forward_tables(spark, bars, str(tmp_path))["fold_rows"] == 0
