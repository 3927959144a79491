"""Profiles over the latest days against plain ones over all their ticks."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ticklake.operators.day_profiles import recent_profiles
from ticklake.operators.ticks import normalize_ticks
from ticklake.plans.jobs import profile_new_days, recent_days_profile


def _check(got: pd.DataFrame, ticks: pd.DataFrame) -> None:
    days = ticks.groupby(["symbol", "trade_date"])
    assert len(got) == 2 * days.ngroups and not got.duplicated(["symbol", "trade_date", "column"]).any()
    for row in got.itertuples():
        own = ticks[(ticks["symbol"] == row.symbol) & (ticks["trade_date"] <= row.trade_date)]
        latest = sorted(own["trade_date"].unique())[-5:]
        x = np.sort(own.loc[own["trade_date"].isin(latest), row.column].to_numpy(float))
        n, apart = len(x), x - x.mean()
        assert (row.n_days, row.n, row.min, row.max) == (len(latest), n, x[0], x[-1])
        assert np.isclose(row.mean, x.mean())
        assert np.isclose(row.std, x.std(ddof=1)) if n > 1 else np.isnan(row.std)
        if x[0] < x[-1]:
            assert np.isclose(row.skewness, (apart**3).mean() / x.var() ** 1.5, atol=2e-6)
            assert np.isclose(row.kurtosis, (apart**4).mean() / x.var() ** 2 - 3, atol=2e-6)
        else:
            assert np.isnan(row.skewness) and np.isnan(row.kurtosis)
        for q, v in ((0.01, row.p01), (0.5, row.p50), (0.99, row.p99)):
            assert v in x and (x < v).sum() <= (q + 0.01) * n and (x <= v).sum() >= (q - 0.01) * n


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_recent_days_equal_plain_profiles(spark, data_root, folder):
    ticks = normalize_ticks(spark.read.parquet(f"{data_root}/{folder}/raw_ticks.parquet")).toPandas()
    _check(recent_days_profile(spark, f"{data_root}/{folder}").toPandas(), ticks)


def test_further_runs_read_new_days_only(spark, sf_small, tmp_path):
    raw = spark.read.parquet(f"{sf_small}/raw_ticks.parquet")
    day = sorted(r[0] for r in raw.select("date").distinct().collect() if r[0] and r[0].isdigit())[3]
    later = profile_new_days(spark, raw.where(F.col("date") >= day), str(tmp_path)).count()
    # Stored days come back altered: their profiles stay, since these ticks aren't read again.
    changed = raw.withColumn("price", F.when(F.col("date") >= day, 1.0).otherwise(F.col("price")))
    stored = profile_new_days(spark, changed, str(tmp_path))
    assert stored.count() > later
    _check(recent_profiles(stored).toPandas(), normalize_ticks(raw).toPandas())
