"""Physical plans: scans read only the columns a query needs, and no plan pairs rows blindly.

These guard the properties that decide cost at scale rather than results:
column pruning at the Parquet scan, one shared exchange for the tick work,
no cartesian or nested-loop joins, and no row-at-a-time Python.
"""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from ticklake.operators.signals import feature_signals
from ticklake.plans import bar_queries as bq
from ticklake.plans import episode_queries as eq
from ticklake.plans import tick_queries as tq


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


@pytest.mark.parametrize(
    "query, columns",
    [
        (bq.returns, {"symbol", "bar_idx", "close"}),
        (bq.volume_ma, {"symbol", "bar_idx", "volume"}),
        (bq.histogram, {"symbol", "bar_idx", "bar_return"}),
        (bq.time_features, {"symbol", "bar_idx", "time_start_us", "session"}),
    ],
)
def test_bar_scans_are_pruned(spark, sf_small, query, columns):
    schemas = _read_schemas(_plan(query(spark, sf_small)))
    assert schemas
    for s in schemas:
        read = {f.split(":")[0] for f in s.split(",")}
        assert read <= columns, read - columns


@pytest.mark.parametrize(
    "query",
    [tq.tick_bars, tq.time_bars, tq.describe, bq.all_features, bq.rank_normalize, eq.replay_positions,
     eq.action_quality, eq.episode_stats],
)
def test_no_blind_pairing_or_row_python(spark, sf_small, query):
    plan = _plan(query(spark, sf_small))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan


def test_tick_work_shares_one_exchange(spark, sf_small):
    df = tq.tick_bars(spark, sf_small)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # The raw file is scanned and validated once; the count branch reuses that exchange.
    assert final.count("FileScan parquet") == 1
    assert "ReusedExchange" in final


def test_filters_reach_the_scan(spark, sf_small):
    plan = _plan(tq.tick_normalize(spark, sf_small))
    assert "PushedFilters: [IsNotNull(time)" in plan


def test_features_take_two_python_passes_and_no_extra_shuffle(spark, sf_small):
    # Without broadcasts (as with large tables) the rows of bars must still be shuffled by block only.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = bq.all_features(spark, sf_small)
        df.collect()
        final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", final)
    assert not [e for e in exchanges if "bar_idx" in e]
    assert len(re.findall(r"FlatMapGroupsIn(?:Arrow|Pandas)", final)) <= 2


def test_time_bars_are_hashed(spark, sf_small):
    assert "SortAggregate" not in _plan(tq.time_bars(spark, sf_small))


@pytest.mark.parametrize("query", [eq.portfolio_replay, tq.market_lead_lag])
def test_market_wide_queries_join_by_key(spark, sf_small, query):
    plan = _plan(query(spark, sf_small))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan


def test_signals_send_bars_once_for_each_feature(spark):
    features, horizons = [f"x{i}" for i in range(5)], (1, 5, 20, 100)
    names = [*features, *[f"future_{h}" for h in horizons]]
    table = spark.range(50).select(F.lit("a").alias("symbol"), *[F.rand(i).alias(c) for i, c in enumerate(names)])
    plan = feature_signals(table, features, horizons)._jdf.queryExecution().optimizedPlan().toString()
    made = [line.count("struct(name, ") for line in plan.splitlines() if "Generate explode" in line]
    assert max(made) == len(features) and "struct(feature, " not in plan
