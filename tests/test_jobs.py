"""Batch jobs: reports, reruns that replace, schema checks, the command line."""

from __future__ import annotations

import json

import numpy as np
import pytest
from frames import assert_frames_match, duck
from pyspark.sql import functions as F

from ticklake.operators import ticks as T
from ticklake.plans import jobs
from ticklake.plans.oracle import oracle_queries
from ticklake.schema import DEFAULT_STATE_COLUMNS, RAW_TICK_HEADERS
from ticklake.sources.tables import read_raw_ticks, read_tick_csv, table, write_partitioned


def test_ingest_reports_every_row(spark, sf_small, tmp_path):
    raw = table(spark, sf_small, "raw_ticks")
    report = jobs.ingest_ticks(spark, raw, str(tmp_path / "out"))
    assert report["rows_read"] == raw.count()
    assert report["ticks_written"] == T.valid_ticks(raw).count()
    assert report["rows_quarantined"] == T.quarantine(raw).count()
    # Valid rows (copies included) plus quarantined rows account for every input row.
    valid_rows = raw.count() - report["rows_quarantined"]
    assert valid_rows >= report["ticks_written"]


def test_late_rows_join_the_stored_day(spark, sf_small, tmp_path):
    raw = table(spark, sf_small, "raw_ticks")
    first, second = [r.date for r in T.valid_ticks(raw).selectExpr("date_format(trade_date, 'yyyyMMdd') date").distinct().orderBy("date").limit(2).collect()]
    day = raw.where(f"date = '{first}'").withColumn("late", F.col("transaction_id") % 50 == 0)
    early, late = day.where("not late").drop("late"), day.where("late").drop("late").union(raw.where(f"date = '{second}'"))
    out = str(tmp_path / "out")
    reports = [jobs.ingest_ticks(spark, d, out) for d in (early, late, late)]
    columns = jobs.INGEST_COLUMNS
    stored = spark.read.schema(reports[0]["_schema"]).parquet(f"{out}/ticks").select(*columns)
    wanted = T.valid_ticks(raw.where(f"date in ('{first}', '{second}')")).select(*columns)
    assert stored.count() == wanted.count() and stored.exceptAll(wanted).isEmpty()
    assert reports[1]["ticks_written"] == reports[2]["ticks_written"] == T.valid_ticks(late).count()
    bad = reports[0]["rows_quarantined"] + reports[1]["rows_quarantined"]
    assert spark.read.schema(T.quarantine(raw).schema).parquet(f"{out}/quarantine").count() == bad


def test_ingest_rejects_other_types(spark, sf_small, tmp_path):
    raw = table(spark, sf_small, "raw_ticks")
    with pytest.raises(ValueError):
        jobs.ingest_ticks(spark, raw.withColumn("price", F.col("price").cast("string")), str(tmp_path / "out"))


def test_ingest_rejects_other_columns(spark, sf_small, tmp_path):
    raw = table(spark, sf_small, "raw_ticks").withColumnRenamed("price", "px")
    with pytest.raises(ValueError):
        jobs.ingest_ticks(spark, raw, str(tmp_path / "out"))


def test_tick_bar_job_rerun_replaces(spark, sf_small, tmp_path):
    raw = table(spark, sf_small, "raw_ticks")
    out = str(tmp_path / "bars")
    first = jobs.tick_bar_job(spark, raw, out)
    second = jobs.tick_bar_job(spark, raw, out)
    assert first["bars_out"] == second["bars_out"]
    assert second["ticks_in"] == T.valid_ticks(raw).count()


def test_csv_with_wrong_header_fails(spark, tmp_path):
    path = tmp_path / "ticks.csv"
    # Made-up tick file whose header names a column the layout does not have.
    path.write_text("date,code,isin,exch,cls,ind,flag,time,session,price,volume,tid\n"
                    "20260302,1301 ,JP0000000000,01,11110,3050,,090000000000,01,100.0,100,0000000001\n")
    with pytest.raises(Exception):
        read_tick_csv(spark, str(path)).collect()


def test_csv_with_delivered_header_reads(spark, tmp_path):
    path = tmp_path / "ticks.csv"
    # Made-up tick file in the delivered layout.
    path.write_text(",".join(RAW_TICK_HEADERS) + "\n"
                    "20260302,01230 ,JP0000000000,01,11110,3050,,090000000000,01,100.0,100,0000000001\n")
    df = read_raw_ticks(spark, str(path), "csv")
    row = df.first()
    assert row["issue_code"] == "01230 " and row["time"] == "090000000000" and row["volume"] == 100


def test_csv_with_unreadable_numbers_sets_rows_aside(spark, tmp_path):
    path = tmp_path / "ticks.csv"
    # Made-up tick file: the second price and the third volume are deliberately no numbers.
    lines = [f"20260302,1301,JP0000000000,01,11110,3050,,090000000000,01,{p},{v},000000000{i}"
             for i, (p, v) in enumerate([("100.5", "100"), ("1O0.5", "100"), ("100.5", "many")])]
    path.write_text("\n".join([",".join(RAW_TICK_HEADERS), *lines]) + "\n")
    out = str(tmp_path / "out")
    report = jobs.ingest_ticks(spark, read_raw_ticks(spark, str(path), "csv"), out)
    assert (report["rows_read"], report["ticks_written"], report["rows_quarantined"]) == (3, 1, 2)
    bad = spark.read.parquet(f"{out}/quarantine").orderBy("transaction_id").collect()
    assert [r["reason"] for r in bad] == ["bad_price", "bad_volume"]


def test_row_cap_is_taken_once(spark, sf_small, tmp_path, capsys):
    out = str(tmp_path / "capped")
    jobs.main(["ingest", "--ticks", f"{sf_small}/raw_ticks.parquet", "--out", out, "--n-rows", "500"])
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert report["rows_read"] == 500
    assert spark.read.parquet(f"{out}/ticks").count() == report["ticks_written"]


def test_command_line_ingest_with_symbols(spark, sf_small, tmp_path, capsys):
    raw = table(spark, sf_small, "raw_ticks")
    code = T.with_symbol(raw).groupBy("symbol").count().orderBy("count", ascending=False).first()["symbol"]
    jobs.main(["ingest", "--ticks", f"{sf_small}/raw_ticks.parquet", "--out", str(tmp_path / "cli"),
               "--symbols", f" {code}"])
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert report["ticks_written"] == T.valid_ticks(T.filter_symbols(raw, [code]).drop("symbol")).count()


def test_backtest_tables_match_reference_sql(spark, sf_small, tmp_path):
    bars = table(spark, sf_small, "bar_archive").select("symbol", "bar_idx", "close")
    out = str(tmp_path / "out")
    report = jobs.backtest(spark, table(spark, sf_small, "episodes"), table(spark, sf_small, "actions"), bars, out)
    for written, statement in (("ledger", "trade_ledger"), ("episode_stats", "episode_stats"), ("summary", "evaluation_summary")):
        want = duck(sf_small, oracle_queries()[statement])
        assert report[written] == len(want)
        assert_frames_match(spark.read.parquet(f"{out}/{written}").select(*want.columns), want)


def test_prepare_writes_bars_and_scaled_states(spark, sf_small, tmp_path):
    out, warmup = str(tmp_path / "out"), 1
    report = jobs.prepare(spark, table(spark, sf_small, "raw_ticks"), out, warmup=warmup)
    typed = lambda df: df.withColumn("symbol", F.col("symbol").cast("string"))
    want = duck(sf_small, oracle_queries()["tick_bars"])[jobs.JOB_BAR_COLUMNS]
    assert report["bars"] == report["feature_rows"] == len(want)
    assert_frames_match(typed(spark.read.parquet(f"{out}/bars")).select(*want.columns), want)
    features = typed(spark.read.parquet(f"{out}/features")).where(F.col("bar_idx") >= warmup).toPandas().sort_values(["symbol", "bar_idx"])
    states = typed(spark.read.parquet(f"{out}/state")).toPandas().sort_values(["symbol", "bar_idx"])
    assert len(states) == len(features) == report["state_rows"] > 0
    got = np.stack(states["state"].tolist())
    assert got.shape[1] == len(DEFAULT_STATE_COLUMNS)
    for i, c in enumerate(DEFAULT_STATE_COLUMNS):
        groups = features.groupby("symbol")[c]
        spread = groups.transform("std")
        scaled = (features[c] - groups.transform("mean")) / spread
        sure = (spread > 1e-9).to_numpy()
        assert np.allclose(got[sure, i], scaled.clip(-5, 5).fillna(0)[sure], atol=1e-6), c


def test_partitioned_writes_make_few_files(spark, sf_small, tmp_path):
    bars = table(spark, sf_small, "bar_archive").repartition(8)
    write_partitioned(bars, str(tmp_path / "bars"), ["symbol"])
    assert len(list((tmp_path / "bars").glob("symbol=*/*.parquet"))) == bars.select("symbol").distinct().count()


def test_bars_after_warmup_stay_where_they_are_stored(spark, tmp_path):
    rows = [(s, i, float(i)) for s, n in (("1301", 6), ("7203", 2)) for i in range(n)]
    for name, more in (("unique", []), ("repeated", [("1301", 5, 50.0), ("1301", 0, 0.0)])):
        spark.createDataFrame(rows + more, "symbol string, bar_idx long, close double").write.parquet(str(tmp_path / name))
        kept = jobs.after_warmup(spark, spark.read.parquet(str(tmp_path / name)), 3)
        assert sorted((r["symbol"], r["bar_idx"]) for r in kept.collect()) == [("1301", 3), ("1301", 4), ("1301", 5)]
        if name == "unique":
            plan = kept.select("close")._jdf.queryExecution().optimizedPlan().toString()
            assert "dropDuplicates" not in plan and "first(close" not in plan
