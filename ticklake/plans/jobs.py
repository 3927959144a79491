"""Batch jobs: ingest, tick bars, training tables, back-test, stores.

Every job writes its tables under an output folder and reports row counts;
the ``*_query`` wrappers run a job over the tables of a data folder into a
fresh folder under the session's checkpoint location and return the main
table read back. Run from the command line with ``python -m ticklake.plans.jobs``.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.ranking import bar_positions
from ticklake.operators import bars as B
from ticklake.operators import features as FT
from ticklake.operators import normalize as N
from ticklake.operators import policy as PL
from ticklake.operators import replay as R
from ticklake.operators import ticks as T
from ticklake.operators.day_profiles import day_profiles, recent_profiles
from ticklake.operators.folds import fold_params, walk_forward, with_folds
from ticklake.operators.signals import future_returns
from ticklake.schema import DEFAULT_STATE_COLUMNS
from ticklake.session import DEFAULT_CONF, scratch_path
from ticklake.sources.store import merge_into, store_exists
from ticklake.sources.tables import read_partitioned, read_raw_ticks, table, write_partitioned

INGEST_COLUMNS = [
    "symbol", "trade_date", "transaction_id", "time_us", "session_int", "price", "volume", "isin_code",
    "exchange_code", "issue_classification", "industry_code", "supervision_flag",
]
JOB_BAR_COLUMNS = [
    "symbol", "bar_idx", "open", "high", "low", "close", "volume", "tick_count", "date", "time_start_us",
    "time_end_us", "session", "vwap", "bar_return", "duration_us", "dollar_volume",
]


def _count(spark: SparkSession, path: str, schema=None) -> int:
    """Rows of a written table; a partitioned table with no rows has no files, so pass its schema."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path).count()


def _capped(spark: SparkSession, raw: DataFrame, n: int) -> DataFrame:
    """At most ``n`` rows, written once: a limit evaluated anew by each reader could pick other rows."""
    path = f"{scratch_path(spark, 'capped')}/ticks"
    raw.limit(n).write.parquet(path)
    return spark.read.parquet(path)


def ingest_ticks(spark: SparkSession, raw: DataFrame, out_dir: str) -> dict:
    """Adds a delivery's valid distinct ticks to ``{out_dir}/ticks`` (partitioned by trade_date).

    Stored ticks stay: a late row of an earlier day joins that day, and a tick
    delivered again counts once. Bad rows go with their reason to a folder of
    ``{out_dir}/quarantine`` named for the delivery's content, so delivering the
    same rows again replaces them. Returns this delivery's rows read, distinct
    ticks and quarantined rows.
    """
    T.check_raw_columns(raw)
    delivered = f"{scratch_path(spark, 'delivery')}/ticks"
    T.valid_ticks(raw).select(*INGEST_COLUMNS).write.parquet(delivered)
    ticks = spark.read.parquet(delivered)
    if store_exists(spark, f"{out_dir}/ticks"):
        merge_into(spark, f"{out_dir}/ticks", ticks, INGEST_COLUMNS, ["trade_date"], prefer_incoming=False)
    else:
        write_partitioned(ticks, f"{out_dir}/ticks", ["trade_date"])
    rows, code = raw.agg(F.count("*"), F.sum(F.xxhash64(*raw.columns).cast("decimal(38,0)"))).first()
    bad = T.quarantine(raw)
    path = f"{out_dir}/quarantine/delivery={rows}_{code or 0}"
    bad.write.mode("overwrite").parquet(path)
    return {"rows_read": rows, "ticks_written": ticks.count(), "rows_quarantined": _count(spark, path, bad.schema),
            "_schema": ticks.schema}


def tick_bar_job(spark: SparkSession, raw: DataFrame, out_dir: str, bar_size: int = 100) -> dict:
    """Tick bars written per symbol to ``{out_dir}/bars``; a rerun replaces a symbol's bars. Reports this run's ticks and bars."""
    run = Observation()
    bars = B.tick_bars(T.valid_ticks(raw, counted=True), bar_size).select(*JOB_BAR_COLUMNS).observe(
        run, F.coalesce(F.sum("tick_count"), F.lit(0)).alias("ticks_in"), F.count(F.lit(1)).alias("bars_out"))
    schema = write_partitioned(bars, f"{out_dir}/bars", ["symbol"])
    return {**run.get, "_schema": schema}


def after_warmup(spark: SparkSession, stored: DataFrame, warmup: int) -> DataFrame:
    """A stored bar table without each symbol's first ``warmup`` bars, with one row a bar. Only rows of repeated bars are exchanged."""
    keys = ["symbol", "bar_idx"]
    path = f"{scratch_path(spark, 'bar-counts')}/counts"
    stored.groupBy(*keys).agg(F.count("*").alias("n")).write.parquet(path)
    counts = spark.read.parquet(path)
    firsts = FT.warmup_skip(counts.select(*keys), warmup).groupBy("symbol").agg(F.min("bar_idx").alias("_first"))
    kept = stored.join(F.broadcast(firsts), "symbol").where("bar_idx >= _first").drop("_first")  # one row a symbol
    repeated = counts.where("n > 1").select(*keys)
    if repeated.isEmpty():
        return kept
    one_each = kept.join(repeated, keys, "left_semi").dropDuplicates(keys).hint("rebalance", F.col("symbol"))
    return kept.join(repeated, keys, "left_anti").unionByName(one_each)


def training_tables(spark: SparkSession, bars: DataFrame, out_dir: str, warmup: int = 100,
                    cfg: FT.FeatureConfig = FT.FeatureConfig()) -> dict:
    """Bars to the feature table and the state table (default 27 columns, after warm-up)."""
    feats = FT.all_features(bars, cfg)
    # Features come in whole blocks of a symbol's bars, and the states in the files of these.
    schema = write_partitioned(feats, f"{out_dir}/features", ["symbol"], together=True)
    stored = read_partitioned(spark, f"{out_dir}/features", schema)
    state = N.state_vector(after_warmup(spark, stored, warmup), list(DEFAULT_STATE_COLUMNS))
    state_schema = write_partitioned(state.select("symbol", "bar_idx", "close", "state"), f"{out_dir}/state", ["symbol"], together=True)
    return {"feature_rows": stored.count(), "state_rows": _count(spark, f"{out_dir}/state", state_schema),
            "_schema": state_schema}


def _kept_features(spark: SparkSession, bars: DataFrame, warmup: int, cfg: FT.FeatureConfig) -> DataFrame:
    """The state features of all bars after warm-up, with their day, close and place (``pos``), stored for several readers."""
    places = bar_positions(bars.select("symbol", "bar_idx").distinct()).where(F.col("pos") >= warmup)
    kept = FT.all_features(bars, cfg).join(places.withColumn("pos", F.col("pos") - warmup), ["symbol", "bar_idx"])
    path = f"{scratch_path(spark, 'kept-features')}/features"
    kept.select("symbol", "bar_idx", "pos", F.col("date").cast("date").alias("trade_date"), "close", *DEFAULT_STATE_COLUMNS).write.parquet(path)
    return spark.read.parquet(path)


def walk_forward_tables(spark: SparkSession, bars: DataFrame, out_dir: str, warmup: int = 100, gap: int = 100,
                        cfg: FT.FeatureConfig = FT.FeatureConfig()) -> dict:
    """Training and test states of every month (``{out_dir}/folds``, partitioned by ``fold``), normalised on its past only, and
    the parameters of each (``{out_dir}/fold_params``)."""
    columns = list(DEFAULT_STATE_COLUMNS)
    folded = with_folds(_kept_features(spark, bars, warmup, cfg), gap)
    params_schema = write_partitioned(fold_params(folded, columns), f"{out_dir}/fold_params", ["fold"])
    params = read_partitioned(spark, f"{out_dir}/fold_params", params_schema)
    schema = write_partitioned(walk_forward(folded.where("fold is not null or size(trains) > 0"), params, columns), f"{out_dir}/folds", ["fold"])
    return {"fold_rows": _count(spark, f"{out_dir}/folds", schema), "_schema": schema}


def train_policy(spark: SparkSession, bars: DataFrame, out_dir: str, learn_before: str, warmup: int = 100,
                 cfg: FT.FeatureConfig = FT.FeatureConfig()) -> dict:
    """Learns a policy from the bars dated before ``learn_before``, stores it in ``{out_dir}/policy`` (no row if it never
    trades), and trades the later ones with the stored policy (``{out_dir}/trades``)."""
    columns = list(DEFAULT_STATE_COLUMNS)
    kept = _kept_features(spark, bars, warmup, cfg)
    early = F.col("trade_date") < F.lit(learn_before).cast("date")
    policy = PL.learned(kept.where(early), columns)
    spark.createDataFrame([policy] if policy else [], PL.POLICY).write.mode("overwrite").parquet(f"{out_dir}/policy")
    stored = spark.read.schema(PL.POLICY).parquet(f"{out_dir}/policy").first()
    later = kept.where(~early)
    later = later.join(future_returns(later, (1,)), ["symbol", "bar_idx"]).where("future_1 is not null")  # all but the last bars
    PL.trade(later, stored and stored.asDict(), columns).write.mode("overwrite").parquet(f"{out_dir}/trades")
    return {"trades": _count(spark, f"{out_dir}/trades"), "trading": stored is not None}


def profile_new_days(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Adds the profiles of days that ``{out_dir}/day_profiles`` lacks; returns the whole store. Ticks of stored days aren't read."""
    path = f"{out_dir}/day_profiles"
    if store_exists(spark, path):
        stored = spark.read.schema("trade_date date").parquet(path).distinct().collect()  # one row a trading day
        raw = raw.where(~F.col("date").isin([f"{row[0]:%Y%m%d}" for row in stored]))
    return read_partitioned(spark, path, write_partitioned(day_profiles(T.valid_ticks(raw)), path, ["trade_date"]))


def prepare(spark: SparkSession, raw: DataFrame, out_dir: str, bar_size: int = 100, warmup: int = 100) -> dict:
    """Tick files to validated ticks, tick bars, features and state vectors, all written."""
    report = ingest_ticks(spark, raw, out_dir)
    ticks = read_partitioned(spark, f"{out_dir}/ticks", report.pop("_schema"))
    bars = B.tick_bars(T.in_slices(ticks), bar_size).select(*JOB_BAR_COLUMNS)
    schema = write_partitioned(bars, f"{out_dir}/bars", ["symbol"])
    report["bars"] = _count(spark, f"{out_dir}/bars", schema)
    report.update(training_tables(spark, read_partitioned(spark, f"{out_dir}/bars", schema), out_dir, warmup))
    return report


def backtest(spark: SparkSession, episodes: DataFrame, actions: DataFrame, bars: DataFrame, out_dir: str,
             cfg: R.ReplayConfig = R.ReplayConfig()) -> dict:
    """Replay of logged actions: step rows, trade ledger, episode statistics and per-symbol summary."""
    steps = R.replay(episodes, actions, bars, cfg)
    steps.write.mode("overwrite").parquet(f"{out_dir}/steps")
    stored = spark.read.parquet(f"{out_dir}/steps")
    R.trade_ledger(stored).write.mode("overwrite").parquet(f"{out_dir}/ledger")
    stats = R.episode_stats(stored)
    stats.write.mode("overwrite").parquet(f"{out_dir}/episode_stats")
    R.evaluation_summary(spark.read.parquet(f"{out_dir}/episode_stats")).write.mode("overwrite").parquet(
        f"{out_dir}/summary"
    )
    return {name: _count(spark, f"{out_dir}/{name}") for name in ["steps", "ledger", "episode_stats", "summary"]}


# ---- queries over a data folder -------------------------------------------------------------


def ingest_tick_files(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_path(spark, "ingest")
    report = ingest_ticks(spark, table(spark, data_dir, "raw_ticks"), out)
    return read_partitioned(spark, f"{out}/ticks", report["_schema"]).select(*INGEST_COLUMNS)


def tick_bar_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_path(spark, "tick-bars")
    raw = table(spark, data_dir, "raw_ticks")
    report = tick_bar_job(spark, raw, out)
    return read_partitioned(spark, f"{out}/bars", report["_schema"]).select(*JOB_BAR_COLUMNS)


def prepare_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_path(spark, "prepare")
    report = prepare(spark, table(spark, data_dir, "raw_ticks"), out)
    return read_partitioned(spark, f"{out}/state", report["_schema"]).select("symbol", "bar_idx", "close", "state")


def training_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_path(spark, "training")
    report = training_tables(spark, table(spark, data_dir, "bar_archive"), out)
    return read_partitioned(spark, f"{out}/state", report["_schema"]).select("symbol", "bar_idx", "close", "state")


def walk_forward_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_path(spark, "walk-forward")
    report = walk_forward_tables(spark, table(spark, data_dir, "bar_archive"), out)
    return read_partitioned(spark, f"{out}/folds", report["_schema"]).select("fold", "symbol", "bar_idx", "part", "close", "state")


def train_policy_job(spark: SparkSession, data_dir: str, learn_before: str = "2026-01-01") -> DataFrame:
    """Trades of later bars by a policy that is learned from earlier ones."""
    out = scratch_path(spark, "policy")
    train_policy(spark, table(spark, data_dir, "bar_archive"), out, learn_before)
    return spark.read.parquet(f"{out}/trades")


def recent_days_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices and sizes of trades over each symbol's latest five days, for every day, from stored profiles of single days."""
    return recent_profiles(profile_new_days(spark, table(spark, data_dir, "raw_ticks"), scratch_path(spark, "profiles")))


def backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_path(spark, "backtest")
    bars = table(spark, data_dir, "bar_archive").select("symbol", "bar_idx", "close")
    backtest(spark, table(spark, data_dir, "episodes"), table(spark, data_dir, "actions"), bars, out)
    return spark.read.parquet(f"{out}/summary")


def features_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes bars with ``return_1`` partitioned by symbol and reads them back."""
    from ticklake.functions.blocks import block_bars, unblock
    from ticklake.operators.price import add_returns

    cols = ["symbol", "bar_idx", "close", "volume", "date", "vwap"]
    fr = add_returns(block_bars(table(spark, data_dir, "bar_archive").select(*cols)), [1])
    feats = unblock(fr).select(*cols, "return_1")
    path = f"{scratch_path(spark, 'features')}/features"
    for _ in range(2):  # a rerun overwrites
        schema = write_partitioned(feats, path, ["symbol"])
    return read_partitioned(spark, path, schema).select(*cols, "return_1")


def bars_roundtrip(spark: SparkSession, data_dir: str, n_symbols: int = 2) -> DataFrame:
    """Writes every bar row partitioned by symbol, then reads back only the busiest symbols' folders."""
    bars = table(spark, data_dir, "bar_archive")
    path = f"{scratch_path(spark, 'bars')}/bars"
    schema = write_partitioned(bars, path, ["symbol"])
    top = bars.groupBy("symbol").count().orderBy(F.desc("count"), "symbol").limit(n_symbols).collect()
    back = read_partitioned(spark, path, schema, where={"symbol": [r["symbol"] for r in top]})
    return back.select("symbol", "bar_idx", "open", "close", "volume", "date", "price_std", "vwap", "duration_us")


UPSERT_COLUMNS = ["symbol", "bar_idx", "open", "high", "low", "close", "volume", "tick_count", "date", "vwap",
                  "bar_return", "duration_us", "dollar_volume"]


def bar_archive_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges all bar rows into a store keyed by ``(symbol, bar_idx)``; merging again changes nothing."""
    path = f"{scratch_path(spark, 'bar-store')}/bars"
    rows = table(spark, data_dir, "bar_archive").select(*UPSERT_COLUMNS)
    merge_into(spark, path, rows, ["symbol", "bar_idx"], ["symbol"], prefer_incoming=False)
    return merge_into(spark, path, rows, ["symbol", "bar_idx"], ["symbol"], prefer_incoming=False).select(*UPSERT_COLUMNS)


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="ticklake.plans.jobs", description=__doc__)
    ap.add_argument("job", choices=["ingest", "bars", "prepare", "training", "folds", "profiles", "policy", "backtest"])
    ap.add_argument("--ticks", help="delivered tick files (Parquet or CSV)")
    ap.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    ap.add_argument("--bars", help="bar table (Parquet)")
    ap.add_argument("--episodes")
    ap.add_argument("--actions")
    ap.add_argument("--out", required=True)
    ap.add_argument("--symbols", nargs="*", help="issue codes to keep (padding ignored); all when omitted")
    ap.add_argument("--n-rows", type=int, help="read at most this many file rows (before the symbol filter)")
    ap.add_argument("--bar-size", type=int, default=100)
    ap.add_argument("--learn-before", help="first day that a learned policy trades")
    ap.add_argument("--warmup", type=int, default=100)
    a = ap.parse_args(argv)
    spark = SparkSession.builder.appName(f"ticklake-{a.job}").getOrCreate()
    for key in ("spark.sql.requireAllClusterKeysForCoPartition", "spark.sql.sources.partitionOverwriteMode"):
        spark.conf.set(key, DEFAULT_CONF[key])
    if a.job in ("ingest", "bars", "prepare", "profiles"):
        raw = read_raw_ticks(spark, a.ticks, a.format)
        if a.n_rows is not None:
            raw = _capped(spark, raw, a.n_rows)
        if a.symbols:
            raw = T.filter_symbols(raw, a.symbols).drop("symbol")
        fn = {"ingest": lambda: ingest_ticks(spark, raw, a.out),
              "bars": lambda: tick_bar_job(spark, raw, a.out, a.bar_size),
              "profiles": lambda: {"profiles": profile_new_days(spark, raw, a.out).count()},
              "prepare": lambda: prepare(spark, raw, a.out, a.bar_size, a.warmup)}[a.job]
        report = fn()
    elif a.job == "training":
        report = training_tables(spark, spark.read.parquet(a.bars), a.out, a.warmup)
    elif a.job == "folds":
        report = walk_forward_tables(spark, spark.read.parquet(a.bars), a.out, a.warmup)
    elif a.job == "policy":
        report = train_policy(spark, spark.read.parquet(a.bars), a.out, a.learn_before, a.warmup)
    else:
        report = backtest(spark, spark.read.parquet(a.episodes), spark.read.parquet(a.actions),
                          spark.read.parquet(a.bars).select("symbol", "bar_idx", "close"), a.out)
    report.pop("_schema", None)
    print(json.dumps(report))


if __name__ == "__main__":
    main()
