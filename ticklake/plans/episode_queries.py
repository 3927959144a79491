"""Table-level queries over episodes, logged actions and bars: replay, ledger, statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklake.operators import features as FT
from ticklake.operators import replay as R
from ticklake.operators.agents import random_agents
from ticklake.operators.portfolio import portfolio
from ticklake.plans.bar_queries import training_state
from ticklake.schema import BUY, DEFAULT_STATE_COLUMNS, SELL
from ticklake.session import scratch_path
from ticklake.sources.tables import table


def _inputs(spark: SparkSession, data_dir: str):
    return (
        table(spark, data_dir, "episodes"),
        table(spark, data_dir, "actions"),
        table(spark, data_dir, "bar_archive").select("symbol", "bar_idx", "close"),
    )


def replayed(spark: SparkSession, data_dir: str, cfg: R.ReplayConfig = R.ReplayConfig()) -> DataFrame:
    episodes, actions, bars = _inputs(spark, data_dir)
    return R.replay(episodes, actions, bars, cfg)


def episode_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    episodes, _, bars = _inputs(spark, data_dir)
    return R.episode_bounds(episodes, bars).select(
        "episode_id", "symbol", "n_steps", "last_bar_idx", "truncated", "terminated"
    )


def episode_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    episodes, _, bars = _inputs(spark, data_dir)
    return R.episode_slices(episodes, bars).select("episode_id", "step", "symbol", "bar_idx", "close")


def replay_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.positions(replayed(spark, data_dir)).select(
        "episode_id", "step", "bar_idx", "action", "position", "cash", "entry_price", "steps_in_position"
    )


def step_reward(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.positions(replayed(spark, data_dir)).select("episode_id", "step", "prev_position", "cost", "reward")


def unrealized_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.unrealized(replayed(spark, data_dir)).select("episode_id", "step", "position", "unrealized_pnl")


def return_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.unrealized(replayed(spark, data_dir)).select("episode_id", "step", "return_pct")


def trade_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.trade_ledger(replayed(spark, data_dir))


def trade_ledger_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    cfg = R.ReplayConfig(entry="legacy", ledger="legacy")
    return R.trade_ledger(replayed(spark, data_dir, cfg))


def episode_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.episode_stats(replayed(spark, data_dir))


def evaluation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.evaluation_summary(R.episode_stats(replayed(spark, data_dir)))


def risk_adjusted_reward(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.risk_adjusted_reward(replayed(spark, data_dir))


def sized_action_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay with orders of two sizes: half a unit where the logged action changes, a tenth where it is repeated."""
    episodes, actions, bars = _inputs(spark, data_dir)
    before = F.lag("action").over(Window.partitionBy("episode_id").orderBy("bar_idx"))
    lot = F.when(before.eqNullSafe(F.col("action")), 0.1).otherwise(0.5)
    side = F.when(F.col("action") == BUY, 1).when(F.col("action") == SELL, -1).otherwise(0)
    orders = R.clean_actions(actions).select("episode_id", "bar_idx", (side * lot).alias("quantity"))
    return R.positions(R.sized_replay(episodes, orders, bars)).select(
        "episode_id", "symbol", "step", "bar_idx", "close", "quantity", "position", "cash", "entry_price", "cost",
        F.coalesce("trade_pnl", F.lit(0.0)).alias("realized_pnl"), "reward")


def target_position_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay of a policy that names the position it wants, from full short (-1) to full long (1)."""
    episodes, _, bars = _inputs(spark, data_dir)
    walked = R.target_replay(episodes, table(spark, data_dir, "target_actions"), bars)
    return walked.where(~F.col("is_end") | (F.col("quantity") != 0)).select(
        "episode_id", "step", "bar_idx", "quantity", "position", "cash", "entry_price", "cost",
        F.round(F.coalesce("trade_pnl", F.lit(0.0)), 8).alias("pnl"))


def episode_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk and return of the account over each replayed episode."""
    return R.episode_risk(replayed(spark, data_dir))


def ledger_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realised profit, trades and costs per symbol and trading day over all replayed episodes."""
    return R.ledger_by_day(replayed(spark, data_dir), table(spark, data_dir, "bar_archive"))


def action_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per episode: expected steps and counts of missing, null, invalid, repeated and out-of-range action rows."""
    episodes, actions, bars = _inputs(spark, data_dir)
    b = R.episode_bounds(episodes, bars).select("episode_id", "start_idx", "n_steps")
    rows = actions.groupBy("episode_id", "bar_idx", "symbol", "action").agg(F.count("*").alias("_copies"))
    joined = rows.join(b, "episode_id", "inner")
    inside = (F.col("bar_idx") >= F.col("start_idx")) & (F.col("bar_idx") < F.col("start_idx") + F.col("n_steps"))
    per = joined.groupBy("episode_id").agg(
        F.sum(F.col("_copies") - 1).alias("repeated_rows"),
        F.count_if(~inside).alias("out_of_range"),
        F.count_if(inside & F.col("action").isNull()).alias("null_actions"),
        F.count_if(inside & F.col("action").isNotNull() & ~F.col("action").isin(0, 1, 2)).alias("invalid_actions"),
        F.count_distinct(F.when(inside, F.col("bar_idx"))).alias("_present"),
    )
    out = b.join(per, "episode_id", "left")
    return out.select(
        "episode_id",
        F.col("n_steps").alias("expected_steps"),
        (F.col("n_steps") - F.coalesce(F.col("_present"), F.lit(0))).cast("long").alias("missing_steps"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ["null_actions", "invalid_actions", "repeated_rows", "out_of_range"]],
    )


def random_episode_starts(spark: SparkSession, data_dir: str, draws: int = 1000, max_steps: int = 100,
                          seed: int = 42) -> DataFrame:
    """Random episode starts per symbol, uniform over ``[0, n - max_steps - 1)`` (0 when that is empty).

    Draws come from a hash of ``(symbol, draw, seed)``, so the same seed gives
    the same rows however the data are partitioned.
    """
    _, _, bars = _inputs(spark, data_dir)
    sizes = R.symbol_sizes(bars)
    span = F.col("n") - max_steps - 1
    u = F.pmod(F.xxhash64("symbol", "draw", F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    grid = sizes.select("symbol", "n", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(draws - 1))).alias("draw"))
    start = F.when(span > 0, F.floor(u * span)).otherwise(F.lit(0)).cast("long")
    return grid.select("symbol", "draw", start.alias("start_idx"))


def scaled_state_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation per replayed step: the bar's state vector followed by position information."""
    from ticklake.plans.bar_queries import state_vector

    states = state_vector(spark, data_dir, ["bar_return", "range", "volume_mean", "vwap"], warmup=0)
    return R.observation(replayed(spark, data_dir), states)


def random_agent_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each episode's reward next to what random agents earn on the same bars."""
    return random_agents(replayed(spark, data_dir))


def policy_step_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log of every replayed step with the full observation before the action, written as a table."""
    episodes, actions, closes = _inputs(spark, data_dir)
    path, features = scratch_path(spark, "policy-steps"), scratch_path(spark, "features")
    FT.all_features(table(spark, data_dir, "bar_archive")).select("symbol", "bar_idx", *DEFAULT_STATE_COLUMNS).write.parquet(features)
    states = training_state(spark.read.parquet(features))  # reads them several times
    log = R.policy_steps(R.replay(episodes, actions, closes), states, R.episode_bounds(episodes, closes))
    log.write.parquet(path)
    return spark.read.parquet(path)


def replay_settings_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the logged policy earns under twelve pairs of trading cost and position limit."""
    return R.settings_grid(*_inputs(spark, data_dir), costs_bp=[0, 5, 10, 20], limits=[1, 2, 5])


def portfolio_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the logged policy earns on each day when the orders of all symbols draw on one cash account."""
    bars = table(spark, data_dir, "bar_archive").select(
        "symbol", "bar_idx", F.col("date").cast("date").alias("trade_date"), "time_start_us", "close")
    return portfolio(bars, table(spark, data_dir, "actions"))
