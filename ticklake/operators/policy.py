"""A trading policy learned from the features of earlier bars, and trading with it."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.operators.signals import future_returns
from ticklake.schema import BUY, HOLD, SELL

KEY = ["symbol", "bar_idx"]
POLICY = "intercept double, weights array<double>, margin double"
#: Bar numbers whose signals one task carries on.
BLOCK = 1 << 16


def _expected(policy: dict, columns: list[str]) -> Column:
    """The return that the policy expects over the next bars; missing features count as 0."""
    value = F.lit(policy["intercept"])
    for weight, column in zip(policy["weights"], columns):
        value = value + weight * F.coalesce(F.col(column).cast("double"), F.lit(0.0))
    return value


def _last_before(rows: DataFrame, column: str, name: str) -> DataFrame:
    """Adds ``name``: the latest non-null ``column`` of the symbol's earlier bars, however long ago."""
    rows = rows.withColumn("_block", F.floor(F.col("bar_idx") / BLOCK))
    earlier = lambda by, order: Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ends = rows.groupBy("symbol", "_block").agg(F.max_by(column, F.when(F.col(column).isNotNull(), F.col("bar_idx"))).alias("_end"))
    ends = ends.select("symbol", "_block", F.last("_end", ignorenulls=True).over(earlier(["symbol"], "_block")).alias("_carried"))
    inside = F.last(column, ignorenulls=True).over(earlier(["symbol", "_block"], "bar_idx"))
    return rows.withColumn(name, inside).join(ends, ["symbol", "_block"]).withColumn(name, F.coalesce(name, "_carried")).drop("_block", "_carried")


def trade(bars: DataFrame, policy: dict | None, columns: list[str], cost_rate: float = 0.001) -> DataFrame:
    """``symbol, bar_idx, close, action, position, reward``: every symbol traded in bar order from position 0.

    ``bars`` has the feature columns and ``future_1``, the return until the next bar. The policy buys where it expects a
    return above its margin and sells where it expects a loss beyond it, one unit at a time between -1 and 1. Without a
    policy every action is HOLD. ``position`` is that after the action; the reward is that of the position before it over
    the next bar, less the cost.
    """
    wish = F.lit(None).cast("int")
    if policy is not None:
        expected = _expected(policy, columns)
        wish = F.when(expected > policy["margin"], 1).when(expected < -policy["margin"], -1)
    # Two equal wishes in a row lead to that end of the range from anywhere, as does the first one from 0. After that,
    # opposite wishes only lead to 0 and back. So these two values tell the position, and no bar waits for the one before.
    rows = _last_before(bars.select(*KEY, "close", "future_1", wish.alias("wish")), "wish", "last")
    settled = F.when(F.coalesce(F.col("last") == F.col("wish"), F.lit(True)), F.col("wish"))
    rows = _last_before(rows.withColumn("settled", settled), "settled", "side")
    before = F.when(F.col("last") == F.col("side"), F.col("side")).otherwise(0)
    after = F.greatest(F.least(before + F.coalesce("wish", F.lit(0)), F.lit(1)), F.lit(-1))
    moved = after - before
    reward = before * F.col("future_1") * F.col("close") - F.abs(moved) * cost_rate * F.col("close")
    action = F.when(moved > 0, BUY).when(moved < 0, SELL).otherwise(HOLD)
    return rows.select(*KEY, "close", action.cast("int").alias("action"), after.cast("int").alias("position"), reward.alias("reward"))


def _fitted(bars: DataFrame, columns: list[str], horizon: int) -> dict | None:
    """Weights that foretell the return over ``horizon`` bars, by least squares over all symbols; None without bars."""
    x = array_to_vector(F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in columns]))
    rows = bars.join(future_returns(bars, (horizon,)), KEY).select(x.alias("features"), F.col(f"future_{horizon}").alias("label")).where("label is not null")
    if rows.isEmpty():
        return None
    model = LinearRegression(solver="normal", regParam=1e-6).fit(rows)
    return {"intercept": float(model.intercept), "weights": [float(w) for w in model.coefficients]}


def learned(bars: DataFrame, columns: list[str], horizon: int = 5, cost_rate: float = 0.001,
            margins: tuple[float, ...] = (1.0, 2.0, 4.0), certainty: float = 2.0) -> dict | None:
    """A policy for ``trade`` from stored ``bars`` with ``trade_date``, ``close`` and the feature columns.

    Weights are fitted on the first two thirds of the days. The others choose the margin, among multiples of the cost, that
    earns most after cost. None, a policy that never trades, is the result if no margin earns more than ``certainty``
    standard errors there: what was learned is then no better than chance.
    """
    day = F.unix_date("trade_date")
    split = bars.agg(F.percentile_approx(day, 2 / 3)).first()[0]
    weights = None if split is None else _fitted(bars.where(day <= split), columns, horizon)
    if weights is None:
        return None
    later = bars.where(day > split)
    later = later.join(future_returns(later, (1,)), KEY).where("future_1 is not null")

    def tried() -> Iterator[tuple[float, dict]]:
        for margin in margins:
            policy = weights | {"margin": margin * cost_rate}
            total, error = trade(later, policy, columns, cost_rate).agg(F.sum("reward"), F.stddev_samp("reward") * F.sqrt(F.count("*"))).first()
            if error is not None and total > certainty * error:
                yield total, policy

    return max(tried(), key=lambda found: found[0], default=(0.0, None))[1]
