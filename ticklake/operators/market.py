"""Whether the rest of the market moves before a symbol does."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.expr import div
from ticklake.operators.bars import clock_bars, interval_ticks

#: Returns are summed as decimals, so that taking a symbol's own out again leaves exactly the others'.
EXACT = "decimal(38,18)"


def slot_returns(raw: DataFrame, seconds: int = 300) -> DataFrame:
    """``symbol, trade_date, slot, r`` for each interval in which a symbol trades.

    ``r`` is the change of its last price against the interval just before; null if it has no trade there on that day.
    """
    prices = clock_bars(interval_ticks(raw, seconds), "slot").select("symbol", "trade_date", "slot", F.col("close").alias("price"))
    day = Window.partitionBy("symbol", "trade_date").orderBy("slot").rangeBetween(-1, -1)
    return prices.select("symbol", "trade_date", "slot", (F.col("price") / F.max("price").over(day) - 1).alias("r"))


def lead_lag(returns: DataFrame, lags: tuple[int, ...] = (0, 1, 2, 3), least: int = 10) -> DataFrame:
    """``symbol, lag, n, corr, beta``: each symbol's returns against the mean return of all others ``lag`` intervals earlier.

    ``corr`` and ``beta`` are null for fewer than ``least`` pairs and if either side has a single value. ``returns`` comes
    from ``slot_returns`` and is read several times: pass a stored one.
    """
    exact = returns.withColumn("exact", F.col("r").cast(EXACT))
    day = Window.partitionBy("symbol", "trade_date").orderBy("slot")  # the intervals of one day
    own = lambda lag: F.max("exact").over(day.rangeBetween(-lag, -lag))
    pairs = F.array(*[F.struct(F.lit(k).alias("lag"), own(k).alias("own")) for k in lags])
    rows = exact.withColumn("pairs", pairs).where("r is not null").select("symbol", "trade_date", "slot", "r", F.explode("pairs").alias("p"))
    rows = rows.select("symbol", "trade_date", (F.col("slot") - F.col("p.lag")).alias("slot"), "r", "p.*")
    total = exact.where("r is not null").groupBy("trade_date", "slot").agg(F.sum("exact").cast(EXACT).alias("sum"), F.count("*").alias("k"))
    others = F.col("k") - F.col("own").isNotNull().cast("int")
    mean = (F.col("sum") - F.coalesce("own", F.lit(0).cast(EXACT))).cast("double") / F.when(others > 0, others)
    both = rows.join(total, ["trade_date", "slot"]).select("symbol", "lag", "r", mean.alias("market")).where("market is not null")
    told = (F.count("*") >= least) & (F.min("r") < F.max("r")) & (F.min("market") < F.max("market"))
    together = F.covar_pop("market", "r")
    found = both.groupBy("symbol", "lag").agg(F.count("*").alias("n"), F.when(told, div(together, F.stddev_pop("market") * F.stddev_pop("r"))).alias("corr"),
                                              F.when(told, div(together, F.var_pop("market"))).alias("beta"))
    every = returns.select("symbol").distinct().withColumn("lag", F.explode(F.array(*map(F.lit, lags))))
    return every.join(found, ["symbol", "lag"], "left").select("symbol", "lag", F.coalesce("n", F.lit(0)).alias("n"), "corr", "beta")
