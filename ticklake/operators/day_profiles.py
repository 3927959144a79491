"""Profiles of single days that merge into the profile of any range of days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.expr import div

#: Size of the quantile sketches; their ranks are off by about 0.3% of the values.
SKETCH_SIZE = 1000


def day_profiles(ticks: DataFrame) -> DataFrame:
    """A row for each ``symbol, trade_date, column`` (price and volume): count, mean, sums of the second to fourth powers of
    what values differ from the mean (``m2, m3, m4``), min, max and a quantile sketch."""
    both = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("x")) for c in ("price", "volume")]))
    found = ticks.select("symbol", "trade_date", both.alias("v")).groupBy("symbol", "trade_date", "v.column").agg(
        F.count("*").alias("n"), F.avg("v.x").alias("mean"), F.var_pop("v.x").alias("var"), F.skewness("v.x").alias("skew"),
        F.kurtosis("v.x").alias("kurt"), F.min("v.x").alias("min"), F.max("v.x").alias("max"),
        F.kll_sketch_agg_double("v.x", F.lit(SKETCH_SIZE)).alias("sketch"))
    n, var = F.col("n"), F.when(F.col("min") < F.col("max"), F.col("var")).otherwise(0.0)
    return found.select("symbol", "trade_date", "column", "n", "mean", (n * var).alias("m2"),
                        F.when(var > 0, n * F.col("skew") * F.pow(var, 1.5)).otherwise(0.0).alias("m3"),
                        F.when(var > 0, n * (F.col("kurt") + 3) * var * var).otherwise(0.0).alias("m4"), "min", "max", "sketch")


def _total(term) -> Column:
    return F.aggregate("days", F.lit(0.0), lambda sum_, day: sum_ + term(day))


def recent_profiles(profiles: DataFrame, days: int = 5, quantiles: tuple[float, ...] = (0.01, 0.5, 0.99)) -> DataFrame:
    """The profile of every symbol and day together with its latest earlier ones, ``days`` in all, from ``day_profiles``."""
    latest = Window.partitionBy("symbol", "column").orderBy("trade_date").rowsBetween(1 - days, 0)  # one row a trading day
    parts = F.struct("n", "mean", "m2", "m3", "m4", "sketch")
    ranged = profiles.select("symbol", "trade_date", "column", F.collect_list(parts).over(latest).alias("days"),
                             F.sum("n").over(latest).alias("n"), F.min("min").over(latest).alias("min"), F.max("max").over(latest).alias("max"))
    ranged = ranged.withColumn("mean", _total(lambda d: d.n * d["mean"]) / F.col("n"))
    apart = lambda d: d["mean"] - F.col("mean")
    ranged = ranged.withColumns({
        "m2": _total(lambda d: d.m2 + d.n * F.pow(apart(d), 2)),
        "m3": _total(lambda d: d.m3 + 3 * apart(d) * d.m2 + d.n * F.pow(apart(d), 3)),
        "m4": _total(lambda d: d.m4 + 4 * apart(d) * d.m3 + 6 * F.pow(apart(d), 2) * d.m2 + d.n * F.pow(apart(d), 4)),
        "sketch": F.aggregate(F.slice("days", 2, days), F.col("days")[0].sketch, lambda all_, d: F.kll_sketch_merge_double(all_, d.sketch)),
    })
    n, varied = F.col("n"), F.col("min") < F.col("max")
    shape = lambda value: F.when(varied, F.round(value, 6))
    return ranged.select(
        "symbol", "trade_date", "column", F.size("days").alias("n_days"), "n", "mean",
        F.when(n > 1, F.when(varied, F.sqrt(div(F.col("m2"), n - 1))).otherwise(0.0)).alias("std"), "min", "max",
        shape(F.sqrt(n) * div(F.col("m3"), F.pow("m2", F.lit(1.5)))).alias("skewness"),
        shape(n * div(F.col("m4"), F.col("m2") * F.col("m2")) - 3).alias("kurtosis"),
        *[F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(f"p{round(q * 100):02d}") for q in quantiles])
