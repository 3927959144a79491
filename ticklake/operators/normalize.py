"""Normalisation of feature columns per symbol, stored parameters and state vectors.

Whole-sample statistics are one ``groupBy(symbol)`` with partial aggregation;
the resulting parameter table has one row per symbol and is broadcast to the
rows (its size is bounded by the number of listed issues, not by the data).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.blocks import block_bars, rolled, unblock
from ticklake.functions.ranking import exact_rank

CLIP = (-5.0, 5.0)


def _clip(x, lo: float, hi: float):
    """``x`` limited to ``[lo, hi]``; null stays null (``least``/``greatest`` alone skip nulls)."""
    return F.when(x.isNotNull(), F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))


def fit_params(df: DataFrame, columns: list[str], method: str = "zscore", key: str = "symbol") -> DataFrame:
    """Normalisation parameters as a long table ``(symbol, feature, method, a, b)``.

    zscore: ``a`` = mean of non-null values, ``b`` = sample std (1 when null or 0).
    minmax: ``a`` = min, ``b`` = max (``a + 1`` when equal).
    """
    aggs = []
    for c in columns:
        if method == "zscore":
            aggs += [F.avg(c).alias(f"{c}__a"), F.stddev_samp(c).alias(f"{c}__b")]
        elif method == "minmax":
            aggs += [F.min(c).cast("double").alias(f"{c}__a"), F.max(c).cast("double").alias(f"{c}__b")]
        else:
            raise ValueError(f"unknown method {method}")
    wide = df.groupBy(key).agg(*aggs)
    rows = F.explode(
        F.array(*[F.struct(F.lit(c.lower()).alias("feature"), F.col(f"{c}__a").alias("a"), F.col(f"{c}__b").alias("b"))
                  for c in columns])
    )
    long = wide.select(key, rows.alias("p")).select(key, "p.feature", F.lit(method).alias("method"), "p.a", "p.b")
    if method == "zscore":
        b = F.when(F.col("b").isNull() | (F.col("b") == 0), F.lit(1.0)).otherwise(F.col("b"))
    else:
        b = F.when(F.col("b") == F.col("a"), F.col("a") + 1.0).otherwise(F.col("b"))
    return long.withColumn("b", b)


def apply_params(df: DataFrame, params: DataFrame, columns: list[str], method: str = "zscore",
                 clip=CLIP, key: str = "symbol") -> DataFrame:
    """Adds ``{c}_norm`` from a stored parameter table; rows of keys without parameters are dropped.

    zscore: ``(x - a)/b`` clipped to ``clip``; minmax: ``(x - a)/(b - a)`` clipped to [0, 1].
    """
    p = params.where(F.col("method") == method)
    wide = p.groupBy(key).agg(
        *[F.first(F.when(F.col("feature") == c.lower(), F.col("a")), ignorenulls=True).alias(f"_{c}__a") for c in columns],
        *[F.first(F.when(F.col("feature") == c.lower(), F.col("b")), ignorenulls=True).alias(f"_{c}__b") for c in columns],
    )
    # One row per symbol: bounded by the listed issues, not by bars.
    out = df.join(F.broadcast(wide), key)
    cols = {}
    for c in columns:
        a, b = F.col(f"_{c}__a"), F.col(f"_{c}__b")
        if method == "zscore":
            cols[f"{c}_norm"] = _clip((F.col(c) - a) / b, *clip)
        else:
            cols[f"{c}_norm"] = _clip((F.col(c) - a) / (b - a), 0.0, 1.0)
    return out.withColumns(cols).drop(*[f"_{c}__a" for c in columns], *[f"_{c}__b" for c in columns])


def normalize(df: DataFrame, columns: list[str], method: str = "zscore", clip=CLIP, key: str = "symbol"):
    """Whole-sample normalisation per symbol; returns ``(normalised frame, parameter table)``."""
    params = fit_params(df, columns, method, key)
    return apply_params(df, params, columns, method, clip, key), params


def rank_normalize(df: DataFrame, columns: list[str], key: str = "symbol") -> DataFrame:
    """Adds ``{c}_rank = (rank - 1)/(n - 1)`` per symbol over non-null values (0 when n = 1)."""
    for c in columns:
        df = exact_rank(df, key, c)
        r = F.when(F.col(c).isNull(), F.lit(None)).when(F.col("_n") <= 1, F.lit(0.0)).otherwise(
            (F.col("_rank") - 1) / (F.col("_n") - 1)
        )
        df = df.withColumn(f"{c}_rank", r.cast("double")).drop("_rank", "_n")
    return df


def feature_drift(features: DataFrame, columns: list[str], fitted_before: str, key: str = "symbol") -> DataFrame:
    """Mean and spread of every feature per key and ``trade_date``, against the days before ``fitted_before``.

    ``drift = (mean - fit_mean)/fit_std`` tells how far a day lies from what a
    normalisation fitted on the earlier days expects. The rows are read once:
    the fit period's moments are put together from those of its days.
    """
    stats = {"n": F.count, "mean": F.avg, "std": F.stddev_samp, "lo": F.min, "hi": F.max}
    days = features.groupBy(key, "trade_date").agg(
        *[F.struct(*[f(F.col(c).cast("double")).alias(s) for s, f in stats.items()]).alias(f"_{c}") for c in columns])
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"_{c}").alias("s")) for c in columns]))
    days = days.select(key, "trade_date", rows.alias("r")).select(key, "trade_date", "r.feature", "r.s.*")
    whole = Window.partitionBy(key, "feature")  # one row a trading day
    fit = lambda x: F.when((F.col("trade_date") < F.lit(fitted_before).cast("date")) & (F.col("n") > 0), x)
    days = days.withColumn("_n", F.sum(fit(F.col("n"))).over(whole))
    days = days.withColumn("fit_mean", F.sum(fit(F.col("n") * F.col("mean"))).over(whole) / F.col("_n"))
    apart = F.col("mean") - F.col("fit_mean")
    squares = F.coalesce(F.col("std") * F.col("std") * (F.col("n") - 1), F.lit(0.0)) + F.col("n") * apart * apart
    spread = F.sqrt(F.sum(fit(squares)).over(whole) / F.when(F.col("_n") > 1, F.col("_n") - 1))
    equal = F.min(fit(F.col("lo"))).over(whole) == F.max(fit(F.col("hi"))).over(whole)
    days = days.withColumn("fit_std", F.when(equal | spread.isNull() | (spread == 0), F.lit(1.0)).otherwise(spread))
    return days.select(key, "feature", "trade_date", "n", "mean", "std", "fit_mean", "fit_std", (apart / F.col("fit_std")).alias("drift"))


def rolling_zscore(bars: DataFrame, columns: list[str], window: int = 100, clip=CLIP) -> DataFrame:
    """Adds ``{c}_rz``: z-score against the trailing ``window`` bars only (no look-ahead).

    ``(x - m)/s`` with ``s`` 1 when 0, clipped; null while the window is incomplete.
    """
    fr = block_bars(bars)
    cols = {}
    for c in columns:
        x = F.col(c)
        m = rolled(fr, "avg", c, window)
        s = rolled(fr, "std", c, window)
        s = F.when(s == 0, F.lit(1.0)).otherwise(s)
        cols[f"{c}_rz"] = F.when(m.isNotNull(), _clip((x - m) / s, *clip))
    return unblock(fr.withColumns(cols))


def state_vector(features: DataFrame, columns: list[str], normalize_cols: bool = True, clip=CLIP,
                 key: str = "symbol") -> DataFrame:
    """Packs chosen columns into ``state: array<double>`` per bar.

    Columns missing from the table are skipped. With ``normalize_cols`` each is
    z-scored per symbol over the given rows and clipped; null becomes 0.
    """
    present = [c for c in columns if c in features.columns]
    df = features
    if normalize_cols and present:
        df, _ = normalize(df, present, "zscore", clip, key)
        vals = [F.col(f"{c}_norm") for c in present]
    else:
        vals = [F.col(c).cast("double") for c in present]
    state = F.array(*[F.coalesce(v.cast("double"), F.lit(0.0)) for v in vals])
    return df.withColumn("state", state).drop(*[f"{c}_norm" for c in present])
