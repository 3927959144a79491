"""Which features foretell price moves: correlation of bar features with the returns over the bars that follow."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.blocks import block_bars, lag, unblock
from ticklake.functions.expr import div
from ticklake.session import scratch_path

#: Bars are numbered down from here to look ahead with the windows that look back.
TOP = (1 << 40) - 1
#: Tasks' shares of one symbol's values of a column.
PARTS = 16
#: Values that one task takes from the exchange, on average.
TASK_VALUES = 1_000_000
MOMENTS = ("symbol string, feature string, horizon int, n long, x double, y double, xx double, yy double, xy double, spread double, "
           "x_min double, x_max double, y_min double, y_max double")


def future_returns(bars: DataFrame, horizons: tuple[int, ...] = (1, 5, 20, 100)) -> DataFrame:
    """``symbol, bar_idx`` and ``future_h = (close h bars later - close)/close``, null on the symbol's last ``h`` bars."""
    turned = block_bars(bars.select("symbol", (F.lit(TOP) - F.col("bar_idx")).alias("bar_idx"), "close"))
    ahead = {f"future_{h}": div(lag("close", h) - F.col("close"), F.col("close")) for h in horizons}
    return unblock(turned.withColumns(ahead)).withColumn("bar_idx", F.lit(TOP) - F.col("bar_idx")).drop("close")


def _ranked(cells: DataFrame, measures: list[str], tasks: int) -> DataFrame:
    """The distinct values of every ``(symbol, name)``, each with three columns for every measure.

    ``{m}_k`` counts the value's rows that have the measure, ``{m}_sum`` adds it up, and ``{m}_rank`` is the mean rank of
    the value among the rows that have it, less the mean of all ranks. ``part`` deals out a column's values in their order.
    """
    keys = ["symbol", "name", "part"]
    earlier = lambda by, order: Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c, window: F.coalesce(F.sum(c).over(window), F.lit(0))
    sizes = cells.groupBy(*keys).agg(*[F.count(m).alias(m) for m in measures])
    # At most PARTS rows for each symbol and column.
    sizes = F.broadcast(sizes.select(*keys, *[before(m, earlier(keys[:2], "part")).alias(f"{m}_off") for m in measures],
                                     *[F.sum(m).over(Window.partitionBy(*keys[:2])).alias(f"{m}_n") for m in measures]))
    values = cells.repartition(tasks, *keys).groupBy(*keys, "value").agg(
        *[F.count(m).alias(f"{m}_k") for m in measures], *[F.sum(m).alias(f"{m}_sum") for m in measures])
    values = values.withColumns({f"{m}_in": before(f"{m}_k", earlier(keys, "value")) for m in measures}).join(sizes, keys)
    rank = lambda m: F.col(f"{m}_off") + F.col(f"{m}_in") + (F.col(f"{m}_k") - F.col(f"{m}_n")) / 2
    return values.select(*keys, "value", *[x for m in measures for x in (f"{m}_k", f"{m}_sum", rank(m).alias(f"{m}_rank"))])


def _moments(columns: list[str], horizons: tuple[int, ...], among: dict[str, str]) -> Callable:
    """Means, summed squares and products about them, and limits of every feature with every return, for each symbol of a batch.

    ``spread`` sums the squares of the returns' ranks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            there = lambda c: batch[c].is_valid().to_numpy(zero_copy_only=False)
            side = lambda names: np.stack([batch[c].fill_null(0.0).to_numpy() for c in names], axis=1)
            futures = [f"future_{h}" for h in horizons]
            xs, ys = side(columns)[:, :, None], side(futures)[:, None, :]
            both = np.stack([there(c) for c in columns], axis=1)[:, :, None] & np.stack([there(f) for f in futures], axis=1)[:, None, :]
            ranks = np.stack([side([f"{f}_{among[c]}" for f in futures]) for c in columns], axis=1)
            symbols = np.array(batch["symbol"].to_pylist(), object)
            ends = np.flatnonzero(np.append(symbols[1:] != symbols[:-1], True)) + 1
            for start, end in zip([0, *ends[:-1]], ends):
                x, y, ok = xs[start:end], ys[start:end], both[start:end]
                n = ok.sum(axis=0)
                mean = lambda v: np.where(ok, v, 0.0).sum(axis=0) / np.maximum(n, 1)
                x_mean, y_mean = mean(x), mean(y)
                dx, dy = np.where(ok, x - x_mean, 0.0), np.where(ok, y - y_mean, 0.0)
                limits = [f(np.where(ok, v, far), axis=0) for v in (x, y) for f, far in ((np.fmin.reduce, np.inf), (np.max, -np.inf))]
                found = [n, x_mean, y_mean, (dx * dx).sum(axis=0), (dy * dy).sum(axis=0), (dx * dy).sum(axis=0),
                         (np.where(ok, ranks[start:end], 0.0) ** 2).sum(axis=0), *limits]
                named = [pa.array([symbols[start]] * n.size), pa.array(np.repeat(columns, len(horizons)).tolist()),
                         pa.array(np.tile(np.array(horizons, np.int32), len(columns)))]
                rows = pa.RecordBatch.from_arrays(named + [pa.array(v.ravel()) for v in found], names=[f.split()[0] for f in MOMENTS.split(", ")])
                yield rows.filter(pa.array(n.ravel() > 0))

    return run


def _stored(rows: DataFrame) -> DataFrame:
    path = f"{scratch_path(rows.sparkSession, 'signals')}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def feature_signals(table: DataFrame, columns: list[str], horizons: tuple[int, ...] = (1, 5, 20, 100)) -> DataFrame:
    """``symbol, feature, horizon, n, corr, rank_corr`` for each symbol of ``table``, which has the columns and ``future_h``.

    ``n`` counts bars on which both sides exist. Both correlations are null for fewer than three, and if either side has a
    single value.

    Returns are ranked first and their ranks go back to the bars. The values of a feature then meet in their order, each
    with the sums of these ranks for all horizons, so that a bar is sent once for each feature and not for each pair.
    """
    futures = [f"future_{h}" for h in horizons]
    sides = [*columns, *futures]
    rows = _stored(table.select("symbol", *[F.col(c).cast("double").alias(c) for c in sides], F.monotonically_increasing_id().alias("row")))
    shares = [i / PARTS for i in range(1, PARTS)]
    cuts = rows.groupBy("symbol").agg(*[F.percentile_approx(c, shares, 1000).alias(f"{c}_cuts") for c in sides])
    part = lambda c: F.size(F.filter(f"{c}_cuts", lambda cut: cut < F.col(c))).alias("part")
    cells = lambda df, names, *others: df.join(F.broadcast(cuts), "symbol").select("symbol", *others, F.explode(F.array(*[
        F.struct(F.lit(c).alias("name"), F.col(c).alias("value"), part(c)) for c in names])).alias("c")).select("symbol", *others, "c.*").where("value is not null")

    # A return's rank depends on the feature only where that has missing values.
    there = rows.agg(F.count("*"), *[F.count(c) for c in columns]).first()
    holed = [c for c, n in zip(columns, there[1:]) if n < there[0]]
    tasks = lambda sides: max(int(table.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-there[0] * sides // TASK_VALUES))
    among = {c: f"among_{holed.index(c) + 1 if c in holed else 0}" for c in columns}
    flags = {"among_0": F.lit(1)} | {among[c]: F.when(F.col(c).isNotNull(), 1) for c in holed}
    returns = cells(rows.withColumns(flags), futures, "row", *flags)
    ranks = _ranked(returns, list(flags), tasks(len(futures))).select("symbol", "name", "part", "value", *[f"{a}_rank" for a in flags])
    ranks = returns.select("symbol", "name", "part", "value", "row").join(ranks, ["symbol", "name", "part", "value"])
    ranks = ranks.groupBy("row").agg(*[F.max(F.when(F.col("name") == f, F.col(f"{a}_rank"))).alias(f"{f}_{a}") for f in futures for a in flags])
    rows = _stored(rows.join(ranks, "row", "left").drop("row").sortWithinPartitions("symbol"))

    keys = ["symbol", "feature", "horizon"]
    whole = Window.partitionBy(*keys)
    apart = lambda side: F.col(side) - F.sum(F.col("n") * F.col(side)).over(whole) / F.sum("n").over(whole)
    moments = rows.mapInArrow(_moments(columns, horizons, among), MOMENTS).withColumns({"dx": apart("x"), "dy": apart("y")})
    total = lambda squares, a, b: F.sum(F.col(squares) + F.col("n") * F.col(a) * F.col(b))
    found = moments.groupBy(*keys).agg(
        F.sum("n").alias("n"), ((F.sum("n") >= 3) & (F.min("x_min") < F.max("x_max")) & (F.min("y_min") < F.max("y_max"))).alias("told"),
        F.sum("spread").alias("spread"), div(total("xy", "dx", "dy"), F.sqrt(total("xx", "dx", "dx")) * F.sqrt(total("yy", "dy", "dy"))).alias("corr"))

    own = [F.struct(F.lit(c).alias("name"), F.col(c).alias("value"), part(c), *[F.col(f"{f}_{among[c]}").alias(f) for f in futures]) for c in columns]
    features = rows.join(F.broadcast(cuts), "symbol").select("symbol", F.explode(F.array(*own)).alias("c")).select("symbol", "c.*").where("value is not null")
    sums = [F.struct(F.lit(h).cast("int").alias("horizon"), F.sum(F.col(f"{f}_rank") * F.col(f"{f}_sum")).alias("shared"),
                     F.sum(F.col(f"{f}_k") * F.col(f"{f}_rank") * F.col(f"{f}_rank")).alias("own")) for h, f in zip(horizons, futures)]
    ranked = _ranked(features, futures, tasks(len(columns))).groupBy("symbol", F.col("name").alias("feature")).agg(F.array(*sums).alias("s")).select("symbol", "feature", F.inline("s"))

    every = rows.select("symbol").distinct().select("symbol", F.explode(F.array(*[F.lit(c) for c in columns])).alias("feature"))
    every = every.select("*", F.explode(F.array(*[F.lit(h).cast("int") for h in horizons])).alias("horizon"))
    within = lambda x: F.when(F.col("told"), F.least(F.greatest(x, F.lit(-1.0)), F.lit(1.0)))
    return every.join(found, keys, "left").join(ranked, keys, "left").select(
        *keys, F.coalesce("n", F.lit(0)).alias("n"), within(F.col("corr")).alias("corr"),
        within(div(F.col("shared"), F.sqrt("own") * F.sqrt("spread"))).alias("rank_corr"))
