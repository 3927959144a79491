"""Blocked windows over a symbol's bars.

Rolling features only look back a bounded number of bars, but a plain
``Window.partitionBy("symbol")`` sorts a symbol's entire history in one task;
a hot symbol can hold a large share of all bars. Bars are therefore split into
blocks of ``block`` consecutive ``bar_idx`` values and windowed over
``(symbol, _blk)``. Each block also receives the last ``halo`` bars of the
block before it (flagged ``_halo``), so every window of up to ``halo - 1``
preceding bars is complete for the block's own rows, also where some bar numbers are missing. The halo copies cost
``halo / block`` extra rows.

Two features look back without bound and get an exact carry across blocks:

* a forward fill (the tick-rule trade sign) -- ``carry_forward``;
* exponential averages -- ``with_windows``: each block starts with the averages
  that the blocks before it leave, from one row of weighted sums a block.

``with_windows`` also computes rolling statistics: Spark's sliding frames go
through the whole window again for every bar, and each set of them is a pass of
its own. Feature sets therefore name all their windows at once; single features
use Spark's frames.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegralType, LongType, StructField, StructType

KEY = "symbol"
ORDER = "bar_idx"
BLOCK = 1 << 16
#: Bar numbers a block shares with the next. Features need 101 bars, so up to nine tenths of these may be missing.
HALO = 1024


def shared(block: int, halo: int) -> int:
    """The bar numbers shared with the next block: ``halo``, but at most half a block."""
    return min(halo, block // 2)


def block_bars(bars: DataFrame, block: int = BLOCK, halo: int = HALO) -> DataFrame:
    """Distinct bars with ``_blk`` and ``_halo``, hash-partitioned by ``(symbol, _blk)``.

    Repeated rows of a bar table are exact copies, so ``distinct()`` over the
    projected columns removes them inside the same exchange.
    """
    halo = shared(block, halo)
    own_blk = F.floor(F.col(ORDER) / F.lit(block))
    in_tail = (F.col(ORDER) % F.lit(block)) >= F.lit(block - halo)
    shifts = F.when(in_tail, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    return (
        bars.withColumn("_shift", F.explode(shifts))
        .withColumn("_blk", own_blk + F.col("_shift"))
        .withColumn("_halo", F.col("_shift") == 1)
        .drop("_shift")
        .repartition(KEY, "_blk")
        .distinct()
    )


def unblock(fr: DataFrame) -> DataFrame:
    """Own rows of each block, without the helper columns."""
    return fr.where(~F.col("_halo")).drop("_blk", "_halo")


def spec():
    return Window.partitionBy(KEY, "_blk").orderBy(ORDER)


def frame(w: int):
    """The bar and its ``w - 1`` predecessors inside the block (halo included)."""
    return spec().rowsBetween(-(w - 1), 0)


STATS = {"avg": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max, "sum": F.sum, "skew": F.skewness, "kurt": F.kurtosis}


def rolled(fr: DataFrame, stat: str, column: str, w: int):
    """Rolling statistic of a column, null until the frame holds ``w`` non-null values; taken from ``with_windows`` if there."""
    if roll_name(column, stat, w) in fr.columns:
        return F.col(roll_name(column, stat, w))
    return F.when(F.count(column).over(frame(w)) == w, STATS[stat](column).over(frame(w)))


def with_running_sums(fr: DataFrame, *cols: str) -> DataFrame:
    """Adds ``_run_{c}`` and ``_cnt_{c}``: running sum and count of integer columns along each block.

    A running frame costs O(1) per row, where a sliding frame re-aggregates its
    whole width for every row; for integers the difference of two running
    sums is exact (``roll_int_sum``). Columns whose sums ``with_windows`` made are left out.
    """
    cols = [c for c in cols if not any(n.startswith(f"_{c}_sum_") for n in fr.columns)]
    upto = spec().rowsBetween(Window.unboundedPreceding, 0)
    new = {}
    for c in cols:
        if f"_run_{c}" not in fr.columns:
            new[f"_run_{c}"] = F.coalesce(F.sum(F.col(c).cast("long")).over(upto), F.lit(0).cast("long"))
            new[f"_cnt_{c}"] = F.count(F.col(c)).over(upto)
    return fr.withColumns(new) if new else fr


def drop_running_sums(fr: DataFrame) -> DataFrame:
    return fr.drop(*[c for c in fr.columns if c.startswith(("_run_", "_cnt_"))])


def roll_int_sum(fr: DataFrame, c: str, w: int):
    """Exact rolling sum of integer column ``c`` over the bar and its ``w - 1`` predecessors.

    Null unless all ``w`` values are present; needs ``with_running_sums(fr, c)``.
    """
    if roll_name(c, "sum", w) in fr.columns:
        return F.col(roll_name(c, "sum", w))
    run, cnt = F.col(f"_run_{c}"), F.col(f"_cnt_{c}")
    full = (cnt - F.lag(cnt, w, 0).over(spec())) == w
    return F.when(full, run - F.lag(run, w, 0).over(spec()))


def lag(col: str, p: int):
    return F.lag(col, p).over(spec())


def carry_forward(fr: DataFrame, raw: str, out: str, block: int = BLOCK, halo: int = HALO) -> DataFrame:
    """``out`` = the last non-zero ``raw`` at or before each row (0 if none), across blocks.

    Inside a block partition the fill starts after its first row (whose ``raw``
    may lack its predecessor). That row is the first bar at or after the
    "anchor" ``halo`` bars before the next block; the block before knows the
    fill there, whichever bars are missing, and hands it on (its last fill if it
    ends earlier). The handed values form a table of one row per block.
    """
    halo = shared(block, halo)
    first = F.row_number().over(spec()) == 1
    nonzero = F.when(~first & (F.col(raw) != 0), F.col(raw))
    fr = fr.withColumn("_ff", F.last(nonzero, ignorenulls=True).over(spec().rowsBetween(Window.unboundedPreceding, 0)))
    anchor = (F.col("_blk") + 1) * F.lit(block) - F.lit(halo)
    at_end = F.when(F.col(ORDER) >= anchor, F.col(ORDER))
    ends = fr.where(~F.col("_halo")).groupBy(KEY, "_blk").agg(
        F.when(F.count(at_end) > 0, F.min_by("_ff", at_end)).otherwise(F.max_by("_ff", ORDER)).alias("_end"))
    before = Window.partitionBy(KEY).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carries = ends.select(KEY, "_blk", F.last("_end", ignorenulls=True).over(before).alias("_carry"))
    out_col = F.coalesce(F.col("_ff"), F.col("_carry"), F.lit(0)).cast(fr.schema[raw].dataType)
    return fr.join(carries, [KEY, "_blk"], "left").withColumn(out, out_col).drop("_ff", "_carry")


def roll_name(column: str, stat: str, w: int) -> str:
    return f"_{column}_{stat}_{w}"


@dataclass(frozen=True)
class Average:
    """An exponential average with ``alpha = 2/(span + 1)``, started at the first value.

    ``of`` is a column, or a pair of averages listed earlier (of one column)
    whose difference is averaged.
    """

    name: str
    of: str | tuple[str, str]
    span: float

    @property
    def alpha(self) -> float:
        return 2.0 / (self.span + 1.0)

    @property
    def keep(self) -> float:
        """What is left of the average after one more bar."""
        return 1.0 - self.alpha


def _mixed(a: float, b: float, m, power):
    """Sum of ``a**i * b**(m - i)`` for ``i`` from 0 to ``m``: what passes two averages in a row in ``m`` bars."""
    if a == b:
        return (m + 1) * power(a, m)
    return (power(a, m + 1) - power(b, m + 1)) / (a - b)


def _starts(fr: DataFrame, averages: list[Average]) -> DataFrame:
    """``symbol, _blk`` and ``_in_{name}``: every average as it stands before the block's first bar.

    A block adds to an average a weighted sum of its own bars; one row for
    each block, with these sums, is then folded in the order of blocks.
    """
    by_name = {a.name: a for a in averages}
    own = fr.where(~F.col("_halo"))
    left = F.count("*").over(Window.partitionBy(KEY, "_blk")) - F.row_number().over(spec())
    own = own.withColumn("_left", left)
    power = lambda q, m: F.pow(F.lit(q), m)
    sums, firsts = [], []
    for a in averages:
        if isinstance(a.of, str):
            added = F.lit(a.alpha) * power(a.keep, F.col("_left")) * F.col(a.of)
            firsts.append(F.min_by(a.of, ORDER).cast("double").alias(f"_first_{a.name}"))
        else:
            fast, slow = (by_name[n] for n in a.of)
            weight = lambda x: F.lit(x.alpha * a.alpha) * _mixed(x.keep, a.keep, F.col("_left"), power)
            added = (weight(fast) - weight(slow)) * F.col(fast.of)
            firsts.append(F.lit(0.0).alias(f"_first_{a.name}"))
        sums.append(F.sum(added).alias(f"_end_{a.name}"))
    ends = own.groupBy(KEY, "_blk").agg(F.count("*").alias("_n"), *sums, *firsts)

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_blk")
        state = {a.name: pdf[f"_first_{a.name}"].iloc[0] for a in averages}
        rows = []
        for row in pdf.to_dict("records"):
            rows.append({KEY: row[KEY], "_blk": row["_blk"], **{f"_in_{k}": v for k, v in state.items()}})
            n, after = row["_n"], {}
            for a in averages:
                after[a.name] = row[f"_end_{a.name}"] + a.keep ** n * state[a.name]
                if not isinstance(a.of, str):
                    fast, slow = (a.alpha * by_name[x].keep * _mixed(by_name[x].keep, a.keep, n - 1, pow) * state[x] for x in a.of)
                    after[a.name] += fast - slow
            state = after
        return pd.DataFrame(rows)

    schema = f"{KEY} string, _blk long, " + ", ".join(f"_in_{a.name} double" for a in averages)
    return ends.groupBy(KEY).applyInPandas(fold, schema)


#: Windows whose values are laid out side by side at a time.
WINDOWS_AT_ONCE = 8192


def _rolling(x: np.ndarray, w: int, stats: set[str]) -> dict[str, np.ndarray]:
    """Statistics of every ``w`` successive values; missing (NaN) until the window is complete.

    Values are taken relative to the window's first, so equal values have no spread at all.
    """
    out = {s: np.full(len(x), np.nan) for s in stats}
    if len(x) < w:
        return out
    windows = np.lib.stride_tricks.sliding_window_view(x, w)
    for i in range(0, len(windows), WINDOWS_AT_ONCE):
        part = windows[i:i + WINDOWS_AT_ONCE]
        at = slice(i + w - 1, i + w - 1 + len(part))
        if stats & {"avg", "std"}:
            apart = part - part[:, :1]
            mean = apart.mean(axis=1)
            if "avg" in stats:
                out["avg"][at] = part[:, 0] + mean
            if "std" in stats:
                apart -= mean[:, None]
                out["std"][at] = np.sqrt(np.einsum("ij,ij->i", apart, apart) / (w - 1)) if w > 1 else np.nan
        for stat, f in (("sum", np.sum), ("min", np.min), ("max", np.max)):
            if stat in stats:
                out[stat][at] = f(part, axis=1)
    return out


def _whole_sums(column: pa.ChunkedArray, w: int) -> pa.Array:
    """Exact sums of every ``w`` successive integers, null unless all are there."""
    there = column.is_valid().to_numpy()
    values = column.fill_null(0).to_numpy().astype(np.int64)
    running, counted = np.r_[0, np.cumsum(values)], np.r_[0, np.cumsum(there)]
    out, complete = np.zeros(len(values), dtype=np.int64), np.zeros(len(values), dtype=bool)
    if len(values) >= w:
        out[w - 1:] = running[w:] - running[:-w]
        complete[w - 1:] = counted[w:] - counted[:-w] == w
    return pa.array(out, mask=~complete)


def with_windows(fr: DataFrame, rolls: list[tuple[str, str, int]] = (), averages: list[Average] = ()) -> DataFrame:
    """Own bars of a blocked frame with rolling statistics and exponential averages, in one pass over each block.

    ``rolls`` holds ``(column, stat, window)`` with ``avg``, ``std`` (sample),
    ``min``, ``max`` or ``sum``; the result is named ``roll_name(...)`` and is
    what ``rolled`` then uses. A window that holds a null or NaN gives null.
    Averaged columns must not be null.
    """
    rolls = sorted(set(rolls))
    whole = {f.name for f in fr.schema if isinstance(f.dataType, IntegralType)}
    kept = [f for f in fr.schema if f.name not in ("_blk", "_halo")]
    added = [StructField(roll_name(*r), LongType() if r[1] == "sum" and r[0] in whole else DoubleType()) for r in rolls]
    added += [StructField(a.name, DoubleType()) for a in averages]
    if averages:
        fr = fr.join(_starts(fr, averages), [KEY, "_blk"])

    def block(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(ORDER)
        own = ~rows["_halo"].to_numpy()
        as_floats = lambda c: rows[c].to_numpy().astype(float)
        new = {}
        for (column, w), group in groupby(sorted(rolls, key=lambda r: (r[0], r[2])), key=lambda r: (r[0], r[2])):
            stats = {stat for _, stat, _ in group}
            if "sum" in stats and column in whole:
                new[roll_name(column, "sum", w)] = _whole_sums(rows[column], w).filter(pa.array(own))
                stats.remove("sum")
            if stats:
                for stat, values in _rolling(as_floats(column), w, stats).items():
                    new[roll_name(column, stat, w)] = pa.array(values[own], from_pandas=True)
        series = {}
        for a in averages if own.any() else ():
            x = as_floats(a.of)[own] if isinstance(a.of, str) else series[a.of[0]] - series[a.of[1]]
            start = rows[f"_in_{a.name}"][0].as_py()
            series[a.name] = pd.Series(np.r_[start, x]).ewm(alpha=a.alpha, adjust=False).mean().to_numpy()[1:]
        new |= {a.name: pa.array(series.get(a.name, np.empty(0))) for a in averages}
        rows = rows.filter(pa.array(own))
        return pa.table([rows[f.name] for f in kept] + [new[f.name] for f in added], names=[f.name for f in kept + added])

    return fr.groupBy(KEY, "_blk").applyInArrow(block, StructType(kept + added))
