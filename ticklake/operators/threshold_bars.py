"""Volume and dollar bars: a new bar whenever the running measure reaches a threshold.

Walking a symbol's ticks in order with a counter ``c`` (from 0): add the
tick's measure (shares, or price times shares); when ``c >= T`` the bar number
goes up by one and ``c`` restarts at 0. The tick that reaches ``T`` belongs to
the new bar.

The walk is sequential, but a chunk of ticks (one symbol, day and minute, as
the ticks are already partitioned) only depends on the counter it starts
with, and only through its first crossing: once a tick crosses, the counter
is 0 and the rest of the chunk is fixed. So

1. per chunk (bounded group): for every tick that can be the first crossing
   (positive measure, less than ``T`` before it), the bars the chunk then
   completes and the counter it ends with -- at most ``T / smallest measure``
   candidates;
2. per symbol and day, the chunk summaries compose into one summary of the
   same shape for the whole day (at most ``T / smallest measure`` rows);
3. per symbol, a fold over the day summaries in time order gives each day its
   starting counter and the bars completed before it -- a group of about one
   row per day and candidate, however many ticks or minutes the days hold;
4. per symbol and day again, the same fold over the chunks from the day's
   entry state gives each chunk its starting counter;
5. per chunk, the ticks get their bar numbers; then a partial-aggregated
   group-by builds the bars.
"""

from __future__ import annotations

import math
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.expr import div
from ticklake.operators.ticks import TICK_ORDER, dealt

PART = ["symbol", "trade_date", "chunk"]


#: Counters add whole 10,000ths of a share or of a currency unit: sums of them are exact in any order.
UNITS = 10_000
#: Above every counter; marks the entry of a unit in which no tick can cross.
NEVER = np.iinfo(np.int64).max


def _whole_groups(batches, keys: list[str]):
    """Frames that hold whole ``keys`` groups of sorted batches; a group cut by a batch's end waits for its rest."""
    held = []
    for pdf in batches:
        if pdf.empty:
            continue
        k = pdf[keys]
        cut = int(np.flatnonzero((k.shift() != k).any(axis=1).to_numpy())[-1])
        if cut == 0 and held and (held[-1][keys].iloc[-1] == k.iloc[0]).all():
            held.append(pdf)
            continue
        if held or cut:
            yield pd.concat([*held, pdf.iloc[:cut]], ignore_index=True)
        held = [pdf.iloc[cut:]]
    if held:
        yield pd.concat(held, ignore_index=True)


def map_chunks(ticks: DataFrame, per_region, schema: str) -> DataFrame:
    """Runs ``per_region`` over whole ``(symbol, trade_date, chunk)`` groups of ticks in tick order.

    The ticks must be hash-partitioned by those keys (as ``valid_ticks``
    leaves them), so every chunk lies inside one partition. Each call handles
    many chunks at once.
    """
    def run(batches):
        yield from map(per_region, _whole_groups(batches, PART))

    return ticks.sortWithinPartitions(*PART, *TICK_ORDER).mapInPandas(run, schema)


def map_groups(df: DataFrame, keys: list[str], order: list[str], per_group, schema: str, tasks: int | None = None) -> DataFrame:
    """Runs ``per_group`` over every ``keys`` group of ``df`` (rows in ``order``), many groups per task.

    The rows are hash-partitioned by ``keys`` and sorted within partitions, so
    each group is contiguous. This avoids a Python round trip per group for
    tables with many small groups.
    """
    def run(batches):
        for pdf in _whole_groups(batches, keys):
            yield pd.concat([per_group(g) for _, g in pdf.groupby(keys, sort=False)], ignore_index=True)

    return dealt(df, keys, tasks).sortWithinPartitions(*keys, *order).mapInPandas(run, schema)


def _chunk_bounds(pdf: pd.DataFrame):
    """Per row: index of its chunk's first row and one past its last row."""
    keys = pdf[PART]
    is_start = (keys.shift() != keys).any(axis=1).to_numpy()
    starts = np.flatnonzero(is_start)
    ends = np.append(starts[1:], len(pdf))
    cid = np.cumsum(is_start) - 1
    return starts[cid], ends[cid], starts, ends


def _next_crossing(cs: np.ndarray, end: np.ndarray, threshold: int) -> np.ndarray:
    """For a crossing at row i, the row of the next crossing in its chunk (i itself when none)."""
    idx = np.arange(len(cs))
    nxt = np.searchsorted(cs, cs + threshold, side="left")
    return np.where(nxt >= end, idx, nxt)


def _hops_to_last(nxt: np.ndarray):
    """Pointer doubling: hops from each row to the last crossing of its chain, and that row."""
    idx = np.arange(len(nxt))
    jump = nxt.copy()
    hops = (jump != idx).astype(np.int64)
    while True:
        nj = jump[jump]
        if np.array_equal(nj, jump):
            return hops, jump
        hops = hops + hops[jump]
        jump = nj


def _summaries(threshold: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        m = pdf["_m"].to_numpy()
        cs = np.cumsum(m)
        start, end, _, _ = _chunk_bounds(pdf)
        base = cs[start] - m[start]
        local = cs - base
        nxt = _next_crossing(cs, end, threshold)
        hops, last = _hops_to_last(nxt)
        cand = (m > 0) & (local - m < threshold)
        out = pdf.loc[cand, PART].reset_index(drop=True)
        out["_total"] = (cs[end - 1] - base)[cand]
        out["_cand_cs"] = local[cand]
        out["_cand_before"] = (local - m)[cand]
        out["_cand_count"] = (hops + 1)[cand]
        out["_cand_exit"] = (cs[end - 1] - cs[last])[cand]
        # One sentinel per chunk (never chosen) so chunks without candidates,
        # such as zero-volume ticks only, still get an entry.
        _, _, starts, ends = _chunk_bounds(pdf)
        heads = pdf.loc[starts, PART].reset_index(drop=True)
        heads["_total"] = cs[ends - 1] - base[starts]
        heads["_cand_cs"] = NEVER
        heads["_cand_before"] = NEVER
        heads["_cand_count"] = 0
        heads["_cand_exit"] = 0
        return pd.concat([out, heads], ignore_index=True)

    return run


SUMMARY_SCHEMA = (
    "symbol string, trade_date date, chunk long, _total long, _cand_cs long, _cand_before long, "
    "_cand_count long, _cand_exit long"
)


def _fold(threshold: int, unit: str):
    """Walks the units (``trade_date`` or ``chunk``) of one group in order with the counter.

    Each unit is summarised by its total measure and its candidate first
    crossings (inclusive prefix ``_cand_cs``, bars then completed, counter at
    its end). The walk starts from ``_start_c`` / ``_start_done`` when given
    (a day's entry state), else from 0; per unit it returns the counter on
    entry and the bars completed before it.
    """
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values([unit, "_cand_cs"]).reset_index(drop=True)
        keys = pdf[unit]
        starts = np.flatnonzero((keys.shift() != keys).to_numpy())
        ends = np.append(starts[1:], len(pdf))
        total = pdf["_total"].to_numpy()
        ccs = pdf["_cand_cs"].to_numpy()
        ccount = pdf["_cand_count"].to_numpy()
        cexit = pdf["_cand_exit"].to_numpy()
        c = int(pdf["_start_c"].iloc[0]) if "_start_c" in pdf else 0
        done = int(pdf["_start_done"].iloc[0]) if "_start_done" in pdf else 0
        c_in = np.empty(len(starts), dtype=np.int64)
        done_before = np.empty(len(starts), dtype=np.int64)
        for k, (a, b) in enumerate(zip(starts, ends)):
            c_in[k], done_before[k] = c, done
            if c + total[a] < threshold:
                c += total[a]
                continue
            i = a + int(np.searchsorted(ccs[a:b], threshold - c, side="left"))
            done += int(ccount[i])
            c = int(cexit[i])
        heads = pdf.iloc[starts]
        return pd.DataFrame(
            {
                "symbol": heads["symbol"].values,
                "trade_date": heads["trade_date"].values,
                unit: heads[unit].values,
                "_c_in": c_in,
                "_done": done_before,
            }
        )

    return run


def _compose_day(threshold: int):
    """One day of one symbol as a single unit: its chunks' summaries composed.

    The day's first crossing can only be a tick whose measure before it within
    the day is below the threshold; after it the rest of the day follows. For
    each such tick this walks the later chunks (vectorised over the ticks, and
    as one scalar path once all of them reach the same counter) to get the
    bars the day then completes and the counter it ends with. The result has
    the chunk summaries' shape, at most ``threshold / smallest measure`` rows
    per day, whatever the number of chunks.
    """
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["chunk", "_cand_cs"]).reset_index(drop=True)
        keys = pdf["chunk"].to_numpy()
        is_start = np.r_[True, keys[1:] != keys[:-1]]
        starts = np.flatnonzero(is_start)
        ends = np.append(starts[1:], len(pdf))
        cid = np.cumsum(is_start) - 1
        total = pdf["_total"].to_numpy()
        ccs = pdf["_cand_cs"].to_numpy()
        ccount = pdf["_cand_count"].to_numpy().astype(np.int64)
        cexit = pdf["_cand_exit"].to_numpy()
        chunk_total = total[starts]
        before_chunk = np.cumsum(chunk_total) - chunk_total
        sel = (ccs < NEVER) & (before_chunk[cid] + pdf["_cand_before"].to_numpy() < threshold)
        d_cs = before_chunk[cid][sel] + ccs[sel]
        d_chunk = cid[sel]
        count = ccount[sel].copy()
        c = cexit[sel].copy()
        k = 0
        n_chunks = len(starts)
        # Vectorised while the candidates' paths differ.
        while k < n_chunks and len(c) and (k <= d_chunk.max() or np.ptp(c) > 0):
            a, b = starts[k], ends[k]
            live = d_chunk < k
            if live.any():
                stays = live & (c + chunk_total[k] < threshold)
                c[stays] += chunk_total[k]
                cross = live & ~stays
                if cross.any():
                    fin = a + np.searchsorted(ccs[a:b], threshold - c[cross], side="left")
                    count[cross] += ccount[fin]
                    c[cross] = cexit[fin]
            k += 1
        # One shared path for the rest of the day.
        if len(c) and k < n_chunks:
            cc, extra = int(c[0]), 0
            for kk in range(k, n_chunks):
                if cc + chunk_total[kk] < threshold:
                    cc += chunk_total[kk]
                    continue
                a, b = starts[kk], ends[kk]
                fin = a + int(np.searchsorted(ccs[a:b], threshold - cc, side="left"))
                extra += int(ccount[fin])
                cc = int(cexit[fin])
            count += extra
            c[:] = cc
        day_total = int(chunk_total.sum())
        head = pdf.iloc[:1]
        rows = pd.DataFrame(
            {
                "symbol": np.repeat(head["symbol"].values, len(d_cs) + 1),
                "trade_date": np.repeat(head["trade_date"].values, len(d_cs) + 1),
                "_total": day_total,
                "_cand_cs": np.append(d_cs, NEVER),
                "_cand_count": np.append(count, 0),
                "_cand_exit": np.append(c, 0),
            }
        )
        return rows

    return run


DAY_SUMMARY_SCHEMA = "symbol string, trade_date date, _total long, _cand_cs long, _cand_count long, _cand_exit long"
DAY_ENTRY_SCHEMA = "symbol string, trade_date date, _c_in long, _done long"
ENTRY_SCHEMA = "symbol string, trade_date date, chunk long, _c_in long, _done long"


def _assign(threshold: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        m = pdf["_m"].to_numpy()
        cs = np.cumsum(m)
        start, end, starts, ends = _chunk_bounds(pdf)
        base = cs[starts] - m[starts]
        first = np.searchsorted(cs, base + threshold - pdf["_c_in"].to_numpy()[starts], side="left")
        crossing = np.zeros(len(pdf), dtype=bool)
        crossing[first[first < ends]] = True
        # Mark every crossing reachable from the chunk's first one (pointer doubling).
        jump = _next_crossing(cs, end, threshold)
        while True:
            grown = crossing.copy()
            grown[jump[crossing]] = True
            nj = jump[jump]
            if np.array_equal(grown, crossing) and np.array_equal(nj, jump):
                break
            crossing, jump = grown, nj
        cum = np.cumsum(crossing)
        before_chunk = (cum - crossing)[start]
        out = pdf[["symbol", "trade_date", "chunk", "time_us", "price", "volume", "session_int"]].copy()
        out["_ord"] = np.arange(len(pdf), dtype=np.int64) - start
        out["_bar"] = pdf["_done"].to_numpy(dtype=np.int64) + (cum - before_chunk)
        return out

    return run


ASSIGNED_SCHEMA = (
    "symbol string, trade_date date, chunk long, time_us long, price double, volume long, session_int int, "
    "_ord long, _bar long"
)


def threshold_bar_numbers(ticks: DataFrame, measure, threshold: float, tasks: int | None = None) -> DataFrame:
    """Ticks with ``_bar``: their bar number under the reset rule, per symbol.

    ``ticks`` are valid distinct ticks partitioned by ``(symbol, trade_date,
    chunk)``; ``measure`` is the column added to the counter per tick, exact to
    four decimals. A chunk's summary can be as long as the chunk, so the summaries are dealt among as many ``tasks`` as the ticks.
    """
    if threshold <= 0:
        raise ValueError("threshold must be positive")
    threshold = math.ceil(Decimal(str(threshold)) * UNITS)
    t = ticks.withColumn("_m", F.round(measure * UNITS).cast("long"))
    cols = ["symbol", "trade_date", "chunk", "_m", *TICK_ORDER]
    day_keys = ["symbol", "trade_date"]
    summaries = map_chunks(t.select(*cols), _summaries(threshold), SUMMARY_SCHEMA)
    summaries = dealt(summaries, day_keys, tasks)
    days = map_groups(summaries, day_keys, ["chunk", "_cand_cs"], _compose_day(threshold), DAY_SUMMARY_SCHEMA, tasks)
    day_entries = map_groups(days, ["symbol"], ["trade_date", "_cand_cs"], _fold(threshold, "trade_date"),
                             DAY_ENTRY_SCHEMA, tasks)
    starts = day_entries.select(*day_keys, F.col("_c_in").alias("_start_c"), F.col("_done").alias("_start_done"))
    entries = map_groups(summaries.join(starts, day_keys), day_keys, ["chunk", "_cand_cs"],
                         _fold(threshold, "chunk"), ENTRY_SCHEMA, tasks)
    joined = t.join(entries, PART)
    return map_chunks(joined.select(*cols, "_c_in", "_done"), _assign(threshold), ASSIGNED_SCHEMA)


def _threshold_bars(ticks: DataFrame, measure, threshold: int, idx_name: str, dollar: bool, tasks: int | None) -> DataFrame:
    numbered = threshold_bar_numbers(ticks, measure, threshold, tasks)
    # Day, chunk of the day (below 2^17) and position in the chunk (below 2^30) as one number: with an order of
    # fixed width the bars are built by hashing, without a sort.
    o = F.unix_date("trade_date").cast("long") * F.lit(1 << 47) + F.col("chunk") * F.lit(1 << 30) + F.col("_ord")
    aggs = [
        F.min_by("price", o).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", o).alias("close"),
        F.sum("volume").alias("volume"),
        F.count("*").alias("tick_count"),
        F.min_by("trade_date", o).alias("date"),
        F.min_by("time_us", o).alias("time_start_us"),
        F.max_by("time_us", o).alias("time_end_us"),
        F.min_by("session_int", o).alias("session"),
    ]
    if dollar:
        aggs.append(F.sum(F.col("price") * F.col("volume")).alias("dollar_value"))
    bars = numbered.groupBy("symbol", F.col("_bar").alias(idx_name)).agg(*aggs)
    return bars.withColumn("bar_return", div(F.col("close") - F.col("open"), F.col("open")))


def volume_bars(ticks: DataFrame, threshold: float = 10_000, tasks: int | None = None) -> DataFrame:
    """Bars cut when the running share volume reaches ``threshold`` (counter restarts at 0)."""
    return _threshold_bars(ticks, F.col("volume"), threshold, "volume_bar_idx", False, tasks).select(
        "symbol", "volume_bar_idx", "open", "high", "low", "close", "volume", "tick_count", "date",
        "time_start_us", "time_end_us", "session", "bar_return",
    )


def dollar_bars(ticks: DataFrame, threshold: float = 50_000_000, tasks: int | None = None) -> DataFrame:
    """Bars cut when the running traded value (price times shares) reaches ``threshold``."""
    return _threshold_bars(ticks, F.col("price") * F.col("volume"), threshold, "dollar_bar_idx", True, tasks).select(
        "symbol", "dollar_bar_idx", "open", "high", "low", "close", "volume", "dollar_value", "tick_count",
        "time_start_us", "time_end_us", "bar_return",
    )
