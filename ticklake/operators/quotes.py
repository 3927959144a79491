"""Trades set against the quotes that stood before them: trade direction (Lee and Ready) and spreads.

Trades and quotes share one exchange by ``(symbol, trade_date, chunk)`` and lie in one order of time there, so that the
last quote before a trade is the last one above it. What a chunk needs from earlier ones (the day's last quote, the
symbol's last price and its last move) comes from a table of one row per chunk. No task holds a symbol or a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.expr import div, time_us
from ticklake.operators.numbering import PART_KEYS
from ticklake.operators.ticks import CHUNK_US, TICK_ORDER, dealt, parse_ticks, tasks_for

#: A price this close to the middle of the quote tells nothing about the trade's side.
AT_MIDDLE = 0.00001


def usable_quotes(quotes: DataFrame) -> DataFrame:
    """Quotes with both sides, positive and not crossed."""
    sound = (F.col("bid") > 0) & (F.col("bid") <= F.col("ask")) & ~F.isnan("ask")
    return quotes.where(sound & F.col("quote_us").isNotNull()).select("symbol", "trade_date", "quote_us", "quote_id", "bid", "ask")


def _in_order(raw: DataFrame, quotes: DataFrame) -> DataFrame:
    """Distinct valid trades and usable quotes with ``_n``, their place in the chunk; ``_quote``, the last one so far;
    and ``_move``, the sign of the last change of price within the chunk."""
    keyed = usable_quotes(quotes).withColumn("chunk", F.floor(F.col("quote_us") / F.lit(CHUNK_US)))
    both = dealt(parse_ticks(raw).unionByName(keyed, allowMissingColumns=True), PART_KEYS, tasks_for(raw, quotes)).distinct()
    both = both.withColumns({"time_us": F.coalesce("quote_us", time_us(F.col("time"))), "session_int": F.expr("try_cast(session AS INT)")})
    # A quote holds for later trades only: at the same time the trade comes first.
    chunk = Window.partitionBy(*PART_KEYS).orderBy("time_us", F.col("quote_us").isNotNull(), "quote_id", *TICK_ORDER[1:])
    so_far = chunk.rowsBetween(Window.unboundedPreceding, 0)
    quote = F.when(F.col("quote_us").isNotNull(), F.struct("bid", "ask"))
    both = both.withColumns({
        "_n": F.row_number().over(chunk),
        "_quote": F.last(quote, ignorenulls=True).over(so_far),
        "_before": F.last("price", ignorenulls=True).over(chunk.rowsBetween(Window.unboundedPreceding, -1))})
    change = F.signum(F.col("price") - F.col("_before"))
    return both.withColumn("_move", F.last(F.when(change != 0, change), ignorenulls=True).over(so_far)).drop("_before")


def signed_ticks(raw: DataFrame, quotes: DataFrame) -> DataFrame:
    """Valid distinct ticks with the quote before them, ``mid``, ``sign`` (1 bought, -1 sold, 0 unknown) and ``rule``.

    A tick's quote is the usable one of its day in force strictly before it (of several at one time the one with the greatest
    id). A price above its middle was bought, one below sold (``rule`` is ``quote``). At the middle, or without a quote,
    the symbol's last change of price decides, over days (``tick``).
    """
    both = _in_order(raw, quotes)
    traded = F.when(F.col("quote_us").isNull(), F.col("_n"))
    ends = both.groupBy(*PART_KEYS).agg(
        F.max_by("_quote", "_n").alias("_quote"), F.max_by("_move", "_n").alias("_move"),
        F.min_by("price", traded).alias("_first"), F.max_by("price", traded).alias("_last"))
    day = Window.partitionBy("symbol", "trade_date").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("symbol").orderBy("trade_date", "chunk").rowsBetween(Window.unboundedPreceding, -1)
    jump = F.signum(F.col("_first") - F.last("_last", ignorenulls=True).over(whole))
    ends = ends.withColumn("_jump", F.when(jump != 0, jump)).withColumn("_end", F.coalesce("_move", "_jump"))
    before = ends.select(*PART_KEYS, F.last("_quote", ignorenulls=True).over(day).alias("_earlier"),
                         F.coalesce("_jump", F.last("_end", ignorenulls=True).over(whole)).alias("_start"))
    ticks = both.where("quote_us is null").drop("bid", "ask").join(before, PART_KEYS)
    quote = F.coalesce("_quote", "_earlier")
    ticks = ticks.withColumns({"bid": quote["bid"], "ask": quote["ask"], "mid": (quote["bid"] + quote["ask"]) / 2})
    apart = F.coalesce(F.abs(F.col("price") - F.col("mid")) >= AT_MIDDLE, F.lit(False))
    sign = F.when(apart, F.signum(F.col("price") - F.col("mid"))).otherwise(F.coalesce("_move", "_start", F.lit(0.0)))
    return ticks.select("symbol", "trade_date", "transaction_id", "time_us", "price", "volume", "bid", "ask", "mid",
                        sign.cast("int").alias("sign"), F.when(apart, "quote").otherwise("tick").alias("rule"))


def spread_costs(signed: DataFrame) -> DataFrame:
    """Per symbol and day: quoted and half effective spread relative to the middle, weighted by volume, and volumes by side."""
    volume, quoted = F.col("volume"), F.when(F.col("mid").isNotNull(), F.col("volume"))
    weighted = lambda x: div(F.sum(x * quoted), F.sum(quoted))
    side = lambda s: F.coalesce(F.sum(F.when(F.col("sign") == s, volume)), F.lit(0))
    return signed.groupBy("symbol", "trade_date").agg(
        F.count("*").alias("n_ticks"), F.count("mid").alias("n_quoted"),
        weighted((F.col("ask") - F.col("bid")) / F.col("mid")).alias("quoted_spread"),
        weighted(F.abs(F.col("price") - F.col("mid")) / F.col("mid")).alias("half_spread"),
        side(1).alias("buy_volume"), side(-1).alias("sell_volume"))
