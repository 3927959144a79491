"""Table-level queries over delivered raw ticks: ``f(spark, data_dir) -> DataFrame``.

Each reads ``raw_ticks`` of ``data_dir`` and runs one operator of the library
over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.operators import bars as B
from ticklake.operators import market as MK
from ticklake.operators import profile as P
from ticklake.operators import quotes as Q
from ticklake.operators import threshold_bars as TB
from ticklake.operators import ticks as T
from ticklake.operators.numbering import tick_numbers
from ticklake.session import scratch_path
from ticklake.sources.tables import table


def raw_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "raw_ticks")


def tick_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, keyed ticks: one row per valid distinct tick."""
    return T.normalize_ticks(raw_ticks(spark, data_dir))


def busiest_codes(raw: DataFrame, n: int = 2) -> list[str]:
    """The ``n`` stripped issue codes with the most delivered rows (a small aggregate)."""
    top = raw.groupBy(T.strip_code("issue_code").alias("symbol")).count().orderBy(F.desc("count"), "symbol").limit(n)
    return [r["symbol"] for r in top.collect()]


def tick_filter_symbol(spark: SparkSession, data_dir: str, codes: list[str] | None = None) -> DataFrame:
    """Raw rows of the given issue codes (default: the two busiest), matched after stripping padding."""
    raw = raw_ticks(spark, data_dir)
    codes = busiest_codes(raw, 2) if codes is None else codes
    return T.filter_symbols(raw, codes).select(
        "symbol", "date", "issue_code", "time", "session", "price", "volume", "transaction_id"
    )


def scan_limit(spark: SparkSession, data_dir: str, n: int = 1000, code: str | None = None) -> DataFrame:
    """Counts of a capped read of at most ``n`` file rows, then the optional code filter."""
    return T.scan_limit(raw_ticks(spark, data_dir), n, code)


def tick_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows failing validation with the first rule they break."""
    return T.quarantine(raw_ticks(spark, data_dir)).select(
        "symbol", "date", "time", "price", "volume", "transaction_id", "reason"
    )


def tick_number(spark: SparkSession, data_dir: str, bar_size: int = 100) -> DataFrame:
    """Tick numbers across days and their ``bar_size``-tick bar."""
    return tick_numbers(T.valid_ticks(raw_ticks(spark, data_dir), counted=True), bar_size)


def tick_bars(spark: SparkSession, data_dir: str, bar_size: int = 100) -> DataFrame:
    """100-tick bars with OHLCV, timing, VWAP and derived columns."""
    return B.tick_bars(T.valid_ticks(raw_ticks(spark, data_dir), counted=True), bar_size)


def bar_vwap(spark: SparkSession, data_dir: str, bar_size: int = 100) -> DataFrame:
    """Volume-weighted price of each 100-tick bar (sum of price times shares over shares; null without volume)."""
    return tick_bars(spark, data_dir, bar_size).select("symbol", "bar_idx", "volume", "vwap", "dollar_volume")


def tick_bars_short(spark: SparkSession, data_dir: str, bar_size: int = 100) -> DataFrame:
    """Tick bars, short projection."""
    return B.tick_bars(T.valid_ticks(raw_ticks(spark, data_dir), counted=True), bar_size, include_metadata=False)


def tick_bars_daily(spark: SparkSession, data_dir: str, bar_size: int = 100) -> DataFrame:
    """Tick bars restarting every trading day."""
    return B.daily_tick_bars(T.valid_ticks(raw_ticks(spark, data_dir), counted=True), bar_size)


def tick_bars_by_session(spark: SparkSession, data_dir: str, bar_size: int = 100) -> DataFrame:
    """Tick bars restarting at every trading session, so that none spans the lunch break."""
    return B.daily_tick_bars(T.valid_ticks(raw_ticks(spark, data_dir), counted=True), bar_size, by_session=True)


def time_bars(spark: SparkSession, data_dir: str, interval_seconds: int = 60) -> DataFrame:
    """Clock bars per symbol and day; empty intervals produce none."""
    return B.time_bars(raw_ticks(spark, data_dir), interval_seconds)


def volume_bars(spark: SparkSession, data_dir: str, threshold: float = 50_000) -> DataFrame:
    """Volume bars with the counter reset rule."""
    raw = raw_ticks(spark, data_dir)
    return TB.volume_bars(T.valid_ticks(raw, counted=True), threshold, T.tasks_for(raw))


def dollar_bars(spark: SparkSession, data_dir: str, threshold: float = 50_000_000) -> DataFrame:
    """Dollar (traded value) bars with the counter reset rule."""
    raw = raw_ticks(spark, data_dir)
    return TB.dollar_bars(T.valid_ticks(raw, counted=True), threshold, T.tasks_for(raw))


def describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol summary of tick price and volume."""
    return P.describe_ticks(raw_ticks(spark, data_dir))


def ticks_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trades and volume per symbol and day."""
    return P.ticks_per_day(T.valid_ticks(raw_ticks(spark, data_dir), counted=True))


def reduction_ratio(spark: SparkSession, data_dir: str, bar_size: int = 100) -> DataFrame:
    """Ticks per 100-tick bar series, per symbol."""
    return P.reduction_ratio(T.valid_ticks(raw_ticks(spark, data_dir), counted=True), bar_size)


def _signed(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.signed_ticks(raw_ticks(spark, data_dir), table(spark, data_dir, "quotes"))


def lee_ready_sign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each trade was bought or sold, by the quote before it or else by the last change of price."""
    return _signed(spark, data_dir).drop("bid", "ask")


def spread_cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quoted and effective spreads per symbol and day: what trading costs next to the flat rate of the replay."""
    return Q.spread_costs(_signed(spark, data_dir))


def market_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each symbol's five-minute returns follow those of the rest of the market, up to a quarter of an hour later."""
    path = f"{scratch_path(spark, 'market')}/returns"
    MK.slot_returns(raw_ticks(spark, data_dir)).write.parquet(path)
    return MK.lead_lag(spark.read.parquet(path))
