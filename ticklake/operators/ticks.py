"""Tick validation, quarantine, normalisation, de-duplication and symbol filters.

Raw ticks arrive as delivered text: padded issue codes, times that may have
lost a leading zero, null or zero prices, repeated rows (whose copies may
differ in code padding or in a blank-versus-null supervision flag), and late
rows. These operators turn them into typed ticks keyed by
``(symbol, trade_date, transaction_id)``.

Tick-level work is spread over ``(symbol, trade_date, chunk)`` with
``chunk = time_us // chunk_us``: a hot issue can hold a large share of all
ticks, so partitioning by symbol or by day alone would put one issue-day
into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.functions.expr import blank_to_null, date_is_valid, strip_code, time_is_valid, time_part, time_us
from ticklake.schema import RAW_TICK_COLUMNS, RAW_TICK_SCHEMA, US_PER_MINUTE

# Spread of tick-level partitions inside one symbol-day.
CHUNK_US = US_PER_MINUTE
#: Ticks that one task takes from the exchange, on average; a larger table is dealt among more tasks.
TASK_ROWS = 500_000

# Rule names of the quarantine, in the order they are checked.
REASONS = ["bad_date", "bad_time", "bad_price", "bad_volume"]

# Columns that make two delivered rows the same tick (issue code stripped,
# blank supervision flag read as null).
DISTINCT_COLUMNS = [
    "symbol",
    "date",
    "isin_code",
    "exchange_code",
    "issue_classification",
    "industry_code",
    "supervision_flag",
    "time",
    "session",
    "price",
    "volume",
    "transaction_id",
]

# Tie-break order of ticks inside one symbol-day after time and id.
TICK_ORDER = ["time_us", "transaction_id", "price", "volume", "session_int", "isin_code", "supervision_flag"]


def with_symbol(raw: DataFrame) -> DataFrame:
    """Adds ``symbol``: the issue code stripped of padding."""
    return raw.withColumn("symbol", strip_code("issue_code"))


def failed_rule(date: Column, time: Column, price: Column, volume: Column) -> Column:
    """Name of the first validation rule a raw row breaks, null when it passes."""
    return (
        F.when(~F.coalesce(date_is_valid(date), F.lit(False)), F.lit("bad_date"))
        .when(~F.coalesce(time_is_valid(time), F.lit(False)), F.lit("bad_time"))
        .when(price.isNull() | F.isnan(price) | ~(price > 0), F.lit("bad_price"))
        .when(volume.isNull() | (volume < 0), F.lit("bad_volume"))
    )


def with_reason(raw: DataFrame) -> DataFrame:
    return raw.withColumn("reason", failed_rule(F.col("date"), F.col("time"), F.col("price"), F.col("volume")))


def quarantine(raw: DataFrame) -> DataFrame:
    """Every raw row failing a rule, as delivered, with ``symbol`` and ``reason``."""
    return with_reason(with_symbol(raw)).where(F.col("reason").isNotNull())


def parse_ticks(raw: DataFrame, chunk_us: int = CHUNK_US, prices_checked: bool = True) -> DataFrame:
    """Valid raw rows keyed for the tick exchange (not yet de-duplicated).

    Adds ``symbol``, ``trade_date`` and ``chunk`` (the partition keys) to the
    delivered columns, with a blank supervision flag read as null. The typed
    time columns are derived after de-duplication (``with_typed_columns``), so
    the exchange carries the delivered row once. With ``prices_checked=False``
    only the date and time rules apply (null and zero prices or volumes stay,
    as profiling wants them).
    """
    rows = with_reason(with_symbol(raw))
    ok = F.col("reason").isNull()
    if not prices_checked:
        ok = ok | ~F.col("reason").isin("bad_date", "bad_time")
    rows = rows.where(ok).drop("reason")
    return rows.select(
        "symbol",
        F.try_to_date("date", "yyyyMMdd").alias("trade_date"),
        F.floor(time_us(F.col("time")) / F.lit(chunk_us)).alias("chunk"),
        "date",
        "time",
        "session",
        "price",
        "volume",
        "transaction_id",
        "isin_code",
        "exchange_code",
        "issue_classification",
        "industry_code",
        blank_to_null("supervision_flag").alias("supervision_flag"),
    ).where(F.col("symbol").isNotNull() & F.col("trade_date").isNotNull() & F.col("chunk").isNotNull())


def with_typed_columns(rows: DataFrame) -> DataFrame:
    """Typed tick columns from the delivered text of parsed rows (time of day in microseconds and its parts)."""
    t = F.col("time")
    return rows.select(
        "symbol",
        "trade_date",
        "transaction_id",
        time_us(t).alias("time_us"),
        time_part(t, 1, 2).alias("hour"),
        time_part(t, 3, 2).alias("minute"),
        time_part(t, 5, 2).alias("second"),
        time_part(t, 7, 6).alias("microsecond"),
        F.expr("try_cast(session AS INT)").alias("session_int"),
        "price",
        "volume",
        "isin_code",
        "exchange_code",
        "issue_classification",
        "industry_code",
        "supervision_flag",
        "date",
        "time",
        "session",
        "chunk",
    )


def tasks_for(*stored: DataFrame) -> int | None:
    """Tasks that the rows of stored tables need together, or None where the session's shuffle partitions are enough.

    The rows are counted, which for Parquet tables takes no more than the files' footers.
    """
    needed = -(-sum(df.count() for df in stored) // TASK_ROWS)
    return needed if needed > int(stored[0].sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def dealt(df: DataFrame, keys: list[str], tasks: int | None = None) -> DataFrame:
    """``df`` hash-partitioned by ``keys`` among ``tasks`` (default: the session's shuffle partitions)."""
    return df.repartition(tasks, *keys) if tasks else df.repartition(*keys)


def distinct_ticks(ticks: DataFrame, by: list[str] | None = None, tasks: int | None = None) -> DataFrame:
    """One row per distinct tick, with typed columns.

    The parsed rows are hash-partitioned by ``by`` (default ``symbol,
    trade_date, chunk``) before the de-duplication, so a later window or
    aggregate keyed by a superset of ``by`` reuses this one exchange. Copies
    always agree on ``by``, so removing them per partition is exact. The
    typed columns are computed after it, once per distinct tick and spread
    over all partitions.
    """
    keys = by or ["symbol", "trade_date", "chunk"]
    return with_typed_columns(dealt(ticks, keys, tasks).distinct())


def valid_ticks(raw: DataFrame, by: list[str] | None = None, chunk_us: int = CHUNK_US, counted: bool = False) -> DataFrame:
    """Valid distinct ticks of a raw tick table; with ``counted`` a large one is dealt among more tasks (``tasks_for``)."""
    return distinct_ticks(parse_ticks(raw, chunk_us), by, tasks_for(raw) if counted else None)


def chunk_of(time: str) -> Column:
    """The part of the day that a time in microseconds falls into."""
    return F.floor(F.col(time) / F.lit(CHUNK_US))


def in_slices(ticks: DataFrame) -> DataFrame:
    """Stored ticks (already validated and distinct) in the partitioning that numbering and bars expect."""
    return ticks.withColumn("chunk", chunk_of("time_us")).repartition("symbol", "trade_date", "chunk")


NORMALIZED_COLUMNS = [
    "symbol",
    "trade_date",
    "transaction_id",
    "time_us",
    "hour",
    "minute",
    "second",
    "microsecond",
    "session_int",
    "price",
    "volume",
    "isin_code",
]


def normalize_ticks(raw: DataFrame) -> DataFrame:
    """Typed, keyed ticks: one row per valid distinct tick of ``raw``."""
    return valid_ticks(raw, counted=True).select(*NORMALIZED_COLUMNS)


def filter_symbols(raw: DataFrame, codes: list[str]) -> DataFrame:
    """Raw rows whose stripped issue code is one of ``codes`` (also stripped), with ``symbol``.

    Repeated rows stay; nothing is validated. An empty list gives no rows.
    """
    wanted = sorted({c.strip(" \t\r\n") for c in codes})
    rows = with_symbol(raw)
    if not wanted:
        return rows.where(F.lit(False))
    return rows.where(F.col("symbol").isin(wanted))


def scan_limit(raw: DataFrame, n: int, code: str | None = None) -> DataFrame:
    """Counts of a row-capped read: at most ``n`` file rows, then the symbol filter.

    Which rows the cap keeps is not fixed (as with any capped scan); the counts are.
    """
    capped = raw.limit(n).select(strip_code("issue_code").alias("symbol"))
    kept = F.count("*") if code is None else F.count_if(F.col("symbol") == code.strip(" \t\r\n"))
    return capped.agg(F.count("*").cast("long").alias("rows_read"), kept.cast("long").alias("rows_kept"))


def check_raw_columns(raw: DataFrame) -> None:
    """Fails when a tick table does not have exactly the 12 delivered columns with their types."""
    found = [(f.name, f.dataType) for f in raw.schema]
    if found != [(f.name, f.dataType) for f in RAW_TICK_SCHEMA]:
        raise ValueError(f"tick table columns {raw.dtypes} differ from the delivered layout {RAW_TICK_COLUMNS}")
