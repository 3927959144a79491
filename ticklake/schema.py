"""Table schemas and the fixed names the library agrees on."""

from __future__ import annotations

from pyspark.sql import types as T

# The 12 columns of a delivered tick file, as headed in the CSV, and their
# snake-case names in the library (same order).
RAW_TICK_HEADERS = [
    "date",
    "issue code",
    "isin code",
    "exchange code",
    "issue classification",
    "industry code",
    "securities under supervision and to be delisted flag",
    "time",
    "session distinction",
    "price",
    "trading volume",
    "transaction id",
]
RAW_TICK_COLUMNS = [
    "date",
    "issue_code",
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

RAW_TICK_SCHEMA = T.StructType(
    [
        T.StructField(name, T.DoubleType() if name == "price" else T.LongType() if name == "volume" else T.StringType())
        for name in RAW_TICK_COLUMNS
    ]
)

# Padding characters stripped from both ends of an issue code.
CODE_PADDING = " \t\r\n"

# Microseconds in one second, minute and hour.
US_PER_SECOND = 1_000_000
US_PER_MINUTE = 60 * US_PER_SECOND
US_PER_HOUR = 60 * US_PER_MINUTE

# Trade actions of the replay.
HOLD, BUY, SELL = 0, 1, 2
ACTION_NAMES = {HOLD: "HOLD", BUY: "BUY", SELL: "SELL"}

# Default state vector: 27 feature columns, in this order.
DEFAULT_STATE_COLUMNS = [
    "return_1",
    "return_5",
    "return_20",
    "return_100",
    "price_position_20",
    "price_position_100",
    "realized_vol_20",
    "realized_vol_100",
    "vol_ratio",
    "volume_ratio_20",
    "volume_ratio_100",
    "volume_zscore",
    "vwap_deviation_20",
    "vwap_deviation_100",
    "dollar_volume_normalized",
    "ofi_normalized_20",
    "ofi_normalized_100",
    "cum_sign_normalized_20",
    "trade_sign",
    "rsi_20_normalized",
    "bb_position_20",
    "bb_width_20",
    "macd_histogram_normalized",
    "time_sin",
    "time_cos",
    "is_opening",
    "is_closing",
]

# Columns of a tick bar as the bar job writes it.
TICK_BAR_COLUMNS = [
    "symbol",
    "bar_idx",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "tick_count",
    "date",
    "time_start_us",
    "time_end_us",
    "session",
    "vwap_simple",
    "price_std",
    "volume_mean",
    "volume_max",
    "vwap",
    "range",
    "bar_return",
    "duration_us",
    "dollar_volume",
]
