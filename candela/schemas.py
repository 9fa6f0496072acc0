"""Column names, Spark schemas and fixed vocabularies shared by the library."""

from __future__ import annotations

from pyspark.sql import types as T

SERIES_KEY = ("symbol", "interval")
CANDLE_KEY = ("symbol", "interval", "open_time")

# Exchange kline fields, in the positional order of the exchange's array payload.
KLINE_FIELDS = (
    "open_time",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "close_time",
    "quote_asset_volume",
    "number_of_trades",
    "taker_buy_base_asset_volume",
    "taker_buy_quote_asset_volume",
    "ignore",
)

PRICE_FIELDS = ("open", "high", "low", "close", "volume")
DECIMAL_FIELDS = (
    "open",
    "high",
    "low",
    "close",
    "volume",
    "quote_asset_volume",
    "taker_buy_base_asset_volume",
    "taker_buy_quote_asset_volume",
)
INTEGER_FIELDS = ("number_of_trades", "ignore")
TIME_FIELDS = ("open_time", "close_time")

# Typed raw candle: the series key followed by the 12 exchange fields.
CANDLE_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("interval", T.StringType()),
        T.StructField("open_time", T.TimestampType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("close_time", T.TimestampType()),
        T.StructField("quote_asset_volume", T.DoubleType()),
        T.StructField("number_of_trades", T.LongType()),
        T.StructField("taker_buy_base_asset_volume", T.DoubleType()),
        T.StructField("taker_buy_quote_asset_volume", T.DoubleType()),
        T.StructField("ignore", T.LongType()),
    ]
)
CANDLE_COLUMNS = tuple(f.name for f in CANDLE_SCHEMA.fields)

# Indicator columns in the order the feature table lists them.
INDICATOR_COLUMNS = (
    "return",
    "log_return",
    "volatility",
    "sma_14",
    "sma_50",
    "ema_14",
    "ema_50",
    "rsi",
    "macd",
    "macd_signal",
    "macd_hist",
    "bb_upper",
    "bb_lower",
    "bb_width",
)

FORWARD_HORIZON = 6
TARGET_COLUMN = f"target_close_shift_{FORWARD_HORIZON}"
FORWARD_RETURN_COLUMN = f"future_return_{FORWARD_HORIZON}"

FEATURE_TABLE_COLUMNS = CANDLE_COLUMNS + INDICATOR_COLUMNS + (TARGET_COLUMN, FORWARD_RETURN_COLUMN)
LABELED_TABLE_COLUMNS = FEATURE_TABLE_COLUMNS + ("label", "label_binary")

# The saved model feature list: numeric labeled-table columns in table order,
# without both times, both labels and the shifted target close.
MODEL_FEATURES = (
    "open",
    "high",
    "low",
    "close",
    "volume",
    "quote_asset_volume",
    "number_of_trades",
    "taker_buy_base_asset_volume",
    "taker_buy_quote_asset_volume",
    "ignore",
    "return",
    "log_return",
    "volatility",
    "sma_14",
    "sma_50",
    "ema_14",
    "ema_50",
    "rsi",
    "macd",
    "macd_signal",
    "macd_hist",
    "bb_upper",
    "bb_lower",
    "bb_width",
    "future_return_6",
)
# The same list without the forward-looking column, for leak-free models.
LEAK_FREE_FEATURES = tuple(f for f in MODEL_FEATURES if f != FORWARD_RETURN_COLUMN)

# Class labels: 0 neutral, 1 pump, 2 crash.
LABEL_NAMES = {0: "neutral", 1: "pump", 2: "crash"}

# Model slots, in the order bundles store and online voting ranks them.
MODEL_SLOTS = ("rf", "xgb", "lgbm")

# Length of one candle for each supported interval code, in milliseconds.
INTERVAL_MILLIS = {
    "1m": 60_000,
    "15m": 900_000,
    "1h": 3_600_000,
    "4h": 14_400_000,
    "1d": 86_400_000,
}

REQUEST_CANDLE_SCHEMA = T.StructType([T.StructField(name, T.DoubleType()) for name in PRICE_FIELDS])
REQUEST_BODY_SCHEMA = T.StructType(
    [
        T.StructField("coin", T.VariantType()),
        T.StructField("candles", T.ArrayType(REQUEST_CANDLE_SCHEMA)),
    ]
)
