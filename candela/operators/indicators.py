"""Technical indicators over candle series, in the two dialects the models meet.

* **batch** - what the feature table (and so every trained model) uses.
* **serving** - what online signal requests get, computed over the candle list
  a request carries.

Both dialects use the same column names. Every window counts rows of one
series (``keys``) ordered by ``order``; gaps in time are ignored. Rolling
values need all rows of their window non-null. Division by zero and the log
of zero give null.

All indicators share the series partitioning, so a whole chain costs one
shuffle, and every expression is a built-in window or scalar function.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.functions.ema import ema_adjusted, ema_recursive
from candela.functions.windows import history_window, rolling, series_window
from candela.schemas import FORWARD_HORIZON, INDICATOR_COLUMNS, SERIES_KEY

Keys = Sequence[str]

RSI_WINDOW = 14
VOLATILITY_WINDOW = 14
BOLLINGER_WINDOW = 20
SMA_WINDOWS = (14, 50)
EMA_SPANS = (14, 50)
MACD_FAST, MACD_SLOW, MACD_SIGNAL = 12, 26, 9
RSI_EPSILON = 1e-9


def _prev(x: str, keys: Keys, order: str):
    return F.lag(x).over(series_window(keys, order))


def simple_return(df: DataFrame, keys: Keys = SERIES_KEY, order: str = "open_time", price: str = "close") -> DataFrame:
    """``return = f / f' - 1`` with ``f`` the price, a null carried over by the last known one."""
    filled = "__filled_price"
    df = df.withColumn(filled, F.last(price, ignorenulls=True).over(history_window(keys, order)))
    ret = F.try_divide(F.col(filled), _prev(filled, keys, order)) - 1.0
    return df.withColumn("return", ret).drop(filled)


def log_return(
    df: DataFrame,
    keys: Keys = SERIES_KEY,
    order: str = "open_time",
    price: str = "close",
    dialect: str = "batch",
) -> DataFrame:
    """``ln(c / c')`` (batch) or ``ln(c) - ln(c')`` (serving); no carrying of prices."""
    prev = _prev(price, keys, order)
    if dialect == "batch":
        value = F.log(F.try_divide(F.col(price), prev))
    else:
        value = F.log(price) - F.log(prev)
    return df.withColumn("log_return", value)


def volatility(df: DataFrame, source: str, keys: Keys = SERIES_KEY, order: str = "open_time", n: int = VOLATILITY_WINDOW) -> DataFrame:
    """Sample deviation of ``source`` over ``n`` rows (``log_return`` batch, ``return`` serving)."""
    return df.withColumn("volatility", rolling(F.stddev_samp, F.col(source), keys, order, n))


def sma(df: DataFrame, keys: Keys = SERIES_KEY, order: str = "open_time", price: str = "close", windows: Sequence[int] = SMA_WINDOWS) -> DataFrame:
    return df.withColumns({f"sma_{n}": rolling(F.avg, F.col(price), keys, order, n) for n in windows})


def ema(
    df: DataFrame,
    keys: Keys = SERIES_KEY,
    order: str = "open_time",
    price: str = "close",
    spans: Sequence[int] = EMA_SPANS,
    dialect: str = "batch",
) -> DataFrame:
    """``ema_n`` columns: seeded recursive (batch) or history-weighted (serving)."""
    scan = ema_recursive if dialect == "batch" else ema_adjusted
    return scan(df, keys, order, price, {f"ema_{n}": n for n in spans})


def rsi(
    df: DataFrame,
    keys: Keys = SERIES_KEY,
    order: str = "open_time",
    price: str = "close",
    n: int = RSI_WINDOW,
    dialect: str = "batch",
) -> DataFrame:
    """``100 - 100 / (1 + G / (L + 1e-9))`` from simple means of gains and losses.

    Batch counts a missing price change as 0 (so it starts on row ``n``);
    serving keeps it missing (so it needs ``n`` real changes).
    """
    d = F.col(price) - _prev(price, keys, order)
    if dialect == "batch":
        d = F.coalesce(d, F.lit(0.0))
        w = series_window(keys, order).rowsBetween(-(n - 1), 0)
        full = F.count(F.lit(1)).over(w) == n
        gain = F.when(full, F.avg(F.greatest(d, F.lit(0.0))).over(w))
        loss = F.when(full, F.avg(F.greatest(-d, F.lit(0.0))).over(w))
    else:
        change = "__rsi_change"
        df = df.withColumn(change, d)
        dc = F.col(change)
        gain = rolling(F.avg, F.when(dc.isNotNull(), F.greatest(dc, F.lit(0.0))), keys, order, n)
        loss = rolling(F.avg, F.when(dc.isNotNull(), F.greatest(-dc, F.lit(0.0))), keys, order, n)
    value = 100.0 - 100.0 / (1.0 + gain / (loss + RSI_EPSILON))
    return df.withColumn("rsi", value).drop("__rsi_change")


def macd(
    df: DataFrame,
    keys: Keys = SERIES_KEY,
    order: str = "open_time",
    price: str = "close",
    dialect: str = "batch",
) -> DataFrame:
    """``macd = ema_12 - ema_26``, ``macd_signal = ema_9(macd)``, ``macd_hist`` their difference."""
    scan = ema_recursive if dialect == "batch" else ema_adjusted
    df = scan(df, keys, order, price, {_FAST: MACD_FAST, _SLOW: MACD_SLOW})
    return _macd_from(df, keys, order, dialect)


_FAST, _SLOW = "__macd_fast", "__macd_slow"


def _macd_from(df: DataFrame, keys: Keys, order: str, dialect: str) -> DataFrame:
    scan = ema_recursive if dialect == "batch" else ema_adjusted
    df = df.withColumn("macd", F.col(_FAST) - F.col(_SLOW)).drop(_FAST, _SLOW)
    df = scan(df, keys, order, "macd", {"macd_signal": MACD_SIGNAL})
    return df.withColumn("macd_hist", F.col("macd") - F.col("macd_signal"))


def bollinger(
    df: DataFrame,
    keys: Keys = SERIES_KEY,
    order: str = "open_time",
    price: str = "close",
    n: int = BOLLINGER_WINDOW,
    dialect: str = "batch",
) -> DataFrame:
    """Bands at mean +- 2 sample deviations; width relative to the mean (batch) or in price units (serving)."""
    mean, dev = "__bb_mean", "__bb_dev"
    df = df.withColumns(
        {
            mean: rolling(F.avg, F.col(price), keys, order, n),
            dev: rolling(F.stddev_samp, F.col(price), keys, order, n),
        }
    )
    upper = F.col(mean) + 2.0 * F.col(dev)
    lower = F.col(mean) - 2.0 * F.col(dev)
    width = F.try_divide(upper - lower, F.col(mean)) if dialect == "batch" else upper - lower
    return df.withColumns({"bb_upper": upper, "bb_lower": lower, "bb_width": width}).drop(mean, dev)


def forward_target(
    df: DataFrame, keys: Keys = SERIES_KEY, order: str = "open_time", price: str = "close", horizon: int = FORWARD_HORIZON
) -> DataFrame:
    """``target_close_shift_h`` (the price ``h`` rows later) and ``future_return_h``."""
    target = f"target_close_shift_{horizon}"
    df = df.withColumn(target, F.lead(price, horizon).over(series_window(keys, order)))
    return df.withColumn(f"future_return_{horizon}", F.try_divide(F.col(target) - F.col(price), F.col(price)))


def indicators(
    df: DataFrame, keys: Keys = SERIES_KEY, order: str = "open_time", price: str = "close", dialect: str = "batch"
) -> DataFrame:
    """All 14 indicator columns of one dialect, in feature-table order."""
    if dialect not in ("batch", "serving"):
        raise ValueError(f"unknown dialect {dialect!r}")
    df = simple_return(df, keys, order, price)
    df = log_return(df, keys, order, price, dialect)
    df = volatility(df, "log_return" if dialect == "batch" else "return", keys, order)
    df = sma(df, keys, order, price)
    # All four EMAs of the price (14, 50 and the MACD pair) in one scan.
    scan = ema_recursive if dialect == "batch" else ema_adjusted
    spans = {f"ema_{n}": n for n in EMA_SPANS}
    df = scan(df, keys, order, price, {**spans, _FAST: MACD_FAST, _SLOW: MACD_SLOW})
    df = rsi(df, keys, order, price, dialect=dialect)
    df = _macd_from(df, keys, order, dialect)
    df = bollinger(df, keys, order, price, dialect=dialect)
    return df.select(*[c for c in df.columns if c not in INDICATOR_COLUMNS], *INDICATOR_COLUMNS)


def serving_from_batch(df: DataFrame, keys: Keys = SERIES_KEY, order: str = "open_time", price: str = "close") -> DataFrame:
    """Serving-dialect values of the drift-prone indicators, next to batch columns named ``batch_<name>``.

    Returns, means and bands are the same in both dialects, so only the
    serving volatility (of simple returns), history-weighted EMAs and MACD,
    the strict RSI and the absolute band width are computed.
    """
    df = df.withColumn("return", F.col("batch_return"))
    df = volatility(df, "return", keys, order)
    df = ema_adjusted(df, keys, order, price, {**{f"ema_{n}": n for n in EMA_SPANS}, _FAST: MACD_FAST, _SLOW: MACD_SLOW})
    df = _macd_from(df, keys, order, "serving")
    df = rsi(df, keys, order, price, dialect="serving")
    return df.withColumn("bb_width", F.col("batch_bb_upper") - F.col("batch_bb_lower"))
