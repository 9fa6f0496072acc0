"""Landed exchange klines: typing and the latest-fetch-wins merge.

A landed row is one candle as one fetch returned it, with prices as decimal
text. Fetch windows overlap, so a candle lands many times; the last candle of
a fetch may still have been open, so later fetches revise it. The merge keeps,
per ``(symbol, interval, open_time)``, the row with the latest ``fetched_at``
(ties to the larger ``fetch_id``).

The merge is one aggregation on the candle key. Its partial (map-side) phase
collapses repeated landings before the shuffle, and the key includes
``open_time``, so a heavily polled symbol spreads over all reducers instead of
landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.functions.numeric import parse_decimal, parse_integer
from candela.schemas import CANDLE_COLUMNS, CANDLE_KEY, DECIMAL_FIELDS, KLINE_FIELDS

LANDED_EXTRA = ("fetch_id", "fetched_at")
# Which landing of a candle wins: the latest fetch time, ties to the larger fetch id.
VERSION_ORDER = ("fetched_at", "fetch_id")
MERGED_COLUMNS = CANDLE_COLUMNS + LANDED_EXTRA


def type_landed(landed: DataFrame) -> DataFrame:
    """Typed columns for landed rows: epoch ms to timestamps, decimal text to double.

    Text that is not a plain finite decimal becomes null. ``ignore`` becomes
    bigint. Other columns pass through.
    """
    typed = {}
    for name in DECIMAL_FIELDS:
        typed[name] = parse_decimal(name)
    typed["open_time"] = F.timestamp_millis(F.col("open_time").cast("long"))
    typed["close_time"] = F.timestamp_millis(F.col("close_time").cast("long"))
    typed["number_of_trades"] = F.col("number_of_trades").cast("long")
    typed["ignore"] = parse_integer("ignore")
    return landed.withColumns({k: v for k, v in typed.items() if k in landed.columns})


def latest_landed(landed: DataFrame, version_cols: tuple[str, ...] = VERSION_ORDER) -> DataFrame:
    """One row per candle key: the landed row with the greatest ``version_cols``.

    Works on raw or typed rows; the output keeps the input's column types.
    """
    rest = [c for c in landed.columns if c not in CANDLE_KEY and c not in version_cols]
    best = F.max(F.struct(*version_cols, *rest)).alias("__best")
    return landed.groupBy(*CANDLE_KEY).agg(best).select(
        *CANDLE_KEY, *[F.col(f"__best.{c}").alias(c) for c in (*version_cols, *rest)]
    )


VALUE_FIELDS = tuple(f for f in KLINE_FIELDS if f != "open_time")


def merge_landed(landed: DataFrame, fields: tuple[str, ...] = VALUE_FIELDS) -> DataFrame:
    """Typed candles with ``fetch_id`` and ``fetched_at``, the latest fetch winning.

    Deduplicates on the raw text first, so parsing runs once per candle.
    ``fields`` limits the value columns carried (and so read from storage):
    the winning row is chosen on the whole key, whatever is carried.
    """
    raw = landed.select(*CANDLE_KEY, *fields, *LANDED_EXTRA)
    out = type_landed(latest_landed(raw))
    return out.select(*[c for c in MERGED_COLUMNS if c in out.columns])


def candles(landed: DataFrame, fields: tuple[str, ...] = VALUE_FIELDS) -> DataFrame:
    """Typed candles without fetch bookkeeping: the input of every indicator job."""
    out = merge_landed(landed, fields)
    return out.select(*[c for c in CANDLE_COLUMNS if c in out.columns])
