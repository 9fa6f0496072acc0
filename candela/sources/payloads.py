"""Exchange response bodies: decode candle arrays, quarantine unusable payloads.

A usable payload has status 200 and a body that is a JSON array of
12-element arrays (an empty array is usable and yields nothing). Inner arrays
are positional klines; every value is read as text and typed strictly, so an
empty string, ``NaN``, JSON null or junk becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.functions.numeric import parse_decimal, parse_integer
from candela.schemas import CANDLE_COLUMNS, DECIMAL_FIELDS, KLINE_FIELDS

ROWS_TYPE = "array<array<string>>"


def _decoded(body: Column) -> Column:
    return F.from_json(body, ROWS_TYPE)


def usable(payloads: DataFrame) -> Column:
    arr = _decoded(F.col("body"))
    return (F.col("http_status") == 200) & arr.isNotNull() & F.forall(arr, lambda x: F.size(x) == 12)


def quarantine_reason() -> Column:
    """Why a payload cannot be used, or null when it can."""
    arr = _decoded(F.col("body"))
    return (
        F.when(F.col("http_status") != 200, F.concat(F.lit("http_status_"), F.col("http_status").cast("string")))
        .when(arr.isNull(), F.lit("unparsable_body"))
        .when(~F.forall(arr, lambda x: F.size(x) == 12), F.lit("not_12_fields"))
    )


def decode_payloads(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(candles, quarantine)``: typed candles of usable payloads with ``payload_id`` and
    ``fetched_at``, and the unusable payloads with a ``reason``."""
    tagged = payloads.withColumn("reason", quarantine_reason())
    quarantine = tagged.where(F.col("reason").isNotNull()).select(
        "payload_id", "symbol", "interval", "http_status", "fetched_at", "reason", "body"
    )
    rows = tagged.where(F.col("reason").isNull()).select(
        "payload_id", "symbol", "interval", "fetched_at", F.explode(_decoded(F.col("body"))).alias("k")
    )
    typed = {}
    for i, name in enumerate(KLINE_FIELDS):
        v = F.col("k")[i]
        if name in DECIMAL_FIELDS:
            typed[name] = parse_decimal(v)
        elif name in ("open_time", "close_time"):
            typed[name] = F.timestamp_millis(parse_integer(v))
        else:
            typed[name] = parse_integer(v)
    candles = rows.select("symbol", "interval", "payload_id", "fetched_at", *[e.alias(n) for n, e in typed.items()])
    return candles.select(*CANDLE_COLUMNS, "payload_id", "fetched_at"), quarantine


def latest_payload_candles(candles: DataFrame) -> DataFrame:
    """One row per candle key, from the payload with the latest ``fetched_at`` (ties: larger ``payload_id``)."""
    rest = [c for c in candles.columns if c not in ("symbol", "interval", "open_time", "fetched_at", "payload_id")]
    best = F.max(F.struct("fetched_at", "payload_id", *rest)).alias("b")
    merged = (
        candles.where(F.col("open_time").isNotNull())
        .groupBy("symbol", "interval", "open_time")
        .agg(best)
    )
    return merged.select("symbol", "interval", "open_time", *[f"b.{c}" for c in rest], "b.payload_id", "b.fetched_at").select(
        *CANDLE_COLUMNS, "payload_id", "fetched_at"
    )


def outcome() -> Column:
    """'ok' (200 and a JSON array), 'truncated' (200, not parsable as JSON) or 'error'."""
    is_array = F.from_json(F.col("body"), "array<string>").isNotNull()
    return (
        F.when((F.col("http_status") == 200) & is_array, F.lit("ok"))
        .when((F.col("http_status") == 200) & F.try_parse_json("body").isNull(), F.lit("truncated"))
        .otherwise(F.lit("error"))
    )


def error_code() -> Column:
    return F.from_json(F.col("body"), "struct<code:int>")["code"]
