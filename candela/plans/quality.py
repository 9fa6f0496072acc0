"""Data-quality jobs over the landed klines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.functions.numeric import parse_decimal
from candela.functions.windows import series_window
from candela.schemas import INTERVAL_MILLIS, SERIES_KEY
from candela.sources.tables import read_table

VERSION_FIELDS = ("open", "high", "low", "close", "volume", "number_of_trades")
CANDLE = ("symbol", "interval", "open_time")


def _interval_millis():
    pairs = []
    for k, v in INTERVAL_MILLIS.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.create_map(*pairs)[F.col("interval")]


def series_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: landed rows, candles, exact repeats, revised candles, null closes, time gaps.

    Distinct whole rows are found by one aggregation (repeats collapse in its
    partial phase); candles are summarised from those, and gaps come from a
    lag over each series' distinct open times.
    """
    k = read_table(spark, tables_dir, "klines")
    rows = k.groupBy(*k.columns).agg(F.count(F.lit(1)).alias("n"))
    per_candle = rows.groupBy(*CANDLE).agg(
        F.sum("n").alias("landed"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct(F.struct(*VERSION_FIELDS)).alias("versions"),
        F.max(F.struct("fetched_at", "fetch_id", "close")).alias("latest"),
    )
    null_close = F.when(parse_decimal(F.col("latest.close")).isNull(), 1).otherwise(0)
    prev = F.lag("open_time").over(series_window(SERIES_KEY, "open_time"))
    steps = (F.col("open_time") - prev) / _interval_millis() - 1
    per_candle = per_candle.withColumns({"missing_steps": F.greatest(steps, F.lit(0.0)), "null_close": null_close})
    out = per_candle.groupBy(*SERIES_KEY).agg(
        F.sum("landed").cast("long").alias("landed_rows"),
        F.count(F.lit(1)).alias("candles"),
        (F.sum("landed") - F.sum("distinct_rows")).cast("long").alias("exact_repeats"),
        F.count(F.when(F.col("versions") > 1, 1)).alias("revised_candles"),
        F.sum("null_close").cast("long").alias("null_close"),
        F.coalesce(F.sum("missing_steps"), F.lit(0.0)).cast("long").alias("gaps"),
        F.timestamp_millis(F.min("open_time")).alias("first_open"),
        F.timestamp_millis(F.max("open_time")).alias("last_open"),
    )
    return out


def kline_revision_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every candle whose landed versions disagree, with first and final close text."""
    k = read_table(spark, tables_dir, "klines")
    per_candle = k.groupBy(*CANDLE).agg(
        F.count_distinct(F.struct(*VERSION_FIELDS)).alias("versions"),
        F.count_distinct("fetch_id").alias("fetches"),
        F.min(F.struct("fetched_at", (-F.col("fetch_id")).alias("neg_id"), "close")).alias("first"),
        F.max(F.struct("fetched_at", "fetch_id", "close")).alias("final"),
    )
    return per_candle.where(F.col("versions") >= 2).select(
        *CANDLE, "versions", "fetches",
        F.col("first.close").alias("first_close"), F.col("final.close").alias("final_close"),
    )


def approx_distinct_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: landed rows exactly and distinct candles estimated (HyperLogLog++, 1% standard error)."""
    k = read_table(spark, tables_dir, "klines")
    return k.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.approx_count_distinct(F.struct("interval", "open_time"), 0.01).alias("candles"),
    )
