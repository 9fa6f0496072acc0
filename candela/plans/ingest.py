"""Ingest jobs: exchange payloads, stage CSV lines, the watchlist and signal requests."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.functions.numeric import parse_decimal
from candela.functions.windows import series_window
from candela.plans.features import load_candles
from candela.schemas import CANDLE_COLUMNS, CANDLE_KEY, CANDLE_SCHEMA, INTERVAL_MILLIS, PRICE_FIELDS, SERIES_KEY
from candela.session import new_work_dir
from candela.sources import payloads as pl
from candela.sources import requests as rq
from candela.sources import stage_files as sf
from candela.sources.klines import merge_landed
from candela.sources.sinks import read_series, write_series
from candela.sources.tables import read_table

log = logging.getLogger(__name__)

PAYLOAD_CANDLE_SCHEMA = T.StructType(
    CANDLE_SCHEMA.fields
    + [T.StructField("payload_id", T.LongType()), T.StructField("fetched_at", T.TimestampType())]
)


def ingest_kline_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode landed exchange responses into typed candles, latest payload per candle.

    Unusable payloads (error status, unparsable body, wrong shape) go whole to
    a quarantine table with a reason. Candles are written partitioned by
    series, overwriting only the series decoded, and returned as read back.
    """
    candles, quarantine = pl.decode_payloads(read_table(spark, tables_dir, "kline_payloads"))
    out = new_work_dir(spark, "payload_ingest")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    write_series(pl.latest_payload_candles(candles), f"{out}/candles")
    return read_series(spark, f"{out}/candles", PAYLOAD_CANDLE_SCHEMA)


def payload_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed responses counted by status, outcome and error code, with candles carried."""
    p = read_table(spark, tables_dir, "kline_payloads").withColumn("outcome", pl.outcome())
    code = F.when(F.col("outcome") == "error", pl.error_code())
    n = F.when(F.col("outcome") == "ok", F.size(F.from_json("body", "array<string>"))).otherwise(0)
    return (
        p.select(F.col("http_status").cast("int"), "outcome", code.alias("code"), n.alias("n"))
        .groupBy("http_status", "outcome", "code")
        .agg(F.count(F.lit(1)).alias("payloads"), F.sum("n").cast("long").alias("candles"))
    )


def symbol_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw stage files found by name, with symbol, interval and data line count."""
    return sf.discover(read_table(spark, tables_dir, "stage_lines"))


def stage_csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed candles from the raw stage CSV files, tagged with symbol, interval and line number.

    Files that are not stage files are skipped and recorded in a table under
    the checkpoint folder.
    """
    lines = read_table(spark, tables_dir, "stage_lines")
    skipped = sf.skipped_files(lines)
    path = new_work_dir(spark, "stage_ingest")
    skipped.write.mode("overwrite").parquet(f"{path}/skipped_files")
    log.info("stage CSV ingest: skipped files recorded under %s/skipped_files", path)
    return sf.parse_stage_lines(lines)


def selected_series(watchlist: DataFrame) -> DataFrame:
    """Enabled watchlist series, once each, with the largest enabled ``history_limit``."""
    return (
        watchlist.where(F.col("enabled"))
        .groupBy(*SERIES_KEY)
        .agg(F.max("history_limit").alias("history_limit"))
    )


def series_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selected watchlist series with their candle counts; ``missing`` when there are none."""
    sel = selected_series(read_table(spark, tables_dir, "watchlist"))
    counts = load_candles(spark, tables_dir, ()).groupBy(*SERIES_KEY).agg(F.count(F.lit(1)).alias("candles"))
    out = sel.join(counts, list(SERIES_KEY), "left").select(
        *SERIES_KEY, F.coalesce(F.col("candles"), F.lit(0)).cast("long").alias("candles")
    )
    return out.withColumn("missing", F.col("candles") == 0)


TOP_K_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def latest_n(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest ``history_limit`` candles of each selected series.

    The largest limit bounds the rank for all series, so each task drops older
    candles before the shuffle. Spark does so up to the rank that a setting
    names, which is raised if the limit is above it.
    """
    sel = selected_series(read_table(spark, tables_dir, "watchlist"))
    largest = sel.agg(F.max("history_limit")).first()[0] or 0
    if largest > int(spark.conf.get(TOP_K_SETTING)):
        spark.conf.set(TOP_K_SETTING, largest)
    c = load_candles(spark, tables_dir, ("close",)).select(*SERIES_KEY, "open_time", "close").join(sel, list(SERIES_KEY))
    rank = F.row_number().over(series_window(SERIES_KEY, F.col("open_time").desc()))
    return (
        c.withColumn("rank_from_newest", rank)
        .where((F.col("rank_from_newest") <= largest) & (F.col("rank_from_newest") <= F.col("history_limit")))
        .select(*SERIES_KEY, "open_time", "close", "rank_from_newest")
    )


EXCHANGE_CAP = 1000


def fetch_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exchange requests that complete each selected series' newest ``history_limit`` candles.

    A candle has to be fetched if it is missing, lacks a price or its volume, or
    was fetched before it closed. A request is a run of such candles, cut to the
    exchange's cap. Time ends at the newest fetch. Runs are the gaps between
    the candles that are in order, so candles of long series are never listed
    one by one.
    """
    landed = read_table(spark, tables_dir, "klines")
    step = F.create_map(*[F.lit(x) for pair in INTERVAL_MILLIS.items() for x in pair])[F.col("interval")].cast("long") * 1000
    now = landed.agg(F.unix_micros(F.max("fetched_at").cast("timestamp")).alias("now"))
    series = (
        selected_series(read_table(spark, tables_dir, "watchlist"))
        .where(F.col("interval").isin(*INTERVAL_MILLIS) & (F.col("history_limit") > 0))
        .join(F.broadcast(now))  # a single row
        .withColumn("step", step)
        .withColumn("last", F.expr("now div step - 1"))
        .withColumn("first", F.col("last") - F.col("history_limit") + 1)
    )
    at = F.unix_micros("open_time")
    whole = F.lit(True)
    for name in PRICE_FIELDS:
        whole = whole & F.col(name).isNotNull()
    stored = merge_landed(landed, PRICE_FIELDS).where(whole).join(series, list(SERIES_KEY))
    closed = F.unix_micros(F.col("fetched_at").cast("timestamp")) >= at + F.col("step")
    slot = F.expr("unix_micros(open_time) div step")
    done = stored.where((F.pmod(at, F.col("step")) == 0) & closed).withColumn("slot", slot).where("slot between first and last")
    ends = series.withColumn("slot", F.explode(F.array(F.col("first") - 1, F.col("last") + 1)))
    slots = done.select(*SERIES_KEY, "step", "slot").unionByName(ends.select(*SERIES_KEY, "step", "slot"))
    gaps = slots.withColumn("start", F.lag("slot").over(series_window(SERIES_KEY, "slot")) + 1).where("slot > start")
    pieces = gaps.withColumn("from", F.explode(F.sequence("start", F.col("slot") - 1, F.lit(EXCHANGE_CAP).cast("long"))))
    to = F.least(F.col("from") + EXCHANGE_CAP, "slot") - 1
    return pieces.withColumn("to", to).select(
        *SERIES_KEY,
        F.timestamp_micros(F.col("from") * F.col("step")).alias("from_time"),
        F.timestamp_micros(F.col("to") * F.col("step")).alias("to_time"),
        (F.col("to") - F.col("from") + 1).cast("int").alias("candles"),
    )


CONSOLIDATED_SCHEMA = T.StructType(
    CANDLE_SCHEMA.fields + [T.StructField("source", T.StringType()), T.StructField("sources", T.IntegerType())]
)


def consolidated_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One table of the candles in landed rows, exchange responses and stage files.

    A candle comes whole from the source that fetched it last, landed rows going
    first on a tie. Stage files carry no fetch time and only add candles that
    no other source has. ``source`` names the choice, ``sources`` counts the
    sources that hold the candle. Writes the table partitioned by series.
    """
    responses, _ = pl.decode_payloads(read_table(spark, tables_dir, "kline_payloads"))
    found = {
        "klines": merge_landed(read_table(spark, tables_dir, "klines")),
        "payloads": pl.latest_payload_candles(responses),
        "stage": sf.last_lines(sf.parse_stage_lines(read_table(spark, tables_dir, "stage_lines"))).withColumn(
            "fetched_at", F.lit(None).cast("timestamp")
        ),
    }
    rows = [
        df.select(*CANDLE_COLUMNS, F.col("fetched_at").cast("timestamp").alias("fetched_at"), F.lit(name).alias("source"))
        for name, df in found.items()
    ]
    values = [c for c in CANDLE_COLUMNS if c not in CANDLE_KEY]
    newest = F.max(F.struct("fetched_at", (F.col("source") == "klines").alias("landed"), "source", *values)).alias("c")
    merged = reduce(DataFrame.unionByName, rows).groupBy(*CANDLE_KEY).agg(newest, F.count("*").cast("int").alias("sources"))
    table = new_work_dir(spark, "consolidated_candles")
    write_series(merged.select(*CANDLE_KEY, *[f"c.{v}" for v in values], "c.source", "sources"), table)
    return read_series(spark, table, CONSOLIDATED_SCHEMA)


def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct price or volume text of the landed rows with the number it spells."""
    k = read_table(spark, tables_dir, "klines")
    texts = k.select(F.explode(F.array(*[F.col(c) for c in PRICE_FIELDS])).alias("text")).where(
        F.col("text").isNotNull()
    )
    counted = texts.groupBy("text").agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.select("text", parse_decimal("text").alias("value"), "occurrences")


def request_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candles of each parsable signal request in list order, with the five-field check."""
    reqs = rq.distinct_requests(read_table(spark, tables_dir, "predict_requests"))
    return rq.request_candle_rows(reqs)


def _checked_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct requests with the ``reason`` they would be rejected for, or 'ok'."""
    reqs = rq.distinct_requests(read_table(spark, tables_dir, "predict_requests"))
    known = (
        read_table(spark, tables_dir, "watchlist")
        .where(F.col("interval") == "4h")
        .select(F.col("symbol").alias("__coin"))
        .distinct()
    )
    joined = reqs.join(known, F.col("req.coin") == F.col("__coin"), "left")
    return joined.withColumn("reason", rq.rejection_reason(F.col("__coin").isNotNull())).drop("__coin")


def request_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request as valid ('ok') or by the first reason it would be rejected."""
    size = F.when(rq.parsable(), F.size("req.candles"))
    return _checked_requests(spark, tables_dir).select(
        "request_id",
        "reason",
        size.cast("int").alias("candles"),
        (F.coalesce(size, F.lit(0)).between(1, rq.MIN_FULL_HISTORY - 1)).alias("short_history"),
        "deliveries",
    )


REASONS = ("ok", "unparsable", "no_candles", "incomplete_candle", "unknown_coin")


def request_latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests by outcome, redeliveries and the longest redelivery delay, per coin and hour.

    A request counts in the hour of its first delivery, a redelivery in the
    hour it arrived. The delay is in seconds since the first delivery. Coin is
    null for bodies that cannot be parsed.
    """
    firsts = _checked_requests(spark, tables_dir).select(
        "request_id", "reason", F.col("received_at").alias("first_at"),
        F.when(rq.parsable(), F.col("req.coin")).alias("coin"),
    )
    arrivals = read_table(spark, tables_dir, "predict_requests").groupBy("request_id", "received_at").count()
    at, first_at = F.col("received_at").cast("timestamp"), F.col("first_at").cast("timestamp")
    is_first = at == first_at
    rows = arrivals.join(firsts, "request_id").select(
        "coin",
        F.date_trunc("hour", at).alias("hour"),
        F.when(is_first, F.col("reason")).alias("reason"),
        (F.col("count") - is_first.cast("long")).alias("again"),
        ((F.unix_micros(at) - F.unix_micros(first_at)) / 1_000_000).alias("delay"),
    )
    return rows.groupBy("coin", "hour").agg(
        F.count("reason").alias("requests"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in REASONS],
        F.sum("again").alias("redeliveries"),
        F.max(F.when(F.col("again") > 0, F.col("delay"))).alias("longest_delay"),
    )
