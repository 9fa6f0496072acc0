"""Indicator, feature-table and label jobs over the merged candle series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.functions.windows import STRETCH, TASK_ROWS, deal_series, in_stretches, own_rows, series_window, stretch_days, window_keys
from candela.operators import indicators as ind
from candela.operators.dataset import chrono_split, chrono_split_stored
from candela.operators.labels import add_labels, label_expr, label_name
from candela.schemas import (
    CANDLE_COLUMNS,
    CANDLE_KEY,
    CANDLE_SCHEMA,
    FEATURE_TABLE_COLUMNS,
    FORWARD_HORIZON,
    INDICATOR_COLUMNS,
    LABELED_TABLE_COLUMNS,
    SERIES_KEY,
)
from candela.session import new_work_dir
from candela.sources.klines import candles
from candela.sources.sinks import read_series, write_series
from candela.sources.tables import read_table

FEATURE_SCHEMA = T.StructType(
    CANDLE_SCHEMA.fields
    + [T.StructField(c, T.DoubleType()) for c in FEATURE_TABLE_COLUMNS[len(CANDLE_COLUMNS):]]
)
LABELED_SCHEMA = T.StructType(
    FEATURE_SCHEMA.fields + [T.StructField("label", T.IntegerType()), T.StructField("label_binary", T.IntegerType())]
)


def load_candles(spark: SparkSession, tables_dir: str, fields: tuple[str, ...] | None = None) -> DataFrame:
    """Merged candles of the dataset; ``fields`` limits the value columns read (default: all)."""
    landed = read_table(spark, tables_dir, "klines")
    return candles(landed) if fields is None else candles(landed, fields)


# Indicators need only the close price.
PRICE_ONLY = ("close",)


def series_candles(
    spark: SparkSession, tables_dir: str, fields: tuple[str, ...] | None = None, task_rows: int = TASK_ROWS
) -> DataFrame:
    """:func:`load_candles` for jobs with series windows: dealt by series over tasks of bounded size.

    If a series alone has more than ``task_rows`` rows, long series come in
    stretches, for windows over ``window_keys`` and then ``own_rows``. A task
    holds several stretches, so that chance fills tasks evenly.
    """
    landed = read_table(spark, tables_dir, "klines").groupBy(*SERIES_KEY).count().agg(F.sum("count"), F.max("count")).first()
    rows, longest = (n or 0 for n in landed)
    merged = load_candles(spark, tables_dir, fields)
    if longest > task_rows:
        prices = load_candles(spark, tables_dir, PRICE_ONLY)
        days = stretch_days(prices, SERIES_KEY, "open_time", "close", FORWARD_HORIZON, task_rows // 4)
        merged = in_stretches(merged, days, SERIES_KEY, "open_time")
    return deal_series(merged, window_keys(merged, SERIES_KEY), rows, task_rows)


def indicator_rows(candle_df: DataFrame) -> DataFrame:
    """Batch indicators of every candle."""
    return own_rows(ind.indicators(candle_df, window_keys(candle_df, SERIES_KEY)))


def feature_rows(candle_df: DataFrame) -> DataFrame:
    """Batch indicators and the forward target; rows with any missing value dropped.

    A clean series of n > 55 rows keeps n - 55: 49 warm-up rows and the last 6.
    """
    keys = window_keys(candle_df, SERIES_KEY)
    df = ind.indicators(candle_df, keys, dialect="batch")
    df = own_rows(ind.forward_target(df, keys))
    return df.select(*FEATURE_TABLE_COLUMNS).dropna(how="any")


def labeled_rows(candle_df: DataFrame) -> DataFrame:
    return add_labels(feature_rows(candle_df)).select(*LABELED_TABLE_COLUMNS)


def split_labeled(candle_df: DataFrame) -> DataFrame:
    """Labeled rows with their chronological ``split``; those of series in stretches are stored first."""
    labeled = labeled_rows(candle_df)
    if STRETCH not in candle_df.columns:
        return chrono_split(labeled)
    path = new_work_dir(candle_df.sparkSession, "labeled_rows")
    labeled.write.parquet(path)
    return chrono_split_stored(candle_df.sparkSession.read.parquet(path))


def _persist(spark: SparkSession, df: DataFrame, name: str, schema: T.StructType) -> DataFrame:
    """Write series-window output (already partitioned by series) and read it back."""
    path = new_work_dir(spark, name)
    write_series(df, path, clustered=True)
    return read_series(spark, path, schema)


def feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch indicators and 6-candle forward return for every series, complete rows only.

    Writes the feature table partitioned by series and returns it as read back.
    """
    out = _persist(spark, feature_rows(series_candles(spark, tables_dir)), "feature_table", FEATURE_SCHEMA)
    return out


def labeled_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table plus ``label`` (0/1/2) and ``label_binary`` (0/+1/-1).

    Writes the labeled table partitioned by series and returns it as read back.
    """
    out = _persist(spark, labeled_rows(series_candles(spark, tables_dir)), "labeled_table", LABELED_SCHEMA)
    return out


def _indicator_job(spark: SparkSession, tables_dir: str, op, cols: tuple[str, ...]) -> DataFrame:
    candle_df = series_candles(spark, tables_dir, PRICE_ONLY)
    df = own_rows(op(candle_df, window_keys(candle_df, SERIES_KEY)))
    return df.select(*CANDLE_KEY, *cols)


def forward_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close six rows ahead and the forward return to it, every candle kept."""
    return _indicator_job(spark, tables_dir, ind.forward_target, ("target_close_shift_6", "future_return_6"))


def simple_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-candle simple return, a missing close carried over by the last known one."""
    return _indicator_job(spark, tables_dir, ind.simple_return, ("return",))


def log_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-candle log return without carrying closes."""
    return _indicator_job(spark, tables_dir, ind.log_return, ("log_return",))


def volatility_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch volatility: 14-row sample deviation of log returns."""
    def op(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return ind.volatility(ind.log_return(df, keys), "log_return", keys)

    return _indicator_job(spark, tables_dir, op, ("volatility",))


def volatility_simple(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving volatility: 14-row sample deviation of simple returns."""
    def op(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return ind.volatility(ind.simple_return(df, keys), "return", keys)

    return _indicator_job(spark, tables_dir, op, ("volatility",))


def sma(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Simple moving averages of close over 14 and 50 rows."""
    return _indicator_job(spark, tables_dir, ind.sma, ("sma_14", "sma_50"))


def ema_recursive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded recursive EMAs of close, spans 14 and 50."""
    return _indicator_job(spark, tables_dir, lambda df, keys: ind.ema(df, keys, dialect="batch"), ("ema_14", "ema_50"))


def ema_adjusted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History-weighted EMAs of close, spans 14 and 50."""
    return _indicator_job(spark, tables_dir, lambda df, keys: ind.ema(df, keys, dialect="serving"), ("ema_14", "ema_50"))


def rsi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch 14-row RSI from simple means; a missing change counts as 0."""
    return _indicator_job(spark, tables_dir, lambda df, keys: ind.rsi(df, keys, dialect="batch"), ("rsi",))


def rsi_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving 14-row RSI; a missing change stays missing."""
    return _indicator_job(spark, tables_dir, lambda df, keys: ind.rsi(df, keys, dialect="serving"), ("rsi",))


MACD_COLUMNS = ("macd", "macd_signal", "macd_hist")
BOLLINGER_COLUMNS = ("bb_upper", "bb_lower", "bb_width")


def macd_recursive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MACD line, signal and histogram from seeded recursive EMAs."""
    return _indicator_job(spark, tables_dir, lambda df, keys: ind.macd(df, keys, dialect="batch"), MACD_COLUMNS)


def macd_adjusted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MACD line, signal and histogram from history-weighted EMAs."""
    return _indicator_job(spark, tables_dir, lambda df, keys: ind.macd(df, keys, dialect="serving"), MACD_COLUMNS)


def bollinger_relative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """20-row Bollinger bands, width relative to the mean."""
    return _indicator_job(spark, tables_dir, lambda df, keys: ind.bollinger(df, keys, dialect="batch"), BOLLINGER_COLUMNS)


def bollinger_absolute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """20-row Bollinger bands, width in price units."""
    return _indicator_job(spark, tables_dir, lambda df, keys: ind.bollinger(df, keys, dialect="serving"), BOLLINGER_COLUMNS)


def latest_indicator_rows(candle_df: DataFrame) -> DataFrame:
    """Batch indicators (no forward columns, no rows dropped) on each series' newest candle."""
    keys = window_keys(candle_df, SERIES_KEY)
    df = ind.indicators(candle_df, keys, dialect="batch")
    newest = F.lead("open_time").over(series_window(keys, "open_time")).isNull()
    return own_rows(df.withColumn("__newest", newest).where("__newest").drop("__newest"))


def latest_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch indicators for the newest candle of each series."""
    df = latest_indicator_rows(series_candles(spark, tables_dir, PRICE_ONLY))
    return df.select(*CANDLE_KEY, "close", *INDICATOR_COLUMNS)


def pump_crash_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: labeled rows, pumps, crashes and their rates."""
    lab = labeled_rows(series_candles(spark, tables_dir))
    agg = lab.groupBy(*SERIES_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("label") == 1, 1)).alias("pumps"),
        F.count(F.when(F.col("label") == 2, 1)).alias("crashes"),
    )
    return agg.withColumns({"pump_rate": F.col("pumps") / F.col("rows"), "crash_rate": F.col("crashes") / F.col("rows")})


def label_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each labeled row's class name: neutral, pump or crash."""
    lab = labeled_rows(series_candles(spark, tables_dir))
    return lab.select(*CANDLE_KEY, "label", label_name(F.col("label")).alias("signal"))


SWEEP_THRESHOLDS = (0.01, 0.02, 0.03, 0.05)


def label_threshold_sweep(spark: SparkSession, tables_dir: str, thresholds=SWEEP_THRESHOLDS) -> DataFrame:
    """Label counts per series under symmetric thresholds, in one pass over the feature rows."""
    feats = feature_rows(series_candles(spark, tables_dir))
    ret = F.col("future_return_6")
    aggs = []
    for i, h in enumerate(thresholds):
        lab = label_expr(ret, h, -h)
        aggs += [F.count(F.when(lab == k, 1)).alias(f"c{i}_{k}") for k in (0, 1, 2)]
    wide = feats.groupBy(*SERIES_KEY).agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(float(h)).alias("threshold"),
                F.col(f"c{i}_0").alias("neutral"),
                F.col(f"c{i}_1").alias("pump"),
                F.col(f"c{i}_2").alias("crash"),
            )
            for i, h in enumerate(thresholds)
        ]
    )
    return wide.select(*SERIES_KEY, F.inline(rows))


def preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` labeled rows of each series, as the scoring job prints them."""
    lab = labeled_rows(series_candles(spark, tables_dir))
    rn = F.row_number().over(series_window(SERIES_KEY, "open_time"))
    return (
        lab.withColumn("row_number", rn)
        .where(F.col("row_number") <= n)
        .select(*SERIES_KEY, "row_number", "open_time", "close", "label")
    )


DRIFT_INDICATORS = ("volatility", "ema_14", "ema_50", "rsi", "macd", "macd_signal", "macd_hist", "bb_width")


def dialect_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series and indicator: how far serving-dialect values are from the batch ones.

    Both dialects are computed over the same series in one partitioning; the
    comparison is unpivoted and aggregated per series and indicator.
    """
    candle_df = series_candles(spark, tables_dir, PRICE_ONLY)
    keys = window_keys(candle_df, SERIES_KEY)
    df = ind.indicators(candle_df, keys, dialect="batch")
    df = df.withColumnsRenamed({c: f"batch_{c}" for c in INDICATOR_COLUMNS})
    df = own_rows(ind.serving_from_batch(df, keys))
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("indicator"), F.abs(F.col(f"batch_{c}") - F.col(c)).alias("diff"))
            for c in DRIFT_INDICATORS
        ]
    )
    long = df.select(*SERIES_KEY, F.inline(pairs))
    out = long.groupBy(*SERIES_KEY, "indicator").agg(
        F.count("diff").alias("rows"),
        F.avg("diff").alias("mean_abs_diff"),
        F.max("diff").alias("max_abs_diff"),
    )
    return out


RETURN_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_return_quantiles(spark: SparkSession, tables_dir: str, probs=RETURN_QUANTILES) -> DataFrame:
    """Approximate quantiles of the 6-candle forward return per series (rank error under 1e-4 n)."""
    lab = labeled_rows(series_candles(spark, tables_dir))
    agg = lab.groupBy(*SERIES_KEY).agg(
        F.percentile_approx("future_return_6", list(probs), 10000).alias("q"),
        F.count(F.lit(1)).alias("rows"),
    )
    ps = F.array(*[F.lit(float(p)) for p in probs])
    return agg.select(*SERIES_KEY, F.inline(F.arrays_zip(ps.alias("p"), F.col("q").alias("value"))), "rows")


def move_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pump and crash once: its first and last candle, length and strongest forward return.

    An episode is a run of neighbouring labeled rows of a series with the same
    label; a neutral row or the opposite label ends it.
    """
    w = series_window(SERIES_KEY, "open_time")
    starts = F.coalesce(F.col("label") != F.lag("label").over(w), F.lit(True)).cast("long")
    rows = labeled_rows(series_candles(spark, tables_dir)).select(*CANDLE_KEY, "label", "future_return_6")
    runs = rows.withColumn("starts", starts).withColumn("run", F.sum("starts").over(w)).where("label != 0")
    return (
        runs.groupBy(*SERIES_KEY, "run", "label")
        .agg(
            F.min("open_time").alias("start_time"),
            F.max("open_time").alias("end_time"),
            F.count(F.lit(1)).alias("candles"),
            F.max_by("future_return_6", F.abs("future_return_6")).alias("strongest_return"),
        )
        .select(*SERIES_KEY, "start_time", "end_time", label_name(F.col("label")).alias("signal"), "candles", "strongest_return")
    )
