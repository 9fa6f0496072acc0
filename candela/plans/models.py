"""Model jobs: train a bundle per series, evaluate, round-trip, batch and online scoring.

Training writes a store folder: ``design/`` holds the labeled rows with their
split, ``bundles/`` the models, ``fitted/`` every labeled row's predictions
by the models as they came from the fit, and ``metrics/`` a nested report per
series. Scoring jobs take such a folder, or train one first.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.operators import indicators as ind
from candela.operators import metrics as mx
from candela.operators import voting
from candela.operators.models import fit_bundles, load_bundles, save_bundles, score_rows
from candela.plans.evaluation import METRIC_GROUPS, evaluation_counts, metrics_report, write_metrics_reports
from candela.plans.features import indicator_rows, labeled_rows, latest_indicator_rows, series_candles, split_labeled
from candela.plans.ingest import selected_series
from candela.plans.serving import aligned_vectors, last_candle_features, serving_rows
from candela.schemas import CANDLE_KEY, INDICATOR_COLUMNS, LABEL_NAMES, LEAK_FREE_FEATURES, MODEL_FEATURES, MODEL_SLOTS, SERIES_KEY
from candela.session import new_work_dir
from candela.sources import requests as rq
from candela.sources.sinks import read_series, write_series
from candela.sources.stage_files import last_lines, parse_stage_lines
from candela.sources.tables import read_table

PREDS = tuple(f"pred_{s}" for s in MODEL_SLOTS)
SIGNAL_INTERVAL = "4h"
PREDICTION_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("interval", T.StringType()),
    T.StructField("open_time", T.TimestampType()),
    *[T.StructField(c, T.IntegerType()) for c in (*PREDS, "pred_majority")],
])

log = logging.getLogger(__name__)


def train_store(
    spark: SparkSession, tables_dir: str, features: Sequence[str] = MODEL_FEATURES, slots: Sequence[str] = MODEL_SLOTS
) -> str:
    """Fit ``slots`` for every series with labeled rows; returns the store folder."""
    root = new_work_dir(spark, "models")
    fit_into(spark, series_candles(spark, tables_dir), root, f"{root}/bundles", features, slots)
    return root


def fit_into(
    spark: SparkSession, candle_df: DataFrame, root: str, bundles: str, features: Sequence[str], slots: Sequence[str]
) -> None:
    """Fit ``slots`` for every series of ``candle_df`` with labeled rows and save them in the store ``bundles``.

    Writes ``design/`` and ``fitted/`` in the new folder ``root``.
    """
    split_labeled(candle_df).select(*CANDLE_KEY, "split", "label", *features).write.parquet(f"{root}/design")
    design = spark.read.parquet(f"{root}/design")
    fresh = fit_bundles(design, features, slots).persist()
    save_bundles(fresh, bundles)
    score_rows(design, fresh, features, [*CANDLE_KEY, "split", "label"]).write.parquet(f"{root}/fitted")
    fresh.unpersist()


def read_fitted(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/fitted").withColumn("label", F.col("label").cast("int"))


def _held_out(spark: SparkSession, tables_dir: str, slot: str) -> DataFrame:
    fitted = read_fitted(spark, train_store(spark, tables_dir, slots=(slot,)))
    return fitted.where(F.col("split").isin("validation", "test")).select(
        *CANDLE_KEY, "split", F.col(f"pred_{slot}").alias("prediction")
    )


def train_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-series random forest (slot rf): predictions on validation and test rows."""
    return _held_out(spark, tables_dir, "rf")


def train_boosted_xgb(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-series boosted trees (slot xgb): predictions on validation and test rows."""
    return _held_out(spark, tables_dir, "xgb")


def train_boosted_lgbm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-series boosted trees (slot lgbm): predictions on validation and test rows."""
    return _held_out(spark, tables_dir, "lgbm")


def train_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: fit the three ensembles, report validation and test accuracy and macro F1.

    Saves a bundle and a nested metrics report per series in the store.
    """
    root = train_store(spark, tables_dir)
    counts = evaluation_counts(read_fitted(spark, root), {s: f"pred_{s}" for s in MODEL_SLOTS})
    write_metrics_reports(metrics_report(counts), f"{root}/metrics")
    f1 = mx.averaged(mx.class_report(counts, METRIC_GROUPS), METRIC_GROUPS).select(*METRIC_GROUPS, "f1_macro")
    return mx.accuracy(counts, METRIC_GROUPS).join(f1, list(METRIC_GROUPS)).select(*METRIC_GROUPS, "rows", "accuracy", "f1_macro")


def leak_free_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Models refitted without the forward return feature; test accuracy against always-neutral."""
    fitted = read_fitted(spark, train_store(spark, tables_dir, features=LEAK_FREE_FEATURES))
    test = fitted.where(F.col("split") == "test")
    long = mx.long_predictions(test, SERIES_KEY, {s: f"pred_{s}" for s in MODEL_SLOTS})
    out = long.groupBy(*SERIES_KEY, "model").agg(
        F.avg(F.when(F.col("truth") == F.col("predicted"), 1.0).otherwise(0.0)).alias("accuracy"),
        F.avg(F.when(F.col("truth") == 0, 1.0).otherwise(0.0)).alias("baseline"),
    )
    return out.withColumn("lift", F.col("accuracy") - F.col("baseline"))


def train_selected(
    spark: SparkSession, tables_dir: str, models: Sequence[str] = ("rf", "svm"), store: str | None = None
) -> DataFrame:
    """Refit the named models of the watchlist's enabled series; all other saved models stay as they are.

    One row per series and name, with ``status`` 'trained', 'no_data' for series
    without labeled rows, or 'unknown_model' for names that no slot has, which
    are skipped. ``store`` is the training folder whose bundles are updated, by
    default a new one. A metrics report per trained series is written too.
    """
    unknown = [m for m in models if m not in MODEL_SLOTS]
    if unknown:
        log.warning("unknown models are skipped: %s", ", ".join(unknown))
    slots = [s for s in MODEL_SLOTS if s in models]
    root = new_work_dir(spark, "selected_models")
    chosen = selected_series(read_table(spark, tables_dir, "watchlist")).select(*SERIES_KEY)
    wanted = chosen.withColumn("model", F.explode(F.array(*map(F.lit, dict.fromkeys(models))).cast("array<string>")))
    if not slots:
        nothing = "'unknown_model' status", "cast(null as long) train_rows", "cast(null as long) test_rows", "cast(null as double) accuracy"
        return wanted.selectExpr(*SERIES_KEY, "model", *nothing)
    candle_df = series_candles(spark, tables_dir).join(chosen, list(SERIES_KEY), "left_semi")
    fit_into(spark, candle_df, root, f"{store or root}/bundles", MODEL_FEATURES, slots)
    fitted = read_fitted(spark, root)
    write_metrics_reports(metrics_report(evaluation_counts(fitted, {s: f"pred_{s}" for s in slots})), f"{root}/metrics")
    test = F.col("split") == "test"
    found = fitted.groupBy(*SERIES_KEY).agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(test).alias("test_rows"),
        *[F.avg(F.when(test, (F.col(f"pred_{s}") == F.col("label")).cast("int"))).alias(s) for s in slots],
    )
    known = F.col("model").isin(*slots)
    status = F.when(~known, "unknown_model").when(F.col("train_rows").isNull(), "no_data").otherwise("trained")
    accuracy = F.coalesce(*[F.when(F.col("model") == s, F.col(s)) for s in slots])
    sizes = [F.when(known, F.col(c)).alias(c) for c in ("train_rows", "test_rows")]
    return wanted.join(found, list(SERIES_KEY), "left").select(
        *SERIES_KEY, "model", status.alias("status"), *sizes, accuracy.alias("accuracy")
    )


def bundle_roundtrip(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Reload every saved bundle and check that it scores each labeled row as the models did when fitted."""
    root = store or train_store(spark, tables_dir)
    bundles = load_bundles(spark, f"{root}/bundles")
    again = score_rows(spark.read.parquet(f"{root}/design"), bundles, MODEL_FEATURES, CANDLE_KEY)
    before = read_fitted(spark, root).select(*CANDLE_KEY, F.struct(*PREDS).alias("fitted"))
    same = again.join(before, list(CANDLE_KEY), "full_outer").groupBy(*SERIES_KEY).agg(
        F.bool_and(F.coalesce(F.struct(*PREDS).eqNullSafe(F.col("fitted")), F.lit(False))).alias("same_predictions")
    )
    slots = F.filter(F.array(*map(F.lit, MODEL_SLOTS)), lambda s: F.array_contains("saved", s))
    held = bundles.groupBy(*SERIES_KEY).agg(F.collect_set("slot").alias("saved"), F.first(F.size("features")).alias("feature_count"))
    return held.join(same, list(SERIES_KEY)).select(*SERIES_KEY, slots.alias("models"), "feature_count", "same_predictions")


def score_to_tables(spark: SparkSession, rows: DataFrame, bundles: DataFrame, name: str) -> DataFrame:
    """Score and vote ``rows``; write the predictions and the signal counts per series.

    Series without a bundle are written to a report table and give no rows.
    """
    out_dir = new_work_dir(spark, name)
    rows.select(*CANDLE_KEY, *MODEL_FEATURES).write.parquet(f"{out_dir}/input")
    stored = spark.read.parquet(f"{out_dir}/input")
    stored.select(*SERIES_KEY).distinct().join(bundles, list(SERIES_KEY), "left_anti").write.parquet(f"{out_dir}/series_without_bundle")
    scored = score_rows(stored, bundles, MODEL_FEATURES, CANDLE_KEY).withColumn("pred_majority", voting.vote_lowest(PREDS))
    write_series(scored, f"{out_dir}/predictions")
    predictions = read_series(spark, f"{out_dir}/predictions", PREDICTION_SCHEMA)
    counts = predictions.groupBy(*SERIES_KEY, "pred_majority").agg(F.count("*").alias("rows"))
    counts = counts.withColumn("signal", voting.signal_name(F.col("pred_majority")))
    write_series(counts, f"{out_dir}/signal_counts", sort_col="pred_majority")
    return predictions


def batch_score(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Score every labeled row of each series with a bundle and take the batch majority vote.

    Uses the bundles of ``store``, or trains them.
    """
    bundles = load_bundles(spark, f"{store or train_store(spark, tables_dir)}/bundles")
    return score_to_tables(spark, labeled_rows(series_candles(spark, tables_dir)), bundles, "batch_score")


def live_batch_signals(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Score the newest candle of each series with a bundle, using batch indicators.

    The forward return is unknown for the newest candle and enters the model
    as 0. Series whose newest candle lacks an indicator give no row.
    """
    store = store or train_store(spark, tables_dir)
    newest = latest_indicator_rows(series_candles(spark, tables_dir)).withColumn("future_return_6", F.lit(0.0))
    complete = newest.dropna(how="any", subset=list(INDICATOR_COLUMNS))
    return score_to_tables(spark, complete, load_bundles(spark, f"{store}/bundles"), "live_signals")


def score_stage_files(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Score the candles of stage files with the saved models of their series, the newest candles included.

    Features come from each file's own candles; where a time repeats, the last
    line counts. An unknown forward return enters the models as 0.
    """
    store = store or train_store(spark, tables_dir)
    lines = parse_stage_lines(read_table(spark, tables_dir, "stage_lines"))
    candles = last_lines(lines)
    rows = ind.forward_target(ind.indicators(candles)).fillna(0.0, subset=["future_return_6"])
    bundles = load_bundles(spark, f"{store}/bundles")
    predictions = score_to_tables(spark, rows.dropna(subset=list(MODEL_FEATURES)), bundles, "stage_scores")
    closes = candles.select(*CANDLE_KEY, "close")
    return closes.join(predictions, list(CANDLE_KEY)).select(*CANDLE_KEY, "close", *PREDS, "pred_majority")


def model_signal_drift(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Per series and day after training: how far the live signals' shares are from the training labels'.

    Every later candle is scored as if it were the newest one: with its batch
    indicators and a forward return of 0.
    """
    store = store or train_store(spark, tables_dir)
    train = spark.read.parquet(f"{store}/design").where("split = 'train'")
    trained = train.groupBy(*SERIES_KEY).agg(F.max("open_time").alias("trained_to"), *_shares("label", "train"))
    rows = indicator_rows(series_candles(spark, tables_dir)).dropna(subset=list(LEAK_FREE_FEATURES))
    later = rows.join(trained, list(SERIES_KEY)).where(F.col("open_time") > F.col("trained_to"))
    bundles = load_bundles(spark, f"{store}/bundles")
    signals = score_to_tables(spark, later.withColumn("future_return_6", F.lit(0.0)), bundles, "signal_replay")
    live = signals.groupBy(*SERIES_KEY, F.to_date("open_time").alias("day")).agg(
        F.count("*").alias("signals"), *_shares("pred_majority", "live")
    )
    apart = sum((F.abs(F.col(f"live_{n}") - F.col(f"train_{n}")) for n in LABEL_NAMES.values()), F.lit(0.0))
    return live.join(trained.drop("trained_to"), list(SERIES_KEY)).withColumn("drift", apart / 2)


def _shares(label: str, prefix: str) -> list[Column]:
    return [F.avg((F.col(label) == k).cast("int")).alias(f"{prefix}_{name}") for k, name in LABEL_NAMES.items()]


SIGNAL_SCHEMA = (
    "request_id bigint, signal string, confidence double, vote_rf int, vote_xgb int, vote_lgbm int, "
    "fallback boolean, error string"
)


def answer_requests(spark: SparkSession, reqs: DataFrame, store: str) -> DataFrame:
    """Online answers for distinct requests: signal, confidence and votes, or an error.

    Features are the serving dialect over each request's own candles (with
    the short-history fallback); the last candle is scored by the coin's
    4h bundle and votes break ties by the earliest model.
    """
    bundles = load_bundles(spark, f"{store}/bundles").where(F.col("interval") == SIGNAL_INTERVAL)
    coins = bundles.select(F.col("symbol").alias("known_coin")).distinct()
    checked = reqs.join(coins, F.col("req.coin") == F.col("known_coin"), "left")
    reason = rq.rejection_reason(F.col("known_coin").isNotNull())
    checked = checked.withColumn("error", F.when(reason != "ok", reason)).drop("known_coin")
    last = last_candle_features(serving_rows(checked.where(F.col("error").isNull()).drop("error")))
    path = new_work_dir(spark, "signal_vectors")
    last.write.parquet(path)
    last = spark.read.parquet(path)
    vectors = aligned_vectors(last).join(last.select("request_id", "coin", "fallback"), "request_id")
    rows = vectors.withColumn("symbol", F.col("coin")).withColumn("interval", F.lit(SIGNAL_INTERVAL))
    scored = score_rows(rows, bundles, MODEL_FEATURES, ["request_id", "fallback"]).withColumn("winner", voting.vote_first(PREDS))
    answers = scored.select(
        "request_id",
        voting.signal_name(F.col("winner")).alias("signal"),
        voting.confidence(F.col("winner"), PREDS).alias("confidence"),
        *[F.col(f"pred_{s}").alias(f"vote_{s}") for s in MODEL_SLOTS],
        "fallback",
    )
    return checked.select("request_id", "error").join(answers, "request_id", "left").select(*answers.columns, "error")


def latest_signal(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Answer each distinct signal request from its own candle list with the 4h bundles of ``store``, or newly trained ones."""
    reqs = rq.distinct_requests(read_table(spark, tables_dir, "predict_requests"))
    return answer_requests(spark, reqs, store or train_store(spark, tables_dir))
