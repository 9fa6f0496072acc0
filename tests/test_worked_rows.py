"""Jobs whose results can be worked out from their inputs row by row."""

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from candela.plans import dataset, features, ingest
from candela.schemas import MODEL_FEATURES


@pytest.fixture(scope="module")
def folder(tables):
    return f"{tables}/sf0.001"


@pytest.fixture(scope="module")
def labeled(spark, folder):
    return {(r.symbol, r.interval, r.open_time): r for r in features.labeled_table(spark, folder).collect()}


def test_watchlist_series_with_and_without_candles(spark, folder):
    work = tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    klines = spark.read.parquet(f"{folder}/klines.parquet")
    klines.write.parquet(f"{work}/klines.parquet")
    one = klines.select("symbol", "interval").orderBy("symbol", "interval").first()
    n = klines.where((F.col("symbol") == one.symbol) & (F.col("interval") == one.interval)).select("open_time").distinct().count()
    watch = [(*one, 10, True), (*one, 20, False), (one.symbol.lower(), one.interval, 10, True), ("OFF", "1h", 10, False)]
    spark.createDataFrame(watch, "symbol string, interval string, history_limit int, enabled boolean").write.parquet(f"{work}/watchlist.parquet")
    found = {tuple(r) for r in ingest.series_select(spark, work).collect()}
    assert found == {(*one, n, False), (one.symbol.lower(), one.interval, 0, True)}


def test_model_features_are_chosen_in_table_order(spark, folder):
    assert [(r.position, r.feature) for r in dataset.choose_features(spark, folder).collect()] == list(enumerate(MODEL_FEATURES, 1))


def test_vectors_hold_the_labeled_rows(spark, folder, labeled):
    rows = dataset.assemble_xy(spark, folder).collect()
    assert len(rows) == len(labeled) > 0
    for r in rows:
        source = labeled[r.symbol, r.interval, r.open_time]
        assert r.features == pytest.approx([float(source[f]) for f in MODEL_FEATURES]) and r.label == source.label


def _rule_vote(r):
    votes = [1 if r.rsi < 47 else 2 if r.rsi > 53 else 0, 1 if r.close < 0.98 * r.sma_14 else 2 if r.close > 1.02 * r.sma_14 else 0]
    votes.append(1 if r["return"] > 0.03 else 2 if r["return"] < -0.03 else 0)
    return min(votes, key=lambda v: (-votes.count(v), v))
