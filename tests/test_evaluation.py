"""Votes, metrics and dataset preparation on small worked cases."""

import pytest
from pyspark.sql import functions as F

from candela.operators import dataset as ds
from candela.operators import voting

PREDS = ("pred_rf", "pred_xgb", "pred_lgbm")


@pytest.mark.parametrize(
    "votes,lowest,first,conf",
    [((2, 1, 0), 0, 2, 1 / 3), ((0, 1, 1), 1, 1, 2 / 3), ((2, 2, 2), 2, 2, 1.0), ((1, 0, 1), 1, 1, 2 / 3)],
)
def test_votes(spark, votes, lowest, first, conf):
    df = spark.createDataFrame([votes], "pred_rf int, pred_xgb int, pred_lgbm int")
    r = df.select(
        voting.vote_lowest(PREDS).alias("low"),
        voting.vote_first(PREDS).alias("first"),
        voting.confidence(voting.vote_first(PREDS), PREDS).alias("conf"),
    ).first()
    assert (r.low, r.first) == (lowest, first)
    assert abs(r.conf - conf) < 1e-12


def test_two_model_vote(spark):
    df = spark.createDataFrame([(2, 1)], "pred_rf int, pred_xgb int")
    r = df.select(voting.vote_lowest(("pred_rf", "pred_xgb")).alias("low"), voting.vote_first(("pred_rf", "pred_xgb")).alias("first"),
                  voting.confidence(voting.vote_first(("pred_rf", "pred_xgb")), ("pred_rf", "pred_xgb")).alias("c")).first()
    assert (r.low, r.first, r.c) == (1, 2, 0.5)


def _matrix_rows(matrix):
    rows = []
    for t, row in enumerate(matrix):
        for p, n in enumerate(row):
            rows += [("g", t, p)] * n
    return rows


def test_chrono_split_sizes(spark):
    df = spark.range(945).select(F.lit("S").alias("symbol"), F.lit("4h").alias("interval"), F.col("id").alias("open_time"))
    counts = {r.split: r["count"] for r in ds.chrono_split(df).groupBy("split").count().collect()}
    assert counts == {"train": 710, "validation": 94, "test": 141}


def test_class_weights(spark):
    rows = [("S", "4h", 0)] * 6 + [("S", "4h", 1)] * 3 + [("S", "4h", 2)]
    df = spark.createDataFrame(rows, "symbol string, interval string, label int").withColumn("split", F.lit("train"))
    got = {r.label: round(r.weight, 6) for r in ds.class_weights(df).collect()}
    assert got == {0: 0.555556, 1: 1.111111, 2: 3.333333}


def test_scaler_uses_train_rows_only(spark):
    rows = [("S", "4h", 1.0, 7.0, "train"), ("S", "4h", 2.0, 7.0, "train"), ("S", "4h", 3.0, 7.0, "train"),
            ("S", "4h", 100.0, 7.0, "test")]
    df = spark.createDataFrame(rows, "symbol string, interval string, a double, b double, split string")
    out = ds.standardise(df, ["a", "b"]).collect()
    assert [round(r.a, 6) for r in out[:3]] == [-1.224745, 0.0, 1.224745]
    assert all(r.b == 0.0 for r in out)
    stats = {r.feature: (r.mean, round(r.scale, 6)) for r in ds.scaler_stats(df, ["a", "b"]).collect()}
    assert stats == {"a": (2.0, 0.816497), "b": (7.0, 1.0)}


def test_projection_requires_features(spark):
    df = spark.createDataFrame([(1.0,)], "open double")
    with pytest.raises(ValueError):
        ds.project_features(df, ["open", "close"])
    assert ds.align_features(df, ["open", "close"]).first().close == 0.0
