"""Worked cases for indicators, labels and strict number parsing."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from candela.functions.numeric import parse_decimal
from candela.operators import indicators as ind
from candela.operators.labels import add_labels
from candela.plans.features import feature_rows


def _candles(spark, closes, symbol="S"):
    t0 = datetime(2024, 1, 1)
    rows = []
    for i, c in enumerate(closes):
        t = t0 + timedelta(hours=4 * i)
        rows.append((symbol, "4h", t, c, c, c, c, 1.0, t + timedelta(hours=4) - timedelta(milliseconds=1), 1.0, 1, 0.5, 0.5, 0))
    schema = (
        "symbol string, interval string, open_time timestamp, open double, high double, low double, close double, "
        "volume double, close_time timestamp, quote_asset_volume double, number_of_trades bigint, "
        "taker_buy_base_asset_volume double, taker_buy_quote_asset_volume double, ignore bigint"
    )
    return spark.createDataFrame(rows, schema)


def test_flat_prices(spark):
    out = ind.indicators(_candles(spark, [100.0] * 60)).orderBy("open_time").collect()
    last = out[-1]
    assert last.volatility == 0 and last.macd == 0 and last.bb_width == 0
    assert last.rsi == 0.0


@pytest.mark.parametrize("dialect,first", [("batch", 14), ("serving", 15)])
def test_rsi_rising(spark, dialect, first):
    out = ind.rsi(_candles(spark, [float(i + 1) for i in range(30)]), dialect=dialect).orderBy("open_time").collect()
    values = [r.rsi for r in out]
    assert all(v is None for v in values[: first - 1])
    assert all(99.0 < v < 100.0 for v in values[first - 1:])


def test_returns_carry_and_nulls(spark):
    out = ind.log_return(ind.simple_return(_candles(spark, [1.0, None, 2.0]))).orderBy("open_time").collect()
    assert [r["return"] for r in out] == [None, 0.0, 1.0]
    assert [r.log_return for r in out] == [None, None, None]


@pytest.mark.parametrize("n,kept", [(55, 0), (56, 1), (120, 65)])
def test_feature_table_drops_warmup_and_lookahead(spark, n, kept):
    closes = [100.0 + (i % 7) for i in range(n)]
    assert feature_rows(_candles(spark, closes)).count() == kept


def test_zero_close_gives_null_not_infinity(spark):
    out = ind.log_return(ind.simple_return(_candles(spark, [1.0, 0.0, 2.0]))).orderBy("open_time").collect()
    assert out[2]["return"] is None and out[1].log_return is None and out[2].log_return is None


def test_label_bounds(spark):
    df = spark.createDataFrame([(0.03,), (-0.03,), (0.031,), (-0.031,), (None,)], "future_return_6 double")
    out = add_labels(df).collect()
    assert [r.label for r in out] == [0, 0, 1, 2, 0]
    assert [r.label_binary for r in out] == [0, 0, 1, -1, 0]


def test_parse_decimal(spark):
    # Made-up price texts, including the junk forms landed rows carry.
    texts = ["1.5", "abc", "", "NaN", "n/a", "--", "1.2.3", "null", "1e5", "-0.5", ".5", "0.00000000", " 1"]
    out = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_decimal(F.col("t")).alias("v")).collect()
    assert [r.v for r in out] == [1.5, None, None, None, None, None, None, None, None, -0.5, 0.5, 0.0, None]
