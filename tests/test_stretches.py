"""Long series are computed in stretches that give the same rows as the whole series."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from candela.functions.windows import OWN, STRETCH, in_stretches, stretch_days, window_keys
from candela.operators.dataset import chrono_split, chrono_split_stored, standardise
from candela.plans.features import feature_rows, indicator_rows, latest_indicator_rows, series_candles, split_labeled
from candela.schemas import CANDLE_COLUMNS, CANDLE_KEY, INDICATOR_COLUMNS, SERIES_KEY


def _series(symbol: str, rows: int, gaps: bool) -> pd.DataFrame:
    rng = np.random.default_rng(rows)
    close = 100 * np.exp(rng.normal(0, 0.01, rows).cumsum())
    frame = pd.DataFrame({c: close for c in CANDLE_COLUMNS}).assign(symbol=symbol, interval="15m", number_of_trades=1, ignore=0)
    frame["open_time"] = frame["close_time"] = pd.date_range("2024-01-01", periods=rows, freq="15min")
    if gaps:
        frame.loc[rng.random(rows) < 0.01, "close"] = None
        frame.loc[2_000:3_500, "close"] = None
    return frame


@pytest.fixture(scope="module")
def candles(spark):
    made_up = pd.concat([_series("LONG", 6_000, False), _series("GAPS", 6_100, True), _series("SHORT", 300, False)])
    df = spark.createDataFrame(made_up)
    return df.withColumn("close", F.when(~F.isnan("close"), F.col("close"))).localCheckpoint()


@pytest.fixture(scope="module")
def split_up(candles):
    days = stretch_days(candles, SERIES_KEY, "open_time", "close", ahead=6, stretch_rows=1_000)
    return in_stretches(candles, days, SERIES_KEY, "open_time").localCheckpoint()


def test_no_window_holds_a_long_series(candles, split_up):
    assert window_keys(split_up, SERIES_KEY) == (*SERIES_KEY, STRETCH)
    assert split_up.where(OWN).count() == candles.count()
    sizes = {(r.symbol, r[STRETCH]): r["count"] for r in split_up.groupBy("symbol", STRETCH).count().collect()}
    assert sizes["SHORT", 0] == 300
    assert max(n for (symbol, _), n in sizes.items() if symbol == "LONG") < 2_500


@pytest.mark.parametrize("job", [feature_rows, indicator_rows, latest_indicator_rows])
def test_stretches_give_the_rows_of_the_whole_series(candles, split_up, job):
    want, got = (job(df).toPandas().sort_values([*CANDLE_KEY], ignore_index=True) for df in (candles, split_up))
    assert len(want) and list(want.columns) == list(got.columns)
    pd.testing.assert_frame_equal(got[[*CANDLE_KEY]], want[[*CANDLE_KEY]])
    np.testing.assert_allclose(got[[*INDICATOR_COLUMNS]].astype(float), want[[*INDICATOR_COLUMNS]].astype(float), rtol=1e-9, atol=1e-9)


def test_split_numbered_by_day_is_the_split_of_the_series(candles):
    want, got = chrono_split(candles), chrono_split_stored(candles)
    assert got.columns == want.columns
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_standardised_rows_need_no_window_over_a_series(candles):
    plan = standardise(chrono_split(candles).localCheckpoint(), ["close"])._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan


def test_jobs_cut_series_that_are_too_long_for_a_task(spark, tables):
    folder = f"{tables}/sf0.01"
    whole, cut = series_candles(spark, folder), series_candles(spark, folder, task_rows=400)
    assert STRETCH not in whole.columns and STRETCH in cut.columns
    want, got = (split_labeled(df).select(*CANDLE_KEY, "label", "split") for df in (whole, cut))
    assert got.count() == want.count() and got.exceptAll(want).count() == 0
