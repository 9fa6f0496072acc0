"""Physical-plan properties of the feature pipeline."""

import re

from candela.functions.windows import deal_series
from candela.plans.features import feature_rows
from candela.schemas import SERIES_KEY
from candela.sources.klines import candles
from candela.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_pipeline_plan(spark, tables):
    landed = read_table(spark, f"{tables}/sf0.001", "klines")
    plan = _plan(feature_rows(candles(landed)))
    exchanges = re.findall(r"Exchange (\w+)\(([^)]*)\)", plan)
    # One shuffle for the candle merge (keyed by candle), one for the series windows.
    assert len(exchanges) == 2, exchanges
    keys = sorted(cols.split(",")[0:3] for _, cols in exchanges)
    assert any("open_time" in ",".join(k) for k in keys)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan
    # Every window is partitioned (by the series, or the series and an EMA block).
    for spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert spec.strip(), "unpartitioned window"


def test_scan_prunes_columns(spark, tables):
    landed = read_table(spark, f"{tables}/sf0.001", "klines")
    plan = _plan(candles(landed, ("close",)).select("symbol", "interval", "open_time", "close"))
    scanned = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    assert "quote_asset_volume" not in scanned and "taker_buy" not in scanned and "high" not in scanned


def test_series_tasks_grow_in_number_with_the_rows(spark, tables):
    merged = candles(read_table(spark, f"{tables}/sf0.001", "klines"))
    dealt = feature_rows(deal_series(merged, SERIES_KEY, rows=1_300, task_rows=100))
    assert len(re.findall(r"Exchange (\w+)\(", _plan(dealt))) == 2
    assert dealt.rdd.getNumPartitions() == 13
    assert dealt.exceptAll(feature_rows(merged)).count() == 0 and dealt.count() == feature_rows(merged).count()
    assert deal_series(merged, SERIES_KEY, rows=1_300) is merged


def test_rows_for_a_few_indicator_tasks_are_dealt_over_all_cores(spark):
    """One task more than cores would take a round of its own, with all other cores waiting."""
    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(10)
    assert deal_series(rows, ["id"], rows=150, task_rows=100).rdd.getNumPartitions() == cores
    assert deal_series(rows, ["id"], rows=100 * cores, task_rows=100).rdd.getNumPartitions() == cores
    assert deal_series(rows, ["id"], rows=100 * cores + 1, task_rows=100).rdd.getNumPartitions() == cores + 1
