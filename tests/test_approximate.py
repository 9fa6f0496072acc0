"""Approximate jobs against exact answers on the small dataset."""

import numpy as np
import pandas as pd

from candela.plans import features, quality


def test_distinct_candles_within_five_percent(spark, tables):
    d = f"{tables}/sf0.01"
    got = {r.symbol: (r.landed_rows, r.candles) for r in quality.approx_distinct_candles(spark, d).collect()}
    k = pd.read_parquet(f"{d}/klines.parquet")
    exact = k[["symbol", "interval", "open_time"]].drop_duplicates().groupby("symbol").size()
    for sym, n in exact.items():
        assert got[sym][0] == (k.symbol == sym).sum()
        assert abs(got[sym][1] - n) <= 0.05 * n


def test_return_quantiles_rank_error(spark, tables):
    d = f"{tables}/sf0.01"
    q = features.approx_return_quantiles(spark, d).toPandas()
    lab = features.labeled_rows(features.load_candles(spark, d)).select("symbol", "interval", "future_return_6").toPandas()
    for (sym, ivl), g in q.groupby(["symbol", "interval"]):
        values = np.sort(lab[(lab.symbol == sym) & (lab.interval == ivl)].future_return_6.to_numpy())
        n = len(values)
        assert (g["rows"] == n).all()
        for p, v in zip(g.p, g.value):
            lo = np.searchsorted(values, v - 1e-6, side="left")
            hi = np.searchsorted(values, v + 1e-6, side="right")
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1, (sym, ivl, p)
