"""The native EMA scan against pandas' own ewm, including nulls, long gaps and multi-block series."""

import numpy as np
import pandas as pd
import pytest

from candela.functions.ema import ema_adjusted, ema_recursive

SPANS = {"e3": 3, "e9": 9, "e14": 14, "e50": 50}


def _series(rng, n, p_null, gap=None):
    x = 100 + np.cumsum(rng.normal(0, 1, n))
    mask = rng.random(n) < p_null
    if gap:
        mask[gap[0]:gap[1]] = True
    return np.where(mask, np.nan, x)


@pytest.fixture(scope="module")
def frames(spark):
    rng = np.random.default_rng(7)
    data = {
        "long": _series(rng, 3000, 0.0),
        "sparse": _series(rng, 800, 0.3),
        "gap": _series(rng, 1200, 0.001, gap=(100, 500)),
        "lead_nulls": np.concatenate([[np.nan] * 5, _series(rng, 200, 0.05)]),
        "all_null": np.array([np.nan] * 20),
        "single": np.array([5.0]),
    }
    rows = [(k, i, None if np.isnan(v) else float(v)) for k, xs in data.items() for i, v in enumerate(xs)]
    df = spark.createDataFrame(rows, "k string, t long, x double")
    out = ema_recursive(df, ["k"], "t", "x", SPANS)
    out = ema_adjusted(out, ["k"], "t", "x", {f"a{n[1:]}": s for n, s in SPANS.items()})
    return data, out.toPandas().sort_values(["k", "t"])


@pytest.mark.parametrize("adjust", [False, True])
def test_matches_pandas_ewm(frames, adjust):
    data, got = frames
    for k, xs in data.items():
        g = got[got.k == k]
        s = pd.Series(xs)
        for name, span in SPANS.items():
            col = ("a" + name[1:]) if adjust else name
            want = s.ewm(span=span, adjust=adjust).mean().to_numpy()
            have = g[col].astype(float).to_numpy()
            assert np.array_equal(np.isnan(want), np.isnan(have)), (k, col)
            ok = ~np.isnan(want)
            if ok.any():
                rel = np.abs(have[ok] - want[ok]) / np.maximum(np.abs(want[ok]), 1e-12)
                assert rel.max() < 1e-9, (k, col, rel.max())


def test_worked_cases(spark):
    df = spark.createDataFrame(
        [("a", 0, 10.0), ("a", 1, 11.0), ("a", 2, 12.0), ("b", 0, 1.0), ("b", 1, None), ("b", 2, 2.0)],
        "k string, t long, x double",
    )
    out = ema_recursive(df, ["k"], "t", "x", {"r3": 3, "r4": 4})
    out = ema_adjusted(out, ["k"], "t", "x", {"a3": 3}).orderBy("k", "t").collect()
    assert [round(r.r3, 6) for r in out[:3]] == [10.0, 10.5, 11.25]
    assert [round(r.a3, 6) for r in out[:3]] == [10.0, 10.666667, 11.428571]
    assert [round(r.r4, 6) for r in out[3:]] == [1.0, 1.0, 1.526316]


def test_partitioning_does_not_change_results(spark):
    rng = np.random.default_rng(3)
    rows = [("s%d" % (i % 5), i, float(v)) for i, v in enumerate(100 + np.cumsum(rng.normal(0, 1, 1000)))]
    df = spark.createDataFrame(rows, "k string, t long, x double")
    a = ema_recursive(df, ["k"], "t", "x", {"e": 14}).select("k", "t", "e")
    b = ema_recursive(df.repartition(7).orderBy(-df.t), ["k"], "t", "x", {"e": 14}).select("k", "t", "e")
    assert a.exceptAll(b).count() == 0
