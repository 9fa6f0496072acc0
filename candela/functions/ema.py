"""Exponential moving averages as a native, exact, blocked scan.

Spark has no ``ewm`` window function. Both EMA forms are affine recurrences
``y[t] = A[t] * y[t-1] + B[t]`` over a series, so they can be evaluated with
running sums if the products of ``A`` stay within floating-point range. The
scan works in blocks:

* ``L`` is the running sum of ``-ln A`` (the "decay" so far); a row's block is
  ``floor(L / 40)``. Every row adds less than 40, so block numbers are
  consecutive.
* Inside a block, with ``e = L - L_base`` (``L_base`` the decay just before the
  block) bounded by 80, ``local = exp(-e) * running_sum(B * exp(e))`` is the
  recurrence started from 0 at the block start.
* The value carried into block ``b`` is ``y_end(b-1) = local_end(b-1) +
  exp(-e_end(b-1)) * local_end(b-2)``. The term it drops is scaled by the decay
  across two whole blocks, ``exp(-40)`` or less, below double precision.

Decays are split into ``lr * steps + Q`` (``lr = -ln r``, ``steps`` an integer
count) so that long series do not lose precision in ``e``.

Everything is built-in window functions over the series partitioning: no
Python in the hot path, one hash partitioning shared by all windows, and a
series spills like any other window partition.

Forms (``a = 2 / (span + 1)``, ``r = 1 - a``):

``recursive`` (seeded by the first value, pandas ``adjust=False``):
    ``y = x`` at the first non-null value, then ``y = r*y' + a*x``. A null value
    repeats ``y'``; the next value ``x``, ``g`` rows after the last one, gives
    ``(r^g*y + a*x) / (r^g + a)``. When ``r^g`` is negligible (decay over 39)
    the value restarts at ``x``.

``adjusted`` (weighted over all history, pandas ``adjust=True``):
    ``sum(r^(t-j) * x[j]) / sum(r^(t-j))`` over earlier-or-equal non-null rows.
    A null value repeats the previous result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.windows import history_window, series_window

BLOCK_DECAY = 40.0
RESTART_DECAY = 39.5
MAX_STEP_DECAY = 39.0


def _smoothing(span: float) -> tuple[float, float, float]:
    if span < 2:
        raise ValueError("EMA span must be at least 2")
    a = 2.0 / (span + 1.0)
    r = 1.0 - a
    return a, r, -math.log(r)


def _scan_many(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    terms: dict[str, tuple[float, Column, Column, dict[str, Column]]],
) -> DataFrame:
    """Evaluate several affine recurrences ``y = A*y' + B`` side by side.

    ``terms`` maps a tag to ``(lr, inc, q, {output: B})`` with
    ``-ln A = lr*inc + q`` (``inc`` 0 or 1, ``q >= 0``, one row's decay below 40).
    Series-order windows are shared by all tags; each tag adds one window over
    its own blocks.
    """
    w = series_window(keys, order)
    run = history_window(keys, order)
    before = history_window(keys, order, include_current=False)
    n = {t: {k: f"__{t}_{k}" for k in ("inc", "q", "st", "qsum", "blk", "start", "bst", "bq", "e")} for t in terms}
    df = df.withColumns(
        {c: v for t, (lr, inc, q, _) in terms.items() for c, v in ((n[t]["inc"], inc.cast("long")), (n[t]["q"], q))}
    )
    df = df.withColumns(
        {
            c: v
            for t in terms
            for c, v in ((n[t]["st"], F.sum(n[t]["inc"]).over(run)), (n[t]["qsum"], F.sum(n[t]["q"]).over(run)))
        }
    )
    df = df.withColumns(
        {n[t]["blk"]: F.floor((F.col(n[t]["st"]) * lr + F.col(n[t]["qsum"])) / BLOCK_DECAY) for t, (lr, *_r) in terms.items()}
    )
    df = df.withColumns(
        {n[t]["start"]: F.coalesce(F.lag(n[t]["blk"]).over(w) != F.col(n[t]["blk"]), F.lit(True)) for t in terms}
    )
    # Step count and Q just before each block's first row, carried along the block.
    bases = {}
    for t in terms:
        st, inc, qs, q, start = (F.col(n[t][k]) for k in ("st", "inc", "qsum", "q", "start"))
        bases[n[t]["bst"]] = F.last(F.when(start, st - inc), ignorenulls=True).over(run)
        bases[n[t]["bq"]] = F.last(F.when(start, qs - q), ignorenulls=True).over(run)
    df = df.withColumns(bases)
    df = df.withColumns(
        {
            n[t]["e"]: (F.col(n[t]["st"]) - F.col(n[t]["bst"])) * lr + (F.col(n[t]["qsum"]) - F.col(n[t]["bq"]))
            for t, (lr, *_r) in terms.items()
        }
    )
    local = {}
    for t, (_lr, _inc, _q, rhs) in terms.items():
        wb = Window.partitionBy(*keys, n[t]["blk"]).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
        e = F.col(n[t]["e"])
        for i, (o, b) in enumerate(rhs.items()):
            local[o] = (t, f"__{t}_loc{i}")
            df = df.withColumn(local[o][1], F.exp(-e) * F.sum(b * F.exp(e)).over(wb))
    # At a block's first row, the previous row is the previous block's end.
    prev = {f"__{t}_pe": F.lag(n[t]["e"]).over(w) for t in terms}
    for o, (t, loc) in local.items():
        prev[f"{loc}_p"] = F.lag(loc).over(w)
    df = df.withColumns(prev)
    # y_end(b-1) = local_end(b-1) + exp(-e_end(b-1)) * local_end(b-2); the dropped
    # term is scaled by the decay over two whole blocks, below exp(-40).
    older = {
        f"{loc}_pp": F.last(F.when(F.col(n[t]["start"]), F.col(f"{loc}_p")), ignorenulls=True).over(before)
        for o, (t, loc) in local.items()
    }
    df = df.withColumns(older)
    carry_in = {}
    for o, (t, loc) in local.items():
        end_value = F.coalesce(F.col(f"{loc}_p"), F.lit(0.0)) + F.exp(-F.coalesce(F.col(f"__{t}_pe"), F.lit(0.0))) * F.coalesce(
            F.col(f"{loc}_pp"), F.lit(0.0)
        )
        carry_in[f"{loc}_c"] = F.last(F.when(F.col(n[t]["start"]), end_value), ignorenulls=True).over(run)
    df = df.withColumns(carry_in)
    df = df.withColumns(
        {
            o: F.col(loc) + F.exp(-F.col(n[t]["e"])) * F.coalesce(F.col(f"{loc}_c"), F.lit(0.0))
            for o, (t, loc) in local.items()
        }
    )
    drop = [c for t in terms for c in n[t].values()]
    drop += [f"{loc}{sfx}" for _o, (_t, loc) in local.items() for sfx in ("", "_p", "_pp", "_c")]
    drop += [f"__{t}_pe" for t in terms]
    return df.drop(*drop)


def _gaps(df: DataFrame, keys: Sequence[str], order: str, x: str, seen: str, gap: str, ref: str) -> DataFrame:
    """Running count of non-null ``x``, rows since the previous non-null ``x``, and the
    series' first non-null ``x`` as a reference level.

    EMAs are shift-equivariant, so the scan runs on ``x - ref`` and adds ``ref``
    back: flat series come out exact and high price levels keep their precision.
    """
    before = history_window(keys, order, include_current=False)
    idx = F.row_number().over(series_window(keys, order))
    last_idx = F.last(F.when(F.col(x).isNotNull(), idx), ignorenulls=True).over(before)
    history = history_window(keys, order)
    return df.withColumns(
        {
            gap: idx - last_idx,
            seen: F.count(x).over(history),
            ref: F.coalesce(F.first(x, ignorenulls=True).over(history), F.lit(0.0)),
        }
    )


def ema_recursive(
    df: DataFrame, keys: Sequence[str], order: str, x: str, spans: dict[str, float]
) -> DataFrame:
    """Add one seeded recursive EMA column of ``x`` per ``{output: span}``."""
    tag = f"er_{x}"
    seen, gap, ref = f"__{tag}_seen", f"__{tag}_gap", f"__{tag}_ref"
    df = _gaps(df, keys, order, x, seen, gap, ref)
    xv = F.col(x) - F.col(ref)
    nn = F.col(x).isNotNull()
    g = F.col(gap)
    terms = {}
    for i, (out, span) in enumerate(spans.items()):
        a, r, lr = _smoothing(span)
        rg = F.exp(-g * lr)
        # Extra decay of a row g steps after the previous value: (g-1)*lr + ln(r^g + a).
        extra = F.when(g == 1, F.lit(0.0)).otherwise((g - 1) * lr + F.log(rg + a))
        restart = nn & (g.isNull() | (extra + lr > MAX_STEP_DECAY))
        q = F.when(restart, F.lit(RESTART_DECAY - lr)).when(nn, extra).otherwise(F.lit(0.0))
        b = (
            F.when(restart, xv)
            .when(nn & (g == 1), xv * a)
            .when(nn, xv * a / (rg + a))
            .otherwise(F.lit(0.0))
        )
        terms[f"{tag}{i}"] = (lr, nn, q, {f"__{tag}_y{i}": b})
    df = _scan_many(df, keys, order, terms)
    outs = {out: F.when(F.col(seen) > 0, F.col(f"__{tag}_y{i}") + F.col(ref)) for i, out in enumerate(spans)}
    return df.withColumns(outs).drop(seen, gap, ref, *[f"__{tag}_y{i}" for i in range(len(spans))])


def ema_adjusted(
    df: DataFrame, keys: Sequence[str], order: str, x: str, spans: dict[str, float]
) -> DataFrame:
    """Add one history-weighted EMA column of ``x`` per ``{output: span}``.

    Numerator and denominator step only on non-null rows: a value ``g`` rows
    after the previous one decays the history by ``r^g``, and null rows repeat
    the previous ratio. The denominator is therefore at least 1.
    """
    tag = f"ea_{x}"
    seen, gap, ref = f"__{tag}_seen", f"__{tag}_gap", f"__{tag}_ref"
    df = _gaps(df, keys, order, x, seen, gap, ref)
    xv = F.col(x) - F.col(ref)
    nn = F.col(x).isNotNull()
    g = F.col(gap)
    zero = F.lit(0.0)
    terms = {}
    for i, (out, span) in enumerate(spans.items()):
        _, _, lr = _smoothing(span)
        restart = nn & (g.isNull() | (g * lr > MAX_STEP_DECAY))
        q = F.when(restart, F.lit(RESTART_DECAY - lr)).when(nn, (g - 1) * lr).otherwise(zero)
        weights = {f"__{tag}_n{i}": F.when(nn, xv).otherwise(zero), f"__{tag}_d{i}": F.when(nn, 1.0).otherwise(zero)}
        terms[f"{tag}{i}"] = (lr, nn, q, weights)
    df = _scan_many(df, keys, order, terms)
    outs = {
        out: F.when(F.col(seen) > 0, F.col(f"__{tag}_n{i}") / F.col(f"__{tag}_d{i}") + F.col(ref))
        for i, out in enumerate(spans)
    }
    tmp = [f"__{tag}_{k}{i}" for i in range(len(spans)) for k in ("n", "d")]
    return df.withColumns(outs).drop(seen, gap, ref, *tmp)
