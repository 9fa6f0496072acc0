"""Majority votes over per-model class predictions.

Two tie-breaks exist because batch scoring and the online service always
differed: batch gives a tie to the lowest label, online to the label of the
earliest model in slot order (rf, xgb, lgbm). ``confidence`` is the share of
models voting for the winner, not a probability.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from candela.operators.labels import label_name

LABELS = (0, 1, 2)


def _votes_for(label: Column, preds: Sequence[str]) -> Column:
    total = F.lit(0)
    for p in preds:
        total = total + F.when(F.col(p) == label, 1).otherwise(0)
    return total


def vote_lowest(preds: Sequence[str]) -> Column:
    """The most frequent label; among tied labels the lowest wins."""
    counts = {k: _votes_for(F.lit(k), preds) for k in LABELS}
    best = F.greatest(*counts.values())
    out = None
    for k in LABELS:
        out = F.when(counts[k] == best, F.lit(k)) if out is None else out.when(counts[k] == best, F.lit(k))
    return out.cast("int")


def vote_first(preds: Sequence[str]) -> Column:
    """The most frequent label; among tied labels, the one the earliest model voted."""
    best = F.greatest(*[_votes_for(F.lit(k), preds) for k in LABELS])
    return F.coalesce(*[F.when(_votes_for(F.col(p), preds) == best, F.col(p)) for p in preds]).cast("int")


def confidence(winner: Column, preds: Sequence[str]) -> Column:
    """Share of models voting for ``winner``."""
    return _votes_for(winner, preds) / F.lit(float(len(preds)))


def signal_name(label: Column) -> Column:
    return label_name(label)


def rule_votes() -> dict[str, Column]:
    """Deterministic stand-in model votes from indicators, for checking votes and metrics without a learner."""
    return {
        "pred_rf": F.when(F.col("rsi") < 47, 1).when(F.col("rsi") > 53, 2).otherwise(0).cast("int"),
        "pred_xgb": F.when(F.col("close") < 0.98 * F.col("sma_14"), 1)
        .when(F.col("close") > 1.02 * F.col("sma_14"), 2)
        .otherwise(0)
        .cast("int"),
        "pred_lgbm": F.when(F.col("return") > 0.03, 1).when(F.col("return") < -0.03, 2).otherwise(0).cast("int"),
    }
