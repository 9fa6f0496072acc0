"""Three-class move labels from the forward return.

``label`` is 2 (crash) when the forward return is below ``crash_thr``, else 1
(pump) above ``pump_thr``, else 0 (neutral). Bounds are strict and a missing
return is neutral. ``label_binary`` is the signed form: -1, +1 or 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.schemas import FORWARD_RETURN_COLUMN, LABEL_NAMES

PUMP_THRESHOLD = 0.03
CRASH_THRESHOLD = -0.03


def label_expr(ret: Column, pump_thr: float = PUMP_THRESHOLD, crash_thr: float = CRASH_THRESHOLD) -> Column:
    return F.when(ret < crash_thr, 2).when(ret > pump_thr, 1).otherwise(0).cast("int")


def signed_label_expr(ret: Column, pump_thr: float = PUMP_THRESHOLD, crash_thr: float = CRASH_THRESHOLD) -> Column:
    return F.when(ret < crash_thr, -1).when(ret > pump_thr, 1).otherwise(0).cast("int")


def add_labels(
    df: DataFrame,
    source: str = FORWARD_RETURN_COLUMN,
    pump_thr: float = PUMP_THRESHOLD,
    crash_thr: float = CRASH_THRESHOLD,
) -> DataFrame:
    ret = F.col(source)
    return df.withColumns(
        {"label": label_expr(ret, pump_thr, crash_thr), "label_binary": signed_label_expr(ret, pump_thr, crash_thr)}
    )


def label_name(label: Column) -> Column:
    """0 -> 'neutral', 1 -> 'pump', 2 -> 'crash'."""
    pairs = []
    for k, v in LABEL_NAMES.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.create_map(*pairs)[label]
