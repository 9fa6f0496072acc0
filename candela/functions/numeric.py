"""Strict text-to-number parsing.

Exchange payloads carry prices as decimal text. Anything that is not a plain
decimal (``NaN``, ``1e5``, ``n/a``, ``1.2.3``, empty text) must become SQL
NULL, never NaN or infinity: ``NaN > 0.03`` is true in Spark, so a NaN would
silently label a candle as a pump.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with at most one decimal point.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(text: Column | str) -> Column:
    """Decimal text to double; anything else (including NaN) to null."""
    t = _as_column(text).cast("string")
    value = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_PATTERN) & (F.abs(value) != F.lit(float("inf"))), value)


def parse_integer(text: Column | str) -> Column:
    """Integer text to bigint; anything else, or an out-of-range value, to null."""
    t = _as_column(text).cast("string")
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))
