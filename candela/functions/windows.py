"""Window specs and guarded rolling aggregates over ordered series.

A series is all rows sharing the key columns, ordered by one column. Rolling
windows count rows, not time. ``rolling`` returns a value only when every row
of the window holds a non-null input, like a full pandas rolling window;
Spark on its own would happily aggregate a partial window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


#: Rows of a task that computes indicators: each takes about 4 KB while its windows are sorted, and each task some seconds to start.
TASK_ROWS = 200_000
#: Rows after which the start of a series no longer shows in its slowest average: (49/51)**1200 is below 1e-20.
WARM_UP_ROWS = 1200
#: The columns that a row of a stretch carries: the stretch's number, and whether the row is its own or only feeds its windows.
STRETCH, OWN = "__stretch", "__own"


def deal_series(df: DataFrame, keys: Sequence[str], rows: int, task_rows: int = TASK_ROWS) -> DataFrame:
    """``df``, of at most ``rows`` rows, with its series dealt over tasks of about ``task_rows`` rows.

    Left to itself, Spark sizes tasks by the bytes they read; series windows then
    add many columns, and a task's memory grows with the table. Rows for a few
    tasks are dealt over all cores, so that none is left over for a second round.
    """
    tasks = -(-rows // task_rows)
    return df.repartition(max(tasks, df.sparkSession.sparkContext.defaultParallelism), *keys) if tasks > 1 else df


def stretch_days(
    df: DataFrame, keys: Sequence[str], order: str, value: str, ahead: int, stretch_rows: int, warm_up: int = WARM_UP_ROWS
) -> DataFrame:
    """``keys, __day, __stretch, __own``: the days of ``df`` that each stretch of a long series has to read.

    A stretch owns whole days with about ``stretch_rows`` rows. It also reads
    the days before them that hold its last ``warm_up`` non-null ``value``s, and
    the days after them that hold the next ``ahead`` rows. Series of up to
    ``stretch_rows`` rows are left out.
    """
    sizes = df.groupBy(*keys, F.to_date(order).alias("__day")).agg(F.count("*").alias("rows"), F.count(value).alias("values"))
    so_far = history_window(keys, "__day")
    days = sizes.select(
        *keys,
        "__day",
        F.sum("rows").over(Window.partitionBy(*keys)).alias("total"),
        F.sum("rows").over(so_far).alias("last_row"),
        (F.sum("rows").over(so_far) - F.col("rows")).alias("first_row"),
        F.sum("values").over(so_far).alias("last_value"),
        (F.sum("values").over(so_far) - F.col("values")).alias("first_value"),
    )
    days = days.where(F.col("total") > stretch_rows).withColumn("at", F.floor(F.col("first_row") / stretch_rows))
    bounds = days.groupBy(*keys, F.col("at").alias(STRETCH)).agg(F.min("first_value").alias("from_value"), F.max("last_row").alias("to_row"))
    own = F.col("at") == F.col(STRETCH)
    before = (F.col("at") < F.col(STRETCH)) & (F.col("from_value") - F.col("last_value") < warm_up)
    after = (F.col("at") > F.col(STRETCH)) & (F.col("first_row") - F.col("to_row") < ahead)
    return days.join(bounds, list(keys)).where(own | before | after).select(*keys, "__day", STRETCH, own.alias(OWN))


def in_stretches(df: DataFrame, days: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """``df`` with each row once per stretch that reads it, by the ``days`` of :func:`stretch_days`.

    Windows over :func:`window_keys` then give a stretch's own rows the values
    they have in the whole series; :func:`own_rows` keeps these.
    """
    dealt = df.withColumn("__day", F.to_date(order)).join(days, [*keys, "__day"], "left").drop("__day")
    return dealt.withColumns({STRETCH: F.coalesce(STRETCH, F.lit(0)), OWN: F.coalesce(OWN, F.lit(True))})


def window_keys(df: DataFrame, keys: Sequence[str]) -> tuple[str, ...]:
    """What the windows of ``df`` are partitioned by: the series, or its stretches where it has them."""
    return (*keys, STRETCH) if STRETCH in df.columns else tuple(keys)


def own_rows(df: DataFrame) -> DataFrame:
    """Each row of the series once, after its windows were computed."""
    return df.where(OWN).drop(STRETCH, OWN) if STRETCH in df.columns else df


def series_window(keys: Sequence[str], order: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(order)


def rows_window(keys: Sequence[str], order: str, n: int) -> WindowSpec:
    """This row and the ``n - 1`` before it."""
    return series_window(keys, order).rowsBetween(-(n - 1), Window.currentRow)


def history_window(keys: Sequence[str], order: str, include_current: bool = True) -> WindowSpec:
    """All earlier rows of the series, and this one when ``include_current``."""
    end = Window.currentRow if include_current else -1
    return series_window(keys, order).rowsBetween(Window.unboundedPreceding, end)


def rolling(
    agg: Callable[[Column], Column], x: Column, keys: Sequence[str], order: str, n: int
) -> Column:
    """``agg(x)`` over the last ``n`` rows, null unless all ``n`` values are non-null."""
    w = rows_window(keys, order, n)
    return F.when(F.count(x).over(w) == n, agg(x).over(w))
