"""Dataset preparation for per-series models: chronological splits, feature
choice and projection, class weights and standardisation statistics.

Everything is computed for all series at once. Train means and deviations are
aggregated per series and joined to the rows, so that no task holds a whole
series; split sizes are window aggregates, except for long series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.functions.windows import history_window, series_window
from candela.schemas import MODEL_FEATURES, SERIES_KEY

TEST_SIZE = 0.15
VALIDATION_SIZE = 0.10
SPLITS = ("train", "validation", "test")

# Columns never used as features: both times, both labels and the shifted target.
EXCLUDED_FEATURES = ("open_time", "close_time", "label", "label_binary", "target_close_shift_6")


def chrono_split(
    df: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    order: str = "open_time",
    test_size: float = TEST_SIZE,
    val_size: float = VALIDATION_SIZE,
) -> DataFrame:
    """Add ``split``: the last ``floor(test_size*n)`` rows of a series are test,
    the ``floor(val_size*n)`` before them validation, the rest train.

    The split has no gap: the last training labels look ahead into the
    validation rows by the label horizon, as in the original pipeline.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    rn = F.row_number().over(series_window(keys, order))
    return df.withColumn("split", _split(n, rn, test_size, val_size))


def chrono_split_stored(df: DataFrame, keys: Sequence[str] = SERIES_KEY, order: str = "open_time") -> DataFrame:
    """:func:`chrono_split` of a stored table with long series, whose rows are numbered day by day.

    ``df`` is read twice. A day's rows are one window partition, so no task holds a whole series.
    """
    day = F.to_date(order).alias("__day")
    sizes = df.groupBy(*keys, day).agg(F.count(F.lit(1)).alias("__rows"))
    before = F.sum("__rows").over(history_window(keys, "__day")) - F.col("__rows")
    sizes = sizes.select(*keys, "__day", before.alias("__before"), F.sum("__rows").over(Window.partitionBy(*keys)).alias("__n"))
    rn = F.col("__before") + F.row_number().over(series_window((*keys, "__day"), order))
    numbered = df.select("*", day).join(sizes, [*keys, "__day"])
    return numbered.withColumn("split", _split(F.col("__n"), rn, TEST_SIZE, VALIDATION_SIZE)).select(*df.columns, "split")


def _split(n: Column, rn: Column, test_size: float, val_size: float) -> Column:
    n_test = F.floor(n.cast("double") * float(test_size))
    n_val = F.floor(n.cast("double") * float(val_size))
    return (
        F.when(rn > n - n_test, F.lit("test"))
        .when(rn > n - n_test - n_val, F.lit("validation"))
        .otherwise(F.lit("train"))
    )


def choose_features(schema: T.StructType, exclude: Sequence[str] = EXCLUDED_FEATURES) -> list[str]:
    """Numeric columns in table order, minus the excluded ones."""
    return [
        f.name
        for f in schema.fields
        if isinstance(f.dataType, T.NumericType) and f.name not in set(exclude)
    ]


def project_features(df: DataFrame, features: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """``keys`` then ``features`` in the given order; a missing feature is an error."""
    missing = [f for f in features if f not in df.columns]
    if missing:
        raise ValueError(f"input lacks model features: {missing}")
    return df.select(*keys, *features)


def align_features(df: DataFrame, features: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Like ``project_features``, but an absent column becomes 0.0; null values stay null."""
    cols = [F.col(f).cast("double").alias(f) if f in df.columns else F.lit(0.0).alias(f) for f in features]
    return df.select(*keys, *cols)


def class_weights(split_df: DataFrame, keys: Sequence[str] = SERIES_KEY, label: str = "label") -> DataFrame:
    """Balanced weights ``n / (k * n_label)`` over each series' training labels."""
    counts = split_df.where(F.col("split") == "train").groupBy(*keys, label).agg(F.count(F.lit(1)).alias("train_rows"))
    w = Window.partitionBy(*keys)
    return counts.withColumn(
        "weight", F.sum("train_rows").over(w) / (F.count(F.lit(1)).over(w) * F.col("train_rows"))
    )


def with_train_stats(
    split_df: DataFrame, features: Sequence[str] = MODEL_FEATURES, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Add ``__mean_<f>`` and ``__scale_<f>`` per row: train-row mean and population
    deviation of each feature over its series (a zero deviation becomes 1).

    ``split_df`` is read twice, so it should be a stored table."""
    stats = []
    for f in features:
        x = F.col(f).cast("double")
        dev = F.stddev_pop(x)
        stats += [F.avg(x).alias(f"__mean_{f}"), F.when(dev == 0.0, F.lit(1.0)).otherwise(dev).alias(f"__scale_{f}")]
    return split_df.join(split_df.where(F.col("split") == "train").groupBy(*keys).agg(*stats), list(keys), "left")


def standardise(split_df: DataFrame, features: Sequence[str] = MODEL_FEATURES, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Replace each feature by ``(x - mean) / scale`` with its series' train statistics."""
    df = with_train_stats(split_df, features, keys)
    scaled = {f: (F.col(f).cast("double") - F.col(f"__mean_{f}")) / F.col(f"__scale_{f}") for f in features}
    stats = [f"__{k}_{f}" for f in features for k in ("mean", "scale")]
    return df.withColumns(scaled).drop(*stats)


def scaler_stats(split_df: DataFrame, features: Sequence[str] = MODEL_FEATURES, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """One row per series and feature: train mean and scale (population deviation, 0 -> 1)."""
    train = split_df.where(F.col("split") == "train")
    aggs = []
    for i, f in enumerate(features):
        x = F.col(f).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    wide = train.groupBy(*keys).agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f).alias("feature"),
                F.col(f"m{i}").alias("mean"),
                F.when(F.col(f"s{i}") == 0.0, F.lit(1.0)).otherwise(F.col(f"s{i}")).alias("scale"),
            )
            for i, f in enumerate(features)
        ]
    )
    return wide.select(*keys, F.inline(rows))


def unpivot(df: DataFrame, keys: Sequence[str], columns: Sequence[str], name: str, value: str) -> DataFrame:
    """Long form: one row per input row and listed column."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in columns])
    return df.select(*keys, F.inline(pairs))
