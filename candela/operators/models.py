"""Tree ensembles per candle series, fitted and applied as grouped Spark jobs.

Three model slots keep their historical names, which appear in output columns:

* ``rf``   - random forest, 200 trees without depth limit, Gini impurity,
  root of the feature count tried per split, balanced class weights.
* ``xgb``  - boosted trees on the multiclass log loss, 100 rounds, depth 6,
  learning rate 0.3.
* ``lgbm`` - the same loss and rounds, grown leaf by leaf to 31 leaves of at
  least 20 rows, learning rate 0.1.

``rf_shallow`` (depth 5), ``xgb_shallow`` (depth 3) and ``lgbm_slow`` (rate
0.03) are the same with one other setting, for choosing among them.

A bundle is the rows of one series in the bundle store: a row per slot with
its trees, scaler statistics and ordered feature list. Fits and scores are
groups of Spark jobs, so nothing about a series passes through the driver.

The store keeps each save as a version of its own. A bundle holds the newest
version of every slot, so fitting some models of some series leaves all others
as they are. A version counts from the moment its mark is written, so readers
see all of a save or none of it, also if the job stops half-way.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.functions.trees import Ensemble, Growth, fit_boosted, fit_forest
from candela.operators.dataset import class_weights
from candela.schemas import MODEL_SLOTS, SERIES_KEY
from candela.sources import fs

#: Most rows of a series that one task scores at a time.
SCORED_ROWS = 100_000
#: Training rows of a series beyond which an even share of them is used to fit.
MAX_FIT_ROWS = 200_000
TREE_SCHEMA = (
    "roots array<int>, node_feature array<int>, threshold array<double>, left array<int>, right array<int>, "
    "value array<double>, classes array<int>"
)
MODEL_SCHEMA = f"symbol string, interval string, slot string, {TREE_SCHEMA}"


def fit_slot(slot: str, x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> Ensemble:
    if slot in ("rf", "rf_shallow"):
        return fit_forest(x, y, weight, max_depth=5 if slot == "rf_shallow" else Growth.max_depth)
    if slot in ("xgb", "xgb_shallow"):
        return fit_boosted(x, y, Growth(max_depth=3 if slot == "xgb_shallow" else 6, min_weight=1.0, ridge=1.0), rate=0.3)
    if slot in ("lgbm", "lgbm_slow"):
        return fit_boosted(x, y, Growth(max_leaves=31, min_rows=20, min_weight=1e-3), rate=0.03 if slot == "lgbm_slow" else 0.1)
    raise ValueError(f"unknown model slot: {slot}")


def train_statistics(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per series: the ordered feature list with the training rows' means and deviations (0 becomes 1)."""
    number = [F.col(f).cast("double") for f in features]
    deviations = [F.stddev_pop(x) for x in number]
    return rows.where(F.col("split") == "train").groupBy(*SERIES_KEY).agg(
        F.array(*map(F.lit, features)).alias("features"),
        F.array(*map(F.avg, number)).alias("mean"),
        F.array(*[F.when(d == 0, F.lit(1.0)).otherwise(d) for d in deviations]).alias("scale"),
    )


def standard_vector(features: Sequence[str]) -> Column:
    """The standardised features of a row that carries its series' ``mean`` and ``scale``."""
    return F.array(*[(F.col(f).cast("double") - F.col("mean")[i]) / F.col("scale")[i] for i, f in enumerate(features)])


def fit_bundles(
    rows: DataFrame, features: Sequence[str], slots: Sequence[str] = MODEL_SLOTS, max_rows: int = MAX_FIT_ROWS, only: DataFrame | None = None
) -> DataFrame:
    """The bundle table for labeled ``rows`` with their ``split``: a row per series and slot.

    ``only`` (a series key and ``slot``) limits the fits to the models it lists.

    Each model is one group of the job. Of a series with more than about
    ``max_rows`` training rows, an even share chosen by a hash of the time is
    used to fit; statistics and class weights always cover all training rows.
    """
    statistics = train_statistics(rows, features)
    weights = class_weights(rows)
    sizes = weights.groupBy(*SERIES_KEY).agg(F.sum("train_rows").alias("n"))
    share = F.pmod(F.xxhash64("open_time"), F.lit(1_000_000)) < F.lit(1e6 * max_rows) / F.col("n")
    train = (
        rows.where(F.col("split") == "train")
        .join(weights, [*SERIES_KEY, "label"])
        .join(sizes, list(SERIES_KEY))
        .where(share)
        .join(statistics, list(SERIES_KEY))
        .select(*SERIES_KEY, "open_time", "label", "weight", standard_vector(features).alias("x"))
        .withColumn("slot", F.explode(F.array(*map(F.lit, slots))))
    )

    if only is not None:
        train = train.join(only, [*SERIES_KEY, "slot"], "left_semi")

    def fit(key: tuple[str, str, str], part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("open_time")
        model = fit_slot(key[2], np.stack(part["x"]), part["label"].to_numpy(dtype=np.int64), part["weight"].to_numpy())
        trees = [model.roots, model.feature, model.threshold, model.left, model.right, model.value.ravel(), model.classes]
        return pd.DataFrame([[*key, *trees]], columns=[f.split()[0] for f in MODEL_SCHEMA.split(", ")])

    # A fit takes long for few bytes, so the groups are dealt over many tasks whatever their size.
    tasks = 4 * rows.sparkSession.sparkContext.defaultParallelism
    dealt = train.repartition(tasks, *SERIES_KEY, "slot")
    return dealt.groupBy(*SERIES_KEY, "slot").applyInPandas(fit, MODEL_SCHEMA).join(statistics, list(SERIES_KEY))


VERSION_MARK = "_COMPLETE"


def save_bundles(bundles: DataFrame, store: str) -> None:
    """Add fitted models to the store at ``store``; they replace their series' models of the same slot.

    A store has one writer at a time.
    """
    spark = bundles.sparkSession
    taken = [int(folder.rsplit("=", 1)[1]) for folder in fs.folders(spark, store)]
    path = f"{store}/version={max(taken, default=0) + 1}"
    bundles.write.parquet(path)
    fs.write_text(spark, f"{path}/{VERSION_MARK}", "")


def load_bundles(spark: SparkSession, store: str) -> DataFrame:
    """The newest models of every series; one without statistics, feature list or trees is an error."""
    complete = [v for v in fs.folders(spark, store) if fs.exists(spark, f"{v}/{VERSION_MARK}")]
    if not complete:
        raise ValueError(f"no bundles in {store}")
    saved = spark.read.option("basePath", store).parquet(*complete)
    newest = saved.groupBy(*SERIES_KEY, "slot").agg(F.max("version").alias("version"))
    bundles = saved.join(newest, [*SERIES_KEY, "slot", "version"], "left_semi").drop("version")
    whole = (F.size("features") > 0) & (F.size("mean") == F.size("features")) & (F.size("scale") == F.size("features")) & (F.size("roots") > 0)
    broken = bundles.where(~F.coalesce(whole, F.lit(False))).select(*SERIES_KEY, "slot").first()
    if broken:
        raise ValueError(f"incomplete bundle in {store}: {' '.join(map(str, broken))}")
    return bundles


def scoring_blocks(rows: DataFrame, keep: Sequence[str], block_rows: int) -> tuple[DataFrame, DataFrame]:
    """``rows`` with a ``block`` number, and the number of ``blocks`` of each series.

    A hash of ``keep`` deals a series' rows over its blocks. These are filled to
    half of ``block_rows`` on average, so that none exceeds it.
    """
    blocks = F.ceil(2 * F.count("*") / block_rows).cast("int")
    blocks = F.when(F.count("*") <= block_rows, 1).otherwise(blocks)
    sizes = rows.groupBy(*SERIES_KEY).agg(blocks.alias("blocks"))
    dealt = rows.join(sizes, list(SERIES_KEY)).withColumn("block", F.pmod(F.xxhash64(*keep), F.col("blocks")).cast("int"))
    return dealt.drop("blocks"), sizes


def score_rows(
    rows: DataFrame, bundles: DataFrame, features: Sequence[str], keep: Sequence[str], block_rows: int = SCORED_ROWS,
    slots: Sequence[str] = MODEL_SLOTS,
) -> DataFrame:
    """``keep`` and a ``pred_<slot>`` per slot, for the rows whose series has a bundle.

    Each model standardises rows with the statistics it was fitted with. Slots
    that a bundle lacks are null. A missing feature value goes the way of large
    values. ``keep`` must tell rows apart: long series are scored in blocks
    dealt by it, each beside a copy of the bundle. ``rows`` is read twice.
    """
    vector = F.array(*[F.col(f).cast("double") for f in features])
    ready = rows.select(*dict.fromkeys([*SERIES_KEY, *keep]), vector.alias("x"))
    schema = T.StructType([*[ready.schema[c] for c in keep], *[T.StructField(f"pred_{s}", T.IntegerType()) for s in slots]])

    def score(part: pd.DataFrame, models: pd.DataFrame) -> pd.DataFrame:
        found = part[list(keep)].copy() if len(models) else part[list(keep)].iloc[:0].copy()
        x = np.stack(part["x"]).astype(float) if len(found) else np.zeros((0, len(features)))
        by_slot = {m.slot: m for m in models.itertuples()}
        for slot in slots:
            if (m := by_slot.get(slot)) is None or not len(found):
                found[f"pred_{slot}"] = pd.Series([None] * len(found), index=found.index, dtype="Int32")
                continue
            value = np.asarray(m.value).reshape(-1, len(m.classes))
            trees = (m.roots, m.node_feature, m.threshold, m.left, m.right, value, m.classes)
            found[f"pred_{slot}"] = Ensemble(*map(np.asarray, trees)).predict((x - m.mean) / m.scale)
        return found

    dealt, sizes = scoring_blocks(ready, keep, block_rows)
    copies = bundles.join(sizes, list(SERIES_KEY)).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    group = (*SERIES_KEY, "block")
    return dealt.groupBy(*group).cogroup(copies.drop("blocks").groupBy(*group)).applyInPandas(score, schema)
