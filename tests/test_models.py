"""Grouped model fitting: learning, repeatable fits, stored bundles, missing classes, every series."""

import tempfile

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from candela.functions.trees import Growth, fit_boosted, fit_forest
from candela.operators import models as ml
from candela.plans import models as jobs
from candela.plans.features import labeled_rows, load_candles

FEATURES = ["a", "b"]


def _rows(spark, trained_labels=(0, 1, 2)):
    """Two made-up series whose label follows from the first feature."""
    rng = np.random.default_rng(0)
    rows = []
    for symbol in ("AAA", "BBB"):
        for i in range(300):
            a, b = float(rng.normal()), float(rng.normal())
            label = 1 if a > 0.7 else (2 if a < -0.7 else 0)
            split = "train" if i < 200 else "test"
            if split == "test" or label in trained_labels:
                rows.append((symbol, "4h", i, a, b, label, split))
    return spark.createDataFrame(rows, "symbol string, interval string, open_time long, a double, b double, label int, split string")


@pytest.fixture(scope="module")
def stored(spark):
    rows = _rows(spark)
    path = tempfile.mkdtemp(prefix="bundles-", dir="/tmp") + "/bundles"
    ml.save_bundles(ml.fit_bundles(rows, FEATURES), path)
    return rows, path


def test_learns_separable_label(spark, stored):
    rows, path = stored
    found = ml.score_rows(rows, ml.load_bundles(spark, path), FEATURES, ["symbol", "split", "label"]).where("split = 'test'")
    shares = found.groupBy("symbol").agg(*[F.avg((F.col(f"pred_{s}") == F.col("label")).cast("int")).alias(s) for s in ("rf", "xgb", "lgbm")])
    assert all(min(r.rf, r.xgb, r.lgbm) > 0.93 for r in shares.collect())


def test_refit_gives_the_same_predictions(spark, stored):
    rows, path = stored
    columns = ["symbol", "open_time", "pred_rf", "pred_xgb", "pred_lgbm"]
    first, again = (
        ml.score_rows(rows, bundles, FEATURES, ["open_time"]).withColumn("symbol", F.lit("")).select(*columns)
        for bundles in (ml.load_bundles(spark, path), ml.fit_bundles(rows.repartition(3), FEATURES))
    )
    assert first.exceptAll(again).count() == 0


def test_incomplete_bundle_is_an_error(spark, stored):
    _, path = stored
    for part in ("mean", "features", "roots"):
        broken = tempfile.mkdtemp(prefix="bundles-", dir="/tmp") + "/bundles"
        whole = ml.load_bundles(spark, path)
        ml.save_bundles(whole.withColumn(part, F.lit(None).cast(whole.schema[part].dataType)), broken)
        with pytest.raises(ValueError):
            ml.load_bundles(spark, broken)


def test_empty_store_is_an_error(spark):
    with pytest.raises(ValueError):
        ml.load_bundles(spark, tempfile.mkdtemp(prefix="bundles-", dir="/tmp"))


def test_long_series_are_scored_in_blocks(spark, stored):
    rows, path = stored
    bundles = ml.load_bundles(spark, path)
    keep = ["symbol", "open_time"]
    dealt, sizes = ml.scoring_blocks(rows, keep, 60)
    assert {r.blocks for r in sizes.collect()} == {10}
    assert dealt.count() == 600 and dealt.groupBy("symbol", "block").count().agg(F.max("count")).first()[0] <= 60
    whole, split = (ml.score_rows(rows, bundles, FEATURES, keep, n) for n in (10_000, 60))
    assert split.count() == 600 and split.exceptAll(whole).count() == 0


def test_saving_a_model_replaces_only_that_model(spark, stored):
    rows, _ = stored
    store = tempfile.mkdtemp(prefix="bundles-", dir="/tmp") + "/bundles"
    first = ml.fit_bundles(rows, FEATURES, slots=("rf", "lgbm")).persist()
    ml.save_bundles(first, store)
    changed = first.where("symbol = 'AAA' and slot = 'rf'").withColumn("threshold", F.transform("threshold", lambda t: t + 1))
    ml.save_bundles(changed, store)
    kept = first.where("symbol != 'AAA' or slot != 'rf'")
    assert ml.load_bundles(spark, store).exceptAll(kept.unionByName(changed)).count() == 0
    assert ml.load_bundles(spark, store).count() == 4


def test_save_that_stopped_half_way_is_not_seen(spark, stored):
    rows, path = stored
    store = tempfile.mkdtemp(prefix="bundles-", dir="/tmp") + "/bundles"
    bundles = ml.load_bundles(spark, path)
    ml.save_bundles(bundles, store)
    bundles.where("slot = 'rf'").withColumn("features", F.array(F.lit("lost"))).write.parquet(f"{store}/version=2")
    assert ml.load_bundles(spark, store).exceptAll(bundles).count() == 0
    ml.save_bundles(bundles.where("slot = 'xgb'"), store)
    assert ml.load_bundles(spark, store).count() == 6


def test_class_missing_from_train_is_never_predicted(spark):
    rows = _rows(spark, trained_labels=(0, 1))
    found = ml.score_rows(rows, ml.fit_bundles(rows, FEATURES).persist(), FEATURES, ["label"]).toPandas()
    assert set(found[["pred_rf", "pred_xgb", "pred_lgbm"]].to_numpy().ravel()) == {0, 1}


def test_absent_slot_is_null(spark):
    rows = _rows(spark)
    found = ml.score_rows(rows, ml.fit_bundles(rows, FEATURES, slots=("lgbm",)), FEATURES, ["label"]).first()
    assert found.pred_rf is None and found.pred_lgbm is not None


def test_leaf_limits_hold():
    rng = np.random.default_rng(1)
    x, y = rng.normal(size=(500, 3)), rng.integers(0, 3, 500)
    model = fit_boosted(x, y, Growth(max_leaves=31, min_rows=20), rate=0.1, rounds=2)
    leaves = [int((model.left[a:b] == np.arange(a, b)).sum()) for a, b in zip(model.roots, [*model.roots[1:], len(model.left)])]
    assert len(leaves) == 6 and 1 < max(leaves) <= 31
    forest = fit_forest(x, y, np.ones(500), trees=20)
    assert (forest.predict(x) == y).mean() > 0.95


def test_every_labeled_series_is_trained(spark, tables):
    folder = f"{tables}/sf0.001"
    report = jobs.train_evaluate(spark, folder).toPandas()
    sizes = labeled_rows(load_candles(spark, folder)).groupBy("symbol", "interval").count().toPandas()
    held_out = sizes[sizes["count"] * 0.1 >= 1]
    assert len(report[report.split == "validation"]) == 3 * len(held_out) > 0
    assert report.accuracy.between(0, 1).all() and report.f1_macro.between(0, 1).all()


@pytest.fixture(scope="module")
def trained(spark, tables):
    return jobs.train_store(spark, f"{tables}/sf0.001")


def _majority(r):
    votes = [r.pred_rf, r.pred_xgb, r.pred_lgbm]
    return min(votes, key=lambda v: (-votes.count(v), v))


def test_stored_bundles_score_alike_and_vote(spark, tables, trained):
    folder = f"{tables}/sf0.001"
    assert all(r.same_predictions and r.models == ["rf", "xgb", "lgbm"] for r in jobs.bundle_roundtrip(spark, folder, trained).collect())
    scored = jobs.batch_score(spark, folder, trained).collect()
    assert scored and all(r.pred_majority == _majority(r) for r in scored)


def test_stage_files_are_scored_like_stored_candles(spark, tables, trained):
    """The stage file repeats a series' landed candles, so both ways must agree where both have a forward return."""
    folder = tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    series = spark.read.parquet(f"{trained}/design").select("symbol", "interval").where("interval = '4h'").orderBy("symbol").first()
    candles = load_candles(spark, f"{tables}/sf0.001").where((F.col("symbol") == series.symbol) & (F.col("interval") == "4h"))
    times = {c: F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS'+00:00'") for c in ("open_time", "close_time")}
    values = [F.coalesce(times.get(c, F.col(c).cast("decimal(38,10)").cast("string") if t == "double" else F.col(c).cast("string")), F.lit("")) for c, t in candles.dtypes[2:]]
    lines = candles.select(F.concat_ws(",", *values).alias("line"), (F.row_number().over(Window.orderBy("open_time")) + 1).alias("line_no"))
    lines.withColumn("path", F.lit(f"data/raw/{series.symbol}_4h_raw.csv")).write.parquet(f"{folder}/stage_lines.parquet")
    found = {r.open_time: r for r in jobs.score_stage_files(spark, folder, trained).collect()}
    stored = [r for r in jobs.batch_score(spark, f"{tables}/sf0.001", trained).collect() if (r.symbol, r.interval) == (series.symbol, "4h")]
    assert stored and len(found) == len(stored) + 6
    assert all(found[r.open_time].pred_majority == r.pred_majority == _majority(found[r.open_time]) for r in stored)


def test_signal_drift_compares_whole_shares(spark, tables, trained):
    rows = jobs.model_signal_drift(spark, f"{tables}/sf0.001", trained).collect()
    last = {(r.symbol, r.interval): r.t for r in spark.read.parquet(f"{trained}/design").where("split = 'train'").groupBy("symbol", "interval").agg(F.max("open_time").alias("t")).collect()}
    assert rows
    for r in rows:
        live, train = (r.live_neutral, r.live_pump, r.live_crash), (r.train_neutral, r.train_pump, r.train_crash)
        assert abs(sum(live) - 1) < 1e-9 and abs(sum(train) - 1) < 1e-9 and r.signals > 0
        assert abs(r.drift - sum(abs(a - b) for a, b in zip(live, train)) / 2) < 1e-9
        assert r.day >= last[r.symbol, r.interval].date()


def test_chosen_series_are_retrained_and_all_else_is_kept(spark, tables, trained):
    folder = f"{tables}/sf0.001"
    before = ml.load_bundles(spark, f"{trained}/bundles").persist()
    before.count()
    rows = jobs.train_selected(spark, folder, ("rf", "svm"), trained).collect()
    chosen = {(r.symbol, r.interval) for r in spark.read.parquet(f"{folder}/watchlist.parquet").where("enabled").collect()}
    known = {(r.symbol, r.interval) for r in before.collect()}
    assert {(r.symbol, r.interval, r.model) for r in rows} == {(*s, m) for s in chosen for m in ("rf", "svm")}
    for r in rows:
        has_rows = (r.symbol, r.interval) in known
        assert r.status == ("unknown_model" if r.model == "svm" else "trained" if has_rows else "no_data")
        assert (r.train_rows is not None) == (r.status == "trained")
    # Fits repeat exactly, so a retrained model equals the first one and nothing differs afterwards.
    after = ml.load_bundles(spark, f"{trained}/bundles")
    assert after.count() == before.count() and after.exceptAll(before).where("slot != 'rf'").count() == 0
    assert all(r.same_predictions for r in jobs.bundle_roundtrip(spark, folder, trained).collect())
    assert {r.status for r in jobs.train_selected(spark, folder, ("svm",)).collect()} == {"unknown_model"}


def test_altered_model_fails_the_round_trip(spark, tables, trained):
    bundles = ml.load_bundles(spark, f"{trained}/bundles").where("slot = 'rf'")
    series = spark.read.parquet(f"{trained}/fitted").groupBy("symbol", "interval").agg(F.count_distinct("pred_rf").alias("n")).where("n > 1").first()
    one = bundles.where((F.col("symbol") == series.symbol) & (F.col("interval") == series.interval))
    ml.save_bundles(one.withColumn("threshold", F.transform("threshold", lambda t: F.lit(-1e9))), f"{trained}/bundles")
    found = {(r.symbol, r.interval): r.same_predictions for r in jobs.bundle_roundtrip(spark, f"{tables}/sf0.001", trained).collect()}
    assert not found.pop((series.symbol, series.interval)) and all(found.values())
