"""Dataset-preparation jobs over the labeled table: splits, features, weights,
standardisation and design matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.operators import dataset as ds
from candela.plans.features import LABELED_SCHEMA, labeled_rows, load_candles, series_candles, split_labeled
from candela.schemas import CANDLE_KEY, MODEL_FEATURES, SERIES_KEY
from candela.session import new_work_dir
from candela.sources.sinks import read_series, write_series


def split_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labeled rows of every series with their chronological ``split``."""
    return split_labeled(series_candles(spark, tables_dir))


def chrono_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, validation or test for each labeled row, by time order within its series."""
    return split_rows(spark, tables_dir).select(*CANDLE_KEY, "split")


def choose_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model feature columns of the labeled table, with their 1-based position."""
    features = ds.choose_features(labeled_rows(load_candles(spark, tables_dir)).schema)
    schema = T.StructType([T.StructField("position", T.IntegerType()), T.StructField("feature", T.StringType())])
    return spark.createDataFrame([(i + 1, f) for i, f in enumerate(features)], schema)


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced class weights per series from its training labels."""
    out = ds.class_weights(split_rows(spark, tables_dir))
    return out.select(*SERIES_KEY, F.col("label").cast("int"), "train_rows", "weight")


def scaler_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series and feature: training mean and population deviation (0 becomes 1)."""
    return ds.scaler_stats(split_rows(spark, tables_dir))


def scaler_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every labeled row's 25 features standardised with its series' training statistics, long form."""
    path = new_work_dir(spark, "split_rows")
    split_rows(spark, tables_dir).select(*CANDLE_KEY, "split", *MODEL_FEATURES).write.parquet(path)
    scaled = ds.standardise(spark.read.parquet(path))
    return ds.unpivot(scaled, CANDLE_KEY, MODEL_FEATURES, "feature", "value")


def assemble_xy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each labeled row's ordered raw feature vector and integer label, with its split."""
    df = split_rows(spark, tables_dir)
    vector = F.array(*[F.col(f).cast("double") for f in MODEL_FEATURES]).alias("features")
    return df.select(*CANDLE_KEY, "split", vector, F.col("label").cast("int"))


def always_neutral_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series and split: accuracy of always predicting neutral."""
    df = split_rows(spark, tables_dir)
    out = df.groupBy(*SERIES_KEY, "split").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("label") == 0, 1)).alias("neutral_rows")
    )
    return out.withColumn("accuracy", F.col("neutral_rows") / F.col("rows"))


PROJECTION_SCHEMA = T.StructType(
    [LABELED_SCHEMA[c] for c in CANDLE_KEY] + [LABELED_SCHEMA[c] for c in MODEL_FEATURES]
)


def model_input_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labeled table projected onto the saved feature list, written per series as scoring input."""
    proj = ds.project_features(labeled_rows(series_candles(spark, tables_dir)), MODEL_FEATURES, CANDLE_KEY)
    path = new_work_dir(spark, "model_input")
    write_series(proj, path, clustered=True)
    return read_series(spark, path, PROJECTION_SCHEMA)
