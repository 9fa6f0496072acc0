"""Repair of missing and zero prices from other copies of a candle, or from its neighbours."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.plans.ingest import CONSOLIDATED_SCHEMA, consolidated_candles
from candela.schemas import CANDLE_KEY, INTERVAL_MILLIS, PRICE_FIELDS, SERIES_KEY
from candela.session import new_work_dir
from candela.sources.klines import type_landed
from candela.sources.payloads import decode_payloads
from candela.sources.sinks import read_series, write_series
from candela.sources.stage_files import parse_stage_lines
from candela.sources.tables import read_table

REPAIRED_SCHEMA = T.StructType(
    CONSOLIDATED_SCHEMA.fields + [T.StructField("copied", T.IntegerType()), T.StructField("estimated", T.IntegerType())]
)


def known(field: str) -> Column:
    """The value of a price field, null where it is missing; a price of 0 is missing too."""
    return F.col(field) if field == "volume" else F.when(F.col(field) != 0, F.col(field))


def candle_copies(spark: SparkSession, tables_dir: str, wanted: DataFrame) -> DataFrame:
    """Every copy of the ``wanted`` candles that was fetched after they closed, or comes from a stage file.

    ``fetched_at, landed, id`` order them: the greatest is to be preferred.
    """
    landed = read_table(spark, tables_dir, "klines").select(*CANDLE_KEY, *PRICE_FIELDS, "close_time", "fetch_id", "fetched_at")
    keys = wanted.select(*SERIES_KEY, F.unix_millis("open_time").alias("open_time"))
    landed = type_landed(landed.join(keys, list(CANDLE_KEY), "left_semi")).withColumn("id", F.col("fetch_id"))
    responses = decode_payloads(read_table(spark, tables_dir, "kline_payloads"))[0].withColumn("id", F.col("payload_id"))
    lines = parse_stage_lines(read_table(spark, tables_dir, "stage_lines")).withColumn("id", F.col("line_no").cast("long"))
    fetched = F.col("fetched_at").cast("timestamp")
    columns = [*CANDLE_KEY, *PRICE_FIELDS, "id"]
    copies = [
        df.where(fetched > F.col("close_time")).select(*columns, fetched.alias("fetched_at"), F.lit(name == "landed").alias("landed"))
        for name, df in (("landed", landed), ("responses", responses))
    ]
    copies.append(lines.select(*columns, F.lit(None).cast("timestamp").alias("fetched_at"), F.lit(False).alias("landed")))
    return reduce(DataFrame.unionByName, copies).join(wanted, list(CANDLE_KEY), "left_semi")


def repaired_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consolidated candles with missing values filled in; ``copied`` and ``estimated`` count them per candle.

    Each missing value is taken by itself from the best copy that has it. A
    close still missing then becomes the open of the next candle, and an open
    the close of the one before, if that value was not estimated itself. Values
    that are there never change. Copies are looked up only for candles that
    lack something. Writes the table partitioned by series.
    """
    work = new_work_dir(spark, "repaired_candles")
    candles = consolidated_candles(spark, tables_dir)
    broken = candles.where(reduce(Column.__or__, [known(f).isNull() for f in PRICE_FIELDS])).select(*CANDLE_KEY)
    best = [
        F.max(F.when(known(f).isNotNull(), F.struct("fetched_at", "landed", "id", F.col(f).alias("value")))).alias(f"copy_{f}")
        for f in PRICE_FIELDS
    ]
    fills = candle_copies(spark, tables_dir, broken).groupBy(*CANDLE_KEY).agg(*best)
    filled = {f: F.coalesce(known(f), F.col(f"copy_{f}.value")) for f in PRICE_FIELDS}
    copied = sum(((known(f).isNull() & F.col(f"copy_{f}").isNotNull()).cast("int") for f in PRICE_FIELDS), F.lit(0))
    candles.join(fills, list(CANDLE_KEY), "left").withColumns({**filled, "copied": copied}).select(
        *CONSOLIDATED_SCHEMA.fieldNames(), "copied"
    ).write.parquet(f"{work}/copied")
    rows = spark.read.parquet(f"{work}/copied")

    step = F.create_map(*[F.lit(x) for pair in INTERVAL_MILLIS.items() for x in pair])[F.col("interval")]
    for field, source, way in (("close", "open", -1), ("open", "close", 1)):
        # Only candles that lack the value meet their neighbours, as these were before any estimate.
        lacking = spark.read.parquet(f"{work}/copied").where(F.col(field).isNull()).select(*CANDLE_KEY)
        at = F.timestamp_millis(F.unix_millis("open_time") + way * step)
        beside = spark.read.parquet(f"{work}/copied").where(F.col(source).isNotNull() & step.isNotNull())
        beside = beside.select(*SERIES_KEY, at.alias("open_time"), F.col(source).alias(f"beside_{field}"))
        rows = rows.join(lacking.join(beside, list(CANDLE_KEY)), list(CANDLE_KEY), "left")
    estimated = sum((F.col(f"beside_{f}").isNotNull().cast("int") for f in ("open", "close")), F.lit(0))
    rows = rows.withColumns({f: F.coalesce(f, f"beside_{f}") for f in ("open", "close")} | {"estimated": estimated})
    write_series(rows.select(*REPAIRED_SCHEMA.fieldNames()), f"{work}/candles")
    return read_series(spark, f"{work}/candles", REPAIRED_SCHEMA)
