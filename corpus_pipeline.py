"""The corpus pipeline: raw documents to packed training sequences.

Each stage is a function of ``(spark, docs, tables_dir)`` that works on all
documents the stage before it kept. ``run`` chains them over the table of
documents, writing each stage's result to the shared folder, so that a later
failure never repeats an earlier stage.

Stages judge each row by its own text, whatever its id: ids may be null or
repeat. Null and empty texts are clean and stay, as one near-duplicate group;
an empty table gives an empty table. Further columns pass through unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.decontamination import benchmark_leaks
from candela.llm.packing import TOKENIZER_FILE, pack_documents
from candela.llm.personal_data import redact_column, train_segment_model
from candela.llm.simhash import near_duplicate_groups
from candela.llm.toxicity import toxicity_column, train_on_labels
from candela.session import new_work_dir
from candela.sources.tables import read_table


def row_key() -> Column:
    """A number for an id with its text: equal rows share it, so they are judged alike."""
    return F.xxhash64(F.struct(F.coalesce(F.col("doc_id"), F.lit(-1)), F.col("doc_id").isNull(), "text"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that the toxicity score rejects."""
    model = train_on_labels(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(toxicity_column(model, F.col("text"))["score"] < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, one with the smallest id.

    Rows are numbered and written first, as ids may repeat.
    """
    path = new_work_dir(spark, "numbered")
    docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("number")).write.parquet(path)
    rows = spark.read.parquet(path)
    key = F.struct(F.col("doc.doc_id").isNull().alias("no_id"), "doc.doc_id", "number").alias("key")
    groups = near_duplicate_groups(rows.select(key, "doc.text"), shingle=3, max_bits=2, id_col="key")
    copies = groups.where("key.number != component_id.number").select("key.number")
    return rows.join(copies, "number", "left_anti").select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    rows = docs.select(F.struct("*").alias("doc"), row_key().alias("row"))
    keyed = rows.select(F.col("row").alias("doc_id"), "doc.text")
    leaks = benchmark_leaks(keyed, read_table(spark, tables_dir, "benchmark")).select(F.col("doc_id").alias("row")).distinct()
    return rows.join(leaks, "row", "left_anti").select("doc.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the new text."""
    text = redact_column(F.col("text"), train_segment_model())
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2,048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), capacity=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table of documents; returns the packed pieces."""
    work = new_work_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
