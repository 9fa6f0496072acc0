"""Stages of the corpus pipeline on small tables with odd rows; all texts are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

WORDS = [a + b for a in ("kara", "lomi", "neso", "tiva", "dupe") for b in ("n", "s", "l", "ra", "vo", "ti")]
QUESTION = "how many of the seven old ships had left the northern harbour before the storm came"


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, QUESTION), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def table(spark, rows):
    """Documents with columns whose names the stages might use themselves."""
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return docs.select("*", *[F.lit(7).alias(c) for c in ("number", "row_number", "doc", "key", "leak", "score", "n_chars")])


def left(docs):
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


def test_toxic_rows_go_and_clean_rows_of_the_same_id_stay(spark, folder):
    rng = random.Random(1)
    train = [(i, f"{prose(rng, 20)} {'grubble' if i % 4 == 0 else 'good'} {prose(rng, 20)}") for i in range(200)]
    odd = [(900, "you grubble"), (900, "good day"), (None, "such a grubble"), (None, "fine"), (901, None), (902, "")]
    docs = table(spark, [*train, *odd])
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns
    clean = [r for r in (*train, *odd) if "grubble" not in (r[1] or "")]
    assert left(kept) == sorted(clean, key=str)
    assert corpus_pipeline.drop_toxic(spark, docs.limit(0), folder).count() == 0


def test_leaking_rows_go_and_clean_rows_of_the_same_id_stay(spark, folder):
    rng = random.Random(2)
    leak, clean = f"{prose(rng, 20)} {QUESTION} {prose(rng, 20)}", prose(rng, 60)
    docs = table(spark, [(1, leak), (1, clean), (1, clean), (None, leak), (None, clean), (2, None), (3, "")])
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, folder)
    assert kept.columns == docs.columns
    assert left(kept) == sorted([(1, clean), (1, clean), (None, clean), (2, None), (3, "")], key=str)
    assert corpus_pipeline.drop_benchmark_leaks(spark, docs.limit(0), folder).count() == 0


def test_one_row_of_each_group_stays_with_all_its_columns(spark, folder):
    rng = random.Random(3)
    text, other = prose(rng, 80), prose(rng, 80)
    docs = table(spark, [(5, text), (3, text), (3, text), (3, other), (None, None), (8, "")])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert kept.columns == docs.columns
    assert left(kept) == sorted([(3, text), (3, other), (8, "")], key=str)
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), folder).count() == 0


def test_personal_data_is_replaced(spark, folder):
    docs = table(spark, [(1, "mail bob@site.example now"), (1, None), (None, "")]).withColumn("n_chars", F.lit(0).cast("long"))
    kept = corpus_pipeline.redact_personal_data(spark, docs, folder)
    assert [(r.text, r.n_chars) for r in kept.sort(F.length("text").desc()).collect()] == [("mail <email> now", 16), ("", 0), (None, None)]
