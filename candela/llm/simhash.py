"""SimHash near-duplicates by meet-in-the-middle ball hashing.

Two 64-bit fingerprints within ``r`` bits of each other have a common variant
within ``r / 2`` bits of both. Every distinct fingerprint therefore emits all
its variants within half the radius, the shuffle brings equal variants
together, and colliding fingerprints are verified by their true distance.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.llm.components import connected_components
from candela.session import new_work_dir
from candela.sources.tables import read_table

SEED = 42
HASH_BLOCK = 1 << 16


def text_fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of one UTF-8 text as an unsigned 64-bit number.

    Words are runs between ASCII white space, with A-Z lower-cased. A bit is
    set if it is set in over half of the shingles' hashes, repeats included. A
    text with fewer words than a shingle is one shingle; one without words has
    fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = [words] if len(words) < shingle else zip(*(words[i:] for i in range(shingle)))
    hashes = [xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles]
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), HASH_BLOCK):
        block = np.array(hashes[at : at + HASH_BLOCK], dtype="<u8").view(np.uint8)
        ones += np.unpackbits(block, bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, shingle: int) -> Column:
    """The fingerprint of a text column as a signed 64-bit number."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_fingerprint(t, shingle) for t in texts], dtype=np.uint64).view(np.int64))

    return simhash(text.cast("binary"))


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Edges ``(a, b)`` that connect all fingerprints within ``max_bits`` bits.

    ``prints`` has one column of distinct fingerprints. Variants reach
    ``ceil(max_bits / 2)`` bits. Fingerprints that share a variant are linked
    to the smallest of those within ``floor(max_bits / 2)`` bits of it, so a
    variant with n fingerprints gives n - 1 edges and their connected
    components are those of all close pairs.
    """
    near, far = max_bits // 2, (max_bits + 1) // 2
    flips = [sum(1 << b for b in bits) for n in range(far + 1) for bits in combinations(range(64), n)]
    signed = [f - (1 << 64) if f >> 63 else f for f in flips]
    own = F.col("fingerprint")
    balls = prints.toDF("fingerprint").select(
        own, F.explode(F.array(*[own.bitwiseXOR(F.lit(f).cast("long")) for f in signed])).alias("variant")
    )
    close = F.when(F.bit_count(own.bitwiseXOR(F.col("variant"))) <= near, own)
    met = balls.withColumn("centre", F.min(close).over(Window.partitionBy("variant")))
    return (
        met.where(own != F.col("centre"))
        .where(F.bit_count(own.bitwiseXOR(F.col("centre"))) <= max_bits)
        .select(own.alias("a"), F.col("centre").alias("b"))
        .distinct()
    )


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest id reachable over links, the own id
    included. Equal fingerprints are one node, so copies cost nothing beyond
    their own rows. Null and empty texts have fingerprint zero and are linked
    like any other. Rows that repeat an id keep one row each; rows without an
    id never give a component its name. Other columns are ignored.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "fingerprints")
    docs.select(
        F.col(f"`{id_col}`").alias("id"), fingerprint_column(F.col(f"`{text_col}`"), shingle).alias("fingerprint")
    ).write.parquet(path)
    prints = spark.read.parquet(path)
    first = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    groups = connected_components(fingerprint_links(first.select("fingerprint"), max_bits))
    named = first.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = named.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(found, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, at most two bits apart."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
