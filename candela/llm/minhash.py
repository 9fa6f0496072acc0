"""MinHash near-duplicates with sequential Bayesian verification.

Texts with equal sets of word shingles become one node. Nodes whose signatures
agree in a band are candidates. Their signatures are compared batch by batch,
and a pair is given up as soon as the agreement so far makes the wanted
similarity improbable. Pairs that survive form small clusters, in which the full
sets decide.

Groups larger than a block are split: every two blocks meet in a task of their
own, so no task holds more than two blocks and no pair is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, pairwise
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.components import connected_components
from candela.session import new_work_dir
from candela.sources.tables import read_table

#: 32 bands of 5 hashes bring a pair at similarity 0.8 together all but 3 times in a million.
BANDS, BAND_SIZE = 32, 5
HASHES = BANDS * BAND_SIZE
BATCH = 32
MISS_PROBABILITY = 1e-6
BLOCK = 512
HASH_BLOCK = 1024
CACHED_WORDS = 500_000
MIX = np.uint64(0x9E3779B97F4A7C15)
FACTORS = np.random.default_rng(42).integers(0, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

Links = tuple[np.ndarray, np.ndarray]


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def shingle_set(text: bytes | None, shingle: int, words: dict[bytes, int]) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a UTF-8 text's word shingles.

    Words are runs between ASCII white space, with A-Z lower-cased. A text with
    fewer words than a shingle is one shingle; one without words has none.
    """
    found = (text or b"").lower().split()
    own = np.fromiter(map(words.__getitem__, found), dtype=np.uint64, count=len(found))
    width = min(shingle, len(own))
    if not width:
        return own
    rolled = np.full(len(own) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        rolled = (rolled ^ (rolled >> np.uint64(31))) * MIX + own[i : i + len(rolled)]
    rolled = (rolled ^ (rolled >> np.uint64(29))) * MIX
    return np.unique(rolled ^ (rolled >> np.uint64(32)))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set, shortened to 16 bits."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), HASH_BLOCK):
        least = np.minimum(least, (FACTORS[:, None] * shingles[at : at + HASH_BLOCK]).min(axis=1))
    return ((least ^ (least >> np.uint64(32))) * MIX >> np.uint64(48)).astype(np.uint16)


def text_sketches(docs: DataFrame, shingle: int) -> DataFrame:
    """``id, row, n, digest, signature, text`` for every row of ``docs`` (``id, text``).

    The text goes along, not its set: 8 random bytes a shingle do not compress.
    """

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = _WordHashes()
        for batch in batches:
            rows = []
            for text in batch["text"]:
                own = shingle_set(text, shingle, words)
                rows.append((len(own), xxhash.xxh3_128_digest(own.tobytes()), signature(own).tobytes() if len(own) else None, text))
            if len(words) > CACHED_WORDS:
                words.clear()
            found = pd.DataFrame(rows, columns=["n", "digest", "signature", "text"])
            yield pd.concat([batch[["id", "row"]].reset_index(drop=True), found], axis=1)

    rows = docs.select("id", F.monotonically_increasing_id().alias("row"), F.col("text").cast("binary").alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    return rows.mapInPandas(sketch, f"id {id_type}, row long, n long, digest binary, signature binary, text binary")


def least_matches(threshold: float, miss: float = MISS_PROBABILITY) -> list[int]:
    """Per batch: the fewest equal hashes so far at which a pair is kept.

    With m of k hashes equal and every similarity equally likely beforehand,
    the similarity reaches ``threshold`` with the probability that k + 1 tosses
    of a coin with that chance give at most m heads.
    """
    found = []
    for k in range(BATCH, HASHES + 1, BATCH):
        chances = np.cumsum([comb(k + 1, m) * threshold**m * (1 - threshold) ** (k + 1 - m) for m in range(k + 1)])
        found.append(int(np.searchsorted(chances, miss)))
    return found


def _stars(nodes: np.ndarray, a: np.ndarray, b: np.ndarray) -> Links:
    """Link each node to the first it is connected to through the pairs of positions ``a, b``."""
    least = np.arange(len(nodes))
    while True:
        low = np.minimum(least[a], least[b])
        after = least.copy()
        np.minimum.at(after, a, low)
        np.minimum.at(after, b, low)
        after = after[after]
        if (after == least).all():
            moved = np.flatnonzero(least != np.arange(len(nodes)))
            return nodes[moved], nodes[least[moved]]
        least = after


def surviving_links(part: dict[str, np.ndarray], percent: int, needed: list[int]) -> Links:
    """Connect the nodes of a bucket whose signatures leave the wanted similarity possible."""
    n = part["n"]
    marks = np.frombuffer(b"".join(part["signature"]), dtype=np.uint16).reshape(len(n), HASHES)
    links = []
    for i in range(len(n) - 1):
        others = np.arange(i + 1, len(n))
        others = others[100 * np.minimum(n[i], n[others]) >= percent * np.maximum(n[i], n[others])]
        equal = np.zeros(len(others), dtype=np.int64)
        for batch, least in enumerate(needed):
            at = slice(batch * BATCH, (batch + 1) * BATCH)
            equal += (marks[others, at] == marks[i, at]).sum(axis=1)
            kept = equal >= least
            others, equal = others[kept], equal[kept]
            if not len(others):
                break
        else:
            links.append((np.full(len(others), i), others))
    return _stars(part["node"], *map(np.concatenate, zip(*links))) if links else (n[:0], n[:0])


def exact_links(part: dict[str, np.ndarray], shingle: int, percent: int) -> Links:
    """Connect the nodes of a cluster whose full sets are similar enough.

    All intersections at once are the product of the matrix of nodes and shared
    shingles with itself, summed over slices of the shingles.
    """
    words = _WordHashes()
    sets = [shingle_set(text, shingle, words) for text in part["text"]]
    size = np.array([len(s) for s in sets], dtype=np.float64)
    owner = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    _, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = holders[column] > 1
    owner, column = owner[shared], column[shared]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    column = np.cumsum(np.diff(column, prepend=column[:1]) != 0)
    common = np.zeros((len(sets), len(sets)))
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        lo, hi = np.searchsorted(column, [start, start + width])
        held = np.zeros((len(sets), width), dtype=np.float32)
        held[owner[lo:hi], column[lo:hi] - start] = 1
        common += held @ held.T
    return _stars(part["node"], *np.nonzero(np.triu(100 * common >= percent * (size[:, None] + size - common), 1)))


def _tasks(members: DataFrame, group: str) -> DataFrame:
    """``members`` of groups with two or more nodes, with the ``task`` each belongs to.

    A group larger than a block is dealt over blocks, and each member goes to
    the tasks in which its block meets another.
    """
    sizes = members.groupBy(group).count().where("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    others = F.filter(F.sequence(F.lit(0), blocks - 1), lambda b: (b != own) | (blocks == 1))
    task = F.explode(F.transform(others, lambda b: F.xxhash64(group, F.least(b, own), F.greatest(b, own))))
    return members.join(sizes, group).withColumn("task", task).drop(group, "count")


def _by_task(rows: DataFrame, links: Callable[[dict[str, np.ndarray]], Links]) -> DataFrame:
    """Apply ``links`` to the rows of each task; a partition's tasks come one after the other."""

    def whole_tasks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in chain(batches, [None]):
            parts = [part for part in (rest, batch) if part is not None and len(part)]
            if not parts:
                continue
            rows = pd.concat(parts, ignore_index=True)
            cuts = [0, *(np.flatnonzero(np.diff(rows["task"].to_numpy())) + 1), *([len(rows)] if batch is None else [])]
            columns = {name: rows[name].to_numpy() for name in rows}
            found = [links({name: c[start:end] for name, c in columns.items()}) for start, end in pairwise(cuts)]
            rest = rows.iloc[cuts[-1] :]
            if found:
                yield pd.DataFrame(dict(zip("ab", map(np.concatenate, zip(*found)))))

    return rows.repartition("task").sortWithinPartitions("task").mapInPandas(whole_tasks, "a long, b long")


def similar_text_groups(
    docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Rows are linked if their sets of distinct shingles have an intersection of
    at least ``percent`` percent of their union; ``component_id`` is the
    smallest id reachable over links, the own id included, and ``kept`` tells
    whether that is the own id. Texts that are null or without words have an
    empty set and no links. Rows that repeat an id keep one row each; rows
    without an id never name a component. Other columns are ignored.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "minhash")
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    text_sketches(texts, shingle).write.option("compression", "zstd").parquet(f"{work}/sketches")
    sketches = spark.read.parquet(f"{work}/sketches")
    sets = sketches.where("n > 0").groupBy("digest").agg(F.min("row").alias("node"), F.min("id").alias("first_id"))
    sets.write.parquet(f"{work}/nodes")
    nodes = spark.read.parquet(f"{work}/nodes")
    by_node = sketches.withColumnRenamed("row", "node")
    unlike = by_node.select("node", "signature").join(nodes.select("node"), "node", "left_semi")

    bands = [F.xxhash64(F.lit(b), F.substring("signature", 2 * BAND_SIZE * b + 1, 2 * BAND_SIZE)) for b in range(BANDS)]
    members = _tasks(unlike.select("node", F.explode(F.array(*bands)).alias("bucket")), "bucket")
    needed = least_matches(percent / 100)
    likely = _by_task(
        members.join(by_node.select("node", "n", "signature"), "node"), lambda part: surviving_links(part, percent, needed)
    )
    # Once written, the clusters' size is known, so that while they are few the texts are not shuffled to meet them.
    _tasks(connected_components(likely), "component").write.parquet(f"{work}/clusters")
    clusters = spark.read.parquet(f"{work}/clusters")
    links = _by_task(clusters.join(by_node.select("node", "text"), "node"), lambda part: exact_links(part, shingle, percent))
    found = nodes.join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = found.join(found.groupBy("component").agg(F.min("first_id").alias("component_id")), "component")
    own = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id"))
    return (
        sketches.select("id", "n", "digest")
        .join(named.select("digest", "component_id"), "digest", "left")
        .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), own.alias("component_id"), (F.col("id") == own).alias("kept"))
    )


def document_similarity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document: four-word shingles, similarity 0.8 or more."""
    return similar_text_groups(read_table(spark, tables_dir, "documents"), shingle=4, percent=80)
