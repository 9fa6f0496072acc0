"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then assigned to its
leaf. A query walks the tree best-bin-first through a priority queue and
visits as many leaves as are needed for the wanted recall, which is calibrated
on queries whose exact neighbours are known.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.session import new_work_dir
from candela.sources.tables import read_table

#: Rows of one leaf that are searched together, and queries answered together.
LEAF_BLOCK = 4096
FOUND_SCHEMA = "query_id long, vec_id long, score double"


@dataclass
class Tree:
    """``centres[i]`` are the centres of node i's children, ``children[i]`` their nodes, or -1 - leaf."""

    centres: list[np.ndarray]
    children: list[list[int]]
    leaves: int

    def leaf_order(self, vector: np.ndarray, most: int) -> list[int]:
        """The first ``most`` leaves, the nearest unexplored branch always coming next."""
        queue: list[tuple[float, int]] = [(0.0, 0)]
        order: list[int] = []
        while queue and len(order) < most:
            _, node = heappop(queue)
            if node < 0:
                order.append(-1 - node)
                continue
            far = ((self.centres[node] - vector) ** 2).sum(axis=1)
            for distance, child in zip(far.tolist(), self.children[node]):
                heappush(queue, (distance, child))
        return order

    def nearest_leaf(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf reached by always taking the nearest child."""
        node = np.zeros(len(vectors), dtype=np.int64)
        while (inner := node >= 0).any():
            for n in np.unique(node[inner]):
                rows = np.flatnonzero(node == n)
                node[rows] = np.array(self.children[n])[_nearest_centre(vectors[rows], self.centres[n])]
        return -1 - node


def _nearest_centre(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)


def _kmeans(vectors: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    centres = vectors[rng.choice(len(vectors), k, replace=False)]
    for _ in range(rounds):
        own = _nearest_centre(vectors, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, vectors)
        n = np.bincount(own, minlength=k)[:, None]
        centres = np.where(n > 0, sums / np.maximum(n, 1), centres)
    return np.unique(centres, axis=0)


def fit_tree(sample: np.ndarray, leaf_rows: int, branches: int = 8, seed: int = 7) -> Tree:
    """Split the sample by k-means until no node holds more than ``leaf_rows`` different vectors."""
    rng = np.random.default_rng(seed)
    tree = Tree([], [], 0)

    def grow(rows: np.ndarray) -> int:
        node = len(tree.centres)
        tree.centres.append(_kmeans(rows, min(branches, len(rows)), rng))
        tree.children.append([])
        own = _nearest_centre(rows, tree.centres[node])
        for child in range(len(tree.centres[node])):
            part = rows[own == child]
            if leaf_rows < len(part) < len(rows):
                tree.children[node].append(grow(part))
            else:
                tree.children[node].append(-1 - tree.leaves)
                tree.leaves += 1
        return node

    grow(np.unique(sample, axis=0))
    return tree


def _top(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """Each query's k nearest of the vectors, leaving out its own id, by exact distance and then id."""
    found = []
    squares = (vectors**2).sum(axis=1)
    rough = squares - 2 * queries @ vectors.T
    margin = 1e-9 * (1 + squares.max() + (queries**2).sum(axis=1))
    for i, query_id in enumerate(query_ids):
        if len(ids) > k + 1:
            limit = np.partition(rough[i], k)[k]  # the own vector may be among them
            near = np.flatnonzero(rough[i] <= limit + margin[i])
        else:
            near = np.arange(len(ids))
        near = near[ids[near] != query_id]
        score = np.sqrt(((vectors[near] - queries[i]) ** 2).sum(axis=1))
        best = np.lexsort((ids[near], score))[:k]
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][best], "score": score[best]}))
    return pd.concat(found)


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def exact_neighbours(vectors: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """The true neighbours of a bounded set of queries, against all rows in blocks."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield _top(query_ids, queries, batch["vec_id"].to_numpy(), np.stack(batch["vector"]), k)

    return _best(vectors.select("vec_id", "vector").mapInPandas(scan, FOUND_SCHEMA), k)


def search_leaves(indexed: DataFrame, visits: DataFrame, k: int) -> DataFrame:
    """Nearest rows of each query within the leaves it visits.

    ``indexed`` has ``leaf, vec_id, vector``; ``visits`` has ``leaf, query_id,
    vector``. A leaf's rows are dealt into blocks of bounded size, and so are
    its queries, so neither a crowded leaf nor a popular one is one task's
    work. A task holds one block of rows and streams the queries past it.
    """
    rows = indexed.groupBy("leaf").agg(F.ceil(F.count("*") / LEAF_BLOCK).cast("int").alias("row_blocks"))
    asks = visits.groupBy("leaf").agg(F.ceil(F.count("*") / LEAF_BLOCK).cast("int").alias("query_blocks"))
    blocks = F.broadcast(rows.join(asks, "leaf"))  # a row for each leaf of the tree
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    block_of = lambda key, n: F.pmod(F.xxhash64(key), F.col(n)).cast("int")
    stored = indexed.join(blocks, "leaf").select(
        "leaf", block_of("vec_id", "row_blocks").alias("r"), numbers("query_blocks").alias("q"),
        F.lit(0).alias("asks"), F.col("vec_id").alias("id"), "vector",
    )
    asked = visits.join(blocks, "leaf").select(
        "leaf", numbers("row_blocks").alias("r"), block_of("query_id", "query_blocks").alias("q"),
        F.lit(1).alias("asks"), F.col("query_id").alias("id"), "vector",
    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, ids, vectors = None, [], []
        for batch in batches:
            for (leaf, r, q, asks), part in batch.groupby(["leaf", "r", "q", "asks"], sort=True):
                if (leaf, r, q) != held:
                    held, ids, vectors = (leaf, r, q), [], []
                own = np.stack(part["vector"])
                if not asks:
                    ids.append(part["id"].to_numpy())
                    vectors.append(own)
                elif ids:
                    ids, vectors = [np.concatenate(ids)], [np.concatenate(vectors)]
                    for at in range(0, len(part), 256):
                        yield _top(part["id"].to_numpy()[at : at + 256], own[at : at + 256], ids[0], vectors[0], k)

    together = stored.unionByName(asked).repartition("leaf", "r", "q").sortWithinPartitions("leaf", "r", "q", "asks")
    return _best(together.mapInPandas(search, FOUND_SCHEMA), k)


def nearest_neighbours(
    vectors: DataFrame, is_query, k: int = 10, recall: float = 0.97, max_sample: int = 20_000,
    calibration_queries: int = 128, leaf_rows: int = 64, id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest rows of each row for which ``is_query`` holds.

    Nearness is Euclidean distance in double precision; ties go to the smaller
    id, and a query is not its own neighbour. At most ``max_sample`` rows fit
    the tree and ``calibration_queries`` queries set the number of leaves
    visited, which is widened until the neighbours found reach ``recall``; all
    rows are indexed. Equal vectors are compared once per ``k + 1`` smallest
    ids, which cannot change a result. Vectors that are null, empty, zero, of
    another length than most, or with a null or non-finite component take no
    part; repeated rows count once. Other columns are ignored.
    """
    spark = vectors.sparkSession
    work = new_work_dir(spark, "nearest")
    raw = vectors.select(
        F.col(f"`{id_col}`").cast("long").alias("vec_id"), F.col(f"`{vector_col}`").cast("array<double>").alias("vector"),
        is_query.alias("asks"),
    ).where(
        F.col("vec_id").isNotNull()
        & F.exists("vector", lambda x: x != 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    )
    raw.write.parquet(f"{work}/vectors")
    usable = spark.read.parquet(f"{work}/vectors")
    length = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size("vector") == length.n)
    total = length["count"]
    copies = Window.partitionBy("vector").orderBy("vec_id")
    distinct = usable.select("vec_id", "vector").withColumn("copy", F.dense_rank().over(copies)).where(F.col("copy") <= k + 1)
    distinct = distinct.dropDuplicates(["vec_id", "copy"]).select("vec_id", "vector")

    def sample(df: DataFrame, n: int, of: int, salt: int) -> pd.DataFrame:
        share = min(1.0, n / max(of, 1))
        picked = df.where(F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(1 << 30)) < int(share * (1 << 30)))
        return picked.select("vec_id", "vector").toPandas().drop_duplicates("vec_id").sort_values("vec_id")

    tree = fit_tree(np.stack(sample(usable, max_sample, total, 1)["vector"]), leaf_rows)

    @F.pandas_udf("int")
    def leaf_of(rows: pd.Series) -> pd.Series:
        return pd.Series(tree.nearest_leaf(np.stack(rows)) if len(rows) else [], dtype="int32")

    distinct.select("vec_id", "vector", leaf_of("vector").alias("leaf")).write.parquet(f"{work}/index")
    indexed = spark.read.parquet(f"{work}/index")
    queries = usable.where("asks").select("vec_id", "vector").dropDuplicates(["vec_id"])
    visited = _calibrated_leaves(tree, indexed, sample(queries, calibration_queries, queries.count(), 2), k, recall)

    @F.pandas_udf("array<int>")
    def leaves_of(rows: pd.Series) -> pd.Series:
        return pd.Series([tree.leaf_order(v, visited) for v in rows])

    visits = queries.select(F.col("vec_id").alias("query_id"), "vector", F.explode(leaves_of("vector")).alias("leaf"))
    return search_leaves(indexed, visits, k).select("query_id", "rank", "vec_id", "score")


def _calibrated_leaves(tree: Tree, indexed: DataFrame, sample: pd.DataFrame, k: int, recall: float) -> int:
    """The smallest number of leaves that holds a ``recall`` share of the sample queries' true neighbours."""
    if sample.empty:
        return tree.leaves
    ids, vectors = sample["vec_id"].to_numpy(), np.stack(sample["vector"])
    true = exact_neighbours(indexed, ids, vectors, k).join(indexed.select("vec_id", "leaf"), "vec_id").toPandas()
    if true.empty:
        return tree.leaves
    place = {q: {leaf: i for i, leaf in enumerate(tree.leaf_order(v, tree.leaves))} for q, v in zip(ids, vectors)}
    needed = np.sort([place[q][leaf] + 1 for q, leaf in zip(true["query_id"], true["leaf"])])
    return int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))) - 1)])


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(embeddings, F.col("vec_id") % 100 == 0, k=10)
