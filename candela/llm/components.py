"""Connected components of a distributed edge list."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.session import new_work_dir, remove_work_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo"))).toDF("u", "v")
    root = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return both.where("v > u").join(root, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    root = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = edges.join(root, "hi").where("lo > m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return moved.unionByName(root.select("hi", F.col("m").alias("lo"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the edges' two columns.

    ``component`` is the smallest node of the connected component. Alternates
    large-star and small-star steps until the edges stop changing, which takes
    a number of steps that grows with the logarithm of the longest chain. Each
    step is an aggregation and a join, so a node with very many edges is never
    gathered in one place, and its result is written to the shared folder, so
    a lost executor costs one step at most. Loops and repeated edges do no
    harm; nodes without an edge are not returned.
    """
    spark = edges.sparkSession
    work = new_work_dir(spark, "components")
    a, b = (F.col(f"`{name}`") for name in edges.columns[:2])
    state = edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where("hi > lo").distinct()
    previous = None
    for step in count():
        path = f"{work}/{step}"
        state.write.parquet(path)
        state = spark.read.parquet(path)
        now = state.agg(F.count("*"), F.expr("bit_xor(xxhash64(hi, lo))")).first()
        if step:
            remove_work_dir(spark, f"{work}/{step - 1}")
        if now == previous or now[0] == 0:
            break
        previous = now
        state = _small_star(_large_star(state))
    roots = state.select(F.col("lo").alias("hi"), "lo").distinct()
    return state.unionByName(roots).toDF("node", "component")
